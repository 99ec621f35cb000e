"""Every column of the corpus jobs against plain Python over small tables; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_corpus import LOWER, left_of, odd_texts, plain_simhash, reachable, words
from test_infilling import plain as plain_infilling
from test_overlap import plain as plain_overlap

from ridewatch.llm import jobs

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
COLUMNS = {
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "site_boilerplate": ["doc_id", "source", "text", "lines", "lines_removed"],
    "repeated_passages": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"],
    "page_verdicts": ["page_id", "host", "path", "rule", "verdict"],
    "benchmark_passages": ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    "packed_sequences": ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
    "archived_pages": ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    "near_duplicate_documents": ["doc_id", "fingerprint", "component_id"],
    "nearest_vectors": ["query_id", "rank", "vec_id", "score"],
    "document_quality": ["doc_id", "held_out", "score", "predicted"],
    "infilling_documents": ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"],
    "overlapping_texts": ["doc_id", "n_shingles", "component_id"],
}


def write(spark, tables):
    folder = tempfile.mkdtemp(prefix="run-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    letters = {"xx": "abcdefg", "yy": "efghijk"}
    return odd_texts() + [words(draw, 30, letters["xx" if i % 2 else "yy"]) for i in range(60)]


@pytest.fixture(scope="module")
def tables(texts):
    documents = [(i, t, ("xx" if i % 2 else "yy") if i >= len(texts) - 60 else None, f"s{i % 3}", 1) for i, t in enumerate(texts)]
    urls = ["https://a.net/x?q", "HTTP://WWW.Example.net/en/1", "https://example.com/de", "https://x.org/fr/#a", None, "mailto:a", "ftp://b.io"]
    vectors = np.random.default_rng(4).normal(size=(120, 8))
    return {
        "documents": documents,
        "labels": [(i, i % 2, 0) for i in range(len(texts))],
        "benchmark": [(1, texts[12]), (20, texts[12][:200]), (3, "one"), (4, None)],
        "pages": [(i, urls[i % len(urls)], t) for i, t in enumerate(texts)],
        "embeddings": [(i, v.tolist()) for i, v in enumerate(vectors)],
    }


@pytest.fixture(scope="module")
def folder(spark, tables):
    return write(spark, tables)


def run(spark, folder, name):
    found = getattr(jobs, name)(spark, folder)
    assert found.columns == COLUMNS[name]
    return sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0], str(r[1:])))


def test_repeated_passages(spark, folder, texts):
    found = run(spark, folder, "repeated_passages")
    for row, text, kept in zip(found, texts, left_of(texts, 400)):
        size = len((text or "").encode())
        assert row[1:3] + row[4:] == (size, size - len(kept), sha(kept), kept.decode(errors="replace"))
        assert (row[3] > 0) == (row[2] > 0)


def test_page_verdicts(spark, folder, tables):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    expected = []
    for page, url, _ in tables["pages"]:
        host, path = re.fullmatch(r"(?s)(?:.*?://([^/?#]*)([^?#]*).*)?.*", url or "").groups(default="")
        host, best = host.translate(LOWER), None
        for rule in rules:
            site, _, start = rule.partition("/")
            if (host == site or host.endswith(f".{site}")) and path.startswith(f"/{start}") and len(rule) > len(best or ""):
                best = rule
        expected.append((page, host, path, best, rules.get(best, "allow")))
    assert run(spark, folder, "page_verdicts") == expected


def test_benchmark_passages(spark, folder, tables, texts):
    items = defaultdict(set)
    for item, text in tables["benchmark"]:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9) if w else 0):
            items[tuple(w[i : i + 10])].add(str(item))
    for row, text in zip(run(spark, folder, "benchmark_passages"), texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        spans = [(i, n, items[tuple(w[i : i + n])]) for n in (1, 10) for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in items]
        hit, ids = {j for i, n, _ in spans for j in range(i, i + n)}, sorted(set().union(*(s[2] for s in spans)))
        assert row[1:] == (len(w), len(hit), len(ids), sha(",".join(ids)), bool(hit))


def test_packed_sequences(spark, folder, texts):
    from tokenizers import Tokenizer

    full, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), set()
    for i, t in enumerate(texts):
        ids = np.array([*full.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected |= {(i, a // 4096, a, len(p := ids[a : a + 4096]), zlib.crc32(p.tobytes())) for a in range(0, len(ids), 4096)}
    found = run(spark, folder, "packed_sequences")
    assert {r[:5] for r in found} == expected and len(found) == len(expected)
    assert len({r[5] for r in found}) == -(-sum(r[3] for r in found) // 4096)


def test_archived_pages(spark, folder, tables):
    last = {(html or "").encode(): page for page, _, html in tables["pages"]}
    expected = []
    for page, _, html in tables["pages"]:
        data = (html or "").encode()
        kind = ("response", None) if last[data] == page else ("revisit", last[data])
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind))
    assert run(spark, folder, "archived_pages") == expected


def test_groups_of_documents(spark, folder, texts):
    prints = [plain_simhash(t) for t in texts]
    near = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, reachable(prints, 4)))]
    assert run(spark, folder, "near_duplicate_documents") == near
    assert run(spark, folder, "overlapping_texts") == plain_overlap(list(enumerate(texts)))


def test_nearest_vectors(spark, folder, tables):
    whole = np.floor(256 * np.array([v for _, v in tables["embeddings"]], np.float32).astype(float)).astype(int)
    expected = []
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert run(spark, folder, "nearest_vectors") == expected


def test_infilling_documents(spark, folder, texts):
    made = [plain_infilling(i, t) for i, t in enumerate(texts)]
    expected = [(i, *m[:4], sha(m[4]), sha(t or "")) for i, (m, t) in enumerate(zip(made, texts))]
    assert run(spark, folder, "infilling_documents") == expected


def test_held_out_labels_change_nothing(spark, folder, tables):
    def held(i, folds, fold):
        return zlib.crc32(str(i).encode()) % folds == fold

    other = dict(tables)
    other["labels"] = [(i, 1 - q if held(i, 3, 1) else q, t) for i, q, t in tables["labels"]]
    other["documents"] = [(i, t, "zz" if held(i, 4, 2) else lang, "other", 7) for i, t, lang, _, _ in tables["documents"]]
    changed = write(spark, other)
    quality = run(spark, folder, "document_quality")
    assert quality == run(spark, changed, "document_quality")
    assert all(r[1] == held(r[0], 3, 1) and 0 <= r[2] <= 1 and r[3] == (r[2] >= 0.5) for r in quality)
    languages = run(spark, folder, "document_languages")
    assert languages == run(spark, changed, "document_languages")
    assert all(r[1] == held(r[0], 4, 2) and 0 <= r[3] <= 1 for r in languages)
    right = Counter(r[2] == lang for r, (_, _, lang, _, _) in zip(languages, tables["documents"]) if lang and r[1])
    assert right[True] >= 0.9 * right.total()


def test_empty_tables_give_empty_results(spark):
    folder = write(spark, {})
    for name in COLUMNS:
        assert run(spark, folder, name) == [], name
