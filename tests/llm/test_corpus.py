"""Corpus operations against plain Python on small tables; all texts are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridewatch.llm import archive, quality
from ridewatch.llm.boilerplate import drop_boilerplate
from ridewatch.llm.components import connected_components
from ridewatch.llm.contamination import find_passages
from ridewatch.llm.language import SuffixAutomaton, fit_languages
from ridewatch.llm.packing import pack, pack_documents
from ridewatch.llm.quality import fit_quality, isotonic, text_statistics
from ridewatch.llm.repeats import drop_repeats
from ridewatch.llm.search import top_matches
from ridewatch.llm.simhash import keep_one, near_duplicates, near_links, simhash
from ridewatch.llm.urls import judge_urls

LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id bigint, text string, source string, row string, found int"


def words(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(n))


def odd_texts(seed=1):
    """Texts with copies, near copies, shared passages, repeated words, nulls and odd characters."""
    draw = random.Random(seed)
    shared = words(draw, 120)
    texts = [None, "", " \n\t", "one", "É" * 500, "ab " * 400, "x" * 1500]
    texts += [words(draw, draw.randint(1, 300)) for _ in range(20)]
    texts += [texts[10], texts[10], texts[11] + " end", "Zü " + texts[12]]
    texts += [words(draw, 40) + " " + shared + " " + words(draw, 40) for _ in range(6)]
    return texts + [words(draw, 6000)]


def documents(spark, texts):
    """``row`` and ``found`` are extra columns with names that the operations use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 2}", "r", 1) for i, t in enumerate(texts)], DOCS)


# ------------------------------------------------------------------ repeats
def left_of(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        yield bytes(np.frombuffer(d, np.uint8)[~gone])


@pytest.mark.parametrize("length, ordered", [(60, 1000), (60, 3), (400, 1000), (400, 3)])
def test_repeated_strings_are_removed_exactly(spark, length, ordered):
    texts = odd_texts()
    # One passage in many different surroundings, and one that is cut off at many places.
    texts += [f"{i} before {texts[-1][:500]} after {i}" for i in range(20)] + [texts[-1][i : 900 + 3 * i] for i in range(0, 80, 5)]
    found = drop_repeats(documents(spark, texts), length=length, ordered=ordered)
    assert found.columns == ["doc_id", "text", "source", "row", "found", "kept", "removed"]
    got = {r["doc_id"]: bytes(r["kept"]) for r in found.collect()}
    assert got == dict(enumerate(left_of(texts, length)))


def test_repeats_of_an_empty_table(spark):
    assert drop_repeats(documents(spark, []), length=60).count() == 0


# --------------------------------------------------------------- duplicates
def plain_simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()
    prints = [plain_simhash(t) for t in texts]
    assert [simhash((t or "").encode()) % 2**64 for t in texts] == prints
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == dict(enumerate(prints))
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(reachable(prints, 4)))


def test_crowded_shards_are_split_without_losing_links(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(4)]
    prints = list({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(60)})
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = connected_components(near_links(spark.createDataFrame(signed, "print bigint"), shard=25)).collect()
    component = {r["node"]: r["component"] for r in links}
    groups, expected = defaultdict(set), defaultdict(set)
    for (p,), g in zip(signed, reachable(prints, 4)):
        groups[component.get(p, p)].add(p)
        expected[g].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_one_document_of_each_group_stays(spark):
    long = words(random.Random(5), 80)
    rows = [(3, long), (2, long), (None, long), (7, "other words"), (7, "other words"), (None, ""), (None, None)]
    docs = spark.createDataFrame([(*r, "s", "r", 1) for r in rows], DOCS)
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    got = [(r["doc_id"], r["text"] or "") for r in kept.collect()]
    assert Counter(got) == Counter([(2, long), (7, "other words"), (None, "")])


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 1), (1, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


# ------------------------------------------------------------- boilerplate
def test_boilerplate_lines_go_only_where_their_site_repeats_them(spark):
    rows = [(i, f"Menu \nstory {i}\n\nend {i}", "a") for i in range(10)] + [(i, f"Menu\nstory {i}", "b") for i in range(20, 24)]
    rows += [(30, None, "a"), (31, " Menu", "a"), (32, "Menu", None)]
    docs = spark.createDataFrame([(*r, "r", 1) for r in rows], DOCS)
    found = drop_boilerplate(docs, ratio=0.5)
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in found.collect()}
    assert got[0] == ("story 0\n\nend 0", 1) and got[31] == ("", 1)
    assert got[20] == ("Menu\nstory 20", 0) and got[30] == (None, 0) and got[32] == ("Menu", 0)
    assert found.columns[:5] == docs.columns and found.count() == len(rows)


def test_a_page_that_is_copied_often_keeps_its_content(spark):
    pages = [f"Menu\nstory {i}" for i in range(10)] + ["Menu\nthe copied story\nand its end"] * 40
    found = drop_boilerplate(documents(spark, [p for p in pages for _ in range(2)]), ratio=0.5)
    assert {r["text"] for r in found.collect()} == {*(f"story {i}" for i in range(10)), "the copied story\nand its end"}


# ------------------------------------------------------------ contamination
@pytest.mark.parametrize("block_words", [10, 10**6])
def test_benchmark_passages_match_plain_search(spark, block_words):
    texts = odd_texts()
    pieces = [texts[12][40:300], texts[13].upper(), "One", "", None, texts[-1][500:700], texts[12][40:300]]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(pieces)] + [(None, "one")], "item_id bigint, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", defaultdict(set)
    for i, t in enumerate(pieces):
        w = re.findall(pattern, (t or "").translate(LOWER))
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[j : j + n])].add(str(i))
    found = find_passages(documents(spark, texts), items, block_words=block_words)
    clean = find_passages(found.withColumn("text", F.coalesce("found.rest", "text")), items)
    for r in found.collect():
        w = re.findall(pattern, (texts[r["doc_id"]] or "").translate(LOWER))
        hit, ids = set(), set()
        for window, of in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j : j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    ids |= of
        assert r["found"]["n_words"] == len(w)
        assert {i for s in r["found"]["hits"] for i in range(s["start"], s["stop"])} == hit
        assert r["found"]["items"] == sorted(ids)
    assert clean.where(F.size("found.hits") > 0).count() == 0


def test_runs_of_many_texts_take_little_memory():
    import tracemalloc

    from ridewatch.llm.repeats import _table, phrases

    draw = random.Random(4)
    texts = [draw.randbytes(3_000) for _ in range(300)]
    tracemalloc.start()
    tables = [_table(phrases(t)) for t in texts]
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 100 * sum(map(len, tables))


# ------------------------------------------------------------------ packing
def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences(spark):
    import os

    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = odd_texts() + ["It's 12 o'clock!? <|endoftext|> Été ß... don't,stop", "漢字 かな x\x1cy"]
    expected = set()
    for i, t in enumerate(texts):
        ids = np.array([*full.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected |= {(i, a // 64, a, len(p := ids[a : a + 64]), zlib.crc32(p.tobytes())) for a in range(0, len(ids), 64)}
    rows = pack_documents(documents(spark, texts), capacity=64).collect()
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64


def test_strings_that_differ_in_case_are_encoded_once():
    import os

    from tokenizers import Tokenizer

    from ridewatch.llm.packing import WordTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder, full = WordTokenizer(f.read(), {}), Tokenizer.from_file(path)
    texts = ["Word, WORD, word,", "H\u0331 T\u0308 h\u0331 \u212a", "<|ENDOFTEXT|> <|endoftext|>", "WORD <|EndOfText|>", "I\u0307 \u0130 \u00c0B."]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts[:1]])]
    assert set(encoder.known) == {b"word", b"word,"}
    for t in texts[1:]:
        found += [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode()])]
    assert found == [full.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_finds_perfect_fillings():
    draw = random.Random(2)
    lengths = []
    for _ in range(60):
        cuts = sorted(draw.sample(range(1, 100), 3))
        lengths += [b - a for a, b in zip([0, *cuts], [*cuts, 100])]
    assert len({s for s, _ in pack(lengths, 100)}) <= 61
    assert pack([], 100) == []


def test_sequences_hold_thousands_of_short_documents():
    assert pack([1] * 10_000, 4096) == [divmod(i, 4096) for i in range(10_000)]
    assert len({s for s, _ in pack([3] * 5_000, 4096)}) == 4


# ------------------------------------------------------------------ archive
def test_archives_read_back_as_written(spark, scratch):
    texts = odd_texts()
    rows = [(i, f"https://a.example/ü {i}\n" if i % 3 else None, t) for i, t in enumerate(texts)] + [(None, "u", "one")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives = archive.archive_pages(pages, f"{scratch}/warc")
    last = {}
    for i, _, t in rows[:-1]:
        last[(t or "").encode()] = i
    got = archive.read_archives(archives).collect()
    assert len(got) == len(rows)
    for r in got:
        data = (texts[r["page_id"]] if r["page_id"] is not None else "one") or ""
        data = data.encode()
        first = r["page_id"] == last[data]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first else ("revisit", last[data]))
        assert r["payload"] == (data if first else None)


def test_a_repeated_page_has_one_response(spark, scratch):
    rows = [(7, "u", "same"), (7, "u", "same"), (7, None, "same"), (7, "t", "same"), (3, "u", "same"), (7, "u", "other")]
    rows += [(None, "u", "same"), (9, None, "twice"), (9, None, "twice")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, last string")
    archives = archive.archive_pages(pages, f"{scratch}/warc")
    got = archive.read_archives(archives).collect()
    kinds = Counter((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got)
    assert kinds == {
        (7, 4, "response", None): 1,
        (7, 4, "revisit", 7): 3,
        (3, 4, "revisit", 7): 1,
        (7, 5, "response", None): 1,
        (None, 4, "revisit", 7): 1,
        (9, 5, "response", None): 1,
        (9, 5, "revisit", 9): 1,
    }
    names = [archive.record(7, "u", b"same", to).split(b"Record-ID: ")[1].split(b"\r")[0] for to in (None, 7, 7)]
    assert len(set(names)) == 3


def test_archives_of_an_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert archive.read_archives(archive.archive_pages(pages, f"{scratch}/warc")).count() == 0


# --------------------------------------------------------------------- urls
def test_blocks_spread_over_aliases_unless_one_is_allowed(spark):
    def link(to):
        return f"<head><LINK href='{to}' rel=canonical></head>"

    rows = [
        (1, "https://bad.net/x", None),
        (2, "https://a.com/copy#top", link("https://bad.net/x")),
        (3, "https://b.com/old/", '<meta http-equiv="refresh" content="0; url=//a.com/copy">'),
        (4, "https://a.org/fr/1", link("https://worse.net/")),
        (5, "https://c.com/", link("https://a.org/fr/1")),
        (6, "HTTP://WWW.Example.NET/en/?q", None),
        (7, None, link("https://bad.net/x")),
        (8, "no scheme", None),
        (9, "https://notexample.com/de/", None),
        (10, "https://net?x", ""),
    ]
    found = judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert got[1] == ("bad.net", "/x", "net/", "block")
    assert [got[i][2:] for i in (2, 3)] == [(None, "block")] * 2
    assert got[4][2:] == ("org/fr/", "allow") and got[5][2:] == (None, "allow")
    assert got[6] == ("www.example.net", "/en/", "example.net/en/", "allow")
    assert got[7] == got[8] == ("", "", None, "allow")
    assert got[9][2:] == (None, "allow") and got[10] == ("net", "", None, "allow")


def test_blocks_reach_aliases_that_are_written_otherwise(spark):
    def link(to):
        return f'<link rel="canonical" href="{to}">'

    bad = link("https://bad.net/")
    rows = [
        (1, "https://a.com/p?x=1&y=2", bad),
        (2, "https://b.com/1", link("https://a.com/p?x=1&amp;y=2")),
        (3, "https://b.com/2", link("HTTPS://A.com/p?x=1&#038;y=2")),
        (4, "https://b.com/u/v/w", link("../../t/./s/..")),
        (5, "HTTPS://B.com/t/", bad),
        (6, "https://b.com/3", link("https://C.com")),
        (7, "https://c.com/../", bad),
        (8, "https://b.com/P", None),
        (9, "https://b.com/4", link("https://b.com/p")),
        (10, "https://b.com/p", bad),
        (11, "https://d.com/x", None),
        (12, "https://b.com/5", link("https://a.com/p?x=1")),
    ]
    edges = spark.createDataFrame([("https://D.com/y/../x", "https://BAD.net/")], "a string, b string")
    found = judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), edges=edges)
    assert {r["page_id"] for r in found.collect() if r["verdict"] == "allow"} == {8, 12}


# ------------------------------------------------------------------- search
@pytest.mark.parametrize("block", [3, 1000])
def test_search_matches_all_products(spark, block):
    draw = np.random.default_rng(4)
    vectors = {i: (np.round(draw.normal(0, 1, 12) * 4) / 4).tolist() for i in range(300)}
    vectors |= {300: [1.0], 301: [], 302: vectors[50]}
    odd = {310: None, 320: [None, 1.0], 330: [float("nan")], 340: [float("inf")]}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, embedding array<float>")
    got = {(r[0], r[1]): (r[2], r[3]) for r in top_matches(rows, F.col("vec_id") % 50 == 0, block=block).collect()}
    whole = {i: np.array([*np.floor(256 * np.array(v)), *[0] * (12 - len(v))], np.int64) for i, v in vectors.items()}
    expected = {}
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == expected


def test_repeated_vectors_match_each_time(spark):
    rows = [(0, [1.0, 1.0], "a"), (0, [1.0, 1.0], "a"), (0, [0.5, 0.0], "b"), (1, [2.0, 0.0], "c"), (1, [2.0, 0.0], "c")]
    rows += [(2, [0.0, 1.0], "d"), (3, [0.0, 0.25], "e"), (50, [1e10, -1e300], "f")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, key string")
    got = [tuple(r) for r in top_matches(table.where("vec_id < 50"), F.col("vec_id") == 0).collect()]
    full = [(0, 1, 0, 131072), (0, 2, 1, 131072), (0, 3, 1, 131072), (0, 4, 2, 65536), (0, 5, 0, 32768)]
    half = [(0, 1, 1, 65536), (0, 2, 1, 65536), (0, 3, 0, 32768), (0, 4, 0, 32768), (0, 5, 2, 0)]
    assert sorted(got) == sorted(full + half)
    huge = {r[2]: r[3] for r in top_matches(table, F.col("vec_id") == 50, k=9).collect()}
    assert huge[1] == 1310720000000000 and huge[2] == -(2**63)


# ------------------------------------------------------------------- models
def test_phrases_are_longest_matches():
    sample, draw = words(random.Random(6), 60, "abc"), random.Random(7)
    automaton = SuffixAutomaton(sample)
    for _ in range(50):
        text, n, at = words(draw, 5, "abcd"), 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample:
                size += 1
            n, at = n + 1, at + size
        assert automaton.phrases(text) == n


def test_languages_of_unseen_texts(spark):
    draw, letters = random.Random(8), {"xx": "abcdefg", "yy": "efghijk"}
    rows = [(words(draw, 60, letters[k]), k) for k in letters for _ in range(30)] + [(None, "xx"), ("abc", None)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(words(draw, 30, letters[k]), k) for k in letters for _ in range(20)]
    texts += [(None, "und"), ("", "und"), ("12 _ 34!", "und")]
    found = spark.createDataFrame(texts, "text string, lang string").withColumn("found", model.predict(F.col("text")))
    assert all(r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1 for r in found.collect())
    empty = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert found.select(empty.predict(F.col("text"))["lang"]).distinct().collect() == [("und",)]


def test_languages_with_a_text_copied_often_are_learned(spark):
    draw, letters = random.Random(10), {"xx": "abcdefg", "yy": "hijklmn", "zz": "opqrstu"}
    rows = [(words(draw, 20, letters[k]), k, 1) for k in ("xx", "yy") for _ in range(200)]
    rows += [(words(draw, 20, letters[k]), k, 200_000) for k in ("yy", "zz")]
    docs = spark.createDataFrame(rows, "text string, lang string, copies int")
    docs = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    model = fit_languages(docs, sample_texts=20)
    assert model.langs == ["xx", "yy", "zz"]
    texts = spark.createDataFrame([(words(draw, 30, letters[k]), k) for k in letters for _ in range(10)], "text string, lang string")
    assert texts.where(model.predict(F.col("text"))["lang"] != F.col("lang")).count() == 0


def test_quality_of_unseen_texts(spark):
    draw = random.Random(9)

    def sample(n):
        good = [(words(draw, draw.randint(20, 90)) + ".", 1) for _ in range(n)]
        return good + [(" ".join([words(draw, 1)] * draw.randint(20, 90)) + "!!", 0) for _ in range(n)]

    def table(n):
        rows = spark.createDataFrame(sample(n) + [(None, None), ("", None)], "text string, label int")
        return rows.withColumn("stats", text_statistics(F.col("text")))

    model, unseen = fit_quality(table(200)), table(50)
    scores = unseen.withColumn("score", model.score(F.col("stats"))).collect()
    assert all(0 <= r["score"] <= 1 for r in scores)
    right = [(r["score"] >= 0.5) == bool(r["label"]) for r in scores if r["label"] is not None]
    assert sum(right) >= 0.95 * len(right)
    assert fit_quality(unseen.limit(0)).score(F.col("stats")) is not None


def test_sums_of_tasks_solve_the_same_equations(spark, monkeypatch):
    monkeypatch.setattr(quality, "ADDED", 2)
    draw = np.random.default_rng(4)
    rows = [(draw.normal(size=quality.WIDTH).tolist(), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "stats array<double>, label int").repartition(5)
    mean, scale, weights, _, _ = fit_quality(table).shared.value

    used = table.where(F.pmod(F.xxhash64("stats"), F.lit(5)) > 0).collect()
    every = np.array([r[0] for r in rows])
    assert np.allclose(mean, every.mean(axis=0)) and np.allclose(scale, every.std(axis=0))
    x = quality._fourier(np.array([r["stats"] for r in used]), mean, scale, quality.FEATURES)
    ridge = quality.RIDGE * len(x) / quality.FEATURES * np.eye(x.shape[1])
    assert np.allclose(weights, np.linalg.solve(x.T @ x + ridge, x.T @ np.array([r["label"] for r in used])))


def test_isotonic_pools_what_falls():
    got = isotonic(np.array([0.0, 0.6, 0.2, 1.0]), np.array([1.0, 1.0, 3.0, 1.0]))
    assert np.allclose(got, [0.0, 0.3, 0.3, 1.0])
