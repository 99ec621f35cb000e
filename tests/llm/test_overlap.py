"""Groups of overlapping documents against all pairs; all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewatch.llm import overlap
from ridewatch.llm.overlap import block_keys, ngrams, overlapping_documents

DOCS = "doc_id bigint, text string, node string, n int, row string"


def plain(rows, percent=90, size=3):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return [(r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group)]


def texts(seed, family=60):
    """Unrelated texts, chains of near copies around the limit, copies, and a passage that many texts hold."""
    draw = random.Random(seed)

    def word():
        return "".join(draw.choices("abcdefghij", k=5))

    out = [None, "", " \n", "one", "One", "one two", "É é", "a b c", "a b c", "a b d"]
    shared = [word() for _ in range(60)]
    for n in (4, 9, 10, 11, 12, 20, 40, 150, 700):
        base = [word() for _ in range(n)]
        out += [" ".join(base), " ".join(base).upper(), " ".join([*base, word()])]
        for _ in range(family // 5):
            near = list(base)
            for _ in range(draw.randint(1, max(1, n // 25))):
                near[draw.randrange(n)] = word()
            out.append(" ".join(near))
    out += [" ".join([*shared, *(word() for _ in range(draw.randint(2, 60)))]) for _ in range(family)]
    return out


def key(row):
    return tuple((x is not None, x or 0) for x in row)


@pytest.mark.parametrize("crowd, task", [(1000, 4_000_000), (2, 2_000)])
def test_groups_match_all_pairs(spark, monkeypatch, crowd, task):
    monkeypatch.setattr(overlap, "CROWD", crowd)
    monkeypatch.setattr(overlap, "TASK", task)
    rows = [*enumerate(texts(5)), (None, "one"), (None, "of no other"), (3, "one"), (3, "a b c")]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DOCS)
    got = [tuple(r) for r in overlapping_documents(docs).collect()]
    expected = plain(rows)
    assert len({e[2] for e in expected}) < len(expected) - 20
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_keys_of_many_texts_are_sent_in_parts(spark, monkeypatch):
    monkeypatch.setattr(overlap, "SENT", 2)
    keys = [(k, p) for k, sets in enumerate([[7], [5, 3], [4, 6, 2], [9, 8, 1, 7], [6, 5, 4]]) for p in sets]
    keys = spark.createDataFrame(keys, "key long, print long")
    shared = keys.groupBy("key").agg(F.min("print").alias("least"), F.max("print").alias("most"), F.count("*").alias("seen"))
    links = {tuple(r) for r in overlap._stars(keys, shared.where("least <> most")).collect()}
    assert links == {(5, 3), (4, 2), (6, 2), (9, 1), (8, 1), (7, 1), (6, 4), (5, 4)}


def test_linked_near_copies_count_as_one_set_in_crowded_blocks(spark, monkeypatch):
    met, stars, draw = [], overlap._stars, random.Random(3)

    def counted(keys, shared):
        met.append(keys.join(shared, "key").count())
        return stars(keys, shared)

    monkeypatch.setattr(overlap, "CROWD", 10)
    monkeypatch.setattr(overlap, "_stars", counted)
    base = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(100)]
    rows = [(i, " ".join([*base[:i], "new", *base[i + 1 :]]), "", 0, "") for i in range(5, 95)]
    rows.append((0, " ".join(base), "", 0, ""))
    assert {r["component_id"] for r in overlapping_documents(spark.createDataFrame(rows, DOCS)).collect()} == {0}
    assert len(met) > 1 and sum(met[1:]) < len(rows)


def test_matches_agree_in_two_blocks():
    draw, matched = np.random.default_rng(1), 0
    for n in [1, 5, 9, 10, 19, 50, 333, 4000] * 20:
        grams = draw.integers(0, 2**63, 2 * n, np.uint64)
        gone, new = draw.integers(0, n // 19 + 1, 2)
        a, b = grams[:n], grams[gone : n + new]
        if 100 * (n - gone) >= 90 * (n + new):
            matched += 1
            assert len(np.intersect1d(block_keys(a), block_keys(b))) >= 2
    assert matched > 80


def test_an_empty_table(spark):
    none = overlapping_documents(spark.createDataFrame([], DOCS))
    assert none.columns == ["doc_id", "n_shingles", "component_id"] and none.count() == 0
