"""Rearranged texts against a plain version by regular expression; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ridewatch.llm.infilling import RankIndex, boundaries, rearrange, restored

DOCS = "doc_id bigint, text string, n int, cuts string"


def plain(doc_id, text, spm=20, keep=10):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    name = "" if doc_id is None else str(doc_id)
    h = hashlib.sha256(f"1:{name}".encode()).hexdigest()
    h = [int(h[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - keep:
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "word", "<P>", "a <M> b", "<", "<<S", "é😀x́ \r\n", "x" * 70_000, "ab,  " * 50_000]
    texts += ["".join(draw.choices("abcXYZ .<>SPMé😀\n", k=draw.randint(1, 200))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id here"), (5, "a <M> b")]
    docs = spark.createDataFrame([(*r, 1, "c") for r in rows], DOCS)
    made = rearrange(docs)
    assert made.columns == [*docs.columns, "infilling"]
    back = restored(F.col("infilling.output"), F.col("infilling.form"))
    got = made.select("doc_id", "text", "infilling.*", back.alias("back")).collect()
    assert len(got) == len(rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[2:7] == plain(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert rearrange(docs.limit(0)).count() == 0


def test_every_offset_is_exact():
    draw = random.Random(8)
    text = "".join("a" * draw.choice([1, 2, 30, 4000 if i > 900 else 3]) + "." for i in range(1000))
    offsets = boundaries(text)
    index = RankIndex(offsets)
    assert 1 < len(index.segments) < len(offsets) / 4
    assert [index.offset(k) for k in range(len(offsets))] == offsets.tolist()
    assert np.abs(index.residuals.astype(int)).max() <= 127
