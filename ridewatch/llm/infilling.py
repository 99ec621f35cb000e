"""Documents rearranged so that a model learns to fill in a missing middle."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import packed, unpacked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Greatest distance between a predicted and a true offset; a residual fits one byte.
ERROR = 127

CUTS = "struct<n:bigint,prefix:int,middle:int>"


def boundaries(text: str) -> np.ndarray:
    """The offsets between units, both ends included: a unit is a run of ASCII letters or one other character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (codes | 32) - np.uint32(97) < 26
    inner = np.flatnonzero(~(letter[1:] & letter[:-1])) + 1
    return np.concatenate([[0], inner, [len(codes)]]) if len(codes) else np.zeros(1, np.int64)


class RankIndex:
    """The offset of the k-th boundary from straight lines fitted to all of them.

    A line runs from the first to the last boundary of its segment. Where it
    misses one by more than ``error``, the segment is halved. What each line
    misses its boundaries by is kept in a byte each, so every offset is exact.
    """

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        self.residuals = np.zeros(len(offsets), np.int8)
        segments, todo = [], [(0, len(offsets) - 1)]
        while todo:
            a, b = todo.pop()
            slope = (offsets[b] - offsets[a]) / max(1, b - a)
            missed = offsets[a : b + 1] - (offsets[a] + slope * np.arange(b - a + 1)).astype(np.int64)
            if np.abs(missed).max() > error:
                middle = (a + b) // 2
                todo += [(middle, b), (a, middle)]
                continue
            self.residuals[a : b + 1] = missed
            segments.append((a, int(offsets[a]), slope))
        self.starts = np.array([s[0] for s in segments])
        self.segments = segments

    def offset(self, rank: int) -> int:
        # A boundary that two segments share was last written by the later one.
        first, offset, slope = self.segments[np.searchsorted(self.starts, rank, "right") - 1]
        return int(offset + slope * (rank - first)) + int(self.residuals[rank])


def cut(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of units, and the characters before and up to the end of the middle.

    The draws ``first`` and ``second`` modulo the number of boundaries name the two cuts.
    """
    offsets = boundaries(text)
    index, n = RankIndex(offsets), len(offsets)
    a, b = sorted((first % n, second % n))
    return n - 1, index.offset(a), index.offset(b)


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = [cut(t.as_py() or "", a, b) for t, a, b in zip(texts, first.to_pylist(), second.to_pylist())]
    columns = np.array(found, np.int64).reshape(-1, 3).T
    fields = [pa.array(c.astype(k)) for c, k in zip(columns, (np.int64, np.int32, np.int32))]
    return pa.StructArray.from_arrays(fields, ["n", "prefix", "middle"])


def rearrange(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """``docs`` with the column ``infilling``: ``(n, form, prefix_chars, middle_chars, output)``.

    A text is cut at two of the places between its ``n`` units into prefix,
    middle and suffix. ``form`` is the order in ``output``: ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first, for ``suffix_first_percent`` of those
    rearranged) or ``plain`` for the text as it is. ``plain_percent`` of the texts
    stay plain, and so do empty ones and those that hold one of the markers.
    A null text is empty. All draws depend only on ``seed`` and the id, so a
    repeated row gives a repeated result; rows without an id share their draws.
    An input column named ``infilling`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    rows = packed(docs, text=text, draws=F.array(*draws))
    rows = rows.withColumn("cuts", F.arrow_udf(_cuts, CUTS)("text", F.col("draws")[0], F.col("draws")[1]))

    text, a, b = F.col("text"), F.col("cuts.prefix"), F.col("cuts.middle")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (F.col("draws")[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix, middle = F.substr(text, F.lit(1), a), F.substr(text, a + 1, b - a)
    suffix = F.substr(text, b + 1)
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != "plain"
    infilling = F.struct(
        F.col("cuts.n").alias("n"),
        "form",
        F.when(moved, a.cast("bigint")).alias("prefix_chars"),
        F.when(moved, (b - a).cast("bigint")).alias("middle_chars"),
        output.alias("output"),
    )
    return unpacked(rows.withColumn("form", form), docs.columns, infilling=infilling)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given, from its output and form alone."""

    def split(text: Column, marker: str) -> tuple[Column, Column]:
        head = F.substring_index(text, marker, 1)
        return head, F.substr(text, F.length(head) + len(marker) + 1)

    body = F.substr(output, F.lit(len(PREFIX) + 1))
    prefix, rest = split(body, SUFFIX)
    suffix, middle = split(rest, MIDDLE)
    first = F.concat(prefix, middle, suffix)
    suffix, rest = split(body, PREFIX)
    prefix, middle = split(rest, MIDDLE)
    return F.when(form == "plain", output).when(form == "psm", first).otherwise(F.concat(prefix, middle, suffix))
