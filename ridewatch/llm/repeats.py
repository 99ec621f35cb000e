"""Removal of passages that occur more than once in a corpus, byte by byte."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import lookup, packed, stored, unpacked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of a string that counts as repeated.
LENGTH = 400
#: Different surroundings of one phrase that a task puts in order; those of more frequent phrases are dealt out by position.
ORDERED = 1_000
#: Start positions of frequent phrases that are compared at once.
STEPS = (32, 1)
#: Start positions handled together, so that memory does not grow with a text.
CHUNK = 1 << 19

UNITS = "array<struct<core:bigint,full:bigint,anchor:int,start:int,stop:int,copies:bigint>>"
SPANS = "array<struct<start:int,stop:int>>"


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data)


def anchors(text: bytes, first: int, stop: int, length: int) -> np.ndarray:
    """For each start position from ``first``, the trigger of the string of ``length`` bytes there.

    The trigger is the place with the least rolling hash of eight bytes, the
    leftmost of equals, in the string's first four fifths. It depends on nothing
    outside the string, so equal strings have it at the same place.
    """
    reach = length * 4 // 5
    n = stop - first
    octets = np.ndarray((n + reach - 1,), "<u8", text, first, (1,))
    keys = octets * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    place = np.uint64(2 * CHUNK - 1)
    keys = (keys & ~place) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    return first + (np.minimum(keys[:n], keys[reach - width : reach - width + n]) & place).astype(np.int64)


def phrases(text: bytes, length: int = LENGTH) -> list[tuple]:
    """The text's start positions in runs with one trigger: ``(core, full, anchor, start, stop, copies)``.

    ``full`` is a hash of all bytes that strings starting in the run cover,
    ``core`` one of bytes from the trigger on that lie in each of them. There is
    one copy of each run so far.
    """
    out, size = [], length - length * 4 // 5 + 1
    for first in range(0, len(text) - length + 1, CHUNK):
        stop = min(first + CHUNK, len(text) - length + 1)
        at = anchors(text, first, stop, length)
        cuts = (np.flatnonzero(np.diff(at)) + 1 + first).tolist()
        for a, b in zip([first, *cuts], [*cuts, stop]):
            t = int(at[a - first])
            out.append((_digest(text[t : t + size]), _digest(text[a : b - 1 + length]), t, a, b, 1))
    return out


def parts(text: bytes, run: tuple, step: int, length: int = LENGTH) -> list[tuple]:
    """The start positions of a run ``(anchor, start, stop, copies)`` in parts of ``step``, counted from its trigger, in the form of :func:`phrases`."""
    out = []
    anchor, start, stop, copies = run
    for n in range((anchor - stop + 1) // step, (anchor - start) // step + 1):
        last = anchor - n * step
        a, b = max(start, last - step + 1), min(stop, last + 1)
        core = _digest(text[last : last - step + 1 + length])
        out.append((core, _digest(text[a : b - 1 + length]), anchor, a, b, copies))
    return out


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > stops[:-1]])
    return starts[new], stops[np.concatenate([new[1:], [True]])]


def _order(groups: list[int], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A suffix array of short texts by group: their order, and the first bytes each shares with the one before, -1 in a new group."""
    order = sorted(range(len(texts)), key=lambda i: (groups[i], texts[i]))
    sizes = np.array([len(texts[i]) for i in order])
    width = max(1, int(sizes.max()))
    table = np.frombuffer(b"".join(texts[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    differs = np.ones((len(order), width + 1), bool)
    differs[1:, :width] = table[1:] != table[:-1]
    shared = np.minimum(differs.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))
    shared[np.diff(np.array(groups)[order], prepend=-1) != 0] = -1
    return np.array(order), shared


def repeated_starts(
    groups: list[int], bodies: list[bytes], anchors: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int = LENGTH
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, start, stop)`` of start positions whose string of ``length`` bytes also begins in another row of the group.

    ``bodies`` holds the bytes from each row's first start to the end of its last string. The part before the
    trigger ends a phrase of the dictionary, the part from there on is parsed after it. A string's place in the
    corpus order follows from the places of its two parts, and so does whether it equals its neighbour there.
    """
    n, before = len(bodies), (anchors - starts).tolist()
    ends, ends_share = _order(groups, [b[:k][::-1] for b, k in zip(bodies, before)])
    rests, rests_share = _order(groups, [b[k:] for b, k in zip(bodies, before)])
    end, rest = np.empty(n, np.int64), np.empty(n, np.int64)
    again = np.zeros((n, max(before) + 3), np.int8)
    for k in range(max(before) + 1):
        rows = np.flatnonzero((anchors - k >= starts) & (anchors - k < stops))
        end[ends], rest[rests] = np.cumsum(ends_share < k), np.cumsum(rests_share < length - k)
        _, same, count = np.unique(end[rows] * (n + 1) + rest[rows], return_inverse=True, return_counts=True)
        again[rows, k + 1] = count[same] > 1
    turns = np.diff(again, axis=1)
    row, first = np.nonzero(turns == 1)
    return row, anchors[row] - np.nonzero(turns == -1)[1] + 1, anchors[row] - first + 1


def _table(runs: list[tuple]) -> np.ndarray:
    """Runs in a sixth of the memory that they take as tuples, since a batch of texts has hundreds of thousands."""
    return np.array(runs, np.uint64).reshape(-1, 6)


def _units(tables: list[np.ndarray]) -> pa.Array:
    columns = np.concatenate([_table([]), *tables]).T
    names = ["core", "full", "anchor", "start", "stop", "copies"]
    kinds = [np.int64, np.int64, np.int32, np.int32, np.int32, np.int64]
    fields = [pa.array(c.astype(k)) for c, k in zip(columns, kinds)]
    offsets = pa.array(np.cumsum([0, *map(len, tables)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, names))


def _phrases(text: Column, length: int) -> Column:
    @F.arrow_udf(UNITS)
    def run(texts: pa.Array) -> pa.Array:
        return _units([_table(phrases(t.as_py() or b"", length)) for t in texts])

    return run(text)


def _parts(text: Column, runs: Column, step: int, length: int) -> Column:
    @F.arrow_udf(UNITS)
    def run(texts: pa.Array, runs: pa.Array) -> pa.Array:
        tables = []
        for text, listed in zip(texts, runs):
            text, fields = text.as_py(), listed.values.flatten()
            tables.append(_table([u for r in zip(*(f.to_pylist() for f in fields)) for u in parts(text, r, step, length)]))
        return _units(tables)

    return run(text, runs)


def _merge(starts: pa.Array, stops: pa.Array) -> pa.Array:
    out = [merged(np.array(a), np.array(b)) for a, b in zip(starts.to_pylist(), stops.to_pylist())]
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(a) for a, _ in out])]), pa.int32())
    fields = [pa.array(np.concatenate([[], *(x[i] for x in out)]).astype(np.int32)) for i in (0, 1)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "stop"]))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, removed in zip(texts, spans.to_pylist()):
        text = text.as_py()
        edges = [0, *(x for s in removed or [] for x in (s["start"], s["stop"])), len(text)]
        out.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    return pa.array(out, pa.binary())


def _settle(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings all occur again, and of those left one of each content that may in part.

    Strings that are equal share their core, so a core seen once settles its run
    as unique. If all runs with a core are alike, or a run has an equal, its
    strings occur again. Both tables grow with the corpus, so they are joined by a shuffle.
    """
    cores = units.groupBy("core").agg(
        F.sum("copies").alias("seen"), (F.min("full") != F.max("full")).alias("mixed")
    )
    cores = stored(cores.where("seen > 1").select("core", "mixed"), "cores")
    hits = stored(units.join(cores, "core"), "runs")
    mixed = hits.where("mixed")
    kinds = mixed.groupBy("core", "full").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "anchor", "start", "stop")).alias("at")
    )
    kinds = stored(kinds, "runs")
    again = lookup(kinds.where("copies > 1").select("core", "full"), 300_000)
    where = ["key", "start", "stop"]
    solved = hits.where("not mixed").select(where).unionByName(mixed.join(again, ["core", "full"], "left_semi").select(where))
    return solved, kinds.select("core", "copies", "at.*")


def _repeated(length: int):
    """:func:`repeated_starts` for batches sorted by ``core``, without runs already known to be repeated."""

    def find(rows: pa.Table) -> pa.RecordBatch:
        core, anchor, start, stop, copies = (rows[c].to_numpy() for c in ("core", "anchor", "start", "stop", "copies"))
        groups = np.cumsum(np.diff(core, prepend=core[:1]) != 0).tolist()
        row, first, last = repeated_starts(groups, rows["body"].to_pylist(), anchor, start, stop, length)
        new = copies[row] == 1
        key = rows["key"].combine_chunks().take(pa.array(row[new]))
        spans = [pa.array(x[new].astype(np.int32)) for x in (first, last)]
        return pa.RecordBatch.from_arrays([key, *spans], ["key", "start", "stop"])

    def run(batches):
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            core = held["core"].to_numpy()
            cut = int(np.searchsorted(core, core[-1])) if len(core) else 0
            if cut:
                yield find(held[:cut])
                held = held[cut:]
        if held is not None and len(held):
            yield find(held)

    return run


def _in_order(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The start positions of ``runs`` whose strings occur again, by the order of all strings with one core."""
    lists = runs.groupBy("key").agg(F.collect_list(F.struct("core", "anchor", "start", "stop", "copies")).alias("open"))
    found = texts.join(lookup(stored(lists, "open"), 300_000), "key")

    def cut(r: Column) -> Column:
        body = F.substr(F.col("text"), r["start"] + 1, r["stop"] - r["start"] + (length - 1))
        return F.struct(*(r[c].alias(c) for c in ("core", "anchor", "start", "stop", "copies")), body.alias("body"))

    rows = found.select("key", F.explode(F.transform("open", cut)).alias("r")).select("key", "r.*")
    kinds = f"key {dict(runs.dtypes)['key']}, start int, stop int"
    return rows.repartition("core").sortWithinPartitions("core").mapInArrow(_repeated(length), kinds)


def drop_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, ordered: int = ORDERED
) -> DataFrame:
    """``docs`` with the bytes left of each text (``kept``) and the spans removed (``removed``).

    Texts are UTF-8. A byte is removed if it lies in any string of ``length``
    bytes that also starts elsewhere in the table, overlapping or not; strings
    never reach from one text into the next and are judged on the texts as
    given. ``kept`` is binary, since a cut may fall inside a character. A null
    text is empty. Repeated rows are copies of each other. Input columns named
    ``kept`` or ``removed`` are replaced.

    Rolling-hash triggers cut each text into phrases as prefix-free parsing
    does, and a dictionary counts equal phrases with their surroundings, so text
    copied whole is settled at once. For a phrase with different surroundings,
    suffix arrays of what ends at its trigger and of what follows combine into the
    order of all strings there, in which equal ones are neighbours. Phrases with more
    than ``ordered`` surroundings are compared in parts, at last string by string, by
    counts of hashes that are summed before they are shuffled. So a passage may
    have any number of copies, and ``ordered`` changes no result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.struct(F.xxhash64(id_col, text_col).alias("a"), F.hash(id_col, text_col).alias("b"))
    rows = packed(docs, key=key, text=text)
    texts = rows.select("key", "text")

    units = texts.select("key", F.explode(_phrases(F.col("text"), length)).alias("u"))
    solved, open_runs = _settle(stored(units.select("key", "u.*"), "runs"))
    for step in STEPS:
        frequent = stored(open_runs.groupBy("core").count().where(F.col("count") > ordered).select("core"), "cores")
        solved = solved.unionByName(_in_order(texts, open_runs.join(lookup(frequent), "core", "left_anti"), length))
        if frequent.isEmpty():
            break
        lists = open_runs.join(lookup(frequent), "core", "left_semi").groupBy("key")
        lists = lists.agg(F.collect_list(F.struct("anchor", "start", "stop", "copies")).alias("open"))
        found = texts.join(lookup(stored(lists, "open"), 300_000), "key")
        units = found.select("key", F.explode(_parts(F.col("text"), F.col("open"), step, length)).alias("u"))
        more, open_runs = _settle(stored(units.select("key", "u.*"), "runs"))
        solved = solved.unionByName(more)

    spans = solved.groupBy("key").agg(F.collect_list("start").alias("a"), F.collect_list("stop").alias("b"))
    reach = F.transform("b", lambda x: (x + (length - 1)).cast("int"))
    spans = stored(spans.select("key", F.arrow_udf(_merge, SPANS)("a", reach).alias("removed")), "spans")
    found = rows.join(lookup(spans, 500_000), "key", "left")
    removed = F.coalesce("removed", F.array().cast(SPANS))
    return unpacked(found, docs.columns, kept=F.arrow_udf(_cut, "binary")("text", removed), removed=removed)
