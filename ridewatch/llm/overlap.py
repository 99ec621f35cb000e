"""Documents that share most of their word n-grams, found by parity sketches and checked exactly."""

from __future__ import annotations

import sys
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.components import connected_components
from ridewatch.llm.tables import lookup, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZE = 3
PERCENT = 90
#: Bits of one block of a sketch; a block gets some seven n-grams.
BLOCK = 1024
#: A block of fewer n-grams than this may be alike in unrelated documents.
LIGHT = 6
#: Documents that may agree in a light block before a second block has to agree as well.
CROWD = 1_000
#: Keys of sketch blocks that are sent to every executor at once, at 16 bytes each.
SENT = 4_000_000
#: N-grams that one task compares at once.
TASK = 4_000_000

#: Least sizes of the bands: each a quarter above the one before.
BANDS = [1]
while BANDS[-1] < 1 << 31:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 5 // 4))

SKETCH = "struct<n:bigint,node:string,keys:array<bigint>>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams(text: bytes | None, size: int = SIZE) -> np.ndarray:
    """Sorted hashes of the different runs of ``size`` words; fewer words are one run, none are no run."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - size + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    return np.unique(np.array([xxhash.xxh3_64_intdigest(line[i:j]) for i, j in spans], np.uint64))


def block_keys(grams: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """A key for each block of the parity sketch, in every size band that a match can fall in.

    Each n-gram flips one bit of the sketch, so two sketches differ in at most as
    many bits as the sets have n-grams apart. In a band of sets of up to m that is
    at most 2m (100 - percent) / (100 + percent) for a match; with two blocks more
    than that, a match agrees in at least two blocks. The lowest bit of a key says
    whether the block is light.
    """
    n, out = len(grams), []
    for band in range(bisect_right(BANDS, n) - 1, bisect_right(BANDS, n * 100 // percent)):
        apart = 2 * (BANDS[band + 1] - 1) * (100 - percent) // (100 + percent)
        blocks = apart + 2
        place = mixed(grams) % np.uint64(blocks * BLOCK)
        block = (place // np.uint64(BLOCK)).astype(np.int64)
        parity = np.zeros(blocks, np.uint64)
        np.bitwise_xor.at(parity, block, mixed(place + np.uint64(1)))
        named = mixed(parity + mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 40)))
        out.append((named & ~np.uint64(1)) | (np.bincount(block, minlength=blocks) < LIGHT))
    return np.concatenate(out)


def _sketches(text: Column, size: int, percent: int) -> Column:
    @F.arrow_udf(SKETCH)
    def run(texts: pa.Array) -> pa.Array:
        sizes, nodes, keys = [], [], []
        for t in texts:
            grams = ngrams(t.as_py(), size)
            sizes.append(len(grams))
            nodes.append(xxhash.xxh3_128_hexdigest(grams) if len(grams) else None)
            keys.append(block_keys(grams, percent) if len(grams) else np.zeros(0, np.uint64))
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(k) for k in keys])]), pa.int32())
        values = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
        lists = pa.ListArray.from_arrays(offsets, pa.array(values))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(nodes, pa.string()), lists], ["n", "node", "keys"])

    return run(text.cast("binary"))


def matches(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(i, j)`` that connect all sets whose overlap is at least ``percent`` of their union.

    Each set is compared with those not yet reached whose size allows a match, and
    those it matches are reached from then on.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    words, grams = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    has, left, out = np.zeros(len(words), bool), np.ones(len(sets), bool), []
    for first in range(len(sets)):
        todo = [first] if left[first] else []
        left[first] = False
        while todo:
            i = todo.pop()
            mine = grams[starts[i] : starts[i + 1]]
            a = np.searchsorted(sizes, -(-sizes[i] * percent // 100))
            b = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
            if not left[a:b].any():
                continue
            has[mine] = True
            both = np.add.reduceat(has[grams[starts[a] : starts[b]]], starts[a:b] - starts[a], dtype=np.int64)
            has[mine] = False
            near = 100 * both >= percent * (sizes[a:b] + sizes[i] - both)
            found = a + np.flatnonzero(near & left[a:b])
            left[found] = False
            todo += found.tolist()
            out += [(order[i], order[j]) for j in found.tolist()]
    return out


def _checked(percent: int):
    """Links between nodes, from batches sorted by group."""

    def links(held):
        nodes = list(held)
        return [(nodes[i], nodes[j]) for i, j in matches([np.frombuffer(g, np.uint64) for g in held.values()], percent)]

    def run(batches):
        current, held = None, {}
        for batch in batches:
            found = []
            groups, nodes, grams = batch.columns
            for group, node, g in zip(groups.to_pylist(), nodes.to_pylist(), grams):
                if group != current:
                    found += links(held) if len(held) > 1 else []
                    current, held = group, {}
                held[node] = g.as_py()
            yield table(found)
        yield table(links(held) if len(held) > 1 else [])

    def table(found):
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["a", "b"])

    return run


def _stars(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """Every set of a key linked to the least set with that key.

    A key of two sets names both itself. The others are sent to where the keys are,
    ``SENT`` at a time, as the keys are too many to be shuffled once more.
    """
    links = shared.where("seen = 2").select(F.col("most").alias("a"), F.col("least").alias("b"))
    more = shared.where("seen > 2").select("key", "least")
    parts = more.count() // SENT + 1
    for part in range(parts):
        some = more.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        found = keys.join(F.broadcast(some), "key").where("print <> least")
        links = links.unionByName(stored(found.select(F.col("print").alias("a"), F.col("least").alias("b")), "links"))
    return links


def _candidates(sets: DataFrame) -> DataFrame:
    """``(print, part)`` of sets that may have matches; sets of different parts have none in common.

    Near copies share most of their blocks. So before a second block is asked for where
    many sets agree in a light one, all sets that other blocks link count as one.
    """
    counts = F.min("print").alias("least"), F.max("print").alias("most"), F.count("*").alias("seen")

    def shared(keys: DataFrame) -> DataFrame:
        return stored(keys.groupBy("key").agg(*counts).where("least <> most"), "blocks")

    keys = sets.select("print", F.explode("keys").alias("key"))
    blocks = shared(keys)
    crowded = (F.col("seen") > CROWD) & (F.col("key").bitwiseAND(F.lit(1)) == 1)
    links = _stars(keys, blocks.where(~crowded))
    if not blocks.where(crowded).isEmpty():
        linked = stored(connected_components(links), "parts").withColumnRenamed("node", "print")
        some = sets.select("print", "keys", F.explode("keys").alias("key")).join(lookup(blocks.where(crowded)), "key")
        some = some.join(lookup(linked), "print", "left")
        some = some.select(F.coalesce("component", "print").alias("print"), "key", "keys")
        once = stored(some.select("print", "key").distinct(), "blocks")
        blocks = shared(once)
        links = linked.select(F.col("print").alias("a"), F.col("component").alias("b"))
        links = links.unionByName(_stars(once, blocks.where(~crowded)))
        if not blocks.where(crowded).isEmpty():
            some = some.join(lookup(blocks.where(crowded).select("key")), "key")
            others = F.filter("keys", lambda k: k != F.col("key"))
            pairs = F.transform(others, lambda k: F.xxhash64(F.least(k, "key"), F.greatest(k, "key")))
            twice = stored(some.select("print", F.explode(pairs).alias("key")).distinct(), "blocks")
            links = links.unionByName(_stars(twice, shared(twice)))
    parts = connected_components(links)
    least = parts.select(F.col("component").alias("node"), "component").distinct()
    return parts.unionByName(least).select(F.col("node").alias("print"), F.col("component").alias("part"))


def _links(docs: DataFrame, id_col: str, text_col: str, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between nodes that connect all matching sets."""
    some = stored(sets.join(lookup(stored(_candidates(sets), "parts")), "print").select("row", "node", "n", "part"), "parts")
    wide = some.groupBy("part").agg(F.ceil(F.sum("n") / TASK).alias("slices"))
    some = stored(some.join(lookup(stored(wide, "parts")), "part").select("row", "node", "part", "slices"), "parts")

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t.as_py(), size).tobytes() for t in texts], pa.binary())

    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.join(lookup(some), "row").withColumn("grams", grams("text"))
    # Of a part too large for one task, every two slices meet in one.
    slice_ = F.pmod(F.xxhash64("node"), F.col("slices"))
    meets = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1), lambda s: F.concat_ws("/", "part", F.least(s, slice_), F.greatest(s, slice_)))
    rows = rows.select(F.explode(meets).alias("group"), "node", "grams")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "group").sortWithinPartitions("group")
    return rows.mapInArrow(_checked(percent), "a string, b string")


def overlapping_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE, percent: int = PERCENT
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    A document's set holds its different runs of ``size`` words (A-Z as a-z, split
    at ASCII white space); a text of fewer words is one run. Two documents are
    linked if their sets share at least ``percent`` of their union, and the
    component id is the smallest id reachable over links, the document's own
    included. Null texts and texts without words have no set and no links.
    Documents without an id take part; a component of only those has no id.
    Repeated rows give repeated results.

    Documents with the same set count once. Blocks of parity sketches name
    candidates, which are joined to parts of the table that share no match;
    then every part's sets are compared.
    """
    signed = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"),
        _sketches(F.col(text_col), size, percent).alias("set"),
    )
    signed = stored(signed.select("id", "row", "set.*"), "sketches")
    sets = signed.where("n > 0").dropDuplicates(["node"]).withColumn("print", F.xxhash64("node"))
    sets = stored(sets.drop("id"), "sketches")
    linked = connected_components(_links(docs, id_col, text_col, sets, size, percent))

    classes = signed.where("n > 0").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    ends = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    classes = stored(classes.join(lookup(ends), "node", "left").where("copies > 1 or component is not null"), "groups")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    least = stored(classes.groupBy("component").agg(F.min("first").alias("component_id")), "groups")
    named = stored(classes.join(lookup(least), "component").select("node", "component_id"), "groups")
    return signed.join(lookup(named), "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
