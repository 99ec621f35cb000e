"""Near-duplicate documents by SimHash fingerprints and Hamming distance."""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.components import connected_components
from ridewatch.llm.tables import lookup, packed, stored, unpacked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Larger shards are split by further bits before they are searched; a tree's time grows with the square of its size, here to about a second.
SHARD = 4_000
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes | None, size: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text, given as UTF-8.

    A-Z count as a-z, words end at ASCII white space, and every run of ``size``
    words is hashed by XXH64; a text of fewer words is one run, one of none has
    the fingerprint 0. A bit is set if more than half of the hashes set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - size + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in spans], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, size: int = SHINGLE) -> Column:
    """:func:`simhash` of a text column, as a signed long."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), size) for t in texts], pa.int64())

    return run(text.cast("binary"))


class ShardTree:
    """A BK-tree whose nodes also know their group: the fingerprints linked to them, directly or not."""

    def __init__(self, radius: int):
        self.radius, self.prints, self.children, self.group = radius, [], [], []

    def root(self, n: int) -> int:
        while self.group[n] != n:
            self.group[n] = n = self.group[self.group[n]]
        return n

    def add(self, new: int) -> None:
        """Link ``new`` to the groups within the radius, then make it a node.

        All nodes below an edge k lie k bits from the edge's parent. If k is
        within the radius they belong to the parent's group, so a group that
        ``new`` has already joined is not searched again.
        """
        r, me = self.radius, len(self.prints)
        self.prints.append(new)
        self.children.append({})
        self.group.append(me)
        if not me:
            return
        todo = [(0, 0, r + 1)]
        while todo:
            n, parent, edge = todo.pop()
            if edge <= r and self.root(parent) == self.root(me):
                continue
            d = (self.prints[n] ^ new).bit_count()
            if d <= r:
                self.group[self.root(n)] = self.root(me)
            todo += [(c, n, k) for k, c in self.children[n].items() if abs(k - d) <= r]
        n = 0
        while (k := (self.prints[n] ^ new).bit_count()) in self.children[n]:
            n = self.children[n][k]
        self.children[n][k] = me


def _shard_links(radius: int):
    """Links from each fingerprint to another of its group, within each shard of sorted batches."""

    def search(prints: list[int]) -> list[tuple[int, int]]:
        tree = ShardTree(radius)
        for p in prints:
            tree.add(p)
        return [(p, tree.prints[r]) for n, p in enumerate(prints) if (r := tree.root(n)) != n]

    def run(batches):
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            cuts = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            if len(cuts):
                yield links(held[:, : cuts[-1]], cuts[:-1])
                held = held[:, cuts[-1] :]
        yield links(held, np.zeros(0, np.int64))

    def links(rows, cuts):
        edges = [0, *cuts.tolist(), rows.shape[1]]
        prints = rows[2].view(np.uint64)
        sizes = np.diff(edges)
        found = [x for i in np.flatnonzero(sizes > 1) for x in search(prints[edges[i] : edges[i + 1]].tolist())]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _parts(mask: int, n: int) -> list[int]:
    """The set bits of ``mask`` in ``n`` runs of nearly equal size."""
    bits = [i for i in range(64) if mask >> i & 1]
    return [sum(1 << b for b in bits[len(bits) * i // n : len(bits) * (i + 1) // n]) for i in range(n)]


def near_links(prints: DataFrame, radius: int = RADIUS, shard: int = SHARD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``print`` within ``radius`` bits, directly or in steps.

    Of radius + 2 groups of bits, two fingerprints within the radius agree on at
    least two, so those that agree on two groups form a shard, and one BK-tree
    searches each. A shard of more than ``shard`` fingerprints is dealt out anew:
    of radius + 1 groups of its other bits, at least one agrees. No case is lost
    and no task gets more than ``shard`` fingerprints at once.
    """
    full = (1 << 64) - 1
    masks = [a | b for a, b in combinations(_parts(full, radius + 2), 2)]

    def dealt(df: DataFrame, masks: list[int]) -> DataFrame:
        values = F.array(*(F.lit(_signed(m)) for m in masks))
        rows = df.select("print", F.explode(values).alias("mask"))
        return rows.select("mask", F.col("mask").bitwiseAND(F.col("print")).alias("bits"), "print")

    found, ready = None, dealt(prints, masks)
    while True:
        large = stored(ready.groupBy("mask", "bits").count().where(F.col("count") > shard).drop("count"), "shards")
        split = [r[0] for r in large.select("mask").distinct().collect()]
        rest = ready.join(lookup(large), ["mask", "bits"], "left_anti") if split else ready
        n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rest = rest.repartition(n, "mask", "bits").sortWithinPartitions("mask", "bits", "print")
        links = rest.mapInArrow(_shard_links(radius), "a bigint, b bigint")
        found = links if found is None else found.unionByName(links)
        if not split:
            return found
        again = ready.join(lookup(large), ["mask", "bits"], "left_semi")
        parts = [
            dealt(again.where(F.col("mask") == m).select("print"), [m % 2**64 | p for p in _parts(full & ~m, radius + 1)])
            for m in split
        ]
        ready = parts[0]
        for p in parts[1:]:
            ready = ready.unionByName(p)
        ready = stored(ready.distinct(), "shards")


def _grouped(docs: DataFrame, id_col: str, text_col: str, size: int, radius: int) -> DataFrame:
    """``(id, key, print, component, component_id)`` for every document; ``key`` is a hash of its text.

    Copies share a fingerprint, so only distinct fingerprints are compared.
    """
    text = F.col(text_col)
    signed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), fingerprint(text, size).alias("print"))
    signed = stored(signed, "prints")
    classes = stored(signed.groupBy("print").agg(F.min("id").alias("first")), "prints")
    links = connected_components(near_links(classes.select("print"), radius))
    joined = classes.join(lookup(links), F.col("print") == F.col("node"), "left")
    joined = joined.select("print", "first", F.coalesce("component", "print").alias("component"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(joined.join(least, "component").select("print", "component", "component_id"), "prints")
    return signed.join(lookup(named), "print")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    Fingerprints that differ in at most ``radius`` bits are linked; the
    component id is the smallest id reachable over links, the document's own
    included. Null and empty texts share the fingerprint 0 and are linked like
    any other. Documents without an id take part; a component of only those has
    no id either. Repeated rows give repeated results.
    """
    return _grouped(docs, id_col, text_col, size, radius).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """The document with the smallest id of each group that :func:`near_duplicates` finds, with all columns.

    A document without an id stays only if no other of its group has one. Of
    rows that agree in id and text, one stays.
    """
    rows = stored(_grouped(docs, id_col, text_col, size, radius).select("id", "key", "component"), "groups")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first"))
    first = first.select(F.col("first.id").alias("first_id"), F.col("first.key").alias("first_key"))
    repeated = rows.groupBy("id", "key").count().where("count > 1").select("id", "key", F.lit(True).alias("repeated"))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key"))
    first = stored(first.join(repeated, same, "left").select("first_id", "first_key", "repeated"), "groups")
    kept = packed(docs, id=F.col(id_col), key=F.xxhash64(F.col(text_col))).join(lookup(first), same)
    if not first.where("repeated").isEmpty():
        once = kept.where("repeated").dropDuplicates(["id", "key"])
        kept = kept.where("repeated is null").unionByName(once)
    return unpacked(kept, docs.columns)
