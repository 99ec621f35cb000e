"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import sys
import zlib
from bisect import bisect_right
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ridewatch.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 4096
#: The id that ends each document.
END = 1
#: Fillings tried for one sequence before the best so far is taken.
TRIES = 300
#: Full sequences that one task packs; the last of each task may be partly empty.
TASK_SEQUENCES = 5_000
#: White-space separated strings whose ids a Python worker remembers.
REMEMBERED = 800_000

#: ASCII punctuation that may follow a word, other than an apostrophe.
STOPS = rb"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""
#: A word of lower-case Latin letters.
PLAIN = re.compile("[a-zß-öø-ÿ]+")


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that lower-cases and never joins across white space.

    The ids of a text are those of its white-space separated strings one after
    the other, so each different string is encoded once. ``known`` maps them to
    ids as little-endian 32-bit numbers.
    """

    def __init__(self, definition: str, known: dict[bytes, bytes], remembered: int = REMEMBERED):
        self.remembered = remembered
        self.full = Tokenizer.from_str(definition)
        self.words = Tokenizer(self.full.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.full.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.known, self.stops = known, {}
        # Marks above or below a letter (the bytes that U+0300 to U+036F begin with) may join it in one case only.
        self.exact = [b"\xcc", b"\xcd", *(t.content.encode() for t in self.full.get_added_tokens_decoder().values())]

    def _full(self, strings: list[str]) -> list[bytes]:
        found = self.full.encode_batch_fast(strings, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, new: list[bytes]) -> None:
        """Words of Latin letters are encoded as one text, each once however it is written; the rest one by one."""
        known, words, forms, other = self.known, set(), [], []
        for raw in new:
            word = raw.rstrip(STOPS)
            # Of bytes, only ASCII letters count as letters here.
            if word.isalpha():
                plain = word.lower()
            elif PLAIN.fullmatch(lower := word.decode().lower()):
                plain = lower.encode()
            else:
                other.append(raw)
                continue
            if plain not in known:
                words.add(plain)
            if plain != raw:
                forms.append((raw, plain, raw[len(word) :]))
        if words:
            words = list(words)
            ids = np.array(self.words.encode_batch_fast([b" ".join(words).decode()])[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            data = ids.tobytes()
            known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))
        stops = list({stop for _, _, stop in forms}.difference(self.stops))
        self.stops.update(zip(stops, self._full([s.decode() for s in stops])))
        stops = self.stops
        known.update((raw, known[plain] + stops[stop]) for raw, plain, stop in forms)
        if other:
            known.update(zip(other, self._full([r.decode() for r in other])))

    def _lower(self, text: bytes) -> bytes:
        """The text with A-Z as a-z, so that fewer strings differ, or as it is where that might change its ids."""
        lower = text.lower()
        return text if any(x in lower for x in self.exact) else lower

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        strings = [self._lower(t).split() for t in texts]
        different = set().union(*strings)
        if len(self.known) > self.remembered:
            self.known.clear()
        self._learn(list(different.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, s)) for s in strings]


def _groups(texts: pa.Array, size: int = 1 << 20):
    """The texts in lists of about ``size`` bytes; null is empty."""
    group, total = [], 0
    for t in texts:
        group.append(t.as_py() or b"")
        total += len(group[-1])
        if total >= size:
            yield group
            group, total = [], 0
    yield group


def token_pieces(
    spark: SparkSession, text: Column, tokenizer: str | None = None, capacity: int = CAPACITY, remembered: int = REMEMBERED
) -> Column:
    """``array<struct(piece, start, length, ids_crc32)>``: a document's ids and its end mark, cut where too long.

    ``tokenizer`` is the path of a tokenizers file, by default ``word_bpe_49k.json``
    in the folder ``TOKENIZER_DIR``. A null text has the end mark alone.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        # What is kept in a broadcast value lasts as long as the Python worker, so its tasks share it.
        shared = spark.sparkContext.broadcast({"definition": f.read()})

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def run(texts: pa.Array) -> pa.Array:
        state = shared.value
        if "encoder" not in state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = WordTokenizer(state["definition"], {}, remembered)
        encode = state["encoder"].encode
        end, step = np.array([END], "<u4").tobytes(), 4 * capacity
        offsets, starts, sizes, sums = [0], [], [], []
        for ids in (ids + end for group in _groups(texts) for ids in encode(group)):
            for at in range(0, len(ids), step):
                part = ids[at : at + step]
                starts.append(at // 4)
                sizes.append(len(part) // 4)
                sums.append(zlib.crc32(part))
            offsets.append(len(starts))
        fields = [np.array(starts, np.int64) // capacity, starts, sizes, sums]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(f, k) for f, k in zip(fields, kinds)]
        rows = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return run(text.cast("binary"))


class Shelf:
    """Documents by length, to be taken from the longest down."""

    def __init__(self, lengths: list[int]):
        self.rows: dict[int, list[int]] = {}
        for row in range(len(lengths) - 1, -1, -1):
            self.rows.setdefault(lengths[row], []).append(row)
        self.lengths = sorted(self.rows)
        self.total = sum(lengths)

    def take(self, length: int) -> int:
        rows = self.rows[length]
        row = rows.pop()
        self.total -= length
        if not rows:
            del self.rows[length]
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return row


def complete(shelf: Shelf, room: int, tries: int = TRIES) -> list[int]:
    """The lengths from the shelf that fill ``room`` with least waste.

    Fillings are tried depth first, longest documents first, so the first is the
    best-fit one; it stays until another wastes less. Skipped are fillings that
    leave room for a document still on the shelf, since adding it is never worse.
    The search ends with the least waste that the sum and the common divisor of the
    lengths left allow, or after ``tries`` fillings. A sequence may hold thousands
    of short documents, so the search keeps its own stack.
    """
    lengths, rows = shelf.lengths, shelf.rows
    if room in rows:
        return [room]
    best: list[int] = []
    waste, left = room, tries
    least = max(room - shelf.total, room % (gcd(*lengths) or 1))
    used: dict[int, int] = {}
    chosen: list[int] = []
    # For each length chosen, the room before it and the next shorter length to try in its place.
    above: list[tuple[int, int]] = []
    i, leaf = bisect_right(lengths, room) - 1, True
    while waste > least and left > 0:
        while i >= 0 and len(rows[lengths[i]]) == used.get(lengths[i], 0):
            i -= 1
        if i >= 0:
            n = lengths[i]
            used[n] = used.get(n, 0) + 1
            chosen.append(n)
            above.append((room, i - 1))
            room -= n
            if room <= n and len(rows.get(room, ())) > used.get(room, 0):
                return [*chosen, room]
            i, leaf = bisect_right(lengths, min(room, n)) - 1, True
            continue
        if leaf:
            left -= 1
            if room < waste:
                best, waste = list(chosen), room
        if not above:
            break
        used[chosen.pop()] -= 1
        (room, i), leaf = above.pop(), False
    return best


def pack(lengths: list[int], capacity: int = CAPACITY, tries: int = TRIES) -> list[tuple[int, int]]:
    """``(sequence, offset)`` for each length: bin completion around the longest document left."""
    shelf, places, sequence = Shelf(lengths), [(0, 0)] * len(lengths), 0
    while shelf.lengths:
        longest = shelf.lengths[-1]
        places[shelf.take(longest)] = (sequence, 0)
        at = longest
        if at < capacity:
            for n in complete(shelf, capacity - at, tries):
                places[shelf.take(n)] = (sequence, at)
                at += n
        sequence += 1
    return places


def _pack_partition(capacity: int, tries: int):
    def run(batches):
        from pyspark import TaskContext

        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        places = np.array(pack(table["length"].to_pylist(), capacity, tries), np.int64).reshape(-1, 2)
        table = table.append_column("sequence_id", pa.array(places[:, 0] + (TaskContext.get().partitionId() << 32)))
        yield from table.append_column("offset", pa.array(places[:, 1])).to_batches()

    return run


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    tries: int = TRIES,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """One row a piece: ``(id, piece, start, length, ids_crc32, sequence_id, offset)``.

    Documents longer than ``capacity`` ids are cut, no others. Null texts are
    empty, so they consist of the end mark; repeated rows are packed repeatedly;
    an empty table gives no sequences.

    Only lengths travel, not ids. They are dealt round to tasks of about
    ``TASK_SEQUENCES`` sequences, and each task packs its own. ``remembered``
    strings stay in each Python worker's memory with their ids, about 200 bytes
    each; fewer cost time, not results.
    """
    spark = docs.sparkSession
    pieces = F.explode(token_pieces(spark, F.col(text_col), tokenizer, capacity, remembered)).alias("p")
    pieces = stored(docs.select(F.col(id_col).alias("id"), pieces).select("id", "p.*"), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    dealt = pieces.repartition(1 + total // (capacity * TASK_SEQUENCES))
    kinds = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    return dealt.mapInArrow(_pack_partition(capacity, tries), kinds).withColumnRenamed("id", id_col)
