"""Passages of benchmark items inside training documents."""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import packed, stored, unpacked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of a window; a shorter item is one window.
WINDOW = 10
#: Words of benchmark text that are broadcast at a time; they take some 200 MB in the driver and in each worker.
BLOCK_WORDS = 500_000
#: UTF-8 of lower-cased text: digits, a-z and everything beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

HITS = "struct<n_words:bigint,hits:array<struct<start:bigint,stop:bigint>>,items:array<string>,rest:string>"


def _merged(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(starts) > length)
    first = np.concatenate([[0], cuts + 1])
    last = np.concatenate([cuts, [len(starts) - 1]])
    return list(zip(starts[first].tolist(), (starts[last] + length).tolist()))


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


class Windows:
    """The windows of some benchmark items: a hash set of word-number tuples for each length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.by_length: dict[int, dict[tuple, set[str]]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORDS.findall(text.lower())]
            n = min(window, len(words))
            for i in range(len(words) - n + 1 if words else 0):
                self.by_length.setdefault(n, {}).setdefault(tuple(words[i : i + n]), set()).add(item)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of the text, the runs of its words inside windows, and the items these are from.

        Only where ``n`` words in a row are known to the benchmark is the
        window looked up, word by word.
        """
        get = self.numbers.get
        words = [get(w, 0) for w in WORDS.findall(text.lower())]
        unknown = np.concatenate([[0], np.cumsum(np.array(words, np.int64) == 0)])
        spans, items = [], set()
        for n, windows in self.by_length.items():
            if len(words) < n:
                continue
            starts = [i for i in np.flatnonzero(unknown[n:] == unknown[:-n]).tolist() if tuple(words[i : i + n]) in windows]
            for i in starts:
                items |= windows[tuple(words[i : i + n])]
            if starts:
                spans += _merged(np.array(starts), n)
        return len(words), _union(spans), items


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without these runs of words; what stood on both sides of one is parted by a line end."""
    at = [m.span() for m in WORDS.finditer(text.lower())]
    edges = [0, *(x for a, b in spans for x in (at[a][0], at[b - 1][1])), len(text)]
    pieces = [text[a:b].strip(b" \n") for a, b in zip(edges[::2], edges[1::2])]
    return b"\n".join(p for p in pieces if WORDS.search(p.lower()))


def _blocks(items: DataFrame, item_col: str, text_col: str, window: int, block_words: int):
    """The benchmark's windows, in parts of about ``block_words`` words."""
    part, size = [], 0
    rows = items.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).dropna()
    for item, text in rows.toLocalIterator():
        part.append((item, bytes(text)))
        size += len(text) // 4
        if size >= block_words:
            yield Windows(part, window)
            part, size = [], 0
    yield Windows(part, window)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with ``found``: the words of the text, the word runs hit, the ids of the items found,
    and in ``rest`` the text without the hits, null if there are none.

    A-Z count as a-z; a word is a run of digits, a-z and characters beyond
    ASCII. A word is hit if it lies in any occurrence of ``window`` words in a row
    of an item, or of a shorter item as a whole. Null texts and items have no
    words; items without an id are ignored; repeated rows are judged alike. An
    input column named ``found`` is replaced.

    The windows are broadcast in blocks of bounded size. A benchmark of several
    blocks takes a pass over the documents for each.
    """
    names = [c for c in docs.columns if c != "found"]
    rows = packed(docs, text=F.col(text_col), found=F.lit(None).cast(HITS))
    for n, block in enumerate(_blocks(items, item_col, item_text_col, window, block_words)):
        if n:
            rows = stored(rows, "passages")
        rows = rows.withColumn("found", _scan(docs.sparkSession.sparkContext.broadcast(_plain(block)), rows))
    return unpacked(rows, names, found=F.col("found"))


def _plain(windows: Windows) -> tuple:
    return windows.numbers, windows.by_length


def _scan(shared, rows: DataFrame) -> Column:
    @F.arrow_udf(HITS)
    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        windows = Windows([], 1)
        windows.numbers, windows.by_length = shared.value
        out = []
        for text, old in zip(texts, found):
            n, spans, items = windows.scan(text.as_py() or b"")
            if old.is_valid:
                old = old.as_py()
                spans = _union([*spans, *((s["start"], s["stop"]) for s in old["hits"])])
                items |= set(old["items"])
            rest = without(text.as_py(), spans).decode() if spans else None
            hits = [{"start": a, "stop": b} for a, b in spans]
            out.append({"n_words": n, "hits": hits, "items": sorted(items), "rest": rest})
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        fields = [("n_words", pa.int64()), ("hits", pa.list_(span)), ("items", pa.list_(pa.string())), ("rest", pa.string())]
        return pa.array(out, pa.struct(fields))

    # Evaluated once, though several expressions use parts of the result.
    return run.asNondeterministic()(rows["text"].cast("binary"), rows["found"])
