"""Web archives: WARC records compressed one by one with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import sys
import uuid
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.llm.tables import lookup, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: First bytes of the skippable frame that holds the dictionary.
MAGIC = 0x184D2A5D
#: Payloads the dictionary is built from, and its size in bytes.
SAMPLE, DICTIONARY = 400, 100_000
#: Bytes of each of them that the dictionary is built from.
SAMPLE_BYTES = 50_000
DATE = "2025-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    # A response is named by its page and payload, so that revisits can refer to it.
    name = f"urn:page:{page_id}:{digest(payload)}" if page_id is not None else "urn:page:"
    if revisit or page_id is None:
        name += f":{uuid.uuid4()}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}:{digest(payload)}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def _headers(stream) -> dict[str, str] | None:
    """The header lines up to an empty one; None at the end of the archive."""
    first = stream.readline()
    if not first:
        return None
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        out[name.lower()] = value
    return out


def _page(name: str | None) -> int | None:
    page = name.removeprefix("<urn:page:").split(":")[0] if name else ""
    return int(page) if page else None


def read_archive(file) -> iter:
    """The records of an archive as tuples of the fields in ``RECORDS``.

    A response's length and digest are those of the payload read; a revisit has
    no payload, and they are what its header says.
    """
    magic, size = struct.unpack("<II", file.read(8))
    if magic != MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    data = file.read(size)
    dictionary = zstandard.ZstdCompressionDict(data) if data else None
    codec = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(codec.stream_reader(file, read_across_frames=True), 1 << 16)
    while head := _headers(stream):
        block = io.BytesIO(stream.read(int(head["content-length"])))
        http = _headers(block)
        payload = block.read() if head["warc-type"] == "response" else None
        stream.read(4)
        yield (
            _page(head["warc-record-id"]),
            int(http["content-length"]) if payload is None else len(payload),
            head["warc-payload-digest"].removeprefix("sha1:") if payload is None else digest(payload),
            head["warc-type"],
            _page(head.get("warc-refers-to")),
            payload,
        )


def build_dictionary(payloads: list[bytes], size: int = DICTIONARY) -> bytes:
    """A Zstandard dictionary of the payloads; their plain text if they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, payloads).as_bytes()
    except zstandard.ZstdError:
        return b"".join(payloads)[-size:]


def write_archives(pages: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """Write ``(page_id, url, payload, refers_to)`` as one archive a task; the paths and record counts.

    ``folder`` is a URI or path every executor reaches. The returned table is
    stored, and names only archives that were finished: those of lost or repeated
    tasks have other names and are not listed.
    """
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        data = shared.value
        codec = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        count = 0
        with store.open_output_stream(f"{base}/{name}") as out:
            out.write(struct.pack("<II", MAGIC, len(data)) + data)
            for batch in batches:
                for row in zip(*(c for c in batch.columns)):
                    page, url, payload, refers_to = (v.as_py() for v in row)
                    out.write(codec.compress(record(page, url, payload, refers_to)))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    rows = pages.select("page_id", "url", "payload", "refers_to")
    return stored(rows.mapInArrow(run, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, each archive read as a stream by one task."""

    def run(batches):
        names = [c.split(" ")[0] for c in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name) as file:
                rows, size = [], 0
                for row in read_archive(file):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += len(rows[-1][-1] or b"") + 200
                    if size > 8 << 20:
                        yield _batch(rows, names, kinds)
                        rows, size = [], 0
                yield _batch(rows, names, kinds)

    count = max(1, archives.count())
    return archives.select("path").repartition(count).mapInArrow(run, RECORDS)


def _batch(rows, names, kinds) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def archive_pages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Archive every page below ``folder``; the archives, as :func:`write_archives` lists them.

    Of pages with equal payloads, the one with the largest id is a response and the
    others revisit it; a null payload is empty, and empty payloads are equal too.
    If that id is repeated, one of its rows (the first by URL) is the response.
    Pages without an id revisit the largest id of their payload, or are all
    responses if there is none. Every row is archived.

    Equal payloads are found by SHA-1, so payloads are not shuffled while the
    list of repeated ones is small. The dictionary is built from ``SAMPLE``
    payloads drawn by a hash.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    sums = rows.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.unhex(F.sha1("payload")).alias("sum"))
    pages_of = sums.groupBy("sum", "page_id").agg(F.count("*").alias("same"), F.min("url").alias("url"))
    last = F.max_by(F.struct("page_id", "same", "url"), "page_id").alias("last")
    twins = pages_of.groupBy("sum").agg(F.sum("same").alias("n"), last).where("n > 1")
    twins = stored(twins.select("sum", F.col("last.page_id").alias("last"), "last.same", F.col("last.url").alias("least")), "twins")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("last")), None).otherwise(F.col("last"))
    marked = rows.withColumn("digest", F.unhex(F.sha1("payload"))).join(lookup(twins), F.col("digest") == F.col("sum"), "left")
    marked = marked.withColumn("refers_to", refers_to)
    if not twins.where("same > 1").isEmpty():
        repeated = F.coalesce((F.col("same") > 1) & (F.col("page_id") == F.col("last")), F.lit(False))
        kinds = marked.where(repeated).groupBy("page_id", "url", "digest", "least")
        kinds = kinds.agg(F.first("payload").alias("payload"), F.count("*").alias("copies"))
        # Null and empty URLs are alike here; the null one comes first.
        one = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy(F.asc_nulls_first("url")))
        first = kinds.where(F.coalesce("url", F.lit("")) == F.col("least")).select("page_id", "digest", F.col("url").alias("of"), one.alias("one"))
        first = first.where("one = 1").drop("one")
        copies = kinds.join(first, ["page_id", "digest"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
        response = F.col("url").eqNullSafe(F.col("of")) & (F.col("copy") == 1)
        again = copies.withColumn("refers_to", F.when(~response, F.col("page_id")))
        columns = ["page_id", "url", "payload", "refers_to"]
        marked = marked.where(~repeated).select(columns).unionByName(again.select(columns))

    draw = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw < 2 * SAMPLE / max(1, rows.count())).orderBy(draw).limit(SAMPLE).select(F.substring("payload", 1, SAMPLE_BYTES).alias("payload"))
    dictionary = build_dictionary([bytes(r["payload"]) for r in drawn.collect()])
    return write_archives(marked, folder, dictionary)
