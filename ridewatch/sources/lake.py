"""The scored-trip lake: Parquet partitioned by payment type.

All rows lie in ``payment_type=*/run_id=*/batch_id=*``. Batch ids start anew with
every stream, so a run's id keeps its batches apart from those of other runs.
Writing a batch again replaces exactly that batch's folders: a replayed
micro-batch leaves the lake as after one write. An append is a run of its own.

A payment type that is too long for a folder name has a folder named by its
hash; the exact text is kept beside the row.

Spark stores an empty partition value in the same default folder as null.
Lake rows are validated, so ``payment_type`` is never null there, and the
reader maps that folder back to the empty string: every value reads back
exactly as written, including empty, upper-case and space-padded text.

A compaction writes all rows anew into few large files below ``_compacted`` and
then lists the batches they hold in ``_compactions``. From then on readers take
those batches from there and later ones from their own folders. Nothing is
deleted: :func:`stored_files` tells which files whoever runs the lake may remove
once no reader that started earlier is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ridewatch.session import few_listing_tasks
from ridewatch.sources.tables import read_if_present

PARTITION = "payment_type"
RUN = "run_id"
BATCH = "batch_id"
EXACT = "payment_text"
#: Bytes of a payment type that fit a folder name even if each is escaped.
FOLDER_BYTES = 60
HASHED = "sha256-"
#: The file that holds a row, and its size.
FILE = "file_name"
SIZE = "file_size"
#: Bytes a compacted file should have.
TARGET_BYTES = 128 << 20
#: Rows of up to this size are sooner written by one task than by many.
ONE_TASK_BYTES = 8 << 20
#: Tasks that write such a batch to the lake, as it still takes a file for each payment type.
SMALL_BATCH_TASKS = 4
COMPACTIONS = "version long, folder string, run_id string, first long, last long"
#: Folders in which Spark's writers keep files until they are committed; a failed write leaves them.
UNCOMMITTED = [
    "/_temporary/*",
    "/_temporary/*/_temporary/*",
    "/.spark-staging-*",
    "/.spark-staging-*/_temporary/*",
    "/.spark-staging-*/_temporary/*/_temporary/*",
    "/_compacted/*/_temporary/*",
    "/_compacted/*/_temporary/*/_temporary/*",
]


class CompactionError(RuntimeError):
    """Compacted files do not hold the rows of the lake."""


def _folder(payment_type: Column) -> Column:
    long = F.octet_length(payment_type) > FOLDER_BYTES
    return F.when(long, F.concat(F.lit(HASHED), F.sha2(payment_type, 256))).otherwise(payment_type)


def row_bytes(rows: DataFrame) -> Column:
    """About the bytes a row takes in a file: its texts, and eight for each other value."""
    texts = [f"coalesce(octet_length(`{f.name}`), 0)" for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return F.expr(" + ".join([str(8 * (len(rows.columns) - len(texts))), *texts]))


def spread(rows: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """``rows`` dealt out so that a write has one file per payment type, and more for types above ``target_bytes``.

    There are at most as many large types as the rows hold target sizes, so their
    list is small. ``rows`` are read twice.
    """
    sizes = rows.groupBy(F.col(PARTITION).alias("of")).agg(F.sum(row_bytes(rows)).alias("bytes"))
    large = F.broadcast(sizes.where(F.col("bytes") > target_bytes))
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce(F.ceil(F.col("bytes") / target_bytes), F.lit(1)))
    dealt = rows.join(large, F.col(PARTITION).eqNullSafe(F.col("of")), "left").withColumn("part", part)
    return dealt.repartition(PARTITION, "part").select(rows.columns)


def append(scored: DataFrame, path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Append rows to the lake, whatever wrote to it before."""
    write_batch(scored, path, 0, f"append-{uuid.uuid4().hex}", target_bytes)


def write_batch(
    scored: DataFrame,
    path: str,
    batch_id: int,
    run_id: str = "batch",
    target_bytes: int = TARGET_BYTES,
    size: int | None = None,
) -> None:
    """Write one micro-batch of a run replay-safely: its earlier output, if any, is replaced.

    The rows are read twice, so cache them if they are costly to make. They are read
    once if the sum of their :func:`row_bytes`, or more, is given as ``size`` and is no
    more than ``target_bytes``, as no payment type can then need a second file.
    """
    if size is None or size > target_bytes:
        dealt = spread(scored, target_bytes)
    elif size > ONE_TASK_BYTES:
        dealt = scored.repartition(PARTITION)
    else:
        dealt = scored.coalesce(1).repartition(SMALL_BATCH_TASKS, PARTITION)
    folder = _folder(F.col(PARTITION))
    keys = {PARTITION: folder, RUN: F.lit(run_id), BATCH: F.lit(str(int(batch_id)))}
    (
        dealt.withColumns({EXACT: F.when(folder != F.col(PARTITION), F.col(PARTITION)), **keys})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION, RUN, BATCH)
        .parquet(path)
    )


def _newest(spark: SparkSession, path: str) -> list:
    """The last compaction: its folder and, for each run, the ranges of batches it holds."""
    log = read_if_present(spark, f"{path}/_compactions", COMPACTIONS)
    version = log.agg(F.max("version")).first()[0]
    return [] if version is None else log.where(F.col("version") == version).collect()


def _held(ranges: list) -> Column:
    """Whether a row's batch lies in one of the ranges; needs only folder names, so files are skipped by it."""
    runs: dict[str, list] = {}
    for r in ranges:
        runs.setdefault(r["run_id"], []).append([r["first"], r["last"]])
    known = F.create_map(*(F.lit(x) for item in runs.items() for x in item))
    found = F.exists(F.try_element_at(known, F.col(RUN)), lambda r: F.col(BATCH).between(r[0], r[1]))
    return F.coalesce(found, F.lit(False))


def _files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    with few_listing_tasks(spark):
        stored = spark.read.schema(schema).parquet(path)
    return stored.select(
        *schema.names, F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_size").alias(SIZE)
    )


def _rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row once, as stored: those of the last compaction and of all batches it does not hold."""
    fields = [f for f in schema.fields if f.name not in (PARTITION, RUN, BATCH)]
    fields += [T.StructField(c, T.StringType()) for c in (EXACT, PARTITION, RUN)] + [T.StructField(BATCH, T.LongType())]
    stored, rows = T.StructType(fields), _files(spark, path, T.StructType(fields))
    ranges = _newest(spark, path)
    if not ranges:
        return rows
    return rows.where(~_held(ranges)).unionByName(_files(spark, f"{path}/_compacted/{ranges[0]['folder']}", stored))


def read(spark: SparkSession, path: str, schema: T.StructType, batched: bool = False, files: bool = False) -> DataFrame:
    """Read the lake back with its schema (no partition type guessing).

    ``schema`` lists the data columns; ``payment_type`` is added and, if
    ``batched``, ``run_id`` and ``batch_id``, and if ``files``, ``file_name``. A
    filter on ``payment_type`` prunes folders.
    """
    names = [f.name for f in schema.fields if f.name not in (PARTITION, RUN, BATCH)]
    names += [PARTITION] + [RUN, BATCH] * batched + [FILE] * files
    df = _rows(spark, path.rstrip("/"), schema)
    # Two scans, so that in the first one the payment type is the folder's name alone.
    named = df.where(F.col(EXACT).isNull()).withColumn(PARTITION, F.coalesce(F.col(PARTITION), F.lit("")))
    hashed = df.where(F.col(PARTITION).startswith(HASHED) & F.col(EXACT).isNotNull()).withColumn(PARTITION, F.col(EXACT))
    return named.select(names).unionByName(hashed.select(names))


def with_exact_types(rows: DataFrame) -> DataFrame:
    """Rows as stored, with each payment type as it was written."""
    return rows.withColumn(PARTITION, F.coalesce(EXACT, PARTITION, F.lit("")))


def _content(rows: DataFrame, changed: Collection[str]) -> tuple:
    """A count and a sum of hashes, equal for tables of equal rows in any order but for the columns ``changed``."""
    columns = [c for c in sorted(rows.columns) if c not in (FILE, SIZE, *changed)]
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())


def compact(spark: SparkSession, path: str, schema: T.StructType, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite the lake's rows into files of about ``target_bytes``, each of one payment type.

    ``schema`` must name all data columns. One compaction may run at a time, and
    none while a batch is being written: the files are compared with the lake as
    it is after they were written, and are not used if a row differs. A compaction
    that fails or is stopped leaves the lake as it was. A batch that is replayed
    after its compaction counts as stored already.
    """
    rewrite(spark, path, schema, target_bytes=target_bytes)


def rewrite(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    change: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    changed: Collection[str] = (),
    before_use: Callable[[DataFrame], None] = lambda rows: None,
    target_bytes: int = TARGET_BYTES,
) -> None:
    """:func:`compact`, with new values for the columns ``changed``.

    ``change`` gets the rows as stored and returns them in the same order of
    columns; it may add further ones. ``before_use`` gets the written rows before readers do.
    """
    path = path.rstrip("/")
    rows = _rows(spark, path, schema)
    files = rows.groupBy(PARTITION, FILE).agg(F.count("*").alias("n"), F.max(SIZE).alias("size"))
    # The file with the most rows shows best what a row takes in a large file.
    size = F.sum("n") * F.max_by(F.col("size") / F.col("n"), "n")
    sizes = files.groupBy(F.col(PARTITION).alias("of")).agg(size.alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0]
    if total is None:
        return
    columns = [c for c in rows.columns if c not in (FILE, SIZE)]
    part = F.pmod(F.xxhash64(*columns), F.ceil(F.col("bytes") / target_bytes))
    tasks = int(total // target_bytes) + spark.sparkContext.defaultParallelism
    folder = uuid.uuid4().hex
    target = f"{path}/_compacted/{folder}"
    dealt = (
        rows.join(sizes, F.col(PARTITION).eqNullSafe(F.col("of")))
        .withColumn("part", part)
        .repartition(tasks, PARTITION, "part")
        .select(columns)
    )
    new = change(dealt)
    new.write.partitionBy(PARTITION).parquet(target)

    written = _files(spark, target, new.schema)
    gap = F.col(BATCH) - F.row_number().over(Window.partitionBy(RUN).orderBy(BATCH))
    ranges = written.select(RUN, BATCH).distinct().withColumn("gap", gap).groupBy(RUN, "gap")
    ranges = ranges.agg(F.min(BATCH).alias("first"), F.max(BATCH).alias("last")).collect()
    if _content(written.select(columns), changed) != _content(_rows(spark, path, schema).where(_held(ranges)), changed):
        raise CompactionError(f"{target} differs from the lake; was a batch being written?")
    before_use(written)
    version = max((r["version"] for r in _newest(spark, path)), default=0) + 1
    log = [(version, folder, r[RUN], r["first"], r["last"]) for r in ranges]
    spark.createDataFrame(log, COMPACTIONS).coalesce(1).write.mode("append").parquet(f"{path}/_compactions")


def _listed(spark: SparkSession, place: str) -> DataFrame:
    """``(file_name, bytes, trips)`` of the Parquet files below a folder or pattern; only their footers are read."""
    names = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    file = F.col("_metadata.file_path").alias(FILE)
    try:
        with few_listing_tasks(spark):
            found = names.format("binaryFile").load(place)
            rows = names.schema("trip_id string").option("ignoreCorruptFiles", True).parquet(place)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{FILE} string, bytes long, trips long")
    found = found.select(file, F.col("_metadata.file_size").alias("bytes"))
    return found.join(rows.select(file).groupBy(FILE).agg(F.count("*").alias("trips")), FILE, "left")


def _folder_value(name: str) -> Column:
    """The value of a partition folder in a file's address, where it is escaped once for the folder and once more for the address."""
    value = F.regexp_extract(FILE, f"/{name}=([^/]*)/", 1)
    for _ in range(2):
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return value


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file in the lake's folder: ``(file_name, bytes, trips, needed)``.

    A file is needed while it belongs to the last compaction or to a batch that
    this does not hold. Others were replaced by a compaction, or left by a write or
    a compaction that failed: no reader that starts now, no later or replayed batch
    and no further compaction reads them. ``trips`` is null for files that cannot
    be read, or hold no row. Nothing is changed. Files of a write that is still
    running look like leftovers, so no batch may be written and no compaction run
    meanwhile. A lake that does not exist has no files.
    """
    path = path.rstrip("/")
    ranges = _newest(spark, path)
    current = f"/_compacted/{ranges[0]['folder']}/" if ranges else None
    batches = _listed(spark, path).withColumns({RUN: _folder_value(RUN), BATCH: _folder_value(BATCH).try_cast("long")})
    files = batches.withColumn("needed", ~_held(ranges) if ranges else F.lit(True)).drop(RUN, BATCH)
    compacted = _listed(spark, f"{path}/_compacted")
    files = files.unionByName(compacted.withColumn("needed", F.contains(FILE, F.lit(current)) if ranges else F.lit(False)))
    for place in UNCOMMITTED:
        files = files.unionByName(_listed(spark, path + place).withColumn("needed", F.lit(False)))
    return files
