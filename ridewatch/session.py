"""Session helpers: shared working folders and settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep run state (stream checkpoints, scratch
    tables) write below this folder, so every executor can reach it. It must
    be configured by whoever creates the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for run state"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, for results read several times.

    The written rows survive the loss of the executors that computed them.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders with a few tasks per core instead of one task for each folder.

    Listing a folder takes far less time than starting a task, and a table written in
    micro-batches has thousands of folders. The session's setting is put back afterwards.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def at_once(steps: Iterable[Callable[[], object]]) -> None:
    """Run independent Spark jobs at the same time, so that small ones need not wait for each other.

    All have ended when this returns; if some failed, the first of their errors is raised.
    """
    errors = []

    def run(step: Callable[[], object]) -> None:
        try:
            step()
        except Exception as exc:
            errors.append(exc)

    threads = [InheritableThread(target=run, args=(step,)) for step in steps]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]
