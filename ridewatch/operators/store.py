"""A store of model versions: detectors are added beside each other and never replaced.

The store keeps two Parquet tables of the form :func:`ridewatch.operators.forest.load_model`
reads: ``models`` (one row per version) and ``nodes``. A new version's nodes are
written before its row in ``models``, so a version can be seen only when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.operators.forest import (
    NODE_COLUMNS,
    NODE_SCHEMA,
    ForestModel,
    ModelError,
    load_model,
    model_ids,
    node_table,
)
from ridewatch.sources.tables import read_if_present

MODEL_SCHEMA = (
    "trained_at timestamp, n_trees int, sample_size int, max_depth int, seed long, "
    "contamination double, threshold double, features array<string>, model_id int"
)


class ModelStore:
    """Model versions below one folder; ids count up from the highest one present."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _table(self, name: str, schema: T.StructType | str) -> DataFrame:
        return read_if_present(self.spark, f"{self.path}/{name}", schema)

    def models(self) -> DataFrame:
        """One row per version: parameters, threshold, feature names and training time."""
        return self._table("models", MODEL_SCHEMA)

    def nodes(self) -> DataFrame:
        """The tree nodes of all versions."""
        return self._table("nodes", T.StructType([*NODE_SCHEMA.fields, T.StructField("model_id", T.IntegerType())]))

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "model_id"
        ).parquet(f"{self.path}/{name}")

    def add(self, models: DataFrame, nodes: DataFrame) -> None:
        """Take over saved versions with their ids from a models table and a nodes table."""
        known = set(model_ids(self.models())) & set(model_ids(models))
        if known:
            raise ModelError(f"the store already has versions {sorted(known)}")
        self._write(nodes.join(F.broadcast(models.select("model_id")), "model_id").select(*NODE_COLUMNS, "model_id"), "nodes")
        self._write(models.select(*self.models().columns), "models")

    def publish(self, model: ForestModel) -> int:
        """Save a calibrated model as the newest version and return its id.

        One trainer at a time may publish: the id is the highest one present plus one.
        """
        model.check()
        if model.threshold is None:
            raise ModelError("model has no threshold; calibrate it before publishing")
        model.model_id = max(model_ids(self.models()), default=0) + 1
        self._write(node_table(self.spark, model).withColumn("model_id", F.lit(model.model_id)), "nodes")
        row = self.spark.createDataFrame([model.metadata() | {"trained_at": None}], MODEL_SCHEMA)
        self._write(row.withColumn("trained_at", F.current_timestamp()), "models")
        return model.model_id

    def load(self, model_id: int | None = None) -> ForestModel:
        """One version, the newest by default, checked before use."""
        if model_id is None:
            model_id = max(model_ids(self.models()), default=None)
            if model_id is None:
                raise ModelError(f"no model saved in {self.path}")
        return load_model(self.models(), self.nodes(), model_id)
