"""The isolation forest as a Spark ML Estimator and Model, for use in ``pyspark.ml.Pipeline``.

``IsolationForest.fit`` runs :func:`ridewatch.operators.forest.fit_forest`
(distributed sampling, trees grown on executors, exact threshold);
``IsolationForestModel.transform`` adds the score and the flag with the
broadcast scorer. Models save and load with Spark ML's ``write()`` / ``load()``,
as a node table plus JSON metadata.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.features import TRIP_FEATURES, feature_columns
from ridewatch.operators import forest as fo


class _ForestParams(HasSeed):
    featureCols = Param(Params._dummy(), "featureCols", "numeric feature columns, in model order", TypeConverters.toListString)
    keyCols = Param(Params._dummy(), "keyCols", "columns that identify a row, mixed into the sampling hash", TypeConverters.toListString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    sampleSize = Param(Params._dummy(), "sampleSize", "rows per tree (psi), capped at the row count", TypeConverters.toInt)
    contamination = Param(Params._dummy(), "contamination", "share of training rows below the threshold", TypeConverters.toFloat)
    scoreCol = Param(Params._dummy(), "scoreCol", "output score column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output flag column", TypeConverters.toString)

    def _set_forest_defaults(self) -> None:
        self._setDefault(
            featureCols=list(TRIP_FEATURES),
            keyCols=[],
            numTrees=fo.DEFAULT_TREES,
            sampleSize=fo.DEFAULT_SAMPLE_SIZE,
            contamination=fo.DEFAULT_CONTAMINATION,
            seed=fo.DEFAULT_SEED,
            scoreCol="anomaly_score",
            predictionCol="is_anomaly",
        )


class IsolationForest(Estimator, _ForestParams):
    """Unsupervised isolation forest over numeric columns."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._set_forest_defaults()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "IsolationForestModel":
        spark = dataset.sparkSession
        forest = fo.fit_forest(
            spark,
            dataset,
            self.getOrDefault(self.featureCols),
            n_trees=self.getOrDefault(self.numTrees),
            sample_size=self.getOrDefault(self.sampleSize),
            seed=self.getOrDefault(self.seed),
            contamination=self.getOrDefault(self.contamination),
            key_cols=self.getOrDefault(self.keyCols),
        )
        model = IsolationForestModel(forest)
        return self._copyValues(model)


class IsolationForestModel(Model, _ForestParams, MLWritable, MLReadable):
    """A fitted forest; ``transform`` appends the score and the flag."""

    def __init__(self, forest: fo.ForestModel | None = None) -> None:
        super().__init__()
        self._set_forest_defaults()
        self.forest = forest
        if forest is not None:
            self._set(featureCols=list(forest.features), seed=int(forest.seed))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.forest is None:
            raise fo.ModelError("no fitted or loaded forest")
        spark = dataset.sparkSession
        score_col = self.getOrDefault(self.scoreCol)
        cols = feature_columns(self.getOrDefault(self.featureCols))
        out = dataset.withColumn(score_col, self.forest.score_column(spark, cols))
        return out.withColumn(self.getOrDefault(self.predictionCol), self.forest.flag_column(F.col(score_col)))

    @property
    def threshold(self) -> float | None:
        """The cut-off below which a score is flagged."""
        return None if self.forest is None else self.forest.threshold

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, instance: IsolationForestModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession or SparkSession.getActiveSession()
        fo.save_model(spark, self.instance.forest, path)


class _ForestReader(MLReader):
    def load(self, path: str) -> IsolationForestModel:
        spark = self.sparkSession or SparkSession.getActiveSession()
        return IsolationForestModel(fo.read_saved_model(spark, path))
