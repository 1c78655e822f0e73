"""Classifiers fitted with Spark ML and their probability scores.

Three model families, each fitted on a training DataFrame of model rows
(feature columns and ``y``) and applied to any rows with the same columns:

* ``gbt``: gradient-boosted trees, 100 trees of depth 3, step 0.1, log loss,
  unweighted, seed 42;
* ``logistic``: features standardised with the training mean and population
  standard deviation (1 where it is 0), balanced class weights
  ``n / (2 n_c)`` and an L2 penalty equivalent to C = 1 on the weighted sum
  of log losses, at most 2000 iterations;
* ``forest``: 300 bootstrap trees, square-root many features per split,
  depth up to 30 (Spark's limit), at least 2 rows per leaf, balanced class
  weights, seed 42.

Training statistics (means, deviations, class counts) come from one
aggregation each; nothing but those few numbers reaches the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.curves import curve_table, pick_for_recall

MODEL_KINDS = ("gbt", "logistic", "forest")


INF = float("inf")

# Training rows per task at most; small training sets are still spread over all cores.
ROWS_PER_TASK = 250_000


@dataclass
class FittedModel:
    """A fitted pipeline plus what is applied to each feature before it.

    Infinite slopes (equal times) count as the most extreme finite value of the
    training rows (``limits``). Then the feature is shifted and scaled.
    """

    kind: str
    features: list[str]
    pipeline: PipelineModel
    limits: dict[str, list[float]]
    shift: dict[str, float]
    scale: dict[str, float]
    threshold: float | None = None
    setting: dict[str, int] | None = None

    def with_first_trees(self, n: int) -> FittedModel:
        """The boosted model as it was after its first ``n`` trees, the same as one fitted with only these."""
        boosted = self.pipeline.stages[-1]
        gateway, ml = SparkContext._gateway, SparkContext._jvm.org.apache.spark.ml
        n = min(n, boosted.getNumTrees)
        trees, weights = gateway.new_array(ml.regression.DecisionTreeRegressionModel, n), gateway.new_array(SparkContext._jvm.double, n)
        for i, tree in enumerate(list(boosted._java_obj.trees())[:n]):
            trees[i], weights[i] = tree, float(boosted.treeWeights[i])
        first = GBTClassificationModel(ml.classification.GBTClassificationModel(f"{boosted.uid}_{n}", trees, weights))
        first.setFeaturesCol(boosted.getFeaturesCol())
        return replace(self, pipeline=PipelineModel([*self.pipeline.stages[:-1], first]), setting=self.setting and {**self.setting, "n_trees": n})

    def score(self, rows: DataFrame, out: str = "score") -> DataFrame:
        """Add ``out``: the probability of y = 1. The input columns are kept."""
        scored = self.pipeline.transform(rows.select("*", *_inputs(self.features, self.limits, self.shift, self.scale)))
        prob = vector_to_array(F.col("probability"))[1]
        return scored.select(*rows.columns, prob.alias(out))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder; its description comes last and makes it complete."""
        self.pipeline.write().save(f"{path}/pipeline")
        about = {k: v for k, v in vars(self).items() if k != "pipeline"}
        spark.createDataFrame([(json.dumps(about),)], "about string").coalesce(1).write.parquet(f"{path}/about")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FittedModel:
        about = json.loads(spark.read.schema("about string").parquet(f"{path}/about").first()["about"])
        return FittedModel(pipeline=PipelineModel.load(f"{path}/pipeline"), **about)


def _inputs(features: list[str], limits: dict[str, list[float]], shift: dict[str, float], scale: dict[str, float]) -> list[Column]:
    finite = lambda c: F.when(F.col(c) == INF, F.lit(limits[c][1])).when(F.col(c) == -INF, F.lit(limits[c][0])).otherwise(F.col(c))
    return [((finite(c) - F.lit(shift[c])) / F.lit(scale[c])).alias(f"_x_{c}") for c in features]


def load_or_fit(spark: SparkSession, root: str, kind: str, training: Callable[[], DataFrame], features: list[str], target_recall: float) -> FittedModel | None:
    """The model saved below ``root``, or else one fitted on ``training()``, tuned to the recall and saved there.

    None without training rows of both labels.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/about/_SUCCESS")
    saved = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if saved:
        return FittedModel.load(spark, min(status.getPath().getParent().getParent().toString() for status in saved))
    rows = training()
    if rows.select("y").distinct().count() < 2:
        return None
    model = fit(kind, rows, features)
    scores = model.score(rows).select(F.lit(0).alias("g"), "score", "y")
    model.threshold = float(pick_for_recall(curve_table(scores, ["g"]), ["g"], F.lit(target_recall)).first()["threshold"])
    model.save(spark, f"{root}/{uuid.uuid4().hex}")
    return model


def _balanced_weights(n: int, n1: int) -> tuple[float, float]:
    n0 = n - n1
    return (n / (2.0 * n0) if n0 else 0.0, n / (2.0 * n1) if n1 else 0.0)


def fit(kind: str, train: DataFrame, features: list[str], seed: int = 42, max_depth: int = 3, n_trees: int = 100) -> FittedModel:
    """Fit one model family on ``train`` (feature columns and y); depth and number of trees are those of ``gbt``."""
    if kind not in MODEL_KINDS:
        raise ValueError(f"unknown model kind {kind!r}")
    finite = [F.when(F.abs(c) < INF, F.col(c)).alias(c) for c in features]
    ends = train.select(*finite, "y").agg(F.count(F.lit(1)).alias("_rows"), F.sum("y").alias("_events"), *[f(c).alias(f"{f.__name__}_{c}") for c in features for f in (F.min, F.max)]).first()
    limits = {c: [float(ends[f"{end}_{c}"] or 0.0) for end in ("min", "max")] for c in features}
    shift, scale = {c: 0.0 for c in features}, {c: 1.0 for c in features}
    inputs = [f"_x_{c}" for c in features]
    if kind == "logistic":
        stats = train.select(*_inputs(features, limits, shift, scale)).agg(
            *[F.avg(c).alias(f"m{c}") for c in inputs], *[F.stddev_pop(c).alias(f"s{c}") for c in inputs]).first()
        shift = {c: float(stats[f"m_x_{c}"] or 0.0) for c in features}
        scale = {c: float(stats[f"s_x_{c}"] or 1.0) for c in features}
    staged = train.select(*_inputs(features, limits, shift, scale), F.col("y").cast("double").alias("label"))
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features")
    if kind == "gbt":
        est = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=n_trees, maxDepth=max_depth, stepSize=0.1,
                            lossType="logistic", seed=seed)
    else:
        w0, w1 = _balanced_weights(ends["_rows"], ends["_events"] or 0)
        staged = staged.withColumn("_w", F.when(F.col("label") == 1.0, F.lit(w1)).otherwise(F.lit(w0)))
        if kind == "logistic":
            est = LogisticRegression(featuresCol="_features", labelCol="label", weightCol="_w", maxIter=2000,
                                     regParam=1.0 / max(ends["_rows"], 1), elasticNetParam=0.0, standardization=False,
                                     fitIntercept=True, tol=1e-8)
        else:
            est = RandomForestClassifier(featuresCol="_features", labelCol="label", weightCol="_w", numTrees=300,
                                         maxDepth=30, minInstancesPerNode=2, featureSubsetStrategy="sqrt",
                                         bootstrap=True, seed=seed, maxMemoryInMB=512,
                                         cacheNodeIds=True)  # deep trees are then not walked from their root each round
    # Every round of a fit reads all rows, so they are dealt out evenly, however few files they come from.
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, -(-ends["_rows"] // ROWS_PER_TASK))
    model = Pipeline(stages=[assembler, est]).fit(staged.repartition(tasks))
    setting = {"max_depth": max_depth, "n_trees": n_trees} if kind == "gbt" else None
    return FittedModel(kind, list(features), model, limits, shift, scale, setting=setting)
