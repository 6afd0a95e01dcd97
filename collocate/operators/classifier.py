"""A collocation classifier learned from human judgments (Spark ML logistic regression).

Features summarize a pair over all decades of the score table: its best, mean and worst NPMI,
its best PMI and relative NPMI, how many decades score it, and its total count. The features
are one partial aggregate over the score table; training uses only the judged pairs (a small
sample), and scoring is a distributed ``transform`` over every pair.

Judged pairs whose SHA-256 of ``w1 TAB w2`` begins with a byte below ``HOLDOUT_BYTE`` are held
out: never trained on, only used to measure the model afterwards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import checked_broadcast

HOLDOUT_BYTE = 52
FEATURES = ["best_npmi", "mean_npmi", "worst_npmi", "best_pmi", "best_rel", "scored_decades",
            "log_count", "undefined_decades"]


def holdout(w1="w1", w2="w2"):
    """True for pairs in the evaluation fold."""
    digest = F.sha2(F.concat(F.col(w1), F.lit("\t"), F.col(w2)), 256)
    return F.conv(F.substring(digest, 1, 2), 16, 10).cast("int") < HOLDOUT_BYTE


def pair_features(scores: DataFrame) -> DataFrame:
    """One row per ``(w1, w2)`` scored in any decade, with the numeric features (no NULLs)."""
    agg = scores.groupBy("w1", "w2").agg(
        F.max("npmi").alias("best_npmi"), F.avg("npmi").alias("mean_npmi"),
        F.min("npmi").alias("worst_npmi"), F.max("pmi").alias("best_pmi"),
        F.max("rel_npmi").alias("best_rel"), F.count(F.lit(1)).alias("scored_decades"),
        F.log1p(F.sum("c12")).alias("log_count"),
        F.count(F.when(F.col("npmi").isNull(), 1)).alias("undefined_decades"))
    return agg.select("w1", "w2", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def _auc(df: DataFrame, score: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(df)


def probability_model(features: list[str], least_slope: float | None = None) -> Pipeline:
    """A logistic regression on the standardized features.

    With ``least_slope`` every coefficient is at least that, so the probability rises with each feature.
    """
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=100)
    if least_slope is not None:
        regression.setLowerBoundsOnCoefficients(Matrices.dense(1, len(features), [least_slope] * len(features)))
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True), regression])


def collocation_probabilities(scores: DataFrame, judged: DataFrame) -> DataFrame:
    """``w1, w2, probability`` for every scored pair, trained on judged pairs outside the holdout.

    ``judged`` holds ``w1, w2, label``. Features for training are built from the scores of the
    judged pairs alone and kept in memory while the model is fitted; those of all pairs are
    aggregated once, to be scored. When the model ranks the training pairs worse than the best NPMI
    alone, the probability is learned from that feature only and ranks pairs as it does. When the
    training pairs lack one of the labels, nothing can be learned, and the best NPMI is mapped
    linearly onto [0, 1].
    """
    small, ok = checked_broadcast(judged.select("w1", "w2", "label"))
    small = small.where(~holdout())
    small = F.broadcast(small) if ok else small
    train = pair_features(scores.join(small, ["w1", "w2"], "left_semi")).join(small, ["w1", "w2"]) \
        .withColumn("label", F.col("label").cast("double")).persist()
    features = pair_features(scores)
    if train.select("label").distinct().count() < 2:
        train.unpersist()
        halfway = F.least(F.greatest((F.col("best_npmi") + 1) / 2, F.lit(0.0)), F.lit(1.0))
        return features.select("w1", "w2", halfway.alias("probability"))
    model = probability_model(FEATURES).fit(train)
    model_auc = _auc(model.transform(train).withColumn("p", vector_to_array("probability")[1]), "p")
    if model_auc < _auc(train, "best_npmi"):
        model = probability_model(["best_npmi"], least_slope=0.01).fit(train)
    train.unpersist()
    return model.transform(features).select("w1", "w2", vector_to_array("probability")[1].alias("probability"))
