"""Human judgments of word pairs: majority labels and measures of the job against them.

Judgments are a labelled sample whose size does not grow with the corpus, so the judged
pairs are broadcast (after a row-count check) to filter the large score tables down to the
judged pairs before anything is aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import checked_broadcast

# Thresholds tried when tuning: 0.00, 0.01, ..., 1.00.
THRESHOLD_STEPS = 100


def majority_labels(judgments: DataFrame) -> DataFrame:
    """One row per ``(lang, w1, w2)`` after trimming spaces: yes and no votes, and the label.

    NULL judgments are ignored; the label is NULL on a tie (including no votes).
    """
    votes = judgments.select("lang", F.trim("w1").alias("w1"), F.trim("w2").alias("w2"),
                             "is_collocation")
    agg = votes.groupBy("lang", "w1", "w2").agg(
        F.count(F.when(F.col("is_collocation") == 1, 1)).alias("votes_yes"),
        F.count(F.when(F.col("is_collocation") == 0, 1)).alias("votes_no"))
    label = (F.when(F.col("votes_yes") > F.col("votes_no"), F.lit(1))
             .when(F.col("votes_no") > F.col("votes_yes"), F.lit(0)))
    return agg.withColumn("label", label.cast("int"))


def judged_pairs(judgments: DataFrame) -> DataFrame:
    """Majority-labelled pairs with a non-NULL label: ``lang, w1, w2, label``."""
    return majority_labels(judgments).where(F.col("label").isNotNull()).select("lang", "w1", "w2", "label")


def _small(df: DataFrame) -> DataFrame:
    small, ok = checked_broadcast(df)
    return small if ok else df


def precision_recall(judged: DataFrame, predicted: DataFrame) -> DataFrame:
    """tp, fp, fn, tn, precision and recall per language.

    ``predicted`` lists ``lang, w1, w2`` predicted positive (any number of rows per pair).
    """
    judged = _small(judged)
    positive = predicted.join(judged.select("lang", "w1", "w2"), ["lang", "w1", "w2"], "left_semi") \
        .select("lang", "w1", "w2").distinct().withColumn("pred", F.lit(1))
    rows = judged.join(positive, ["lang", "w1", "w2"], "left").fillna(0, ["pred"])
    lab, pred = F.col("label") == 1, F.col("pred") == 1
    agg = rows.groupBy("lang").agg(
        F.count(F.when(lab & pred, 1)).alias("tp"), F.count(F.when(~lab & pred, 1)).alias("fp"),
        F.count(F.when(lab & ~pred, 1)).alias("fn"), F.count(F.when(~lab & ~pred, 1)).alias("tn"))
    return agg.select("lang", "tp", "fp", "fn", "tn",
                      F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"))


def best_scores(judged: DataFrame, scores: DataFrame) -> DataFrame:
    """Each judged pair with its greatest non-NULL score over all decades (NULL when unscored).

    ``scores`` holds ``lang, w1, w2, npmi``; it is filtered to the judged pairs first.
    """
    judged = _small(judged)
    best = (scores.where(F.col("npmi").isNotNull())
            .join(judged.select("lang", "w1", "w2"), ["lang", "w1", "w2"], "left_semi")
            .groupBy("lang", "w1", "w2").agg(F.max("npmi").alias("best_npmi")))
    return judged.join(best, ["lang", "w1", "w2"], "left")


def _highest_step(score, steps: int):
    """The largest k in 0..steps with ``score >= k / steps``; -1 when none or NULL."""
    guess = F.floor(score * steps).cast("int")
    guess = F.least(F.greatest(guess, F.lit(-1)), F.lit(steps))
    up = F.when((guess < steps) & (score >= (guess + 1) / F.lit(float(steps))), guess + 1)
    down = F.when((guess >= 0) & (score < guess / F.lit(float(steps))), guess - 1)
    return F.coalesce(F.when(score.isNull(), F.lit(-1)), up, down, guess)


def tune_threshold(judged_best: DataFrame, steps: int = THRESHOLD_STEPS) -> DataFrame:
    """Per language, the threshold ``t = k / steps`` with the best F1 (ties: smallest t).

    A pair is predicted positive at every t up to its best score, so each pair is spread over
    that range of thresholds (at most ``steps + 1`` rows each) and counted per threshold.
    """
    pairs = judged_best.withColumn("_k", _highest_step(F.col("best_npmi"), steps))
    grid = pairs.select("lang").distinct().select("lang", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    hits = (pairs.where(F.col("_k") >= 0)
            .select("lang", "label", F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("k"))
            .groupBy("lang", "k").agg(F.sum("label").alias("tp"), F.sum(1 - F.col("label")).alias("fp")))
    positives = pairs.groupBy("lang").agg(F.sum("label").alias("p"))
    table = (grid.join(hits, ["lang", "k"], "left").join(positives, "lang")
             .fillna(0, ["tp", "fp"])
             .withColumn("fn", F.col("p") - F.col("tp"))
             .withColumn("_den", 2 * F.col("tp") + F.col("fp") + F.col("fn"))
             .withColumn("f1", F.when(F.col("_den") > 0, 2 * F.col("tp") / F.col("_den")))
             .withColumn("min_npmi", F.col("k") / F.lit(float(steps))))
    rank = F.struct(F.col("f1").isNull().alias("a"), (-F.col("f1")).alias("b"), F.col("k").alias("c"))
    return table.groupBy("lang").agg(F.min_by(F.struct("min_npmi", "f1"), rank).alias("_best")) \
        .select("lang", "_best.min_npmi", "_best.f1")
