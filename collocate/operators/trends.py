"""Comparisons of collocations and scores across decades and across pair orders.

Every join here is on the full pair key ``(decade, w1, w2)`` (or its reverse), so no single word
can concentrate a join in one task. Comparing a decade with the one before shifts the earlier
table's decade by 10 and joins on equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import checked_broadcast



def _shifted(df: DataFrame, period: str = "decade", step: int = 10) -> DataFrame:
    return df.withColumn(period, F.col(period) + F.lit(step))


def decade_span(collocations: DataFrame) -> DataFrame:
    """Per pair that is ever a collocation: first and last such decade, and how many."""
    return collocations.groupBy("w1", "w2").agg(F.min("decade").alias("first_decade"),
                                                F.max("decade").alias("last_decade"),
                                                F.count(F.lit(1)).alias("decades"))


def emerging(collocations: DataFrame, scores: DataFrame, periods: DataFrame) -> DataFrame:
    """Collocations of decade d that were not collocations in d - 10, when d - 10 has scored pairs.

    ``periods`` lists the decades with scored pairs (one row each, a small table).
    ``prev_npmi`` is the pair's score in d - 10, NULL when it was not scored there.
    """
    keys = ["decade", "w1", "w2"]
    prev_colls = _shifted(collocations.select(*keys))
    prev_scores = _shifted(scores.select(*keys, F.col("npmi").alias("prev_npmi")))
    after_scored = _shifted(periods.select("decade"))
    return (collocations.join(checked_broadcast(after_scored)[0], "decade", "left_semi")
            .join(prev_colls, keys, "left_anti")
            .join(prev_scores, keys, "left")
            .select("decade", "w1", "w2", "npmi", "prev_npmi"))


def npmi_change(scores: DataFrame) -> DataFrame:
    """Pairs scored (non-NULL) both in d and d - 10, with both scores and the change."""
    keys = ["decade", "w1", "w2"]
    cur = scores.where(F.col("npmi").isNotNull()).select(*keys, "npmi")
    prev = _shifted(cur.select(*keys, F.col("npmi").alias("prev_npmi")))
    return cur.join(prev, keys).select(*keys, "npmi", "prev_npmi",
                                        (F.col("npmi") - F.col("prev_npmi")).alias("delta"))


def overlap_with_previous(collocations: DataFrame) -> DataFrame:
    """Per decade d with collocations in d and d - 10: shared, only_prev, only_cur and Jaccard."""
    keys = ["decade", "w1", "w2"]
    pairs = collocations.select(*keys)
    per_decade = pairs.groupBy("decade").agg(F.count(F.lit(1)).alias("cur"))
    shared = pairs.join(_shifted(pairs), keys).groupBy("decade").agg(F.count(F.lit(1)).alias("shared"))
    prev = _shifted(per_decade.withColumnRenamed("cur", "prev"))
    joined = (per_decade.join(prev, "decade")
              .join(shared, "decade", "left")
              .withColumn("shared", F.coalesce("shared", F.lit(0)).cast("bigint")))
    return joined.select(
        "decade", "shared", (F.col("prev") - F.col("shared")).alias("only_prev"),
        (F.col("cur") - F.col("shared")).alias("only_cur"),
        (F.col("shared") / (F.col("prev") + F.col("cur") - F.col("shared"))).alias("jaccard"))


def reversed_pairs(scores: DataFrame) -> DataFrame:
    """Pairs of distinct words scored in both orders within a decade, ``word_a < word_b``."""
    ab = scores.where(F.col("w1") < F.col("w2")).select(
        "decade", F.col("w1").alias("word_a"), F.col("w2").alias("word_b"), F.col("npmi").alias("npmi_ab"))
    ba = scores.where(F.col("w2") < F.col("w1")).select(
        "decade", F.col("w2").alias("word_a"), F.col("w1").alias("word_b"), F.col("npmi").alias("npmi_ba"))
    return ab.join(ba, ["decade", "word_a", "word_b"])


def word_chains(collocations: DataFrame) -> DataFrame:
    """Chains ``w1 -> w2 -> w3`` where both adjacent pairs are collocations of the decade.

    The join is on the middle word. Its output is every (in-edge, out-edge) combination of a
    word, which is the result itself; the shuffle join lets adaptive execution split a word
    with many in-edges over several tasks.
    """
    left = collocations.select("decade", "w1", "w2", F.col("npmi").alias("npmi_12"))
    right = collocations.select("decade", F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                                F.col("npmi").alias("npmi_23"))
    return left.join(right, ["decade", "w2"]).select("decade", "w1", "w2", "w3", "npmi_12", "npmi_23")


def top_first_word_partners(collocations: DataFrame, stats: DataFrame) -> DataFrame:
    """For each decade, the first word with the largest ``c1`` (ties: smallest word), and its collocations.

    ``stats`` holds ``decade, w1, w2, c12, c1``. The per-decade top word is a partial aggregate
    (``min_by``), one row per decade.
    """
    firsts = stats.select("decade", "w1", "c1").dropDuplicates(["decade", "w1"])
    top = firsts.groupBy("decade").agg(
        F.min_by("w1", F.struct((-F.col("c1")).alias("k"), F.col("w1"))).alias("w1"))
    chosen = collocations.join(checked_broadcast(top)[0], ["decade", "w1"], "left_semi")
    return chosen.join(stats.select("decade", "w1", "w2", "c12"), ["decade", "w1", "w2"]) \
        .select("decade", "w1", "w2", "c12", "npmi")

