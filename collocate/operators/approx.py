"""Approximate summaries with stated error: distinct words, NPMI quantiles, heavy pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.vocabulary import word_positions

# HyperLogLog++ relative standard deviation: 1%, so a 5% error bound is five deviations away.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.1, 0.5, 0.9)


def approx_distinct_words(bigrams: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct words (either position) per decade, by HyperLogLog++ sketches."""
    return word_positions(bigrams).groupBy("decade").agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("words_est"))


def approx_quantiles(scores: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY,
                     value: str = "npmi", group: str = "decade") -> DataFrame:
    """Per group and quantile q, a value whose rank is within ``m / accuracy`` of ``q * m``.

    Uses Spark's mergeable quantile summaries, so each task summarizes its rows and only the
    summaries are shuffled.
    """
    qs = [float(q) for q in quantiles]
    summary = scores.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_values"))
    return summary.select(group, F.posexplode("_values").alias("_i", value)).select(
        group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), value)


def heavy_pairs(pairs: DataFrame, totals: DataFrame, share: float = 0.001) -> DataFrame:
    """Pairs holding at least ``share`` of their decade's occurrences, with their counts.

    The counts are exact (they come from the pair table), which is within any stated error.
    ``totals`` is a small per-decade table of ``n`` (broadcast by the caller after a check).
    """
    return (pairs.join(totals.select("decade", "n"), "decade")
            .where(F.col("c12") >= F.lit(share) * F.col("n"))
            .select("decade", "w1", "w2", F.col("c12").alias("c12_est")))
