"""Scoring and selection: PMI, NPMI, the decade NPMI sum, relative scores and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions import scores as S


def pmi_scores(stats: DataFrame) -> DataFrame:
    """Add ``pmi`` (natural logarithms) to a table with ``c12, c1, c2, n``."""
    return stats.withColumn("pmi", S.pmi())


def npmi_scores(stats: DataFrame) -> DataFrame:
    """Add ``npmi``, in [-1, 1]; NULL when ``c12 = n``."""
    return stats.withColumn("npmi", S.npmi())


def decade_npmi_sum(scored: DataFrame, period: str = "decade") -> DataFrame:
    """Sum of NPMI once per distinct pair of each period, as doubles, negatives included.

    NULL scores are skipped; the sum is NULL when every score of the period is NULL.
    """
    return scored.groupBy(period).agg(F.sum("npmi").alias("npmi_sum"))


def attach_npmi_sum(scored: DataFrame, sums: DataFrame, period: str = "decade") -> DataFrame:
    """Give each scored pair its period's NPMI sum. ``sums`` should be broadcast after a check."""
    return scored.join(sums, period)


def relative_npmi(scored: DataFrame) -> DataFrame:
    """Add ``rel_npmi = npmi / npmi_sum``; NULL for a NULL score or a sum within 1e-12 of 0."""
    return scored.withColumn("rel_npmi", S.relative_npmi())


def collocation_filter(scores: DataFrame, min_npmi: float, min_rel_npmi: float) -> DataFrame:
    """Pairs meeting either threshold (both inclusive); NULL scores fail."""
    return scores.where(S.is_collocation(min_npmi, min_rel_npmi))


def distinct_scores(collocations: DataFrame, period: str = "decade") -> DataFrame:
    """One collocation per period and rounded score: the smallest ``(w1, w2)`` in code-point order.

    A partial aggregate, so a period with many tied scores is still combined before the shuffle.
    """
    best = F.min(F.struct("w1", "w2", "npmi")).alias("_best")
    return (collocations.groupBy(period, S.order_key().alias("_r")).agg(best)
            .select(period, "_best.w1", "_best.w2", "_best.npmi"))
