"""Counting: pair counts per decade, the word totals c1 and c2, and the decade total n.

Every count is a sum of ``match_count`` (a record stands for that many occurrences), and every
aggregate is a ``groupBy`` so Spark combines partial sums before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(bigrams: DataFrame, period: str = "decade") -> DataFrame:
    """One row per ordered, case-sensitive pair and period: ``c12 = sum(match_count)``."""
    return bigrams.groupBy(period, "w1", "w2").agg(F.sum("match_count").alias("c12"))


def first_word_counts(pairs: DataFrame, period: str = "decade", with_rows: bool = False) -> DataFrame:
    """``c1``: occurrences of each word in first position (sums of ``c12``)."""
    aggs = [F.sum("c12").alias("c1")] + ([F.count(F.lit(1)).alias("rows")] if with_rows else [])
    return pairs.groupBy(period, "w1").agg(*aggs)


def second_word_counts(pairs: DataFrame, period: str = "decade", with_rows: bool = False) -> DataFrame:
    """``c2``: occurrences of each word in second position (sums of ``c12``)."""
    aggs = [F.sum("c12").alias("c2")] + ([F.count(F.lit(1)).alias("rows")] if with_rows else [])
    return pairs.groupBy(period, "w2").agg(*aggs)


def decade_totals(pairs: DataFrame, period: str = "decade") -> DataFrame:
    """``n``: kept bigram occurrences per period (not words), and the number of distinct pairs."""
    return pairs.groupBy(period).agg(F.sum("c12").alias("n"), F.count(F.lit(1)).alias("pairs"))
