"""Yearly relative frequencies of word pairs, raw and smoothed, as n-gram viewers plot them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collocate.operators.joins import checked_broadcast

SMOOTHING_YEARS = 3


def pair_timeline(counts: DataFrame, totals: DataFrame, reach: int = SMOOTHING_YEARS) -> DataFrame:
    """``w1, w2, year, occurrences, share, smoothed`` from yearly pair counts and yearly totals.

    ``share`` is the pair's part of all occurrences of the year. ``smoothed`` is its mean over the
    years up to ``reach`` before and after in which the corpus has any occurrence; years where the
    pair has none count as 0. A window holds the years of one pair, never more.
    """
    years = totals.select(F.col("year").cast("bigint").alias("year"), "n")
    near = years.select(F.explode(F.sequence(F.col("year") - reach, F.col("year") + reach)).alias("year")) \
        .groupBy("year").agg(F.count(F.lit(1)).alias("years"))
    per_year, _ = checked_broadcast(years.join(near, "year"))
    around = Window.partitionBy("w1", "w2").orderBy("year").rangeBetween(-reach, reach)
    shares = counts.withColumn("year", F.col("year").cast("bigint")).join(per_year, "year") \
        .withColumn("share", F.col("c12") / F.col("n"))
    return shares.select("w1", "w2", F.col("year").cast("int").alias("year"), F.col("c12").alias("occurrences"),
                         "share", (F.sum("share").over(around) / F.col("years")).alias("smoothed"))
