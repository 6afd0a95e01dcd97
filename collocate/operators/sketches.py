"""Stored summaries of bounded size that can be merged: distinct words and score quantiles.

A summary is made once for each batch and group (a day's loads in a decade, say) and saved.
Questions about any union of batches are then answered from the summaries alone, without reading
the records again. Merging is commutative, and merging a summary twice changes nothing for
distinct words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collocate.sources import paths, staging

# 2 ** 14 registers of a HyperLogLog sketch, 16 KB: a standard error below 1%.
DISTINCT_LOG_K = 14
# A KLL sketch of this size holds ranks to within 0.5% or so.
QUANTILE_K = 800

GROWTH_SCHEMA = T.StructType([
    T.StructField("load_day", T.DateType()), T.StructField("decade", T.IntegerType()), T.StructField("words", T.BinaryType()),
])


def word_sketches(bigrams: DataFrame, by: Sequence[str] = ("decade",)) -> DataFrame:
    """``by`` and ``words``, a sketch of the distinct words in either position."""
    words = bigrams.select(*by, F.explode(F.array("w1", "w2")).alias("word"))
    return words.groupBy(*by).agg(F.hll_sketch_agg("word", F.lit(DISTINCT_LOG_K)).alias("words"))


def merged_distinct(sketches: DataFrame, by: Sequence[str] = ("decade",)) -> DataFrame:
    """``by`` and ``words_est``, from all sketches of each group."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("words")).alias("words_est"))


def score_sketches(scores: DataFrame, by: Sequence[str] = ("decade",), value: str = "npmi") -> DataFrame:
    """``by`` and ``scores``, a sketch of the distribution of a score; nulls are left out."""
    return scores.where(F.col(value).isNotNull()).groupBy(*by).agg(F.kll_sketch_agg_double(value, F.lit(QUANTILE_K)).alias("scores"))


def merged_quantiles(sketches: DataFrame, quantiles: Sequence[float], by: Sequence[str] = ("decade",)) -> DataFrame:
    """``by``, ``q`` and ``value``: quantiles over all sketches of each group."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_double("scores").alias("scores"))
    values = [F.struct(F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_double("scores", F.lit(float(q))).alias("value")) for q in quantiles]
    return merged.select(*by, F.explode(F.array(*values)).alias("v")).select(*by, "v.*")


class VocabularyGrowth:
    """Stored word sketches of each load day and decade under ``root``.

    Every call of ``add`` writes one folder. Days may be added in any order, in parts and again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, records: DataFrame) -> None:
        """Summarize kept load records ``load_day, decade, w1, w2``."""
        staging.save_table(word_sketches(records, ("load_day", "decade")), staging.free_attempt(self.spark, f"{self.root}/days"))

    def estimates(self) -> DataFrame:
        """``load_day, decade, words_est``: distinct words up to each day that has records.

        A decade has one row for each of its days, so a window holds days, not records.
        """
        folders = [f"{self.root}/{n}" for n in paths.list_names(self.spark, self.root) if paths.is_complete(self.spark, f"{self.root}/{n}")]
        if not folders:
            return self.spark.createDataFrame([], GROWTH_SCHEMA).select("load_day", "decade", F.lit(0).cast("bigint").alias("words_est"))
        days = self.spark.read.schema(GROWTH_SCHEMA).parquet(*folders).groupBy("load_day", "decade").agg(F.hll_union_agg("words").alias("words"))
        so_far = Window.partitionBy("decade").orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return days.select("load_day", "decade", F.hll_sketch_estimate(F.hll_union_agg("words").over(so_far)).alias("words_est"))
