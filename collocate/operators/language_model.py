"""A smoothed model of the next word, by absolute discounting with continuation counts.

Every seen pair gives up a fixed part of its count. A first word's ``backoff`` is the share given
up by its pairs; it is spread over all second words by ``continuation``, the share of distinct
pairs that a word ends. Unseen pairs get that share alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import checked_broadcast, join_group_totals
from collocate.sources import staging

DISCOUNT = 0.75


class BigramModel:
    """The model of ``bigrams`` (``w1, w2, match_count``), with its tables under ``out_dir``.

    Records add up per pair first; word totals come from the pairs. Words with very many pairs
    are split over several tasks where totals are attached.
    """

    def __init__(self, bigrams: DataFrame, out_dir: str, discount: float = DISCOUNT):
        self.discount = discount
        self.pairs = staging.stage(bigrams.groupBy("w1", "w2").agg(F.sum("match_count").alias("c12")), f"{out_dir}/pairs")
        followers = F.count(F.lit(1))
        self.first_words = staging.stage(
            self.pairs.groupBy("w1").agg(F.sum("c12").alias("c1"), followers.alias("rows"))
            .select("w1", "c1", "rows", (F.lit(discount) * F.col("rows") / F.col("c1")).alias("backoff")), f"{out_dir}/first_words")
        ends = self.pairs.groupBy("w2").agg(F.count(F.lit(1)).alias("rows"))
        distinct, _ = checked_broadcast(self.pairs.agg(F.count(F.lit(1)).alias("pairs")))
        self.second_words = staging.stage(
            ends.join(distinct).select("w2", "rows", (F.col("rows") / F.col("pairs")).alias("continuation")), f"{out_dir}/second_words")

    def probabilities(self) -> DataFrame:
        """``w1, w2, probability`` of every pair in the corpus."""
        with_first = join_group_totals(self.pairs, self.first_words, ["w1"])
        both = join_group_totals(with_first, self.second_words, ["w2"])
        seen = (F.col("c12") - F.lit(self.discount)) / F.col("c1")
        return both.select("w1", "w2", (seen + F.col("backoff") * F.col("continuation")).alias("probability"))

    def score(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (``w1, w2``) with their ``probability``, seen or not.

        A pair whose first word begins nothing in the corpus gets the continuation share of its
        second word, and one whose second word ends nothing gets 0.
        """
        named = pairs.join(self.pairs, ["w1", "w2"], "left").join(self.first_words.drop("rows"), ["w1"], "left") \
            .join(self.second_words.drop("rows"), ["w2"], "left")
        seen = F.coalesce((F.col("c12") - F.lit(self.discount)) / F.col("c1"), F.lit(0.0))
        spread = F.coalesce("backoff", F.lit(1.0)) * F.coalesce("continuation", F.lit(0.0))
        return named.select(*pairs.columns, (seen + spread).alias("probability"))
