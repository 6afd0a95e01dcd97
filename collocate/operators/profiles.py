"""Word profiles: the collocates of a word in a decade, and how far they change between decades.

In a decade, a collocation ``(w1, w2)`` with a positive NPMI gives ``w1`` the entry
``(after, w2)`` and ``w2`` the entry ``(before, w1)``, both valued by the NPMI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores up to this count as zero: they carry no association.
MIN_VALUE = 1e-9


def profile_entries(collocations: DataFrame) -> DataFrame:
    """``decade, word, side, collocate, value``; a word paired with itself gets both entries."""
    entries = F.explode(F.array(
        F.struct(F.col("w1").alias("word"), F.lit("after").alias("side"), F.col("w2").alias("collocate")),
        F.struct(F.col("w2").alias("word"), F.lit("before").alias("side"), F.col("w1").alias("collocate"))))
    return collocations.where(F.col("npmi") > MIN_VALUE) \
        .select("decade", entries.alias("e"), F.col("npmi").alias("value")).select("decade", "e.*", "value")


def profile_similarity_to_previous_decade(collocations: DataFrame) -> DataFrame:
    """``decade, word, similarity``: cosine of a word's profile with its profile ten years before.

    Words without a profile in either decade give no row; profiles without a common entry give 0.
    Every entry is counted for its own decade and for the next one, so two aggregations compare
    all decades at once, without a join; the partial sums of a word with very many collocates are
    combined before the shuffle.
    """
    entries = profile_entries(collocations)
    nothing = F.lit(0.0)
    both = entries.withColumn("now", F.col("value")).withColumn("before", nothing).unionByName(
        entries.withColumn("decade", F.col("decade") + 10).withColumn("now", nothing)
        .withColumn("before", F.col("value")))
    paired = both.groupBy("decade", "word", "side", "collocate").agg(F.sum("now").alias("now"),
                                                                     F.sum("before").alias("before"))
    sums = paired.groupBy("decade", "word").agg(
        F.sum(F.col("now") * F.col("before")).alias("dot"), F.sum(F.col("now") * F.col("now")).alias("now"),
        F.sum(F.col("before") * F.col("before")).alias("before"))
    cosine = F.col("dot") / (F.sqrt("now") * F.sqrt("before"))
    return sums.where((F.col("now") > 0) & (F.col("before") > 0)) \
        .select("decade", "word", F.least(cosine, F.lit(1.0)).alias("similarity"))
