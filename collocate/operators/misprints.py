"""Words one character apart: likely misprints, and collocations that only changed their spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.functions.scores import order_key

# How many times as frequent the intended word is.
RATIO = 100


def _gaps(word: str) -> Column:
    """One row for each hash of the word itself and of the word without one of its characters.

    Two words one character apart have such a string in common. Hashes keep the rows short for
    words of thousands of characters.
    """
    size = F.length(word)
    return F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0), size), lambda i: F.xxhash64(
        F.concat(F.substring(F.col(word), F.lit(1), i), F.substring(F.col(word), i + 2, size))))))


def _shortened(words: DataFrame, name: str) -> DataFrame:
    """``gap`` and the word, as a struct that sorts frequent words first."""
    return words.select(F.struct((-F.col("occurrences")).alias("less"), "word").alias(name), _gaps("word").alias("gap"))


def likely_misprints(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, occurrences, correction, correction_occurrences`` of every likely misprint.

    ``words`` has one row per ``word`` with its ``occurrences``. A word is a likely misprint of
    another if that has at least ``ratio`` times its occurrences and results from inserting,
    deleting or replacing one character, unless both differ in letter case only. The correction
    is the most frequent such word, then the first in code-point order. Words with a digit and
    empty words take no part.

    Only words frequent enough to correct the rarest one are compared with others.
    """
    words = words.where((F.col("word") != "") & ~F.col("word").rlike("[0-9]")).select("word", "occurrences")
    rarest = words.agg(F.min("occurrences").alias("rarest"))
    frequent = words.join(F.broadcast(rarest)).where(F.col("occurrences") >= ratio * F.col("rarest"))
    wrong, right = F.col("wrong"), F.col("right")
    pairs = _shortened(words, "wrong").join(_shortened(frequent, "right"), "gap") \
        .where((right["less"] <= ratio * wrong["less"]) & (F.levenshtein(wrong["word"], right["word"], 1) == 1)
               & (F.lower(wrong["word"]) != F.lower(right["word"])))
    best = pairs.groupBy("wrong").agg(F.min("right").alias("right"))
    return best.select(wrong["word"].alias("word"), (-wrong["less"]).alias("occurrences"),
                       right["word"].alias("correction"), (-right["less"]).alias("correction_occurrences"))


def respelled_collocations(found: DataFrame) -> DataFrame:
    """``decade, w1, w2, npmi, earlier_w1, earlier_w2, earlier_npmi`` of collocations with a new spelling.

    ``found`` holds the collocations ``decade, w1, w2, npmi``, each once. A collocation is respelled
    if it was none in the decade before, but one was then that has the same word in one place and,
    in the other, a word that differs by one inserted, deleted or replaced character. Of several
    the one with the highest score counts, then the first in code-point order.
    """
    found = found.select("decade", "w1", "w2", "npmi")
    earlier = found.withColumn("decade", F.col("decade") + 10)
    new = found.join(earlier, ["decade", "w1", "w2"], "left_anti")

    def spellings(pairs: DataFrame, name: str) -> DataFrame:
        """Each pair twice: once for each word that may be spelled otherwise, beside the other."""
        places = F.explode(F.array(F.struct(F.lit(1).alias("place"), F.col("w1").alias("word"), F.col("w2").alias("other")),
                                   F.struct(F.lit(2).alias("place"), F.col("w2").alias("word"), F.col("w1").alias("other"))))
        placed = pairs.select("decade", F.struct(-order_key(), "w1", "w2", "npmi").alias(name), places.alias("p")).select("decade", name, "p.*")
        return placed.select("decade", "place", "other", F.col("word").alias(f"{name}_word"), name, _gaps("word").alias("gap"))

    near = spellings(new, "now").join(spellings(earlier, "before"), ["decade", "place", "other", "gap"]) \
        .where(F.levenshtein("now_word", "before_word", 1) == 1)
    best = near.groupBy("decade", "now").agg(F.min("before").alias("before"))
    return best.select("decade", "now.w1", "now.w2", "now.npmi", F.col("before.w1").alias("earlier_w1"),
                       F.col("before.w2").alias("earlier_w2"), F.col("before.npmi").alias("earlier_npmi"))
