"""Word-level views of the kept records: frequencies, vocabulary sizes, spelling variants.

Each starts by stacking the two positions of a record into ``(decade, word, occurrences)`` rows
and aggregating, so partial sums are combined before any shuffle, whatever word dominates.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def word_positions(bigrams: DataFrame) -> DataFrame:
    """``(decade, word, position, match_count)``: each record once per position."""
    return bigrams.select("decade", F.explode(F.array(
        F.struct(F.col("w1").alias("word"), F.lit(1).alias("position")),
        F.struct(F.col("w2").alias("word"), F.lit(2).alias("position")))).alias("p"),
        "match_count").select("decade", "p.word", "p.position", "match_count")


def word_frequency(bigrams: DataFrame) -> DataFrame:
    """Occurrences of each word per decade in either position: ``c1 + c2``."""
    return word_positions(bigrams).groupBy("decade", "word").agg(F.sum("match_count").alias("occurrences"))


def vocabulary_sizes(bigrams: DataFrame) -> DataFrame:
    """Distinct first words, second words, words and pairs per decade.

    Records are reduced to distinct pairs before these are spread into ``(decade, kind, value)``
    rows; no per-decade task holds a whole decade's vocabulary.
    """
    kinds = F.explode(F.array(
        F.struct(F.lit("first_words").alias("kind"), F.col("w1").alias("value")),
        F.struct(F.lit("second_words").alias("kind"), F.col("w2").alias("value")),
        F.struct(F.lit("words").alias("kind"), F.col("w1").alias("value")),
        F.struct(F.lit("words").alias("kind"), F.col("w2").alias("value")),
        F.struct(F.lit("pairs").alias("kind"), F.concat_ws("\t", "w1", "w2").alias("value"))))
    pairs = bigrams.select("decade", "w1", "w2").distinct()
    distinct = pairs.select("decade", kinds.alias("k")).select("decade", "k.kind", "k.value").distinct()
    counted = distinct.groupBy("decade").pivot("kind", ["first_words", "second_words", "words", "pairs"]) \
        .agg(F.count(F.lit(1)))
    return counted.select("decade", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ["first_words", "second_words", "words", "pairs"]])


def case_variants(bigrams: DataFrame) -> DataFrame:
    """Per decade, lower-cased forms shared by two or more distinct words, with their occurrences."""
    words = word_frequency(bigrams)
    return (words.groupBy("decade", F.lower("word").alias("folded"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("occurrences").alias("occurrences"))
            .where(F.col("variants") >= 2))


@F.pandas_udf(T.StringType())
def nfc(words: pd.Series) -> pd.Series:
    """Unicode NFC form (Arrow-batched; applied to distinct non-ASCII words only)."""
    return words.map(lambda w: unicodedata.normalize("NFC", w))


def unicode_variants(bigrams: DataFrame) -> DataFrame:
    """NFC forms shared by two or more distinct words, across all decades; case is kept.

    ASCII text is already in NFC, so only the distinct non-ASCII words go through Python. The
    distinct words are checkpointed, so the records are read once.
    """
    words = word_positions(bigrams).select("word").distinct().checkpoint()
    ascii_only = F.col("word").rlike(r"^[\x00-\x7F]*$")
    forms = words.where(ascii_only).select("word", F.col("word").alias("nfc")).unionByName(
        words.where(~ascii_only).select("word", nfc("word").alias("nfc")))
    return forms.groupBy("nfc").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
