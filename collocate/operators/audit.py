"""Audits of the record rules: what each rule drops, which stop words hit, yearly volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions import records as R


def rule_drop_totals(verdicts: DataFrame) -> DataFrame:
    """Records and occurrences per ``lang``, decade and verdict.

    ``verdicts`` comes from ``cleaning.record_verdicts`` with a ``lang`` column. The decade is
    NULL when the year does not parse; occurrences are NULL for malformed lines, whose count
    may not parse either.
    """
    occ = F.when(F.col("verdict") != "malformed", F.col("match_count"))
    return (verdicts.withColumn("decade", R.decade_of("year"))
            .groupBy("lang", "decade", "verdict")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(occ).alias("occurrences")))


def stopword_hits(verdicts: DataFrame, stop_list: str) -> DataFrame:
    """Per decade and stop word: records passing every rule but the stop list that hold it.

    A record with two different stop words counts for both; the same word twice counts once.
    """
    words = list(R.stop_list_words(stop_list))
    candidates = verdicts.where(F.col("verdict").isin("keep", "stopword"))
    hits = F.array_distinct(F.filter(F.array(F.lower("w1"), F.lower("w2")),
                                     lambda w: w.isin(words)))
    return (candidates.select(R.decade_of("year").alias("decade"), "match_count",
                              F.explode(hits).alias("stop_word"))
            .groupBy("decade", "stop_word")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("match_count").alias("occurrences")))


def yearly_totals(ngrams: DataFrame) -> DataFrame:
    """Records and occurrences per year of parsed records (no word rules)."""
    return ngrams.groupBy("year").agg(F.count(F.lit(1)).alias("records"),
                                      F.sum("match_count").alias("occurrences"))
