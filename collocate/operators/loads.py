"""The load log: redelivered records, validation with reasons, and kept bigrams from loads.

Copies of a record share ``rec_id`` and are identical in every column, so every row-level test
gives the same answer for all copies. Filters and projections therefore run before the
de-duplication, which then shuffles only the narrow rows that survive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.functions import records as R
from collocate.operators import cleaning

LOAD_REASONS = ("ngram_null", "year_null", "count_null", "count_not_positive", "tokens")


def dedup_loads(loads: DataFrame) -> DataFrame:
    """One row per ``rec_id`` (copies are identical, so any copy is the record)."""
    return loads.dropDuplicates(["rec_id"])


def load_reason(ngram: Column | str = "ngram", year: Column | str = "year",
                match_count: Column | str = "match_count") -> Column:
    """The first failing check of a load record, or NULL when it can enter counting.

    The ngram, trailing spaces removed, must split on single spaces into exactly two
    non-empty tokens. Word length, symbols and stop words are not checked here.
    """
    g = F.col(ngram) if isinstance(ngram, str) else ngram
    y = F.col(year) if isinstance(year, str) else year
    c = F.col(match_count) if isinstance(match_count, str) else match_count
    toks = R.ngram_tokens(g)
    two_tokens = (F.size(toks) == 2) & (F.get(toks, 0) != "") & (F.get(toks, 1) != "")
    return (F.when(g.isNull(), F.lit("ngram_null"))
            .when(y.isNull(), F.lit("year_null"))
            .when(c.isNull(), F.lit("count_null"))
            .when(c <= 0, F.lit("count_not_positive"))
            .when(~two_tokens, F.lit("tokens")))


def invalid_loads(loads: DataFrame) -> DataFrame:
    """``rec_id, corpus, shard, reason`` of each invalid record, once per record."""
    flagged = loads.select("rec_id", "corpus", "shard", load_reason().alias("reason"))
    return dedup_loads(flagged.where(F.col("reason").isNotNull()))


def load_bigrams(loads: DataFrame, corpus: str = "eng-all",
                 stop_list: str | Iterable[str] = "eng") -> DataFrame:
    """Kept records of one corpus of the load log as ``decade, w1, w2, match_count``.

    Kept: non-NULL ngram, year and count, count above 0, and the word rules of the line
    corpora (two tokens, length, symbols, stop list). Each ``rec_id`` counts once.
    """
    typed = loads.where((F.col("corpus") == corpus) & F.col("year").isNotNull()
                        & F.col("match_count").isNotNull() & (F.col("match_count") > 0)
                        & F.col("ngram").isNotNull())
    kept = cleaning.word_rules(typed.select("rec_id", "ngram", "year", "match_count"), stop_list)
    once = dedup_loads(kept.select("rec_id", "w1", "w2", "year", "match_count"))
    return cleaning.decade_bucket(once).select("decade", "w1", "w2", "match_count")


def shard_audit(loads: DataFrame) -> DataFrame:
    """Per shard: rows, distinct records, redeliveries, invalid records and the load time range.

    Two partial aggregates: first per ``(shard, rec_id)``, then per shard.
    """
    per_record = loads.groupBy("shard", "rec_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(load_reason().isNotNull().cast("int")).alias("invalid"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return per_record.groupBy("shard").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).alias("redelivered"),
        F.sum("invalid").cast("bigint").alias("invalid"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"))
