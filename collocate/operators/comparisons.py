"""Comparisons of a corpus with others: a decade's typical words, and a corpus with its load log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import checked_broadcast
from collocate.operators.ordering import top_k


def decade_keywords(frequencies: DataFrame, k: int = 20) -> DataFrame:
    """``decade, word, pos, keyness``: the ``k`` words most typical of each decade.

    ``frequencies`` holds ``decade, word, occurrences``. Keyness is twice the log-likelihood ratio
    of a word's share in the decade against its share in all other decades together; only words
    with a larger share take part. Ranks go by keyness rounded to 3 places, then by word.
    """
    totals = frequencies.groupBy("decade").agg(F.sum("occurrences").alias("total"))
    everything = totals.agg(F.sum("total").alias("corpus"))
    per_decade, _ = checked_broadcast(totals.join(F.broadcast(everything)))
    words = frequencies.groupBy("word").agg(F.sum("occurrences").alias("everywhere"))
    rows = frequencies.join(words, "word").join(per_decade, "decade")

    a, both = F.col("occurrences").cast("double"), F.col("everywhere").cast("double")
    here, corpus = F.col("total").cast("double"), F.col("corpus").cast("double")
    b, others = both - a, corpus - here
    # Occurrences against those expected if the word had the same share everywhere.
    rest = F.when(b > 0, b * F.log(b / (others * both / corpus))).otherwise(0.0)
    keyness = 2 * (a * F.log(a / (here * both / corpus)) + rest)
    typical = rows.where((others > 0) & (a / here > b / others)).select("decade", "word", keyness.alias("keyness"))
    order = [F.round("keyness", 3).desc(), F.col("word").asc()]
    return top_k(typical, "decade", order, k, bucket_by=("word",)).select("decade", "word", "pos", "keyness")


def reconcile(corpus: DataFrame, loads: DataFrame) -> DataFrame:
    """``ngram, year, corpus_count, loads_count, status`` where two sets of records disagree.

    Both hold ``ngram, year, match_count``. Trailing spaces of ngrams do not count, and counts add
    up per ngram and year. ``status`` says which side lacks the record, or that the sums differ.
    Both sides go through one aggregation, without a join.
    """
    sides = {"corpus_count": corpus, "loads_count": loads}
    rows = None
    for name, records in sides.items():
        mine = records.select(F.rtrim("ngram").alias("ngram"), "year", *[F.col("match_count").alias(c) if c == name else F.lit(None).cast("bigint").alias(c) for c in sides])
        rows = mine if rows is None else rows.unionByName(mine)
    sums = rows.groupBy("ngram", "year").agg(*[F.sum(c).alias(c) for c in sides])
    status = F.when(F.col("loads_count").isNull(), "missing_in_loads").when(F.col("corpus_count").isNull(), "missing_in_corpus").otherwise("different")
    return sums.where(~F.col("corpus_count").eqNullSafe(F.col("loads_count"))).select("ngram", "year", *sides, status.alias("status"))
