"""Other measures of association than NPMI, and how well each agrees with human judgments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collocate.functions import scores as S
from collocate.operators.joins import checked_broadcast

PAIR = ["lang", "w1", "w2"]


def expected() -> Column:
    """Occurrences of the pair if its words were independent."""
    return F.col("c1").cast("double") * F.col("c2") / F.col("n")


def t_score() -> Column:
    return (F.col("c12") - expected()) / F.sqrt("c12")


def log_dice() -> Column:
    return 14 + F.log2(2 * F.col("c12") / (F.col("c1") + F.col("c2")))


def log_likelihood() -> Column:
    """Twice the log-likelihood ratio of the pair's 2 x 2 table, negative for pairs rarer than expected."""
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))

    def cell(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count * n / (row * column))).otherwise(0.0)

    total = 2 * (cell(c12, c1, c2) + cell(c1 - c12, c1, n - c2) + cell(c2 - c12, n - c1, c2) + cell(n - c1 - c2 + c12, n - c1, n - c2))
    return F.when(c12 < expected(), -total).otherwise(total)


MEASURES = {"npmi": S.npmi, "t_score": t_score, "log_dice": log_dice, "log_likelihood": log_likelihood}


def best_measures(judged: DataFrame, stats: DataFrame) -> DataFrame:
    """``lang, w1, w2, label, measure, score``: each judged pair's greatest value of each measure.

    ``stats`` holds ``lang, decade, w1, w2, c12, c1, c2, n``. Scores are rounded to 9 places and null
    for pairs without one. Judged pairs are a labelled sample and broadcast if they are few enough.
    """
    few, _ = checked_broadcast(judged.select(*PAIR))
    found = stats.join(few, PAIR, "left_semi").groupBy(*PAIR).agg(*[F.round(F.max(score()), 9).alias(name) for name, score in MEASURES.items()])
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("score")) for name in MEASURES]))
    return judged.join(found, PAIR, "left").select(*PAIR, "label", values.alias("value")).select(*PAIR, "label", "value.*")


def roc_areas(scored: DataFrame) -> DataFrame:
    """``lang, measure, roc_area``: how often a pair labelled 1 scores above one labelled 0.

    Ties count half, and pairs without a score tie below all others. Languages that lack either
    label have no row. Equal scores are counted first, so a window holds distinct scores of the sample.
    """
    counts = scored.groupBy("lang", "measure", "score").agg(F.count_if(F.col("label") == 1).alias("yes"), F.count_if(F.col("label") == 0).alias("no"))
    lower = Window.partitionBy("lang", "measure").orderBy(F.asc_nulls_first("score")).rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("yes") * (F.coalesce(F.sum("no").over(lower), F.lit(0)) + F.col("no") / 2)
    return counts.withColumn("wins", wins).groupBy("lang", "measure") \
        .agg(F.try_divide(F.sum("wins"), F.sum("yes") * F.sum("no")).alias("roc_area")).where(F.col("roc_area").isNotNull())
