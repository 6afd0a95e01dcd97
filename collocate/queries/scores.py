"""Counting and scoring queries over a line corpus: pair counts, word totals, NPMI, collocations.

Queries that need only sums (pair and word counts, decade totals) are single aggregates over
the kept records. Queries that need the decade total ``n`` or the NPMI sum run the staged job
(``CollocationJob``), which writes its step tables and broadcasts per-decade values only after
checking how many decades there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import cleaning, counts, ordering, scoring
from collocate.queries.common import corpus_job, corpus_lines
from collocate.queries.records import KEPT_ENG_SQL, KEPT_HEB_SQL

TOP_K = 20


# -- reference SQL -------------------------------------------------------------------------

def scores_cte(kept_sql: str, min_npmi: float = 0.5, min_rel_npmi: float = 0.2) -> str:
    """CTEs kept, pairs, stats, scores, colls and ranked over the kept-records SQL."""
    return f"""
    kept AS ({kept_sql}),
    pairs AS (SELECT decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12
              FROM kept GROUP BY decade, w1, w2),
    c1t AS (SELECT decade, w1, CAST(sum(c12) AS BIGINT) AS c1 FROM pairs GROUP BY decade, w1),
    c2t AS (SELECT decade, w2, CAST(sum(c12) AS BIGINT) AS c2 FROM pairs GROUP BY decade, w2),
    tot AS (SELECT decade, CAST(sum(c12) AS BIGINT) AS n, count(*) AS npairs FROM pairs GROUP BY decade),
    stats AS (SELECT p.decade, p.w1, p.w2, p.c12, a.c1, b.c2, t.n
              FROM pairs p JOIN c1t a ON p.decade = a.decade AND p.w1 = a.w1
              JOIN c2t b ON p.decade = b.decade AND p.w2 = b.w2
              JOIN tot t ON p.decade = t.decade),
    scored AS (SELECT *, ln(c12) + ln(n) - ln(c1) - ln(c2) AS pmi,
                      CASE WHEN c12 <> n THEN (ln(c12) + ln(n) - ln(c1) - ln(c2)) / (ln(n) - ln(c12)) END AS npmi
               FROM stats),
    sums AS (SELECT decade, sum(npmi) AS npmi_sum FROM scored GROUP BY decade),
    scores AS (SELECT s.*, m.npmi_sum,
                      CASE WHEN s.npmi IS NOT NULL AND abs(m.npmi_sum) >= 1e-12 THEN s.npmi / m.npmi_sum END AS rel_npmi
               FROM scored s JOIN sums m ON s.decade = m.decade),
    colls AS (SELECT decade, w1, w2, npmi FROM scores
              WHERE coalesce(npmi >= {min_npmi}, false) OR coalesce(rel_npmi >= {min_rel_npmi}, false)),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS pos
               FROM colls)"""


ENG = scores_cte(KEPT_ENG_SQL)
HEB = scores_cte(KEPT_HEB_SQL)

PAIR_COUNTS_SQL = f"WITH {ENG} SELECT decade, w1, w2, c12 FROM pairs"
FIRST_WORD_COUNTS_SQL = f"WITH {ENG} SELECT decade, w1, c1 FROM c1t"
SECOND_WORD_COUNTS_SQL = f"WITH {ENG} SELECT decade, w2, c2 FROM c2t"
DECADE_TOTALS_SQL = f"WITH {ENG} SELECT decade, n FROM tot"
PAIR_STATISTICS_SQL = f"WITH {ENG} SELECT decade, w1, w2, c12, c1, c2, n FROM stats"
PMI_SCORES_SQL = f"WITH {ENG} SELECT decade, w1, w2, pmi FROM scored"
NPMI_SCORES_SQL = f"WITH {ENG} SELECT decade, w1, w2, npmi FROM scored"
DECADE_NPMI_SUM_SQL = f"WITH {ENG} SELECT decade, npmi_sum FROM sums"
RELATIVE_NPMI_SCORES_SQL = f"WITH {ENG} SELECT decade, w1, w2, npmi, npmi_sum, rel_npmi FROM scores"
COLLOCATION_FILTER_SQL = f"WITH {ENG} SELECT decade, w1, w2, npmi FROM colls"
EXTRACT_COLLOCATIONS_ENG_SQL = f"WITH {ENG} SELECT decade, w1, w2, npmi, pos FROM ranked"
EXTRACT_COLLOCATIONS_HEB_SQL = f"WITH {HEB} SELECT decade, w1, w2, npmi, pos FROM ranked"
ORDER_COLLOCATIONS_SQL = EXTRACT_COLLOCATIONS_ENG_SQL
DISTINCT_SCORES_SQL = f"""WITH {ENG}
SELECT decade, w1, w2, npmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade, round(npmi, 9) ORDER BY w1, w2) AS k FROM colls
) WHERE k = 1"""
DECADE_SUMMARY_SQL = f"""WITH {ENG}
SELECT t.decade, t.npairs AS pairs, t.n, m.npmi_sum, coalesce(c.k, 0) AS collocations
FROM tot t JOIN sums m ON t.decade = m.decade
LEFT JOIN (SELECT decade, count(*) AS k FROM colls GROUP BY decade) c ON t.decade = c.decade"""
TOP_COLLOCATIONS_PER_DECADE_SQL = f"WITH {ENG} SELECT decade, pos, w1, w2, npmi FROM ranked WHERE pos <= {TOP_K}"
COLLOCATIONS_BOTH_LANGUAGES_SQL = f"""
SELECT * FROM (WITH {ENG} SELECT 'eng' AS lang, decade, w1, w2, npmi FROM colls)
UNION ALL
SELECT * FROM (WITH {HEB} SELECT 'heb' AS lang, decade, w1, w2, npmi FROM colls)"""


# -- queries: single aggregates --------------------------------------------------------------

def _eng_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.kept_bigrams(corpus_lines(spark, data_dir, "eng"), "eng")


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c12`` per ordered, case-sensitive English pair and decade."""
    return counts.pair_counts(_eng_bigrams(spark, data_dir))


def first_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c1`` per English first word and decade (one partial aggregate over the records)."""
    bigrams = _eng_bigrams(spark, data_dir)
    return bigrams.groupBy("decade", "w1").agg(F.sum("match_count").alias("c1"))


def second_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c2`` per English second word and decade."""
    bigrams = _eng_bigrams(spark, data_dir)
    return bigrams.groupBy("decade", "w2").agg(F.sum("match_count").alias("c2"))


def decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n``, the kept English bigram occurrences of each decade."""
    bigrams = _eng_bigrams(spark, data_dir)
    return bigrams.groupBy("decade").agg(F.sum("match_count").alias("n"))


# -- queries: the staged job -------------------------------------------------------------------

def pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English pair with ``c12``, ``c1``, ``c2`` and its decade's ``n``."""
    return corpus_job(spark, data_dir, "eng").stats()


def pmi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMI of every English pair of each decade."""
    return corpus_job(spark, data_dir, "eng").scores().select("decade", "w1", "w2", "pmi")


def npmi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized PMI of every English pair of each decade (NULL when ``c12 = n``)."""
    return corpus_job(spark, data_dir, "eng").scores().select("decade", "w1", "w2", "npmi")


def decade_npmi_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English NPMI sum of each decade, once per distinct pair, before any threshold."""
    scores = corpus_job(spark, data_dir, "eng").scores()
    return scoring.decade_npmi_sum(scores)


def relative_npmi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English score table: ``npmi``, the decade's ``npmi_sum`` and ``rel_npmi``."""
    return corpus_job(spark, data_dir, "eng").scores() \
        .select("decade", "w1", "w2", "npmi", "npmi_sum", "rel_npmi")


def collocation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """English pairs meeting NPMI >= 0.5 or relative NPMI >= 0.2, unordered."""
    return corpus_job(spark, data_dir, "eng").collocation_set()


def extract_collocations_eng(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on the English corpus, report written; collocations with ``pos``."""
    return corpus_job(spark, data_dir, "eng").run()


def extract_collocations_heb(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on the Hebrew corpus, report written; collocations with ``pos``."""
    return corpus_job(spark, data_dir, "heb").run()


def order_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """English collocations numbered per decade by rounded NPMI descending, then the words."""
    return corpus_job(spark, data_dir, "eng").collocations()


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One English collocation per decade and rounded score, the smallest pair of each tie."""
    return scoring.distinct_scores(corpus_job(spark, data_dir, "eng").collocation_set())


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: scored pairs, ``n``, the NPMI sum and the number of collocations."""
    job = corpus_job(spark, data_dir, "eng")
    sums = scoring.decade_npmi_sum(job.scores())
    colls = job.collocation_set().groupBy("decade").agg(F.count(F.lit(1)).alias("collocations"))
    return (job.totals().join(sums, "decade").join(colls, "decade", "left")
            .select("decade", "pairs", "n", "npmi_sum",
                    F.coalesce("collocations", F.lit(0)).alias("collocations")))


def top_collocations_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-scoring English collocations of each decade."""
    colls = corpus_job(spark, data_dir, "eng").collocation_set()
    top = ordering.top_k(colls, "decade", ordering.report_order(), TOP_K)
    return top.select("decade", "pos", "w1", "w2", "npmi")


def collocations_both_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """English and Hebrew collocations in one table, each language scored on its own."""
    parts = [corpus_job(spark, data_dir, lang).collocation_set()
             .select(F.lit(lang).alias("lang"), "decade", "w1", "w2", "npmi")
             for lang in ("eng", "heb")]
    return parts[0].unionByName(parts[1])
