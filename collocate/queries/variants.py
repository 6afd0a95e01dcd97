"""Variants of the English job, its report, its restartable form and its step-table round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import cleaning
from collocate.plans.convert import convert_corpus, read_typed
from collocate.plans.job import CollocationJob
from collocate.queries.common import corpus_job, corpus_lines
from collocate.queries.records import KEPT_ENG_SQL
from collocate.queries.scores import EXTRACT_COLLOCATIONS_ENG_SQL, scores_cte
from collocate.sources import paths, report, staging

# -- reference SQL -------------------------------------------------------------------------

_BY_YEAR = scores_cte(f"SELECT rec_key, w1, w2, match_count, year AS decade FROM ({KEPT_ENG_SQL})")
EXTRACT_COLLOCATIONS_BY_YEAR_SQL = f"WITH {_BY_YEAR} SELECT decade AS year, w1, w2, npmi FROM colls"

_FOLDED = scores_cte(f"SELECT rec_key, lower(w1) AS w1, lower(w2) AS w2, match_count, decade FROM ({KEPT_ENG_SQL})")
EXTRACT_COLLOCATIONS_CASE_FOLDED_SQL = f"WITH {_FOLDED} SELECT decade, w1, w2, npmi FROM colls"

RESUME_STAGED_COLLOCATIONS_SQL = EXTRACT_COLLOCATIONS_ENG_SQL
EXTRACT_COLLOCATIONS_FROM_TYPED_SQL = EXTRACT_COLLOCATIONS_ENG_SQL

CONVERT_CORPUS_TO_PARQUET_SQL = """
SELECT rec_key, f[1] AS ngram, TRY_CAST(f[2] AS INTEGER) AS year, TRY_CAST(f[3] AS BIGINT) AS match_count,
       TRY_CAST(f[2] AS INTEGER) - TRY_CAST(f[2] AS INTEGER) % 10 AS decade
FROM (SELECT rec_key, string_split(line, chr(9)) AS f FROM eng_gram_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) > 0"""


# -- queries -------------------------------------------------------------------------------

def extract_collocations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English job with single years as periods: counts, sums and thresholds per year."""
    kept = cleaning.kept_records(corpus_lines(spark, data_dir, "eng"), "eng")
    job = CollocationJob(kept.select("year", "w1", "w2", "match_count"),
                         paths.new_run_folder(spark, "eng-by-year"), period="year")
    return job.collocation_set()


def extract_collocations_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English job with words lower-cased after the record rules, so case variants add up."""
    kept = cleaning.kept_bigrams(corpus_lines(spark, data_dir, "eng"), "eng")
    folded = kept.select("decade", F.lower("w1").alias("w1"), F.lower("w2").alias("w2"), "match_count")
    return CollocationJob(folded, paths.new_run_folder(spark, "eng-case-folded")).collocation_set()


def resume_staged_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English job in restartable mode: complete step tables are reused on a rerun."""
    bigrams = cleaning.kept_bigrams(corpus_lines(spark, data_dir, "eng"), "eng")
    return CollocationJob(bigrams, paths.new_run_folder(spark, "eng-staged"), resume=True).run()


def collocation_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English report written as text, one folder per decade; its lines with their position."""
    job = corpus_job(spark, data_dir, "eng")
    job.write_report()
    return report.report_lines(job.collocations())


def collocation_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English report written as text, then read back from its files as typed rows."""
    return report.read_report(spark, corpus_job(spark, data_dir, "eng").write_report())


def convert_corpus_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English line corpus converted to a typed table by decade; unparsable lines quarantined."""
    typed, _ = convert_corpus(corpus_lines(spark, data_dir, "eng"), paths.new_run_folder(spark, "eng-typed"))
    return read_typed(spark, typed)


def extract_collocations_from_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English job run from the typed table of a one-time conversion instead of raw lines.

    Conversion parses each line once and stores year and count as integers by decade; the job
    then applies only the word rules. The collocations equal those counted from the raw lines.
    """
    typed, _ = convert_corpus(corpus_lines(spark, data_dir, "eng"), paths.new_run_folder(spark, "eng-typed"))
    kept = cleaning.word_rules(read_typed(spark, typed), "eng")
    bigrams = kept.select("decade", "w1", "w2", "match_count")
    return CollocationJob(bigrams, paths.new_run_folder(spark, "eng-from-typed")).run()


def stage_tables_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English score table saved by decade and read back under its declared schema."""
    scores = corpus_job(spark, data_dir, "eng").scores() \
        .select("decade", "w1", "w2", "npmi", "npmi_sum", "rel_npmi")
    path = paths.new_run_folder(spark, "eng-scores") + "/scores"
    staging.save_table(scores, path, partition_by=["decade"])
    return staging.read_table(spark, path, staging.SCORES_SCHEMA)
