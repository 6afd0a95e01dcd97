"""Queries over the load log: de-duplication, validation, shard audit, the job and daily merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collocate.operators import loads as L
from collocate.plans.changes import report_changes
from collocate.plans.job import CollocationJob
from collocate.plans.merge import kept_load_records, merge_daily
from collocate.queries.common import loads as read_loads
from collocate.queries.records import SYMBOL_CLASS_SQL, _sql_list
from collocate.queries.scores import scores_cte
from collocate.functions.vocab import stop_words
from collocate.sources import paths, staging

# -- reference SQL -------------------------------------------------------------------------

LOAD_DEDUP_SQL = """
SELECT DISTINCT rec_id, corpus, shard, ngram, year, match_count, page_count, volume_count, loaded_at
FROM gram_loads"""

_REASON_SQL = """
CASE WHEN ngram IS NULL THEN 'ngram_null' WHEN year IS NULL THEN 'year_null'
     WHEN match_count IS NULL THEN 'count_null' WHEN match_count <= 0 THEN 'count_not_positive'
     WHEN len(string_split(rtrim(ngram, ' '), ' ')) <> 2
       OR string_split(rtrim(ngram, ' '), ' ')[1] = '' OR string_split(rtrim(ngram, ' '), ' ')[2] = ''
       THEN 'tokens' END"""

STREAMING_INVALID_LOAD_COUNTS_SQL = f"""
SELECT shard, reason, count(*) AS records FROM (
  SELECT DISTINCT rec_id, shard, {_REASON_SQL} AS reason FROM gram_loads) WHERE reason IS NOT NULL
GROUP BY shard, reason"""

LOAD_VALIDATION_QUARANTINE_SQL = f"""
SELECT DISTINCT rec_id, corpus, {_REASON_SQL} AS reason FROM gram_loads
WHERE {_REASON_SQL} IS NOT NULL"""

SHARD_LOAD_AUDIT_SQL = f"""
SELECT shard, count(*) AS rows, count(DISTINCT rec_id) AS records,
       count(*) - count(DISTINCT rec_id) AS redelivered,
       count(DISTINCT CASE WHEN {_REASON_SQL} IS NOT NULL THEN rec_id END) AS invalid,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM gram_loads GROUP BY shard"""

_STOP = _sql_list(stop_words("eng"))

KEPT_LOADS_SQL = f"""
SELECT rec_id, decade, w1, w2, match_count FROM (
  SELECT DISTINCT rec_id, year - year % 10 AS decade, toks[1] AS w1, toks[2] AS w2, match_count
  FROM (SELECT *, string_split(rtrim(ngram, ' '), ' ') AS toks FROM gram_loads
        WHERE corpus = 'eng-all' AND ngram IS NOT NULL AND year IS NOT NULL
          AND match_count IS NOT NULL AND match_count > 0)
  WHERE len(toks) = 2
)
WHERE (length(w1) > 1 OR strlen(w1) = 4) AND (length(w2) > 1 OR strlen(w2) = 4)
  AND NOT regexp_matches(w1, '{SYMBOL_CLASS_SQL}') AND NOT regexp_matches(w2, '{SYMBOL_CLASS_SQL}')
  AND lower(w1) NOT IN ({_STOP}) AND lower(w2) NOT IN ({_STOP})"""

_LOADS = scores_cte(KEPT_LOADS_SQL)
EXTRACT_COLLOCATIONS_FROM_LOADS_SQL = f"WITH {_LOADS} SELECT decade, w1, w2, npmi, pos FROM ranked"
INCREMENTAL_PAIR_COUNT_MERGE_SQL = f"WITH {_LOADS} SELECT decade, w1, w2, c12 FROM pairs"


# -- queries -------------------------------------------------------------------------------

def load_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log with redelivered copies collapsed to one row per record id."""
    return L.dedup_loads(read_loads(spark, data_dir))


def load_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records that cannot enter counting, with the first failing check, saved as a table."""
    bad = L.invalid_loads(read_loads(spark, data_dir)).select("rec_id", "corpus", "reason")
    return staging.stage(bad, paths.new_run_folder(spark, "load-quarantine") + "/invalid_records")


def shard_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records, redeliveries, invalid records and load time range per shard."""
    return L.shard_audit(read_loads(spark, data_dir))


def extract_collocations_from_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole English job over the load log, each record counted once; report written."""
    bigrams = L.load_bigrams(read_loads(spark, data_dir), "eng-all", "eng")
    return CollocationJob(bigrams, paths.new_run_folder(spark, "loads-collocations")).run()


def heb_collocations_from_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole Hebrew job over the load log, each record counted once; report written."""
    bigrams = L.load_bigrams(read_loads(spark, data_dir), "heb-all", "heb")
    return CollocationJob(bigrams, paths.new_run_folder(spark, "heb-loads-collocations")).run()


def daily_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English pairs that become or stop being collocations with each day's loads."""
    return report_changes(kept_load_records(read_loads(spark, data_dir)), paths.new_run_folder(spark, "report-changes"))


def incremental_pair_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """English pair counts built by merging the load log one UTC day at a time."""
    return merge_daily(spark, read_loads(spark, data_dir), paths.new_run_folder(spark, "pair-count-store"))
