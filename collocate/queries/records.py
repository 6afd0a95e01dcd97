"""Record-level queries: parsing, the record rules, quarantines and audits of the line corpora.

All of them are narrow scans (no shuffle) except the audits' final aggregates. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the tables; the tests
compare each query with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.vocab import stop_words
from collocate.operators import cleaning
from collocate.operators.audit import rule_drop_totals as rule_drop_totals_op
from collocate.operators.audit import stopword_hits, yearly_totals as yearly_totals_op
from collocate.queries.common import corpus_lines
from collocate.sources import paths, staging


# -- reference SQL building blocks ---------------------------------------------------------

def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


# Banned symbols as an RE2 class: ASCII punctuation except the backslash, plus U+2022.
SYMBOL_CLASS_SQL = r"[\x21-\x2F\x3A-\x40\x5B\x5D-\x60\x7B-\x7E\x{2022}]"


def verdicts_sql(table: str, stop_list: str) -> str:
    """Every line of ``table`` with rec_key, year, match_count, w1, w2 and its verdict."""
    return f"""
    SELECT rec_key, line, year, match_count, w1, w2,
      CASE WHEN NOT (n_fields >= 3 AND year IS NOT NULL AND match_count IS NOT NULL
                     AND match_count > 0) THEN 'malformed'
           WHEN n_tokens <> 2 THEN 'tokens'
           WHEN NOT ((length(w1) > 1 OR strlen(w1) = 4) AND (length(w2) > 1 OR strlen(w2) = 4))
             THEN 'length'
           WHEN regexp_matches(w1, '{SYMBOL_CLASS_SQL}') OR regexp_matches(w2, '{SYMBOL_CLASS_SQL}')
             THEN 'symbol'
           WHEN lower(w1) IN ({_sql_list(stop_words(stop_list))})
             OR lower(w2) IN ({_sql_list(stop_words(stop_list))}) THEN 'stopword'
           ELSE 'keep' END AS verdict
    FROM (
      SELECT rec_key, line, n_fields, year, match_count, len(toks) AS n_tokens,
             CASE WHEN len(toks) = 2 THEN toks[1] END AS w1,
             CASE WHEN len(toks) = 2 THEN toks[2] END AS w2
      FROM (
        SELECT rec_key, line, len(f) AS n_fields,
          CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
          CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count,
          string_split(rtrim(f[1], ' '), ' ') AS toks
        FROM (SELECT rec_key, line, string_split(line, chr(9)) AS f FROM {table})
      )
    )"""


def kept_sql(table: str, stop_list: str) -> str:
    """Kept records of ``table``: rec_key, w1, w2, year, match_count, decade."""
    return f"""
    SELECT rec_key, w1, w2, year, match_count, year - year % 10 AS decade
    FROM ({verdicts_sql(table, stop_list)}) WHERE verdict = 'keep'"""


KEPT_ENG_SQL = kept_sql("eng_gram_lines", "eng")
KEPT_HEB_SQL = kept_sql("heb_gram_lines", "heb")


def _prefix_sql(table: str, stop_list: str, through: str) -> str:
    """Lines passing the rules up to and including ``through``."""
    order = ["malformed", "tokens", "length", "symbol", "stopword"]
    failing = order[: order.index(through) + 1]
    return f"""
    SELECT rec_key, w1, w2, year, match_count FROM ({verdicts_sql(table, stop_list)})
    WHERE verdict NOT IN ({_sql_list(failing)})"""


INGEST_NGRAMS_SQL = f"""
SELECT rec_key, f[1] AS ngram, TRY_CAST(f[2] AS INTEGER) AS year, TRY_CAST(f[3] AS BIGINT) AS match_count
FROM (SELECT rec_key, string_split(line, chr(9)) AS f FROM heb_gram_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) > 0"""

MALFORMED_LINE_QUARANTINE_SQL = """
SELECT rec_key, line, reason FROM (
  SELECT rec_key, line,
    CASE WHEN len(f) < 3 THEN 'fields'
         WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'year'
         WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL
              OR TRY_CAST(f[3] AS BIGINT) <= 0 THEN 'count'
         WHEN len(string_split(rtrim(f[1], ' '), ' ')) <> 2 THEN 'tokens' END AS reason
  FROM (SELECT rec_key, line, string_split(line, chr(9)) AS f FROM eng_gram_lines)
) WHERE reason IS NOT NULL"""

SPLIT_BIGRAMS_SQL = f"""
SELECT rec_key, w1, w2, year, match_count FROM ({verdicts_sql("eng_gram_lines", "eng")})
WHERE verdict NOT IN ('malformed', 'tokens')"""

MIN_LENGTH_FILTER_SQL = f"SELECT rec_key, w1, w2 FROM ({_prefix_sql('eng_gram_lines', 'eng', 'length')})"
SYMBOL_FILTER_SQL = f"SELECT rec_key, w1, w2 FROM ({_prefix_sql('eng_gram_lines', 'eng', 'symbol')})"
STOPWORD_FILTER_ENG_SQL = f"SELECT rec_key, w1, w2, year, match_count FROM ({KEPT_ENG_SQL})"
STOPWORD_FILTER_HEB_SQL = f"SELECT rec_key, w1, w2, year, match_count FROM ({KEPT_HEB_SQL})"
DECADE_BUCKET_SQL = f"SELECT rec_key, year, decade FROM ({KEPT_ENG_SQL})"

RECORD_RULE_AUDIT_SQL = f"""
SELECT 'eng' AS lang, rec_key, verdict FROM ({verdicts_sql("eng_gram_lines", "eng")})
UNION ALL
SELECT 'heb' AS lang, rec_key, verdict FROM ({verdicts_sql("heb_gram_lines", "heb")})"""

RULE_DROP_TOTALS_SQL = f"""
SELECT lang, decade, verdict, count(*) AS records,
       CAST(sum(CASE WHEN verdict <> 'malformed' THEN match_count END) AS BIGINT) AS occurrences
FROM (
  SELECT 'eng' AS lang, year - year % 10 AS decade, verdict, match_count
  FROM ({verdicts_sql("eng_gram_lines", "eng")})
  UNION ALL
  SELECT 'heb' AS lang, year - year % 10 AS decade, verdict, match_count
  FROM ({verdicts_sql("heb_gram_lines", "heb")})
) GROUP BY lang, decade, verdict"""

YEARLY_TOTALS_SQL = f"""
SELECT year, count(*) AS records, CAST(sum(match_count) AS BIGINT) AS occurrences
FROM ({INGEST_NGRAMS_SQL.replace('heb_gram_lines', 'eng_gram_lines')}) GROUP BY year"""


def _stop_hits_sql(table: str, lang: str) -> str:
    return f"""
    SELECT '{lang}' AS lang, decade, stop_word, count(*) AS records,
           CAST(sum(match_count) AS BIGINT) AS occurrences
    FROM (
      SELECT DISTINCT rec_key, year - year % 10 AS decade, match_count, unnest([lower(w1), lower(w2)]) AS stop_word
      FROM ({verdicts_sql(table, lang)}) WHERE verdict IN ('keep', 'stopword')
    ) WHERE stop_word IN ({_sql_list(stop_words(lang))})
    GROUP BY decade, stop_word"""


STOPWORD_HIT_COUNTS_SQL = _stop_hits_sql("eng_gram_lines", "eng") + " UNION ALL " + \
    _stop_hits_sql("heb_gram_lines", "heb")


# -- queries -------------------------------------------------------------------------------

def ingest_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed n-gram records of the Hebrew corpus; lines whose year or count does not parse are skipped."""
    return cleaning.ingest_ngrams(corpus_lines(spark, data_dir, "heb"))


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """English lines that cannot become a two-word record, with the first reason, saved as a table."""
    bad = cleaning.malformed_reasons(corpus_lines(spark, data_dir, "eng"))
    return staging.stage(bad, paths.new_run_folder(spark, "eng-quarantine") + "/malformed_lines")


def split_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed English records with exactly two tokens, split into w1 and w2."""
    ngrams = cleaning.ingest_ngrams(corpus_lines(spark, data_dir, "eng"))
    return cleaning.split_bigrams(ngrams).select("rec_key", "w1", "w2", "year", "match_count")


def min_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """English two-word records whose words are both longer than one UTF-16 unit."""
    ngrams = cleaning.ingest_ngrams(corpus_lines(spark, data_dir, "eng"))
    return cleaning.min_length_filter(cleaning.split_bigrams(ngrams)).select("rec_key", "w1", "w2")


def symbol_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """English two-word records in which neither word holds a banned symbol."""
    ngrams = cleaning.ingest_ngrams(corpus_lines(spark, data_dir, "eng"))
    kept = cleaning.symbol_filter(cleaning.min_length_filter(cleaning.split_bigrams(ngrams)))
    return kept.select("rec_key", "w1", "w2")


def stopword_filter_eng(spark: SparkSession, data_dir: str) -> DataFrame:
    """English records passing every record rule, the last being the English stop list."""
    kept = cleaning.kept_records(corpus_lines(spark, data_dir, "eng"), "eng")
    return kept.select("rec_key", "w1", "w2", "year", "match_count")


def stopword_filter_heb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hebrew records passing every record rule, the last being the Hebrew stop list."""
    kept = cleaning.kept_records(corpus_lines(spark, data_dir, "heb"), "heb")
    return kept.select("rec_key", "w1", "w2", "year", "match_count")


def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept English record with its decade."""
    kept = cleaning.kept_records(corpus_lines(spark, data_dir, "eng"), "eng")
    return kept.select("rec_key", "year", "decade")


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [cleaning.record_verdicts(corpus_lines(spark, data_dir, lang), lang)
             .withColumn("lang", F.lit(lang)) for lang in ("eng", "heb")]
    return parts[0].unionByName(parts[1])


def record_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of both corpora with its verdict: 'keep' or the first rule that drops it."""
    return _verdicts(spark, data_dir).select("lang", "rec_key", "verdict")


def rule_drop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and occurrences per language, decade and verdict."""
    return rule_drop_totals_op(_verdicts(spark, data_dir))


def stopword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and occurrences each stop word removes, per language and decade."""
    parts = [stopword_hits(cleaning.record_verdicts(corpus_lines(spark, data_dir, lang), lang), lang)
             .select(F.lit(lang).alias("lang"), "decade", "stop_word", "records", "occurrences")
             for lang in ("eng", "heb")]
    return parts[0].unionByName(parts[1])


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """English records and occurrences per year over every parsing line, before word rules."""
    return yearly_totals_op(cleaning.ingest_ngrams(corpus_lines(spark, data_dir, "eng")))
