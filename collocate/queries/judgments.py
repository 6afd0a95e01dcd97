"""Queries that compare the job with human judgments, and queries over submitted run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import classifier
from collocate.operators import judgments as J
from collocate.plans.runs import collocations_per_request, validate_requests
from collocate.queries.common import corpus_job, judgments, run_requests
from collocate.queries.scores import ENG, HEB

# -- reference SQL -------------------------------------------------------------------------

JUDGED_PAIR_MAJORITY_SQL = """
SELECT lang, w1, w2, votes_yes, votes_no,
       CASE WHEN votes_yes > votes_no THEN 1 WHEN votes_no > votes_yes THEN 0 END AS label
FROM (SELECT lang, trim(w1, ' ') AS w1, trim(w2, ' ') AS w2,
             count(*) FILTER (WHERE is_collocation = 1) AS votes_yes,
             count(*) FILTER (WHERE is_collocation = 0) AS votes_no
      FROM pair_judgments GROUP BY lang, trim(w1, ' '), trim(w2, ' '))"""

_JUDGED = f"SELECT lang, w1, w2, label FROM ({JUDGED_PAIR_MAJORITY_SQL}) WHERE label IS NOT NULL"

LEXICON_PRECISION_RECALL_SQL = f"""
WITH j AS ({_JUDGED}),
pred AS (
  SELECT * FROM (WITH {ENG} SELECT DISTINCT 'eng' AS lang, w1, w2 FROM colls)
  UNION ALL
  SELECT * FROM (WITH {HEB} SELECT DISTINCT 'heb' AS lang, w1, w2 FROM colls)),
r AS (SELECT j.lang, j.label, p.w1 IS NOT NULL AS pred FROM j
      LEFT JOIN pred p ON p.lang = j.lang AND p.w1 = j.w1 AND p.w2 = j.w2)
SELECT lang, count(*) FILTER (WHERE label = 1 AND pred) AS tp, count(*) FILTER (WHERE label = 0 AND pred) AS fp,
       count(*) FILTER (WHERE label = 1 AND NOT pred) AS fn, count(*) FILTER (WHERE label = 0 AND NOT pred) AS tn,
       CASE WHEN count(*) FILTER (WHERE pred) > 0
            THEN count(*) FILTER (WHERE label = 1 AND pred) / count(*) FILTER (WHERE pred) END AS precision,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 1 AND pred) / count(*) FILTER (WHERE label = 1) END AS recall
FROM r GROUP BY lang"""

TUNE_THRESHOLD_AGAINST_JUDGMENTS_SQL = f"""
WITH j AS ({_JUDGED}),
s AS (
  SELECT * FROM (WITH {ENG} SELECT 'eng' AS lang, w1, w2, max(npmi) AS m FROM scores WHERE npmi IS NOT NULL GROUP BY w1, w2)
  UNION ALL
  SELECT * FROM (WITH {HEB} SELECT 'heb' AS lang, w1, w2, max(npmi) AS m FROM scores WHERE npmi IS NOT NULL GROUP BY w1, w2)),
b AS (SELECT j.lang, j.label, s.m FROM j LEFT JOIN s ON s.lang = j.lang AND s.w1 = j.w1 AND s.w2 = j.w2),
t AS (SELECT k, k / 100.0 AS t FROM range(0, 101) r(k)),
f AS (SELECT b.lang, t.k, t.t,
             sum(CASE WHEN b.label = 1 AND b.m >= t.t THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN b.label = 0 AND b.m >= t.t THEN 1 ELSE 0 END) AS fp,
             sum(CASE WHEN b.label = 1 AND (b.m IS NULL OR b.m < t.t) THEN 1 ELSE 0 END) AS fn
      FROM b, t GROUP BY b.lang, t.k, t.t),
g AS (SELECT lang, t, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1, k FROM f)
SELECT lang, t AS min_npmi, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY f1 IS NULL, f1 DESC, k) AS rn FROM g
) WHERE rn = 1"""


def _run_requests_sql() -> str:
    return """
SELECT run_id,
       CASE WHEN lang IS NULL THEN NULL WHEN lower(lang) = 'heb' THEN 'heb' ELSE 'eng' END AS stop_list,
       coalesce(lang IS NOT NULL AND min_npmi IS NOT NULL AND min_rel_npmi IS NOT NULL
                AND NOT isnan(min_npmi) AND NOT isnan(min_rel_npmi), false) AS valid
FROM run_requests"""


VALIDATE_RUN_REQUESTS_SQL = _run_requests_sql()

_SCORE_ROWS = f"""
  SELECT * FROM (WITH {ENG} SELECT 'eng' AS stop_list, decade, npmi, rel_npmi FROM scores)
  UNION ALL
  SELECT * FROM (WITH {HEB} SELECT 'heb' AS stop_list, decade, npmi, rel_npmi FROM scores)"""

COLLOCATIONS_PER_RUN_REQUEST_SQL = f"""
WITH v AS (SELECT r.run_id, v.stop_list, r.min_npmi, r.min_rel_npmi
           FROM run_requests r JOIN ({VALIDATE_RUN_REQUESTS_SQL}) v ON r.run_id = v.run_id WHERE v.valid),
s AS ({_SCORE_ROWS})
SELECT v.run_id, s.decade,
       count(*) FILTER (WHERE coalesce(s.npmi >= v.min_npmi, false) OR coalesce(s.rel_npmi >= v.min_rel_npmi, false))
         AS collocations
FROM v JOIN s ON s.stop_list = v.stop_list GROUP BY v.run_id, s.decade"""


# -- queries -------------------------------------------------------------------------------

def judged_pair_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """One majority label per judged pair (spaces trimmed; ties give NULL)."""
    return J.majority_labels(judgments(spark, data_dir))


def lexicon_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's extracted collocations measured against the majority labels."""
    judged = J.judged_pairs(judgments(spark, data_dir))
    predicted = [corpus_job(spark, data_dir, lang).collocation_set()
                 .select(F.lit(lang).alias("lang"), "w1", "w2") for lang in ("eng", "heb")]
    return J.precision_recall(judged, predicted[0].unionByName(predicted[1]))


def tune_threshold_against_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the NPMI threshold (0.00 to 1.00) that best reproduces the judgments (F1)."""
    judged = J.judged_pairs(judgments(spark, data_dir))
    scores = [corpus_job(spark, data_dir, lang).scores()
              .select(F.lit(lang).alias("lang"), "w1", "w2", "npmi") for lang in ("eng", "heb")]
    return J.tune_threshold(J.best_scores(judged, scores[0].unionByName(scores[1])))


def collocation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A probability of being a collocation for every scored English pair, learned from judgments."""
    judged = J.judged_pairs(judgments(spark, data_dir)).where(F.col("lang") == "eng").select("w1", "w2", "label")
    return classifier.collocation_probabilities(corpus_job(spark, data_dir, "eng").scores(), judged)


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted run with the stop list it would use and whether its arguments are valid."""
    return validate_requests(run_requests(spark, data_dir)).select("run_id", "stop_list", "valid")


def collocations_per_run_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations per decade for each valid run request, with the request's own thresholds."""
    scores = {lang: corpus_job(spark, data_dir, lang).scores().select("decade", "npmi", "npmi_sum") for lang in ("eng", "heb")}
    return collocations_per_request(run_requests(spark, data_dir), scores)
