"""Queries about the language of the corpora: next words, keywords, misprints, growth, agreement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import association, comparisons, misprints
from collocate.operators import judgments as J
from collocate.operators.cleaning import ingest_ngrams, split_bigrams
from collocate.operators.language_model import BigramModel
from collocate.operators.loads import dedup_loads
from collocate.operators.sketches import VocabularyGrowth
from collocate.plans.merge import kept_load_records
from collocate.queries.analysis import WORD_FREQUENCY_BY_DECADE_SQL, word_frequency_by_decade
from collocate.queries.common import corpus_job, corpus_lines, judgments, loads
from collocate.queries.judgments import JUDGED_PAIR_MAJORITY_SQL
from collocate.queries.records import INGEST_NGRAMS_SQL, SPLIT_BIGRAMS_SQL
from collocate.queries.scores import ENG, HEB
from collocate.sources import paths

# -- reference SQL -------------------------------------------------------------------------

BIGRAM_LANGUAGE_MODEL_SQL = f"""
WITH p AS (SELECT w1, w2, sum(match_count) AS c12 FROM ({SPLIT_BIGRAMS_SQL}) GROUP BY w1, w2),
f AS (SELECT w1, sum(c12) AS c1, count(*) AS f FROM p GROUP BY w1),
g AS (SELECT w2, count(*) AS g FROM p GROUP BY w2)
SELECT w1, w2, (c12 - 0.75) / c1 + 0.75 * f / c1 * g / (SELECT count(*) FROM p) AS probability
FROM p JOIN f USING (w1) JOIN g USING (w2)"""

DECADE_KEYWORDS_SQL = f"""
WITH w AS ({WORD_FREQUENCY_BY_DECADE_SQL}),
s AS (SELECT decade, word, occurrences::DOUBLE AS a, sum(occurrences) OVER (PARTITION BY word) - occurrences::DOUBLE AS b,
             sum(occurrences) OVER (PARTITION BY decade)::DOUBLE AS ta, sum(occurrences) OVER ()::DOUBLE AS t FROM w),
k AS (SELECT decade, word, 2 * (a * ln(a / (ta * (a + b) / t)) + CASE WHEN b > 0 THEN b * ln(b / ((t - ta) * (a + b) / t)) ELSE 0 END) AS keyness
      FROM s WHERE t > ta AND a / ta > b / (t - ta)),
r AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(keyness, 3) DESC, word) AS pos FROM k)
SELECT decade, word, pos, keyness FROM r WHERE pos <= 20"""

LIKELY_MISPRINTS_SQL = f"""
WITH w AS (SELECT word, sum(occurrences)::BIGINT AS n FROM ({WORD_FREQUENCY_BY_DECADE_SQL})
           WHERE NOT regexp_matches(word, '[0-9]') GROUP BY word),
gaps AS (SELECT word, n, substring(word, 1, i) AS l, substring(word, i + 2) AS r
         FROM (SELECT *, unnest(range(0, length(word))) AS i FROM w)),
near AS (SELECT a.word AS v, a.n AS vn, b.word AS u, b.n AS un FROM gaps a JOIN gaps b ON a.l = b.l AND a.r = b.r AND a.word <> b.word
         UNION SELECT a.word, a.n, b.word, b.n FROM gaps a JOIN w b ON b.word = a.l || a.r
         UNION SELECT b.word, b.n, a.word, a.n FROM gaps a JOIN w b ON b.word = a.l || a.r)
SELECT v AS word, vn AS occurrences, u AS correction, un AS correction_occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY v ORDER BY un DESC, u) AS k FROM near WHERE un >= 100 * vn AND lower(u) <> lower(v))
WHERE k = 1"""

PHRASE_VARIANTS_PER_DECADE_SQL = f"""
WITH {ENG},
s AS (SELECT decade, w1, w2, npmi, 1 AS place, w1 AS v, w2 AS other FROM colls UNION ALL SELECT decade, w1, w2, npmi, 2, w2, w1 FROM colls),
g AS (SELECT *, substring(v, 1, i) AS l, substring(v, i + 2) AS r FROM (SELECT *, unnest(range(0, length(v))) AS i FROM s)),
near AS (SELECT a.decade, a.w1, a.w2, a.npmi, b.w1 AS p1, b.w2 AS p2, b.npmi AS p FROM g a JOIN g b
           ON b.decade = a.decade - 10 AND a.place = b.place AND a.other = b.other AND a.l = b.l AND a.r = b.r AND a.v <> b.v
         UNION SELECT a.decade, a.w1, a.w2, a.npmi, b.w1, b.w2, b.npmi FROM g a JOIN s b
           ON b.decade = a.decade - 10 AND a.place = b.place AND a.other = b.other AND b.v = a.l || a.r
         UNION SELECT a.decade, a.w1, a.w2, a.npmi, b.w1, b.w2, b.npmi FROM s a JOIN g b
           ON b.decade = a.decade - 10 AND a.place = b.place AND a.other = b.other AND a.v = b.l || b.r)
SELECT decade, w1, w2, npmi, p1 AS earlier_w1, p2 AS earlier_w2, p AS earlier_npmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade, w1, w2 ORDER BY round(p, 9) DESC, p1, p2) AS k FROM near n
  WHERE NOT EXISTS (SELECT 1 FROM colls q WHERE q.decade = n.decade - 10 AND q.w1 = n.w1 AND q.w2 = n.w2))
WHERE k = 1"""

RECONCILE_CORPUS_WITH_LOADS_SQL = f"""
WITH c AS (SELECT rtrim(ngram, ' ') AS ngram, year, sum(match_count)::BIGINT AS corpus_count
           FROM ({INGEST_NGRAMS_SQL.replace('heb_gram_lines', 'eng_gram_lines')}) GROUP BY ALL),
l AS (SELECT rtrim(ngram, ' ') AS ngram, year, sum(match_count)::BIGINT AS loads_count
      FROM (SELECT DISTINCT rec_id, ngram, year, match_count FROM gram_loads
            WHERE corpus = 'eng-all' AND ngram IS NOT NULL AND year IS NOT NULL AND match_count > 0) GROUP BY ALL)
SELECT ngram, year, corpus_count, loads_count,
       CASE WHEN loads_count IS NULL THEN 'missing_in_loads' WHEN corpus_count IS NULL THEN 'missing_in_corpus' ELSE 'different' END AS status
FROM c FULL JOIN l USING (ngram, year) WHERE corpus_count IS DISTINCT FROM loads_count"""

COMPARE_ASSOCIATION_MEASURES_SQL = f"""
WITH s AS (SELECT * FROM (WITH {ENG} SELECT 'eng' AS lang, * FROM scored) UNION ALL SELECT * FROM (WITH {HEB} SELECT 'heb' AS lang, * FROM scored)),
o AS (SELECT *, c12::DOUBLE AS a, c1::DOUBLE - c12 AS b, c2::DOUBLE - c12 AS c, n::DOUBLE - c1 - c2 + c12 AS d, c1::DOUBLE * c2 / n AS e FROM s),
m AS (SELECT lang, w1, w2, npmi, (a - e) / sqrt(a) AS t_score, 14 + log2(2 * a / (c1 + c2)) AS log_dice,
             CASE WHEN a < e THEN -1 ELSE 1 END * 2 * (a * ln(a * n / (c1::DOUBLE * c2))
               + CASE WHEN b > 0 THEN b * ln(b * n / (c1::DOUBLE * (n - c2))) ELSE 0 END + CASE WHEN c > 0 THEN c * ln(c * n / (c2::DOUBLE * (n - c1))) ELSE 0 END
               + CASE WHEN d > 0 THEN d * ln(d * n / ((n - c1)::DOUBLE * (n - c2))) ELSE 0 END) AS log_likelihood FROM o),
j AS (SELECT lang, w1, w2, label FROM ({JUDGED_PAIR_MAJORITY_SQL}) WHERE label IS NOT NULL),
b AS (SELECT j.lang, w1, w2, label, unnest(['npmi', 't_score', 'log_dice', 'log_likelihood']) AS measure,
             unnest([max(npmi), max(t_score), max(log_dice), max(log_likelihood)]) AS score
      FROM j LEFT JOIN m USING (lang, w1, w2) GROUP BY j.lang, w1, w2, label),
v AS (SELECT lang, measure, label, coalesce(round(score, 9), '-infinity'::DOUBLE) AS score FROM b)
SELECT x.lang, x.measure, avg(CASE WHEN x.score > y.score THEN 1 WHEN x.score = y.score THEN 0.5 ELSE 0 END) AS roc_area
FROM v x JOIN v y ON x.lang = y.lang AND x.measure = y.measure AND x.label = 1 AND y.label = 0 GROUP BY x.lang, x.measure"""


# -- queries -------------------------------------------------------------------------------

def bigram_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each English word is after each other; tables for unseen pairs are written too."""
    bigrams = split_bigrams(ingest_ngrams(corpus_lines(spark, data_dir, "eng"))).select("w1", "w2", "match_count")
    return BigramModel(bigrams, paths.new_run_folder(spark, "bigram-model")).probabilities()


def decade_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty English words most typical of each decade against all others."""
    return comparisons.decade_keywords(word_frequency_by_decade(spark, data_dir).checkpoint())


def likely_misprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """English words that are probably misprints, with the word that was meant."""
    words = word_frequency_by_decade(spark, data_dir).groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
    return misprints.likely_misprints(words.checkpoint())


def phrase_variants_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """English collocations that are new in a decade only because one of their words is spelled anew."""
    return misprints.respelled_collocations(corpus_job(spark, data_dir, "eng").collocation_set())


def reconcile_corpus_with_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """English 2-grams and years that the corpus and its load log count differently."""
    records = loads(spark, data_dir).where("corpus = 'eng-all' AND ngram IS NOT NULL AND year IS NOT NULL AND match_count > 0")
    return comparisons.reconcile(ingest_ngrams(corpus_lines(spark, data_dir, "eng")), dedup_loads(records.select("rec_id", "ngram", "year", "match_count")))


def compare_association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well NPMI and three other measures agree with human judgments, per language."""
    stats = [corpus_job(spark, data_dir, lang).stats().withColumn("lang", F.lit(lang)) for lang in ("eng", "heb")]
    return association.roc_areas(association.best_measures(J.judged_pairs(judgments(spark, data_dir)), reduce(DataFrame.unionByName, stats)))


def vocabulary_growth_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct English words of each decade up to each day of loading, from stored daily summaries."""
    growth = VocabularyGrowth(spark, paths.new_run_folder(spark, "vocabulary-growth"))
    records = kept_load_records(loads(spark, data_dir))
    growth.add(records.select(F.date_from_unix_date(F.col("day").cast("int")).alias("load_day"), "decade", "w1", "w2"))
    return growth.estimates()
