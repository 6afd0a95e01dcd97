"""Analysis queries over the English job: trends across decades, words, variants and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import approx, graph, profiles, similarity, timeline, trends, vocabulary
from collocate.operators.cleaning import kept_bigrams, kept_records
from collocate.plans.job import CollocationJob
from collocate.queries.common import corpus_job, corpus_lines
from collocate.queries.records import KEPT_ENG_SQL
from collocate.queries.scores import ENG
from collocate.sources import paths


def _eng_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_bigrams(corpus_lines(spark, data_dir, "eng"), "eng")


# -- reference SQL -------------------------------------------------------------------------

COLLOCATION_DECADE_SPAN_SQL = f"""WITH {ENG}
SELECT w1, w2, min(decade) AS first_decade, max(decade) AS last_decade, count(*) AS decades
FROM colls GROUP BY w1, w2"""

EMERGING_COLLOCATIONS_SQL = f"""WITH {ENG}
SELECT c.decade, c.w1, c.w2, c.npmi, p.npmi AS prev_npmi
FROM colls c
LEFT JOIN scores p ON p.decade = c.decade - 10 AND p.w1 = c.w1 AND p.w2 = c.w2
WHERE c.decade - 10 IN (SELECT decade FROM tot)
  AND NOT EXISTS (SELECT 1 FROM colls q WHERE q.decade = c.decade - 10 AND q.w1 = c.w1 AND q.w2 = c.w2)"""

NPMI_CHANGE_BETWEEN_DECADES_SQL = f"""WITH {ENG}
SELECT c.decade, c.w1, c.w2, c.npmi, p.npmi AS prev_npmi, c.npmi - p.npmi AS delta
FROM scores c JOIN scores p ON p.decade = c.decade - 10 AND p.w1 = c.w1 AND p.w2 = c.w2
WHERE c.npmi IS NOT NULL AND p.npmi IS NOT NULL"""

COLLOCATION_OVERLAP_BETWEEN_DECADES_SQL = f"""WITH {ENG},
per AS (SELECT decade, count(*) AS k FROM colls GROUP BY decade),
sh AS (SELECT c.decade, count(*) AS s FROM colls c JOIN colls p
       ON p.decade = c.decade - 10 AND p.w1 = c.w1 AND p.w2 = c.w2 GROUP BY c.decade)
SELECT cur.decade, coalesce(sh.s, 0) AS shared, prev.k - coalesce(sh.s, 0) AS only_prev,
       cur.k - coalesce(sh.s, 0) AS only_cur,
       coalesce(sh.s, 0) / (prev.k + cur.k - coalesce(sh.s, 0)) AS jaccard
FROM per cur JOIN per prev ON prev.decade = cur.decade - 10
LEFT JOIN sh ON sh.decade = cur.decade"""

WORD_COLLOCATE_SHIFT_SQL = f"""WITH {ENG},
e AS (SELECT decade, w1 AS word, 'after' AS side, w2 AS other, npmi AS v FROM colls WHERE npmi > 1e-9
      UNION ALL SELECT decade, w2, 'before', w1, npmi FROM colls WHERE npmi > 1e-9),
norms AS (SELECT decade, word, sqrt(sum(v * v)) AS norm FROM e GROUP BY decade, word),
dots AS (SELECT a.decade, a.word, sum(a.v * b.v) AS dot FROM e a JOIN e b
         ON b.decade = a.decade - 10 AND b.word = a.word AND b.side = a.side AND b.other = a.other
         GROUP BY a.decade, a.word)
SELECT c.decade, c.word, coalesce(d.dot, 0) / (c.norm * p.norm) AS similarity
FROM norms c JOIN norms p ON p.decade = c.decade - 10 AND p.word = c.word
LEFT JOIN dots d ON d.decade = c.decade AND d.word = c.word"""

SIMILAR_WORDS_PER_DECADE_SQL = f"""WITH {ENG},
e AS (SELECT decade, w1 AS word, 'after' AS side, w2 AS other, npmi AS v FROM colls WHERE npmi > 1e-9
      UNION ALL SELECT decade, w2, 'before', w1, npmi FROM colls WHERE npmi > 1e-9),
norms AS (SELECT decade, word, sqrt(sum(v * v)) AS norm FROM e GROUP BY decade, word),
dots AS (SELECT a.decade, a.word, b.word AS neighbour, sum(a.v * b.v) AS dot FROM e a JOIN e b
         ON b.decade = a.decade AND b.side = a.side AND b.other = a.other AND b.word <> a.word
         GROUP BY a.decade, a.word, b.word),
s AS (SELECT d.decade, d.word, d.neighbour, dot / (n.norm * m.norm) AS similarity FROM dots d
      JOIN norms n ON n.decade = d.decade AND n.word = d.word JOIN norms m ON m.decade = d.decade AND m.word = d.neighbour)
SELECT decade, word, neighbour, pos, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY decade, word ORDER BY round(similarity, 9) DESC, neighbour) AS pos FROM s)
WHERE pos <= 10"""

PAIR_FREQUENCY_TIMELINE_SQL = f"""
WITH k AS ({KEPT_ENG_SQL}),
years AS (SELECT year, sum(match_count) AS n FROM k GROUP BY year),
c AS (SELECT w1, w2, year, sum(match_count) AS occurrences FROM k GROUP BY w1, w2, year),
s AS (SELECT c.*, occurrences / n AS share FROM c JOIN years USING (year))
SELECT s.w1, s.w2, s.year, s.occurrences::BIGINT AS occurrences, s.share,
       (SELECT sum(o.share) FROM s o WHERE o.w1 = s.w1 AND o.w2 = s.w2 AND o.year BETWEEN s.year - 3 AND s.year + 3)
       / (SELECT count(*) FROM years y WHERE y.year BETWEEN s.year - 3 AND s.year + 3) AS smoothed
FROM s"""

REVERSED_PAIR_SCORES_SQL = f"""WITH {ENG}
SELECT a.decade, a.w1 AS word_a, a.w2 AS word_b, a.npmi AS npmi_ab, b.npmi AS npmi_ba
FROM scores a JOIN scores b ON a.decade = b.decade AND a.w1 = b.w2 AND a.w2 = b.w1
WHERE a.w1 < a.w2"""

COLLOCATION_WORD_CHAINS_SQL = f"""WITH {ENG}
SELECT a.decade, a.w1, a.w2, b.w2 AS w3, a.npmi AS npmi_12, b.npmi AS npmi_23
FROM colls a JOIN colls b ON a.decade = b.decade AND a.w2 = b.w1"""

TOP_FIRST_WORD_COLLOCATES_SQL = f"""WITH {ENG},
top AS (SELECT decade, arg_min(w1, (-c1, w1)) AS w1 FROM c1t GROUP BY decade)
SELECT c.decade, c.w1, c.w2, p.c12, c.npmi
FROM colls c JOIN top t ON c.decade = t.decade AND c.w1 = t.w1
JOIN pairs p ON p.decade = c.decade AND p.w1 = c.w1 AND p.w2 = c.w2"""

WORD_FREQUENCY_BY_DECADE_SQL = f"""WITH {ENG}
SELECT decade, word, CAST(sum(match_count) AS BIGINT) AS occurrences FROM (
  SELECT decade, w1 AS word, match_count FROM kept UNION ALL SELECT decade, w2, match_count FROM kept
) GROUP BY decade, word"""

VOCABULARY_SIZE_PER_DECADE_SQL = f"""WITH {ENG}
SELECT decade, count(DISTINCT w1) AS first_words, count(DISTINCT w2) AS second_words,
       (SELECT count(*) FROM (SELECT w1 FROM kept k WHERE k.decade = o.decade
                              UNION SELECT w2 FROM kept k WHERE k.decade = o.decade)) AS words,
       count(DISTINCT (w1, w2)) AS pairs
FROM kept o GROUP BY decade"""

DOMINANT_FIRST_WORDS_SQL = f"""WITH {ENG}
SELECT a.decade, a.w1, a.c1, a.c1 / t.n AS share FROM c1t a JOIN tot t ON a.decade = t.decade
WHERE a.c1 >= 0.01 * t.n"""

CASE_VARIANT_WORDS_SQL = f"""WITH {ENG},
w AS (SELECT decade, word, sum(match_count) AS occ FROM (
  SELECT decade, w1 AS word, match_count FROM kept UNION ALL SELECT decade, w2, match_count FROM kept
) GROUP BY decade, word)
SELECT decade, lower(word) AS folded, count(*) AS variants, CAST(sum(occ) AS BIGINT) AS occurrences
FROM w GROUP BY decade, lower(word) HAVING count(*) >= 2"""

UNICODE_VARIANT_WORDS_SQL = f"""WITH {ENG},
w AS (SELECT DISTINCT word FROM (SELECT w1 AS word FROM kept UNION ALL SELECT w2 FROM kept))
SELECT nfc_normalize(word) AS nfc, count(*) AS variants FROM w
GROUP BY nfc_normalize(word) HAVING count(*) >= 2"""


# -- queries -------------------------------------------------------------------------------

def collocation_decade_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each English pair ever a collocation: first and last such decade, and how many."""
    return trends.decade_span(corpus_job(spark, data_dir, "eng").collocation_set())


def emerging_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """English collocations of a decade that were not collocations in the decade before."""
    job = corpus_job(spark, data_dir, "eng")
    return trends.emerging(job.collocation_set(), job.scores(), job.totals())


def npmi_change_between_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each English pair's NPMI changed from one decade to the next."""
    return trends.npmi_change(corpus_job(spark, data_dir, "eng").scores())


def collocation_overlap_between_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of each decade's English collocations with the previous decade's."""
    return trends.overlap_with_previous(corpus_job(spark, data_dir, "eng").collocation_set())


def reversed_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """English word pairs scored in both orders within a decade, both scores side by side."""
    return trends.reversed_pairs(corpus_job(spark, data_dir, "eng").scores())


def collocation_word_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-word chains whose two adjacent pairs are both English collocations of the decade."""
    return trends.word_chains(corpus_job(spark, data_dir, "eng").collocation_set())


def top_first_word_collocates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decade's most frequent English first word and the collocations it begins."""
    job = corpus_job(spark, data_dir, "eng")
    return trends.top_first_word_partners(job.collocation_set(), job.stats())


def word_frequency_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each English word per decade, both positions counted."""
    return vocabulary.word_frequency(_eng_bigrams(spark, data_dir))


def vocabulary_size_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct English first words, second words, words and pairs per decade."""
    return vocabulary.vocabulary_sizes(_eng_bigrams(spark, data_dir))


def dominant_first_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """English first words holding at least one percent of their decade's occurrences."""
    job = corpus_job(spark, data_dir, "eng")
    firsts = job.first_word_totals()
    n = job.per_period(job.totals().select("decade", "n"))
    return (firsts.join(n, "decade").where(F.col("c1") >= F.lit(0.01) * F.col("n"))
            .select("decade", "w1", "c1", (F.col("c1") / F.col("n")).alias("share")))


def case_variant_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """English words per decade that differ only in letter case, grouped by their lower case."""
    return vocabulary.case_variants(_eng_bigrams(spark, data_dir))


def unicode_variant_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """English words that are different strings but the same text after Unicode NFC."""
    return vocabulary.unicode_variants(_eng_bigrams(spark, data_dir))


def approx_distinct_words_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct English words per decade (HyperLogLog++, 1% standard error)."""
    return approx.approx_distinct_words(_eng_bigrams(spark, data_dir))


def approx_npmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentiles of English NPMI per decade."""
    return approx.approx_quantiles(corpus_job(spark, data_dir, "eng").scores())


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """English pairs holding at least a thousandth of their decade's occurrences."""
    job = corpus_job(spark, data_dir, "eng")
    return approx.heavy_pairs(job.counts(), job.per_period(job.totals()))


def collocation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of English words per decade, linked by collocations in either order."""
    return graph.connected_components(corpus_job(spark, data_dir, "eng").collocation_set())


def word_collocate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each English word's collocates are to those it had a decade before (cosine)."""
    return profiles.profile_similarity_to_previous_decade(corpus_job(spark, data_dir, "eng").collocation_set())


def similar_words_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """A thesaurus: for each English word of a decade the ten words whose collocates are most like its own."""
    return similarity.similar_words(corpus_job(spark, data_dir, "eng").collocation_set())


def pair_frequency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English pair's yearly share of all occurrences, raw and smoothed over seven years."""
    kept = kept_records(corpus_lines(spark, data_dir, "eng"), "eng").select("year", "w1", "w2", "match_count")
    job = CollocationJob(kept, paths.new_run_folder(spark, "eng-timeline"), period="year")
    return timeline.pair_timeline(job.counts(), job.totals())


def collocation_word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of English words per decade over the directed collocation graph."""
    return graph.pagerank(corpus_job(spark, data_dir, "eng").collocation_set())
