"""Stored summaries: estimates within their bounds, whatever the batches and their order."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from collocate.operators import sketches
from collocate.plans.merge import kept_load_records
from collocate.queries.language import vocabulary_growth_by_load_day
from collocate.sources.tables import read_loads


def test_growth_is_close_to_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    days = defaultdict(lambda: defaultdict(set))
    for r in kept_load_records(read_loads(spark, f"{folder}/gram_loads.parquet")).collect():
        days[r.decade][r.day] |= {r.w1, r.w2}
    exact = {}
    for decade, words in days.items():
        seen = set()
        for day in sorted(words):
            seen |= words[day]
            exact[day, decade] = len(seen)
    rows = vocabulary_growth_by_load_day(spark, folder).withColumn("day", F.unix_date("load_day")).collect()
    assert {(r.day, r.decade) for r in rows} == exact.keys() and len(rows) == len(exact)
    assert all(abs(r.words_est - exact[r.day, r.decade]) <= 0.05 * exact[r.day, r.decade] for r in rows)


def test_order_and_repeats_of_days_change_nothing(spark, out_dir):
    records = spark.range(3000).selectExpr("date_add(date'2026-03-01', cast(id % 3 AS int)) AS load_day", "1900 AS decade", "concat('a', id) AS w1", "concat('b', id % 7) AS w2")
    once, often = sketches.VocabularyGrowth(spark, f"{out_dir}/a"), sketches.VocabularyGrowth(spark, f"{out_dir}/b")
    assert once.estimates().count() == 0
    once.add(records)
    for day in (3, 1, 2, 1):
        often.add(records.where(F.dayofmonth("load_day") == day))
    assert sorted(once.estimates().collect()) == sorted(often.estimates().collect())


def test_merged_halves_answer_for_the_whole(spark):
    scores = spark.range(100_000).selectExpr("cast(1900 + 10 * (id % 2) AS int) AS decade", "nullif(id, 7) / 100000D AS npmi", "concat('w', id % 40000) AS w1", "'x' AS w2", "1L AS match_count")
    halves = scores.where("id < 30000"), scores.where("id >= 30000")
    words = sketches.word_sketches(halves[0]).unionAll(sketches.word_sketches(halves[1]))
    assert all(abs(r.words_est - 20_001) < 0.05 * 20_001 for r in sketches.merged_distinct(words).collect())
    values = sketches.score_sketches(halves[0]).unionAll(sketches.score_sketches(halves[1]))
    rows = sketches.merged_quantiles(values, (0.1, 0.5, 0.9)).collect()
    assert len(rows) == 6 and all(abs(r.value - r.q) < 0.01 for r in rows)
