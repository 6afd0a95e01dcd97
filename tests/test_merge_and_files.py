"""Daily merges, step tables, reports and SequenceFiles."""

from __future__ import annotations

import os

import pytest

from collocate.operators import counts
from collocate.operators.cleaning import kept_bigrams
from collocate.operators.loads import load_bigrams
from collocate.plans.convert import convert_corpus, read_quarantine, read_typed
from collocate.plans.merge import PairCountStore, kept_load_records, merge_daily
from collocate.sources import staging
from collocate.sources.sequencefile import LONG, TEXT, read_sequencefile, write_sequencefile
from collocate.sources.tables import LINES_SCHEMA, read_lines, read_loads
from tests.conftest import lines_df
from tests.fixtures import RECORD_RULES


def test_daily_merge_equals_recount_and_reruns_change_nothing(spark, data_dir, out_dir):
    loads = read_loads(spark, os.path.join(data_dir, "sf0.001", "gram_loads.parquet"))
    table = merge_daily(spark, loads, out_dir)
    expected = counts.pair_counts(load_bigrams(loads))
    assert sorted(table.collect()) == sorted(expected.collect())
    store = PairCountStore(spark, out_dir)
    kept = kept_load_records(loads)
    last = store.merged_days()[-1]
    assert store.merge(kept.drop("day"), last) is False
    assert sorted(store.table().collect()) == sorted(expected.collect())


def test_a_merge_reads_only_folders_that_can_hold_its_ids(spark, out_dir):
    def batch(first, count):
        return spark.range(first, first + count).selectExpr("id AS rec_id", "1900 AS decade", "'a' AS w1", "'b' AS w2", "1L AS match_count")

    store = PairCountStore(spark, out_dir)
    for i, day in enumerate(("2026-03-01", "2026-03-02", "2026-03-03")):
        assert store.folders_with(batch(i << 20, 10)) == []
        assert store.merge(batch(i << 20, 100), day)
    late = batch(1 << 20, 150)
    assert store.folders_with(late) == [f"{out_dir}/v2026-03-02"]
    assert store.merge(late, "2026-03-03") and not store.merge(late, "2026-03-04")
    assert [tuple(r) for r in store.table().collect()] == [(1900, "a", "b", 350)]


def test_late_records_of_a_merged_day_are_counted(spark, data_dir, out_dir):
    loads = read_loads(spark, os.path.join(data_dir, "sf0.001", "gram_loads.parquet"))
    merge_daily(spark, loads.where("rec_id % 5 <> 0"), out_dir)
    table = merge_daily(spark, loads, out_dir)
    assert sorted(table.collect()) == sorted(counts.pair_counts(load_bigrams(loads)).collect())


def test_sequencefile_keys_of_any_size_are_longs(spark, out_dir):
    rows = [(5, "small"), (5, "repeated"), (-1, "negative"), (2 ** 40, "large"), (None, "x" * 200), (7, None)]
    write_sequencefile(spark.createDataFrame(rows, LINES_SCHEMA).repartition(2), out_dir)
    stored = spark.sparkContext.sequenceFile(out_dir, LONG, TEXT).collect()
    assert sorted(stored) == sorted((key or 0, line or "") for key, line in rows)


def test_sequencefile_round_trip_keeps_every_line(spark, out_dir):
    # made up: keys above 2^32 like the corpus record keys, with odd text values
    lines = [r[0] for r in RECORD_RULES] + ["trailing cr\r", "", "\U0001F600 x\t1\t2"]
    df = lines_df(spark, lines, start_key=2 ** 40)
    write_sequencefile(df, out_dir)
    back = [r.line for r in read_sequencefile(spark, out_dir).collect()]
    assert sorted(back) == sorted(lines)


def test_step_table_round_trip_is_exact(spark, out_dir):
    rows = [(1960, "a", "b", 0.1 + 0.2, None, -0.0), (1970, "c", "d", None, 1e-300, 2.5)]
    df = spark.createDataFrame(rows, staging.SCORES_SCHEMA)
    staging.save_table(df, out_dir, partition_by=["decade"])
    back = staging.read_table(spark, out_dir, staging.SCORES_SCHEMA)
    assert back.schema == staging.SCORES_SCHEMA
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        staging.save_table(df, out_dir, partition_by=["decade"])


def test_conversion_puts_every_line_in_one_output(spark, data_dir, out_dir):
    lines = read_lines(spark, os.path.join(data_dir, "sf0.001", "eng_gram_lines.parquet"))
    typed, quarantine = convert_corpus(lines, out_dir)
    t, q = read_typed(spark, typed), read_quarantine(spark, quarantine)
    assert t.count() + q.count() == lines.count()
    assert t.join(q, "rec_key").count() == 0
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"fields", "year", "count"}


def test_kept_bigrams_from_converted_table_match_lines(spark, data_dir, out_dir):
    lines = read_lines(spark, os.path.join(data_dir, "sf0.001", "eng_gram_lines.parquet"))
    typed, _ = convert_corpus(lines, out_dir)
    from collocate.operators.cleaning import decade_bucket, word_rules
    again = decade_bucket(word_rules(read_typed(spark, typed).drop("decade"), "eng")) \
        .select("decade", "w1", "w2", "match_count")
    assert sorted(again.collect()) == sorted(kept_bigrams(lines, "eng").collect())
