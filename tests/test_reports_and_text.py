"""Reading reports back, the change feed of the report, and counting from running text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from collocate.operators import cleaning, profiles
from collocate.plans import changes
from collocate.plans.changes import ReportFeed, report_changes
from collocate.plans.job import CollocationJob
from collocate.sources import report, staging
from collocate.sources.tables import read_text_lines
from tests.conftest import lines_df, ngram_lines


def test_report_keeps_unusual_words_and_places(spark, out_dir):
    # made up: words with a carriage return, a no-break space, a backslash, an emoji and a line feed
    words = ["aa\rx bb", "cc y dd", "ee\\ ff", "\U0001f600g hh", "ii\nj kk", "mm nn"]
    found = spark.createDataFrame([(1990, *w.split(" "), 0.9 - i / 10, i + 1) for i, w in enumerate(words)],
                                  "decade INT, w1 STRING, w2 STRING, npmi DOUBLE, pos BIGINT")
    report.write_report(found, out_dir)
    read = report.read_report(spark, out_dir).select(*found.columns)
    assert sorted(read.collect()) == sorted(found.where(~F.col("w1").contains("\n")).collect())


def test_report_lines_may_end_in_a_tab(spark, out_dir):
    lines = spark.createDataFrame([(1990, "1990 aa bb 0.75\t"), (1990, "1990 cc dd 5.0E-4")], "decade INT, value STRING")
    lines.coalesce(1).write.partitionBy("decade").text(out_dir)
    rows = report.read_report(spark, out_dir).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [(1990, "aa", "bb", 0.75, 1), (1990, "cc", "dd", 0.0005, 2)]


DAILY_RECORDS = [(1, 1990, "aa", "bb", 5), (1, 1990, "aa", "cc", 1), (1, 1990, "dd", "cc", 9), (1, 1980, "xx", "yy", 2),
                 (2, 1990, "aa", "cc", 40), (2, 1990, "dd", "bb", 30), (3, 1980, "zz", "ww", 4), (3, 1980, "vv", "ww", 1),
                 (4, 1990, "aa", "bb", 400), (4, 1990, "ee", "ff", 1)]
DAILY_SCHEMA = "day BIGINT, decade INT, w1 STRING, w2 STRING, match_count BIGINT"


def test_changes_equal_the_difference_of_daily_reports(spark, out_dir):
    table = spark.createDataFrame(DAILY_RECORDS, DAILY_SCHEMA)
    expected, before = set(), set()
    for day in (1, 2, 3, 4):
        job = CollocationJob(table.where(F.col("day") <= day).drop("day"), f"{out_dir}-{day}")
        now = {(r.decade, r.w1, r.w2) for r in job.collocation_set().collect()}
        expected |= {(day, *p, "added") for p in now - before} | {(day, *p, "removed") for p in before - now}
        before = now
    got = report_changes(table, out_dir).collect()
    assert {(r.load_day.day - 1, r.decade, r.w1, r.w2, r.change) for r in got} == expected
    assert len(got) == len(expected) and {"added", "removed"} == {r.change for r in got}


def test_feed_grows_by_days_and_continues_after_a_stop(spark, out_dir, monkeypatch):
    table = spark.createDataFrame(DAILY_RECORDS + DAILY_RECORDS[-1:], DAILY_SCHEMA)
    whole = sorted(map(str, report_changes(table, f"{out_dir}-whole").collect()))
    feed = ReportFeed(spark, out_dir)
    assert feed.changes().count() == 0
    feed.load(table.where("day <= 2"))
    feed.update()
    feed.load(table.where("day > 2"))
    with pytest.raises(ValueError):
        feed.load(table.where("day = 3"))

    def stop(added, day, update=feed._update_day):
        if day == 4:
            raise InterruptedError
        update(added, day)

    monkeypatch.setattr(feed, "_update_day", stop)
    with pytest.raises(InterruptedError):
        feed.update()
    again = ReportFeed(spark, out_dir)
    again.update()
    again.update()
    assert sorted(map(str, again.changes().collect())) == whole
    # What is stored grows with the records and the changes, not with pairs times days.
    stored = spark.read.option("recursiveFileLookup", True).parquet(f"{out_dir}/counts").count()
    assert stored == len(DAILY_RECORDS)


def test_many_days_are_scored_in_one_pass(spark, out_dir, monkeypatch):
    table = spark.createDataFrame(DAILY_RECORDS, DAILY_SCHEMA)
    results, passes = [], []
    score = ReportFeed._changes_of
    monkeypatch.setattr(ReportFeed, "_changes_of", lambda self, added, first: passes.append(first) or score(self, added, first))
    for days in (32, 3):
        monkeypatch.setattr(changes, "PASS_DAYS", days)
        results.append(sorted(map(str, report_changes(table, f"{out_dir}-{days}").collect())))
    assert passes == [1, 1, 4] and results[0] == results[1]


def test_feed_without_records(spark, out_dir):
    assert report_changes(spark.createDataFrame([], DAILY_SCHEMA), out_dir).count() == 0


def test_profiles_of_neighbouring_decades(spark):
    colls = spark.createDataFrame(
        [(1990, "aa", "bb", 0.6), (1990, "cc", "aa", 0.8), (2000, "aa", "bb", 0.5), (2000, "dd", "cc", 0.7),
         (2020, "aa", "bb", 0.5), (1990, "ee", "ff", 0.0), (2000, "ee", "ff", 0.4)],
        "decade INT, w1 STRING, w2 STRING, npmi DOUBLE")
    got = {(r.decade, r.word): round(r.similarity, 9)
           for r in profiles.profile_similarity_to_previous_decade(colls).collect()}
    # aa keeps one of two collocates: 0.6 * 0.5 / (1.0 * 0.5); cc changes sides.
    assert got == {(2000, "aa"): 0.6, (2000, "bb"): 1.0, (2000, "cc"): 0.0}


def test_files_follow_the_data_not_tasks_times_decades(spark, out_dir):
    lines = lines_df(spark, ngram_lines([(f"aa{i} bb{i}", 1900 + i % 100, 1) for i in range(2000)])).repartition(8)
    staging.save_table(cleaning.kept_bigrams(lines, "eng"), out_dir, ["decade"])
    files = [f for _, _, names in os.walk(out_dir) for f in names if f.endswith(".parquet")]
    assert len(files) < 20


def test_job_input_from_text_files(spark, out_dir):
    spark.createDataFrame([("aa bb\t1994\t3",), ("no fields",)], "value STRING").write.text(out_dir)
    assert [tuple(r) for r in cleaning.kept_bigrams(read_text_lines(spark, out_dir), "eng").collect()] == [(1990, "aa", "bb", 3)]
