"""The whole job on the golden corpus, and its step tables, report and restart."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from collocate.operators.cleaning import kept_bigrams
from collocate.operators.counts import first_word_counts
from collocate.operators.joins import join_group_totals
from collocate.plans.job import CollocationJob
from tests.conftest import lines_df, ngram_lines
from tests.fixtures import GOLDEN, GOLDEN_SCORES


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


@pytest.fixture
def golden_job(spark, out_dir):
    bigrams = kept_bigrams(lines_df(spark, ngram_lines(GOLDEN)), "eng")
    return CollocationJob(bigrams, out_dir)


def test_scores_match_hand_computed_values(golden_job):
    rows = {(r.decade, r.w1, r.w2): r for r in golden_job.scores().collect()}
    assert len(rows) == len(GOLDEN_SCORES)
    for d, w1, w2, c12, c1, c2, n, npmi, s, rel, _ in GOLDEN_SCORES:
        r = rows[(d, w1, w2)]
        assert (r.c12, r.c1, r.c2, r.n) == (c12, c1, c2, n)
        assert _close(r.npmi, npmi) and _close(r.npmi_sum, s) and _close(r.rel_npmi, rel)


def test_collocations_in_report_order(golden_job):
    got = [(r.decade, r.w1, r.w2, r.pos) for r in golden_job.run().collect()]
    expected = [(d, w1, w2) for d, w1, w2, *_, kept in GOLDEN_SCORES if kept]
    assert [g[:3] for g in got] == expected
    pos = {}
    for d, _, _, p in got:
        pos[d] = pos.get(d, 0) + 1
        assert p == pos[d]


def test_hot_keys_split_gives_same_result(spark, out_dir):
    bigrams = kept_bigrams(lines_df(spark, ngram_lines(GOLDEN)), "eng")
    plain = CollocationJob(bigrams, out_dir + "-plain").scores()
    salted = CollocationJob(bigrams, out_dir + "-salted", hot_rows=1).scores()
    cols = ["decade", "w1", "w2", "c12", "c1", "c2", "n"]
    assert sorted(plain.select(cols).collect()) == sorted(salted.select(cols).collect())


def test_report_files_in_name_order(spark, golden_job):
    golden_job.run()
    report = golden_job.path("report")
    decades = sorted(d for d in os.listdir(report) if d.startswith("decade="))
    assert decades == ["decade=1960", "decade=1970", "decade=1990", "decade=2010"]
    lines = []
    for d in decades:
        for f in sorted(os.listdir(os.path.join(report, d))):
            if f.startswith("part-"):
                with open(os.path.join(report, d, f), encoding="utf-8") as fh:
                    lines += fh.read().splitlines()
    assert len(lines) == 9
    assert lines[0].startswith("1960 cosmetic surgery ")
    assert all(not line.endswith(("\t", " ")) for line in lines)
    assert lines[-1].split(" ")[:3] == ["2010", "bb", "yy"]


def test_existing_output_is_refused(spark, out_dir):
    bigrams = kept_bigrams(lines_df(spark, ngram_lines(GOLDEN)), "eng")
    CollocationJob(bigrams, out_dir).run()
    before = sorted(os.listdir(out_dir))
    with pytest.raises(FileExistsError):
        CollocationJob(bigrams, out_dir)
    assert sorted(os.listdir(out_dir)) == before


def test_restart_reuses_complete_steps(spark, out_dir):
    bigrams = kept_bigrams(lines_df(spark, ngram_lines(GOLDEN)), "eng")
    first = CollocationJob(bigrams, out_dir, resume=True)
    first.stats()  # stop after step 2
    # An interrupted later step leaves a folder without a commit marker.
    os.makedirs(os.path.join(out_dir, "scores"))
    with open(os.path.join(out_dir, "scores", "part-00000-partial.parquet"), "wb") as fh:
        fh.write(b"not parquet")  # made up: a half-written file
    # A restart over a corpus with an extra record must not recount step 1 or 2.
    more = kept_bigrams(lines_df(spark, ngram_lines(GOLDEN + [("extra pair", 1961, 1000)])), "eng")
    second = CollocationJob(more, out_dir, resume=True)
    result = second.run().collect()
    assert os.path.exists(os.path.join(out_dir, "scores.2", "_SUCCESS"))
    uninterrupted = CollocationJob(bigrams, out_dir + "-fresh").run().collect()
    assert result == uninterrupted


def test_restart_with_other_thresholds_selects_anew(spark, out_dir):
    bigrams = kept_bigrams(lines_df(spark, ngram_lines(GOLDEN)), "eng")
    everything = CollocationJob(bigrams, out_dir, min_npmi=-1.0).run().collect()
    strict = {"min_npmi": 0.9, "min_rel_npmi": 0.9}
    resumed = CollocationJob(bigrams.where("false"), out_dir, resume=True, **strict)  # scores come from the first run
    fresh = CollocationJob(bigrams, out_dir + "-fresh", **strict).run().collect()
    assert resumed.run().collect() == fresh
    assert len(fresh) < len(everything)
    assert not os.path.exists(os.path.join(out_dir, "scores.2"))


def test_restart_for_another_period_is_refused(spark, out_dir):
    bigrams = kept_bigrams(lines_df(spark, ngram_lines(GOLDEN)), "eng")
    CollocationJob(bigrams, out_dir).counts()
    with pytest.raises(ValueError, match="year"):
        CollocationJob(bigrams, out_dir, period="year", resume=True).counts()


def test_report_order_matches_positions_on_a_corpus(spark, data_dir, out_dir):
    from collocate.sources.tables import read_lines
    lines = read_lines(spark, os.path.join(data_dir, "sf0.001", "eng_gram_lines.parquet"))
    job = CollocationJob(kept_bigrams(lines, "eng"), out_dir)
    rows = job.run().collect()
    expected = {}
    for r in rows:
        expected.setdefault(r.decade, []).append((r.pos, f"{r.decade} {r.w1} {r.w2}"))
    report = job.path("report")
    for decade, items in expected.items():
        folder = os.path.join(report, f"decade={decade}")
        got = []
        for f in sorted(os.listdir(folder)):
            if f.startswith("part-"):
                with open(os.path.join(folder, f), encoding="utf-8", newline="\n") as fh:
                    got += fh.read().split("\n")[:-1]
        want = [text for _, text in sorted(items)]
        assert [g.rsplit(" ", 1)[0] for g in got] == want
        assert [p for p, _ in sorted(items)] == list(range(1, len(items) + 1))


def test_salted_hot_words_on_a_corpus_give_the_plain_result(spark, data_dir, out_dir):
    from collocate.sources.tables import read_lines
    lines = read_lines(spark, os.path.join(data_dir, "sf0.01", "eng_gram_lines.parquet"))
    bigrams = kept_bigrams(lines, "eng")
    plain = CollocationJob(bigrams, out_dir + "-plain")
    salted = CollocationJob(bigrams, out_dir + "-salted", hot_rows=50)
    hot = salted.first_word_totals().where("rows > 50").count()
    assert hot > 0
    cols = ["decade", "w1", "w2", "c12", "c1", "c2", "n"]
    assert sorted(plain.stats().select(cols).collect()) == sorted(salted.stats().select(cols).collect())


def test_pairs_are_not_sorted_to_meet_word_totals(spark):
    pairs = spark.createDataFrame([(1960, "aa", "bb", 2)], "decade INT, w1 STRING, w2 STRING, c12 BIGINT")
    joined = join_group_totals(pairs, first_word_counts(pairs, with_rows=True), ["decade", "w1"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
