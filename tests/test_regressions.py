"""Counting edge cases: decades kept apart, wide counts, bad lines, unusual characters."""

from __future__ import annotations

from collocate.operators import cleaning, counts
from collocate.plans.job import CollocationJob
from tests.conftest import lines_df, ngram_lines


def _stats(spark, out_dir, lines):
    return CollocationJob(cleaning.kept_bigrams(lines_df(spark, lines), "eng"), out_dir).stats()


def test_every_decade_counts_on_its_own(spark, out_dir):
    rows = _stats(spark, out_dir, ngram_lines([("aa bb", 1531, 2), ("aa bb", 1551, 7), ("aa bb", 2021, 9)]))
    got = {r.decade: (r.c1, r.c2, r.n) for r in rows.collect()}
    assert got == {1530: (2, 2, 2), 1550: (7, 7, 7), 2020: (9, 9, 9)}


def test_counts_beyond_32_bits(spark):
    lines = ngram_lines([("aa bb", 1990, 2000000000), ("aa bb", 1991, 2000000000)])
    pairs = counts.pair_counts(cleaning.kept_bigrams(lines_df(spark, lines), "eng")).collect()
    assert [r.c12 for r in pairs] == [4000000000]


def test_a_bad_line_drops_only_itself(spark):
    lines = ["aa bb\t1990\t5", "aa bb\t1990\tx", "aa bb\t1990\t6"]
    pairs = counts.pair_counts(cleaning.kept_bigrams(lines_df(spark, lines), "eng")).collect()
    assert [r.c12 for r in pairs] == [11]


def test_control_characters_are_ordinary_words(spark, out_dir):
    # made up: a word starting with a control character
    rows = _stats(spark, out_dir, ngram_lines([("aa \u0001b", 1990, 2), ("aa bb", 1990, 3)]))
    assert sorted(r.c1 for r in rows.collect()) == [5, 5]


def test_one_pair_decade_scores_null(spark, out_dir):
    job = CollocationJob(cleaning.kept_bigrams(lines_df(spark, ngram_lines([("lonely pair", 1985, 7)])), "eng"),
                         out_dir)
    row = job.scores().collect()[0]
    assert row.npmi is None and row.npmi_sum is None and row.rel_npmi is None
    assert job.collocation_set().count() == 0


def test_npmi_laws(spark, out_dir):
    base = [("aa bb", 1990, 3), ("aa cc", 1990, 5), ("dd bb", 1990, 7), ("ee ff", 1990, 11)]
    scaled = [(g, y, c * 13) for g, y, c in base]
    one = {(r.w1, r.w2): r.npmi for r in CollocationJob(
        cleaning.kept_bigrams(lines_df(spark, ngram_lines(base)), "eng"), out_dir + "-a").scores().collect()}
    two = {(r.w1, r.w2): r.npmi for r in CollocationJob(
        cleaning.kept_bigrams(lines_df(spark, ngram_lines(scaled)), "eng"), out_dir + "-b").scores().collect()}
    assert one.keys() == two.keys()
    for k in one:
        assert abs(one[k] - two[k]) < 1e-9
        assert -1 - 1e-9 <= one[k] <= 1 + 1e-9
    assert abs(one[("ee", "ff")] - 1.0) < 1e-9  # c12 = c1 = c2 < n
