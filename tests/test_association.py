"""Association measures on large counts, and ROC areas with ties and missing scores."""

from __future__ import annotations

import math

import pytest

from collocate.operators import association


def test_measures_of_counts_beyond_32_bits(spark):
    c12, c1, c2, n = 2 ** 33, 2 ** 35, 2 ** 36, 2 ** 40
    stats = spark.createDataFrame([("eng", 1900, "a", "b", c12, c1, c2, n)], "lang string, decade int, w1 string, w2 string, c12 long, c1 long, c2 long, n long")
    judged = spark.createDataFrame([("eng", "a", "b", 1), ("eng", "no", "score", 0)], "lang string, w1 string, w2 string, label int")
    found = {(r.w1, r.measure): r.score for r in association.best_measures(judged, stats).collect()}
    cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2), (n - c1 - c2 + c12, n - c1, n - c2)]
    assert found["a", "log_likelihood"] == pytest.approx(2 * sum(o * math.log(o * n / (r * s)) for o, r, s in cells))
    assert found["a", "t_score"] == pytest.approx((c12 - c1 * c2 / n) / math.sqrt(c12))
    assert found["a", "log_dice"] == pytest.approx(14 + math.log2(2 * c12 / (c1 + c2)))
    assert len(found) == 8 and found["no", "npmi"] is None


def test_roc_area_counts_ties_half(spark):
    rows = [("eng", "m", 1, 0.9), ("eng", "m", 1, 0.5), ("eng", "m", 1, None), ("eng", "m", 0, 0.5), ("eng", "m", 0, None), ("heb", "m", 1, 0.5)]
    areas = association.roc_areas(spark.createDataFrame(rows, "lang string, measure string, label int, score double")).collect()
    assert [tuple(r) for r in areas] == [("eng", "m", pytest.approx((2 + 1.5 + 0.5) / 6))]
