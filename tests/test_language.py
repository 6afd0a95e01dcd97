"""The language model's law and its scores of unseen pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from collocate.operators import misprints
from collocate.operators.language_model import BigramModel


def test_probabilities_of_all_second_words_sum_to_one(spark, out_dir):
    rows = [("a", "x", 5), ("a", "y", 1), ("a", "x", 2), ("b", "y", 3), ("c", "z", 1), ("", "x", 4)]
    model = BigramModel(spark.createDataFrame(rows, "w1 string, w2 string, match_count long"), out_dir)
    seen = {(r.w1, r.w2): r.probability for r in model.probabilities().collect()}
    assert seen["a", "x"] == pytest.approx((7 - 0.75) / 8 + 0.75 * 2 / 8 * 2 / 5)
    every = model.first_words.select("w1").crossJoin(model.second_words.select("w2"))
    scored = model.score(every).cache()
    assert all(r.total == pytest.approx(1) for r in scored.groupBy("w1").agg(F.sum("probability").alias("total")).collect())
    assert {(r.w1, r.w2): r.probability for r in scored.collect() if (r.w1, r.w2) in seen} == pytest.approx(seen)
    unknown = model.score(spark.createDataFrame([("new", "x"), ("a", "new")], "w1 string, w2 string")).collect()
    assert {r.w1: r.probability for r in unknown} == pytest.approx({"new": 2 / 5, "a": 0})


def test_respelled_collocations(spark):
    found = [(1990, "grey", "wolf", 0.9), (1990, "gray", "bear", 0.8), (1990, "kept", "word", 0.7), (1990, "ab", "cd", 0.6), (1990, "ac", "cd", 0.8),
             (2000, "gray", "wolf", 0.7), (2000, "gray", "bears", 0.6), (2000, "kept", "word", 0.7), (2000, "kept", "ward", 0.6),
             (2000, "a\u0301d", "cd", 0.5), (2000, "aX", "cd", 0.5), (2000, "other", "wolf", 0.5), (2010, "grey", "wolf", 0.9), (2030, "graz", "wolf", 0.9)]
    table = spark.createDataFrame(found, "decade INT, w1 STRING, w2 STRING, npmi DOUBLE").withColumn("place", F.lit("mine"))
    rows = {tuple(r) for r in misprints.respelled_collocations(table).collect()}
    assert rows == {(2000, "gray", "wolf", 0.7, "grey", "wolf", 0.9), (2000, "gray", "bears", 0.6, "gray", "bear", 0.8), (2000, "kept", "ward", 0.6, "kept", "word", 0.7),
                    (2000, "aX", "cd", 0.5, "ac", "cd", 0.8), (2010, "grey", "wolf", 0.9, "gray", "wolf", 0.7)}
    assert misprints.respelled_collocations(table.where("false")).count() == 0
