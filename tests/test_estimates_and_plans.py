"""Approximate summaries within their stated error, classifier quality, and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from collocate.operators import approx, vocabulary
from collocate.operators.classifier import probability_model
from collocate.operators.cleaning import kept_bigrams
from collocate.queries import analysis, judgments, scores
from collocate.queries.common import corpus_job
from collocate.sources.tables import read_lines


def test_distinct_words_within_five_percent(spark, data_dir):
    lines = read_lines(spark, os.path.join(data_dir, "sf0.01", "eng_gram_lines.parquet"))
    bigrams = kept_bigrams(lines, "eng")
    exact = {r.decade: r.words for r in vocabulary.vocabulary_sizes(bigrams).collect()}
    est = {r.decade: r.words_est for r in approx.approx_distinct_words(bigrams).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = analysis.approx_npmi_quantiles(spark, folder).collect()
    scores_by_decade = {}
    for r in scores.npmi_scores(spark, folder).where(F.col("npmi").isNotNull()).collect():
        scores_by_decade.setdefault(r.decade, []).append(r.npmi)
    assert {(r.decade, r.q) for r in got} == {(d, q) for d in scores_by_decade for q in (0.1, 0.5, 0.9)}
    for r in got:
        values = sorted(scores_by_decade[r.decade])
        m = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.npmi]
        assert ranks and min(abs(k - r.q * m) for k in ranks) <= 0.01 * m + 1


def test_heavy_pairs_are_exactly_the_heavy_ones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stats = scores.pair_statistics(spark, folder)
    heavy = {(r.decade, r.w1, r.w2) for r in stats.where(F.col("c12") >= 0.001 * F.col("n")).collect()}
    got = {(r.decade, r.w1, r.w2) for r in analysis.approx_heavy_pairs(spark, folder).collect()}
    assert got == heavy


def test_classifier_ranks_at_least_as_well_as_npmi(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from collocate.operators.classifier import holdout, pair_features
    from collocate.operators.judgments import judged_pairs
    from collocate.queries.common import judgments as read_judgments
    folder = os.path.join(data_dir, "sf0.01")
    probs = judgments.collocation_classifier(spark, folder)
    judged = judged_pairs(read_judgments(spark, folder)).where("lang = 'eng'").select("w1", "w2", "label")
    feats = pair_features(corpus_job(spark, folder, "eng").scores()).select("w1", "w2", "best_npmi")
    held = judged.where(holdout()).join(probs, ["w1", "w2"]).join(feats, ["w1", "w2"]) \
        .withColumn("label", F.col("label").cast("double"))
    assert probs.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    if held.select("label").distinct().count() == 2:
        ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
        model = ev.setRawPredictionCol("probability").evaluate(held)
        base = ev.setRawPredictionCol("best_npmi").evaluate(held)
        assert model >= base - 0.05


def test_probability_of_one_feature_is_a_share_and_always_rises(spark):
    """Of the invented pairs scored 0.9, nine in ten are collocations, and one in ten of those scored 0.1."""
    pairs = [(s, float((i % 10 < 9) == (s > 0.5))) for s in (0.1, 0.9) for i in range(200)]
    upside_down = [(s, 1 - label) for s, label in pairs]
    for rows, low, high in ((pairs, 0.1, 0.9), (upside_down, 0.5, 0.5)):
        table = spark.createDataFrame(rows, "best_npmi DOUBLE, label DOUBLE")
        found = probability_model(["best_npmi"], least_slope=0.01).fit(table).transform(table)
        got = {r.best_npmi: r.probability[1] for r in found.collect()}
        assert got[0.1] < got[0.9] and abs(got[0.1] - low) < 0.08 and abs(got[0.9] - high) < 0.08


def test_job_plan_has_no_python_and_no_single_partition_exchange(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    job = corpus_job(spark, folder, "eng")
    for df in (job.counts(), job.scores(), job.collocation_set()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "SinglePartition" not in plan
    bigrams = kept_bigrams(read_lines(spark, os.path.join(folder, "eng_gram_lines.parquet")), "eng")
    plan = bigrams._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
