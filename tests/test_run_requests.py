"""Counts per run request against one test of every score, for many requests at once."""

from __future__ import annotations

import random

from collocate.plans.runs import collocations_per_request

REQUESTS = "run_id BIGINT, lang STRING, min_npmi DOUBLE, min_rel_npmi DOUBLE"


def test_many_requests_equal_single_counts(spark):
    pick = random.Random(4)
    scores = {"eng": [], "heb": []}
    for lang, decade, shift in (("eng", 1900, 0.3), ("eng", 1910, -0.4), ("eng", 1920, 0.0), ("heb", 1900, 0.1), ("heb", 1950, None)):
        values = [None] if shift is None else [pick.choice([0.25, -0.25, None, round(pick.uniform(-1, 1) + shift, 2)]) for _ in range(60)]
        if shift == 0.0:
            values = [v for x in range(20) for v in (x / 20, -x / 20)]
        known = [v for v in values if v is not None]
        scores[lang] += [(decade, v, sum(known) if known else None) for v in values]
    requests = [(i, pick.choice(["eng", "HEB", "fre"]), pick.choice([0.25, -0.25, 0.0, -2.0, float("inf"), pick.uniform(-1, 1)]),
                 pick.choice([0.0, -0.02, 0.02, float("-inf"), pick.uniform(-0.2, 0.2)])) for i in range(20_000)]
    unusable = [(-1, None, 0.5, 0.2), (-2, "eng", None, 0.2), (-3, "eng", 0.5, float("nan"))]
    counted = collocations_per_request(spark.createDataFrame(requests + unusable, REQUESTS),
                                       {lang: spark.createDataFrame(rows, "decade INT, npmi DOUBLE, npmi_sum DOUBLE") for lang, rows in scores.items()})
    got = {(r.run_id, r.decade): r.collocations for r in counted.collect()}

    expected = {}
    for run_id, lang, a, b in requests:
        rows = scores["heb" if lang.lower() == "heb" else "eng"]
        for decade, v, total in rows:
            share = v / total if v is not None and abs(total) >= 1e-12 else None
            met = v is not None and (v >= a or (share is not None and share >= b))
            near = v is not None and (abs(v - a) < 1e-9 or (share is not None and abs(share - b) < 1e-9)) and v != a
            low, high = expected.get((run_id, decade), (0, 0))
            expected[run_id, decade] = (low + (met and not near), high + (met or near))
    assert got.keys() == expected.keys()
    assert all(low <= got[key] <= high for key, (low, high) in expected.items())


def test_no_requests(spark):
    scores = {"eng": spark.createDataFrame([(1900, 0.5, 0.5)], "decade INT, npmi DOUBLE, npmi_sum DOUBLE")}
    assert collocations_per_request(spark.createDataFrame([], REQUESTS), scores).count() == 0
