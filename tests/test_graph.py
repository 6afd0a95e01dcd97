"""Word clusters and PageRank on small made-up graphs."""

from __future__ import annotations

import random

import pytest

from collocate.operators import graph


def _colls(spark, edges):
    return spark.createDataFrame([(d, a, b, 0.9) for d, a, b in edges], "decade INT, w1 STRING, w2 STRING, npmi DOUBLE")


EDGES = [(1960, "b", "a"), (1960, "c", "b"), (1960, "d", "c"), (1960, "e", "d"), (1960, "x", "y"),
         (1960, "hub", "p1"), (1960, "hub", "p2"), (1960, "p3", "hub"), (1970, "a", "a"), (1970, "q", "r")]


def test_components(spark):
    got = {(r.decade, r.word): (r.component, r.size)
           for r in graph.connected_components(_colls(spark, EDGES)).collect()}
    assert got[(1960, "e")] == ("a", 5) and got[(1960, "x")] == ("x", 2)
    assert got[(1960, "p1")] == ("hub", 4) and got[(1970, "a")] == ("a", 1)
    assert got[(1970, "r")] == ("q", 2) and len(got) == 14


def _power_iteration(edges):
    words = {w for e in edges for w in e}
    out = {w: [b for a, b in edges if a == w] for w in words}
    rank = dict.fromkeys(words, 1 / len(words))
    for _ in range(400):
        lost = sum(rank[w] for w in words if not out[w])
        new = dict.fromkeys(words, (0.15 + 0.85 * lost) / len(words))
        for a in words:
            for b in out[a]:
                new[b] += 0.85 * rank[a] / len(out[a])
        rank = new
    return rank


def test_pagerank_equals_power_iteration(spark):
    # With a cycle, a self-loop, words without out-edges, and a decade where nothing is lost.
    edges = EDGES + [(1960, "a", "c"), (1980, "m", "n"), (1980, "n", "m"), (1980, "n", "n")]
    got = {(r.decade, r.word): r.rank for r in graph.pagerank(_colls(spark, edges)).collect()}
    expected = {(d, w): r for d in (1960, 1970, 1980)
                for w, r in _power_iteration([(a, b) for dd, a, b in edges if dd == d]).items()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-11


def test_words_whose_edges_are_split_keep_their_results(spark):
    colls = _colls(spark, EDGES + [(1960, "hub", f"p{i}") for i in range(3, 12)])
    for run in (graph.connected_components, graph.pagerank):
        whole, split = ({r[:2]: r[2] for r in run(colls, part_edges=n).collect()} for n in (1000, 2))
        assert whole == pytest.approx(split) if run is graph.pagerank else whole == split


def test_pagerank_refuses_unsettled_ranks(spark):
    with pytest.raises(RuntimeError, match="settle"):
        graph.pagerank(_colls(spark, [(1980, "m", "n"), (1980, "n", "m")]), max_rounds=5)


def test_pagerank_of_no_collocations(spark):
    assert graph.pagerank(_colls(spark, EDGES).limit(0)).collect() == []


def test_pagerank_of_a_cycle_settles_in_few_rounds(spark):
    # Gains shrink by 0.85 a round here, so passing on alone takes over 140 rounds.
    edges = [(1980, "m", "n"), (1980, "n", "m"), (1980, "n", "n")]
    got = {r.word: r.rank for r in graph.pagerank(_colls(spark, edges), max_rounds=64).collect()}
    assert got == pytest.approx(_power_iteration([e[1:] for e in edges]), abs=1e-11)


def test_merging_words_leaves_less_than_half_of_a_chain(spark):
    ids = list(range(200))
    random.Random(7).shuffle(ids)
    links = spark.createDataFrame([(min(e), max(e)) for e in zip(ids, ids[1:])], "a BIGINT, b BIGINT")
    _, left = graph._contracted(links, 1000, lambda table: table.checkpoint())
    assert 0 < left.count() < 100
