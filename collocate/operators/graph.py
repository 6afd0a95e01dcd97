"""Graph views of a decade's collocations: connected word clusters and PageRank.

Both are iterative DataFrame algorithms keyed on ``(decade, word)``: every decade's graph is
processed by all tasks at once, and no decade has to fit in one task. For clusters the graph
shrinks from round to round. For PageRank the edges are checkpointed once, then kept in memory
partitioned by their source word, so each round shuffles only what the words pass on. The edges of
a word with very many are split over several tasks. Per-word results are checkpointed, which cuts
the lineage and bounds what a lost executor recomputes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import join_group_totals
from collocate.sources import paths
from collocate.sources.staging import stage

MAX_ROUNDS = 200
DAMPING = 0.85
RANK_TOLERANCE = 1e-10
# PageRank rounds planned as one job; the ranks are checkpointed after each such job.
ROUNDS_PER_JOB = 8
# Times that words take over the label of their label in a round of merging.
JUMPS = 2
# Edges of one word that stay together.
PART_EDGES = 100_000


def _kept_by_source(edges: DataFrame, words: DataFrame, part_edges: int) -> tuple[DataFrame, DataFrame]:
    """Edges checkpointed, then cached by ``(decade, src, part)``; and ``words`` with their number of ``parts``.

    Fewer than edges / ``part_edges`` words have several parts, so the table of these is broadcast.
    """
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.checkpoint()
    hubs = edges.groupBy("decade", F.col("src").alias("word")).agg(F.count(F.lit(1)).alias("edges")) \
        .where(F.col("edges") > part_edges).select("decade", "word", F.ceil(F.col("edges") / part_edges).cast("int").alias("parts")).checkpoint()
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    split = edges.join(F.broadcast(hubs.withColumnRenamed("word", "src")), ["decade", "src"], "left") \
        .select(*edges.columns, part.alias("part")).repartition(partitions, "decade", "src", "part").persist()
    return split, words.join(F.broadcast(hubs), ["decade", "word"], "left").select(*words.columns, F.coalesce("parts", F.lit(1)).alias("parts"))


def _to_parts(words: DataFrame) -> DataFrame:
    """A copy of each word's row, as ``src``, for each part of its edges."""
    return words.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumnRenamed("word", "src")


def vertices(collocations: DataFrame) -> DataFrame:
    """``decade, word``: the words of each decade's collocations."""
    return (collocations.select("decade", F.col("w1").alias("word"))
            .unionByName(collocations.select("decade", F.col("w2").alias("word"))).distinct())


def _numbered(collocations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``decade, word, id`` of all words, and the collocations ``decade, w1, w2`` with ids in place of words.

    Every round compares and moves the ends of edges, and numbers are far smaller than words.
    """
    words = vertices(collocations).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    ends = [words.select("decade", F.col("word").alias(w), F.col("id").alias(f"{w}_id")) for w in ("w1", "w2")]
    return words, collocations.select("decade", "w1", "w2").join(ends[0], ["decade", "w1"]).join(ends[1], ["decade", "w2"]) \
        .select("decade", F.col("w1_id").alias("w1"), F.col("w2_id").alias("w2"))


def _contracted(edges: DataFrame, part_edges: int, save: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """A smaller word near each word, or itself, as ``id, label, rows``; and the edges between different labels.

    From its smallest neighbour a word goes on to that one's smallest neighbour, and so forth for
    ``2 ** JUMPS`` steps. ``edges`` holds each edge once, as ``a, b``.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = save(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"), F.count(F.lit(1)).alias("rows"))
                   .select("id", F.least("id", "label").alias("label"), "rows"))
    for _ in range(JUMPS):
        further = nearest.select(F.col("id").alias("label"), F.col("label").alias("further"))
        nearest = save(nearest.join(further, "label").select("id", F.col("further").alias("label"), "rows"))
    for end in ("a", "b"):
        ends = nearest.select(F.col("id").alias(end), F.col("label").alias("label"), "rows")
        edges = save(join_group_totals(edges, ends, [end], hot_rows=part_edges).drop(end).withColumnRenamed("label", end))
    return nearest, save(_once(edges))


def _once(edges: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b``: each edge once, without self-loops."""
    return edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(collocations: DataFrame, max_rounds: int = MAX_ROUNDS, part_edges: int = PART_EDGES) -> DataFrame:
    """``decade, word, component, size``: component is the smallest word of the word's cluster.

    Each round merges every word into a smaller one near it and goes on with the edges between
    the merged words only. The largest word of a cluster is always merged into another, and as
    words are numbered in no order of their links, about half of the words or more go in each
    round, so all rounds together cost little more than the first. At the end the merged words
    are followed back, from the last round to the first.
    """
    spelled, links = _numbered(collocations)
    folder, names = paths.new_run_folder(collocations.sparkSession, "word-clusters"), count()

    def save(table: DataFrame) -> DataFrame:
        return stage(table, f"{folder}/{next(names)}")

    edges = save(_once(links.select(F.col("w1").alias("a"), F.col("w2").alias("b"))))
    rounds = []
    while not edges.isEmpty():
        if len(rounds) == max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
        nearest, edges = _contracted(edges, part_edges, save)
        rounds.append(nearest.select("id", "label"))
    labels = spelled.select("id", F.col("id").alias("label")).limit(0)
    for nearest in reversed(rounds):
        later = labels.select(F.col("id").alias("label"), F.col("label").alias("last"))
        labels = save(nearest.join(later, "label", "left").select("id", F.coalesce("last", "label").alias("label")))
    named = save(spelled.join(labels, "id", "left").select("decade", "word", F.coalesce("label", "id").alias("label")))
    clusters = named.groupBy("label").agg(F.min("word").alias("component"), F.count(F.lit(1)).alias("size")).withColumn("rows", F.col("size"))
    return join_group_totals(named, clusters, ["label"], hot_rows=part_edges).select("decade", "word", "component", "size")


def _carried_on(state: DataFrame, damping: float) -> DataFrame:
    """The state after adding what the gains still to come would sum to if they kept shrinking as in the last round.

    With the same factor ``q`` for all words of a decade, that sum is ``past * q / (1 - q)``. What it misses stays as
    gains, which may be negative, so the solution is as exact as without. Decades keep their gains where these
    would not become smaller.
    """
    shrunk = F.try_divide(F.sum(F.col("gain") * F.col("past")), F.sum(F.col("past") * F.col("past")))
    q = F.least(F.greatest(shrunk, F.lit(0.0)), F.lit(damping))
    factors = state.groupBy("decade").agg(q.alias("q"))
    more = F.col("q") / (1 - F.col("q"))
    ahead = state.join(F.broadcast(factors), "decade").withColumn("ahead", F.col("gain") + more * (F.col("gain") - F.col("past")))
    better = ahead.groupBy("decade").agg((F.sum(F.abs("ahead")) < F.sum(F.abs("gain"))).alias("better"))
    return ahead.join(F.broadcast(better), "decade").select(
        "decade", "word", F.when(F.col("better"), F.col("ahead")).otherwise(F.col("gain")).alias("gain"),
        (F.col("x") + F.when(F.col("better"), more * F.col("past")).otherwise(0.0)).alias("x"), "parts")


def pagerank(collocations: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE,
             max_rounds: int = 1000, rounds_per_job: int = ROUNDS_PER_JOB, part_edges: int = PART_EDGES) -> DataFrame:
    """``decade, word, rank``: PageRank of each decade's directed collocation graph.

    ``rank(v) = (1 - d) / V + d * (sum of rank(u) / outdegree(u) over edges u -> v
    + sum of rank(u) / V over words u without out-edges)``; ranks of a decade sum to 1.

    Words without out-edges give every word the same amount, so ranks are proportional to the
    solution of ``x(v) = 1 + d * sum of x(u) / outdegree(u)``, which needs no sum over the decade
    in each round. Every word starts with a gain of 1 and passes on only what it gained in the
    round before. The gains of a decade soon shrink by much the same factor everywhere, so after some
    rounds their sum is carried on at once, and later rounds pass on only what that missed. Gains
    shrink at least by ``d`` a round, so what is still to come is at most ``gains / (1 - d)``; iteration ends when that is within ``tolerance`` in every
    decade. As each ``x`` is at least 1, no rank is then off by more than that share of itself
    and of the decade's mean rank. Raises if that takes more than ``max_rounds``.
    """
    spelled, collocations = _numbered(collocations)
    edges = collocations.select("decade", F.col("w1").alias("src"), F.col("w2").alias("dst")).distinct()
    outdegree = edges.groupBy("decade", "src").agg(F.count(F.lit(1)).alias("outdegree"))
    links = edges.join(outdegree, ["decade", "src"]) \
        .select("decade", "src", "dst", (damping / F.col("outdegree")).alias("share"))
    words = spelled.select("decade", F.col("id").alias("word"))
    # A row without a share carries a word's own sum to the next round.
    own = words.select("decade", F.col("word").alias("src"), F.col("word").alias("dst"),
                       F.lit(None).cast("double").alias("share"))
    links, words = _kept_by_source(links.unionByName(own), words, part_edges)
    state = words.select("decade", "word", F.lit(1.0).alias("gain"), F.lit(0.0).alias("x"), "parts").checkpoint()
    is_own = F.col("share").isNull()
    for done in range(0, max_rounds, rounds_per_job):
        for _ in range(min(rounds_per_job, max_rounds - done)):
            passed = links.join(_to_parts(state), ["decade", "src", "part"]) \
                .where(is_own | (F.col("gain") != 0))
            state = passed.select("decade", F.col("dst").alias("word"),
                                  F.when(is_own, 0.0).otherwise(F.col("share") * F.col("gain")).alias("gain"),
                                  F.when(is_own, F.col("x") + F.col("gain")).otherwise(0.0).alias("x"),
                                  F.when(is_own, F.col("parts")).alias("parts"), F.when(is_own, F.col("gain")).alias("past")) \
                .groupBy("decade", "word").agg(F.sum("gain").alias("gain"), F.sum("x").alias("x"), F.max("parts").alias("parts"),
                                               F.max("past").alias("past"))
        state = state.checkpoint()
        to_come = state.groupBy("decade").agg((F.sum(F.abs("gain")) / (1 - damping)).alias("rest"))
        if to_come.where(F.col("rest") > tolerance).isEmpty():
            break
        state = _carried_on(state, damping)
    else:
        raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    links.unpersist()
    totals = state.groupBy("decade").agg(F.sum("x").alias("total"))
    ranks = state.join(totals, "decade").select("decade", F.col("word").alias("id"), (F.col("x") / F.col("total")).alias("rank"))
    return spelled.join(ranks, ["decade", "id"]).select("decade", "word", "rank")
