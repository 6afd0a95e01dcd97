"""Exact top-k search: every query vector against every row, by integer inner product.

Scores build up term by term, a term being a component of the vectors: each non-zero component
of a query adds its weighted posting to a dense array of scores of a block of rows. Every task
keeps the best rows of its part for each query, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries that one pass over the rows answers; more take several passes.
QUERIES = 20_000
_ROWS = 8_192  # rows whose scores one array holds


def quantised(vector: str, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for a vector with a null or non-finite component."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, whole)


def _postings(vectors: pa.ListArray) -> list[tuple]:
    """For each term the rows that have it and their weights: all rows, unless most lack it."""
    lengths = np.diff(vectors.offsets.to_numpy())
    terms = int(lengths.max(initial=0))
    dense = np.zeros((len(lengths), terms), dtype=np.int64)
    dense[np.arange(terms) < lengths[:, None]] = vectors.flatten().to_numpy()
    out = []
    for column in dense.T:
        rows = np.flatnonzero(column)
        every = 4 * len(rows) > len(column)
        out.append((slice(None), np.ascontiguousarray(column)) if every else (rows, column[rows]))
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id; all of them if there are fewer."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
        at = at[np.lexsort((ids[at], -scores[at]))][:k]
        scores, ids = scores[at], ids[at]
    return scores, ids


def _search(queries: list[tuple[int, list[int]]], k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        terms = [[(t, w) for t, w in enumerate(vector) if w] for _, vector in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                block = batch.slice(at, _ROWS)
                ids, postings = block.column(0).to_numpy(), _postings(block.column(1))
                for q, (own, _) in enumerate(queries):
                    scores = np.zeros(len(ids), dtype=np.int64)
                    for term, weight in terms[q]:
                        if term < len(postings):
                            rows, weights = postings[term]
                            scores[rows] += weight * weights
                    others = ids != own
                    found = _best(scores[others], ids[others], k)
                    best[q] = _best(*map(np.concatenate, zip(best[q], found)), k)
        for at in range(0, len(queries), 1_000):
            part = best[at:at + 1_000]
            counts = [len(s) for s, _ in part]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([q for q, _ in queries[at:at + 1_000]], counts).astype(np.int64)),
                pa.array(np.concatenate([i for _, i in part])),
                pa.array(np.concatenate([s for s, _ in part]))], names=["query_id", "vec_id", "score"])

    return run


def search(rows: DataFrame, is_query: Column, k: int = 20, scale: int = 64, vec_id: str = "vec_id",
           vector: str = "embedding", queries_per_pass: int = QUERIES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the k best rows for each query.

    The queries are the rows where ``is_query`` holds; every row but the query's own is a
    candidate. Scores are inner products of components ``floor(scale * x)``; ties go to the
    smaller id. A shorter vector counts as if filled with zeros. Rows without an id, and vectors
    that are null or hold a null or non-finite component, take no part. A repeated candidate is
    found once for each row; of queries with the same id the smallest vector is asked.

    A pass holds at most about ``queries_per_pass`` queries, on the driver and in each task, and
    reads all rows. The best rows of a pass are saved before the queries of the next are fetched.
    """
    rows = (rows.where(F.col(vec_id).isNotNull()).withColumn("is_query", is_query)
            .select(F.col(vec_id).alias("vec_id"), quantised(vector, scale).alias("vector"), "is_query")
            .where("vector IS NOT NULL"))
    queries = rows.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    passes = queries.count() // queries_per_pass + 1

    def one_pass(number: int) -> DataFrame:
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number)
        asked = [(r.vec_id, r.vector) for r in mine.collect()]  # bounded by queries_per_pass
        found = rows.select("vec_id", "vector").mapInArrow(_search(asked, k), "query_id long, vec_id long, score long")
        return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score").checkpoint())

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.unionAll, map(one_pass, range(passes)))
