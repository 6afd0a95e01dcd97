"""Document quality by a classifier's evidence and the record of the site it comes from.

A classifier of surface features says how likely a text alone is good. Sites (hosts and the
paths below them) have posteriors of their own: the mean evidence of their other documents,
shrunk towards the host for a path and towards all documents for a host. The fewer documents a
site has, and the less sites differ, the more it is shrunk (empirical Bayes).
"""

from __future__ import annotations

import re
import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm import logistic
from collocate.llm.texts import map_texts
from collocate.operators.joins import join_group_totals

# Labelled documents that the classifier is fitted on, about; larger label tables are sampled.
FIT_ROWS = 20_000

_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_GROUPS = [string.ascii_uppercase.encode(), string.digits.encode(), b".,;:'\"()-", b"!?", b"|<>{}[]=/\\_", b"#$%&*@^~+"]


def surface_features(text: str | None) -> list[float]:
    """Shares of kinds of characters, repetition, and lengths of words and text; zeros if empty."""
    data = (text or "").encode()
    found = data.split()
    if not found:
        return [0.0] * (2 * (len(_GROUPS) + 5) + 1)
    plain = data.translate(None, _LETTERS)
    shares = [(len(data) - len(data.translate(None, group))) / len(data) for group in _GROUPS]
    distinct = len(set(found)) / len(found) ** 0.9
    repeated = sum(a == b for a, b in zip(found, found[1:])) / len(found)
    word = np.log(len(data) / len(found))
    measures = [*shares, len(plain) / len(data), distinct, repeated, word, np.log1p(len(found)) / 5]
    return [1.0, *measures, *(m ** 0.5 for m in measures)]


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def document_evidence(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                      fit_rows: int = FIT_ROWS) -> DataFrame:
    """The ``keep`` columns and ``evidence``, the chance that a text alone is good.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with nulls are ignored.
    Without labels all evidence is one half.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    share = fit_rows / max(labels.count(), fit_rows)
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    rows = map_texts(texts, lambda: lambda t: (surface_features(t),), "features array<double>", keep=("quality",)).collect()
    x = np.array([r.features for r in rows]).reshape(len(rows), len(surface_features("")))
    weights = logistic.fit(x, np.array([r.quality for r in rows], dtype=float), penalty=0.05)

    def make():
        return lambda text: (float(1 / (1 + np.exp(-np.clip(weights[:-1] @ surface_features(text) + weights[-1], -30, 30)))),)

    return map_texts(docs, make, "evidence double", keep=keep)


def _shrinkage(groups: DataFrame, prior: str, within: float) -> float:
    """How many documents a prior counts for, from the spread of group means around it.

    ``groups`` has ``rows`` and ``total`` of evidence for each group, and ``prior``.
    """
    size, spread, count, squares = groups.agg(
        F.sum("rows"), F.sum(F.col("rows") * F.pow(F.col("total") / F.col("rows") - F.col(prior), 2)),
        F.count("*"), F.sum(F.col("rows").cast("double") * F.col("rows"))).first()
    between = (spread - (count - 1) * within) / max(size - squares / size, 1e-9)
    return within / between if between > within * 1e-9 else 1e9


def score_sites(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``evidence``, ``host_posterior``, ``path_posterior``, ``score`` and ``keep``.

    ``host`` and ``path`` name the columns of a site and its section; null counts as a site of
    its own. ``score`` is the chance that a document is good by its text and its site together,
    and ``keep`` holds from one half up. A site's record leaves out the document itself. Empty
    texts are scored as such, and repeated rows each get a row.
    """
    named = docs.select("doc_id", "text", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    evidence = document_evidence(named, labels, ("doc_id", "host", "path"), fit_rows).checkpoint()
    sums = [F.count("*").alias("rows"), F.sum("evidence").alias("total"), F.sum(F.pow("evidence", F.lit(2))).alias("squares")]
    paths = evidence.groupBy("host", "path").agg(*sums).checkpoint()
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("rows", "total", "squares")))
    rows, total = hosts.agg(F.sum("rows"), F.sum("total")).first()
    if not rows:
        return evidence.select("doc_id", "evidence", *(F.lit(None).cast("double").alias(c) for c in ("host_posterior", "path_posterior", "score")), F.lit(False).alias("keep"))
    overall = total / rows
    within = paths.agg(F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("rows"))).first()[0] / rows
    within = max(within, 1e-12)
    host_weight = _shrinkage(hosts.withColumn("prior", F.lit(overall)), "prior", within)
    by_host = hosts.select("host", F.col("rows").alias("host_rows"), F.col("total").alias("host_total"))
    sites = paths.join(by_host, "host").withColumn("prior", F.col("host_total") / F.col("host_rows"))
    path_weight = _shrinkage(sites, "prior", within)
    scored = join_group_totals(evidence, sites.select("host", "path", "rows", F.col("rows").alias("path_rows"), "total", "host_rows", "host_total"), ["host", "path"])

    def posterior(prior: Column, weight: float, site: str) -> Column:
        own = F.col("evidence")
        return (prior * weight + F.col(site) - own) / (weight + F.col("path_rows" if site == "total" else "host_rows") - 1 + 1e-9)

    return (scored.withColumn("host_posterior", posterior(F.lit(overall), host_weight, "host_total"))
            .withColumn("path_posterior", posterior(F.col("host_posterior"), path_weight, "total"))
            .withColumn("score", 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("path_posterior")) - _logit(F.lit(overall))))))
            .select("doc_id", "evidence", "host_posterior", "path_posterior", "score", (F.col("score") >= 0.5).alias("keep")))
