"""Inputs shared by the ready-made queries: table paths in a data folder and job runs over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collocate.operators.cleaning import kept_bigrams
from collocate.plans.job import DEFAULT_MIN_NPMI, DEFAULT_MIN_REL_NPMI, CollocationJob
from collocate.sources import paths
from collocate.sources.tables import read_judgments, read_lines, read_loads, read_run_requests

# Line corpus table of each language, and the stop list it is cleaned with.
CORPUS_TABLES = {"eng": "eng_gram_lines", "heb": "heb_gram_lines"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def corpus_lines(spark: SparkSession, data_dir: str, lang: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, CORPUS_TABLES[lang]),
                      min_splits=spark.sparkContext.defaultParallelism)


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loads(spark, table_path(data_dir, "gram_loads"))


def judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_judgments(spark, table_path(data_dir, "pair_judgments"))


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_run_requests(spark, table_path(data_dir, "run_requests"))


def corpus_job(spark: SparkSession, data_dir: str, lang: str, *,
               min_npmi: float = DEFAULT_MIN_NPMI, min_rel_npmi: float = DEFAULT_MIN_REL_NPMI,
               out_dir: str | None = None) -> CollocationJob:
    """A job over a language's line corpus, writing into a fresh folder of the shared storage."""
    bigrams = kept_bigrams(corpus_lines(spark, data_dir, lang), lang)
    out = out_dir or paths.new_run_folder(spark, f"{lang}-collocations")
    return CollocationJob(bigrams, out, min_npmi=min_npmi, min_rel_npmi=min_rel_npmi)
