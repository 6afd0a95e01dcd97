"""Declared schemas and readers for the input tables. Nothing is inferred.

* line corpora: ``rec_key BIGINT, line STRING`` -- raw ``ngram TAB year TAB count ...`` records;
* the load log: typed records of both corpora, with redeliveries;
* human judgments of word pairs, and submitted run requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("rec_key", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOADS_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("ngram", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("match_count", T.LongType()),
    T.StructField("page_count", T.LongType()),
    T.StructField("volume_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

JUDGMENTS_SCHEMA = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("is_collocation", T.IntegerType()),
    T.StructField("judge", T.StringType()),
    T.StructField("judged_at", T.TimestampType()),
])

RUN_REQUESTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("min_npmi", T.DoubleType()),
    T.StructField("min_rel_npmi", T.DoubleType()),
    T.StructField("time_arg", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])


def read_lines(spark: SparkSession, path: str, min_splits: int | None = None) -> DataFrame:
    """A line corpus stored as Parquet (``rec_key``, ``line``).

    Parsing is the costly part of the job and runs where the scan runs. When the files give
    fewer than ``min_splits`` scan tasks (a small corpus in one or two files), the lines are
    spread round-robin over ``min_splits`` tasks; a large corpus already has more splits than
    cores and is read as it lies, without a shuffle.
    """
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    if min_splits and lines.rdd.getNumPartitions() < min_splits:
        lines = lines.repartition(min_splits)
    return lines


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A line corpus stored as plain text files, one record per line, under a declared schema.

    Text files carry no record key; ``rec_key`` is NULL.
    """
    text = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    return text.selectExpr("CAST(NULL AS BIGINT) AS rec_key", "value AS line")


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOADS_SCHEMA).parquet(path)


def read_judgments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JUDGMENTS_SCHEMA).parquet(path)


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(path)
