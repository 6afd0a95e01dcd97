"""Streaming queries over the load log: each runs until the available files are consumed.

The data folder is watched for the load-log file; checkpoints and result tables go to a fresh
folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collocate.queries.loads import (EXTRACT_COLLOCATIONS_FROM_LOADS_SQL, INCREMENTAL_PAIR_COUNT_MERGE_SQL,
                                     STREAMING_INVALID_LOAD_COUNTS_SQL)
from collocate.sources import paths
from collocate.streaming import loads as S

LOADS_FILE = "gram_loads.parquet"

STREAMING_PAIR_COUNTS_SQL = INCREMENTAL_PAIR_COUNT_MERGE_SQL
STREAMING_COLLOCATION_REFRESH_SQL = EXTRACT_COLLOCATIONS_FROM_LOADS_SQL.replace(
    "SELECT decade, w1, w2, npmi, pos FROM ranked", "SELECT decade, w1, w2, npmi FROM colls")
STREAMING_DECADE_TOTALS_SQL = INCREMENTAL_PAIR_COUNT_MERGE_SQL.replace(
    "SELECT decade, w1, w2, c12 FROM pairs", "SELECT decade, n FROM tot")
STREAMING_LOAD_VOLUME_HOURLY_SQL = """
SELECT corpus, date_trunc('hour', loaded_at) AS window_start, count(*) AS records,
       CAST(sum(CASE WHEN match_count > 0 THEN match_count END) AS BIGINT) AS occurrences
FROM (SELECT DISTINCT rec_id, corpus, match_count, loaded_at FROM gram_loads)
GROUP BY corpus, date_trunc('hour', loaded_at)"""


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log, whether it is one file or a folder of part files; a missing one raises."""
    table = f"{data_dir}/{LOADS_FILE}"
    if paths.is_folder(spark, table):
        return S.read_load_stream(spark, table)
    return S.read_load_stream(spark, data_dir, file_glob=LOADS_FILE)


def streaming_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English pair counts per decade maintained as load records stream in."""
    return S.stream_pair_counts(_stream(spark, data_dir), paths.new_run_folder(spark, "stream-pairs"))


def streaming_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """English decade totals ``n`` maintained as load records stream in."""
    return S.stream_decade_totals(_stream(spark, data_dir), paths.new_run_folder(spark, "stream-totals"))


def streaming_load_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and occurrences per corpus and loading hour, late rows counted in their own hour."""
    return S.stream_hourly_volume(_stream(spark, data_dir), paths.new_run_folder(spark, "stream-hourly"))


def streaming_invalid_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid load records per shard and reason as the log streams in."""
    return S.stream_invalid_counts(_stream(spark, data_dir), paths.new_run_folder(spark, "stream-invalid"))


def streaming_collocation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """English collocations of each decade kept current as load records stream in."""
    return S.stream_collocations(_stream(spark, data_dir), paths.new_run_folder(spark, "stream-collocations"))
