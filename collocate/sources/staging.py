"""Step tables: save a DataFrame as Parquet and read it back as the next step's input.

A step table is complete when its write committed (``_SUCCESS`` present). A rerun never reads
an incomplete table and never deletes one: it writes a new attempt next to it
(``name``, ``name.2``, ``name.3``, ...) and the first complete attempt is the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from collocate.sources import paths

SCORES_SCHEMA = T.StructType([
    T.StructField("decade", T.IntegerType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("npmi", T.DoubleType()),
    T.StructField("npmi_sum", T.DoubleType()),
    T.StructField("rel_npmi", T.DoubleType()),
])


def attempt_path(base: str, i: int) -> str:
    """Path of attempt ``i`` (1-based) of a step table."""
    return base if i == 1 else f"{base}.{i}"


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """The first complete attempt of a step table, or None."""
    i = 1
    while paths.exists(spark, attempt_path(base, i)):
        if paths.is_complete(spark, attempt_path(base, i)):
            return attempt_path(base, i)
        i += 1
    return None


def free_attempt(spark: SparkSession, base: str) -> str:
    """The first attempt path that does not exist yet."""
    i = 1
    while paths.exists(spark, attempt_path(base, i)):
        i += 1
    return attempt_path(base, i)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet; refuses an existing path (Spark's ``errorifexists`` mode).

    With ``partition_by``, rows of a folder are brought together first (in pieces where it is
    large), so the number of files follows the data and not tasks times folders.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved table under a declared schema; partition columns are typed by the schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stage(df: DataFrame, base: str, resume: bool = False,
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the step table ``base`` and return it read back (cutting the lineage).

    With ``resume``, a complete earlier attempt is reused as it is and ``df`` is not computed.
    """
    spark = df.sparkSession
    schema = df.schema
    done = complete_attempt(spark, base) if resume else None
    if done is None:
        done = free_attempt(spark, base) if resume else base
        save_table(df, done, partition_by)
    return read_table(spark, done, schema)
