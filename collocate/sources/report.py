"""The collocation report: text lines ``decade w1 w2 npmi``, one folder per decade, in order.

Rows are range-partitioned on ``(decade, pos)`` and sorted inside each task, so task i holds
rows that come before those of task i + 1; its part file name starts with ``part-<i>``, and
reading a decade folder's files in name order gives the lines in report order. Lines carry no
trailing tab. The score is written in Java's shortest round-trip decimal form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collocate.operators.ordering import number_rows


def report_lines(collocations: DataFrame, period: str = "decade") -> DataFrame:
    """``(decade, pos, line)`` for ranked collocations ``(decade, w1, w2, npmi, pos)``."""
    line = F.concat_ws(" ", F.col(period).cast("string"), "w1", "w2", F.col("npmi").cast("string"))
    return collocations.select(period, "pos", line.alias("line"))


def write_report(collocations: DataFrame, path: str, period: str = "decade",
                 partitions: int | None = None, range_partitioned: bool = False) -> None:
    """Write the report under ``path``; raises if ``path`` exists (no overwrite).

    ``range_partitioned`` says the rows are already split into tasks in report order (as
    ``ordering.number_rows`` leaves them); then only the order inside each task is enforced.
    """
    spark = collocations.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = report_lines(collocations, period)
    if not range_partitioned:
        lines = lines.repartitionByRange(parts, period, "pos")
    ordered = lines.sortWithinPartitions(period, "pos").select(period, "line")
    ordered.write.mode("errorifexists").partitionBy(period).text(path)


def read_report(spark: SparkSession, path: str, period: str = "decade") -> DataFrame:
    """A written report as typed rows ``(decade, w1, w2, npmi, pos)``.

    ``pos`` is the record's place in its decade folder, from 1, files taken in name order. Lines end
    in a line feed only, so words keep every other character; a tab at the end of a line is dropped.
    A word with a line feed breaks its line in two. Such a record gives no row but keeps its place:
    only lines that begin with the folder's decade are counted.
    """
    fields = T.StructType([T.StructField("value", T.StringType()), T.StructField(period, T.IntegerType())])
    text = spark.read.schema(fields).option("lineSep", "\n").text(path)
    parts = F.split(F.regexp_replace("value", r"\t$", ""), " ")
    # A task reads the lines of one block in order, so the row id orders lines within a block.
    records = text.where(F.col("value").startswith(F.concat(F.col(period).cast("string"), F.lit(" ")))) \
        .select(period, parts.alias("parts"), F.col("_metadata.file_name").alias("file"),
                F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    placed = number_rows(records, period, [F.col("file").asc(), F.col("block").asc(), F.col("line").asc()])
    return placed.select(period, F.get("parts", F.lit(1)).alias("w1"), F.get("parts", F.lit(2)).alias("w2"),
                         F.get("parts", F.lit(3)).try_cast("double").alias("npmi"),
                         F.col("pos").cast("bigint").alias("pos"), F.size("parts").alias("_fields")) \
        .where((F.col("_fields") == 4) & F.col("npmi").isNotNull()).drop("_fields")
