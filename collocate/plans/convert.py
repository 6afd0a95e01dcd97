"""One-time conversion of a raw line corpus into a typed Parquet table by decade.

A single pass over the input writes every line to exactly one of two outputs under ``out_dir``:

* ``status=typed`` -- ``rec_key, ngram, year, match_count`` partitioned by ``decade``; the ngram
  is kept as it is (no word rules), so the table can feed any later cleaning;
* ``status=quarantine`` -- ``rec_key, line, reason`` for lines that do not parse, where the reason
  is the first failing check: 'fields', 'year' or 'count'.

Later jobs read the typed table with partition pruning on ``decade`` and without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collocate.functions import records as R
from collocate.operators.cleaning import parse_lines

TYPED_SCHEMA = T.StructType([
    T.StructField("rec_key", T.LongType()), T.StructField("ngram", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("match_count", T.LongType()),
    T.StructField("decade", T.IntegerType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("rec_key", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def convert_corpus(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed table and the quarantine; returns their paths. Refuses an existing path."""
    p = parse_lines(lines)
    reason = (F.when(F.col("n_fields") < 3, F.lit("fields"))
              .when(F.col("year").isNull(), F.lit("year"))
              .when(F.col("match_count").isNull() | (F.col("match_count") <= 0), F.lit("count")))
    rows = p.select("rec_key", "line", "ngram", "year", "match_count", reason.alias("reason"))
    typed = F.col("reason").isNull()
    out = rows.select(
        "rec_key",
        F.when(typed, F.col("ngram")).alias("ngram"), F.when(typed, F.col("year")).alias("year"),
        F.when(typed, F.col("match_count")).alias("match_count"),
        F.when(~typed, F.col("line")).alias("line"), "reason",
        F.when(typed, F.lit("typed")).otherwise(F.lit("quarantine")).alias("status"),
        F.when(typed, R.decade_of("year")).alias("decade"))
    # Rows of a decade come together before the write; large decades are split, small ones share no file.
    out = out.hint("rebalance", "status", "decade")
    out.write.mode("errorifexists").partitionBy("status", "decade").parquet(out_dir)
    return f"{out_dir}/status=typed", f"{out_dir}/status=quarantine"


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TYPED_SCHEMA).parquet(path).select(*TYPED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_SCHEMA.fieldNames())
