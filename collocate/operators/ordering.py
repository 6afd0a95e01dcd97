"""Report ordering without one task per group.

The report is ordered by decade, then score descending, then words. Numbering rows with
``row_number()`` over a window partitioned by decade would put a whole decade -- possibly a
third of all rows -- into one task. Instead:

* ``number_rows`` range-partitions the rows on the full sort key (so one decade spans as many
  tasks as its size needs), numbers rows inside each task, and adds the number of rows of the
  same group held by earlier tasks. That per-(task, group) table has at most
  ``tasks + groups`` rows, because range partitions are contiguous in the sort order;
* ``top_k`` keeps the first k rows of each group in two rounds: first within hash buckets of
  the group, then among the at most ``buckets * k`` survivors per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collocate.functions.scores import order_key
from collocate.operators.joins import checked_broadcast

# Buckets a group is split into for the first round of top-k: a decade holding 3 * 10^10 rows
# gives about 7 * 10^6 rows per bucket, and round two sees at most 4096 * k rows per decade.
TOP_K_BUCKETS = 4096


def report_order(score: str = "npmi", rounded: bool = False) -> list[Column]:
    """Sort key after the group: rounded score descending, then ``w1``, ``w2`` in code-point order.

    ``rounded`` says that the column ``score`` is rounded already. A sort evaluates its key in every
    comparison, so for many rows a column rounded once is much faster.
    """
    key = F.col(score) if rounded else order_key(score)
    return [key.desc(), F.col("w1").asc(), F.col("w2").asc()]


def number_rows(df: DataFrame, group: str, order: Sequence[Column], pos: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Add ``pos``, numbering rows from 1 within each ``group`` value in ``order``.

    ``order`` must make the order total within a group (here the words break every tie). The
    result is range-partitioned and sorted by ``(group, pos)``, so writing it keeps the order.
    The tagged rows are checkpointed once, so task and row ids stay fixed whatever happens to
    executors afterwards. The per-task offsets are broadcast after a row count; with too many
    groups for that they are joined by shuffle and the rows are range-partitioned again.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(group).asc(), *order]
    tagged = (df.repartitionByRange(parts, *sort_key)
              .sortWithinPartitions(*sort_key)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_task = tagged.groupBy("_task", group).agg(F.count(F.lit(1)).alias("_rows"),
                                                 F.min("_row").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_task", group, "_first",
                              F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    small, broadcast = checked_broadcast(offsets)
    numbered = tagged.join(small, ["_task", group]) \
        .withColumn(pos, F.col("_row") - F.col("_first") + F.col("_before") + 1) \
        .drop("_task", "_row", "_first", "_before")
    if not broadcast:
        numbered = numbered.repartitionByRange(parts, group, pos).sortWithinPartitions(group, pos)
    return numbered


def top_k(df: DataFrame, group: str, order: Sequence[Column], k: int, pos: str = "pos",
          buckets: int = TOP_K_BUCKETS, bucket_by: Sequence[str] = ("w1", "w2")) -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, numbered 1..k in ``pos``.

    Round one ranks within ``(group, hash bucket)``; only rows in the first k of their bucket
    can be in the first k of the group, so round two ranks at most ``buckets * k`` rows per group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_by]), F.lit(buckets))
    first = (df.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_bucket", "_r"))
    ranked = first.withColumn(pos, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(pos) <= k)
