"""Joins that stay balanced on skewed keys and broadcast only tables of checked size.

Two situations recur in collocation counting:

* attaching a per-word total to every pair of that word. One word can begin a large share of
  all pairs, so a plain shuffle join sends that whole group to one task. ``join_group_totals``
  splits such hot keys over several tasks (salting) and keeps every other key on the plain path;
* attaching a per-decade scalar (the total ``n``, the NPMI sum) to every pair. Hash-partitioning
  the pair table on the decade would put a whole decade in one task, so the per-decade table is
  broadcast -- but only after ``checked_broadcast`` has counted its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this on the large side of a join is split over several tasks.
# The hot-key table has fewer than rows(large side) / HOT_ROWS entries, which bounds what is
# broadcast to find them: 100,000 keys for 10^11 pairs.
HOT_ROWS = 1_000_000

# Largest table broadcast after a row count. 10^6 rows of a few columns is tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``(broadcast(small), True)`` when ``small`` has at most ``max_rows`` rows, else ``(small, False)``.

    The count stops after ``max_rows + 1`` rows. Call it on a staged or cheaply derived table:
    the count is an action over its lineage.
    """
    rows = small.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(small), True
    return small, False


def join_group_totals(big: DataFrame, totals: DataFrame, keys: Sequence[str],
                      rows_col: str = "rows", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner-join ``big`` to ``totals`` (one row per key), splitting hot keys.

    ``totals`` must carry ``rows_col``, the number of ``big`` rows of each key (a ``count(*)``
    computed in the same aggregation as the totals). A key with more than ``hot_rows`` rows gets
    ``ceil(rows / hot_rows)`` salt values: its ``big`` rows are spread over them by a hash of
    their other columns, and its single ``totals`` row is repeated once per salt value. Every
    other key joins with salt 0, as a plain shuffle join would. ``rows_col`` is dropped.

    Each task looks its rows up in a hash table of its totals, so the large side is never sorted.
    """
    keys = list(keys)
    others = [c for c in big.columns if c not in keys]
    hot = (totals.where(F.col(rows_col) > hot_rows)
           .select(*keys, F.ceil(F.col(rows_col) / F.lit(hot_rows)).cast("int").alias("_salts")))
    # Bounded by construction: fewer than rows(big) / hot_rows keys can exceed hot_rows rows.
    hot = F.broadcast(hot)
    spread = (F.pmod(F.xxhash64(*[F.col(c) for c in others]), F.col("_salts")).cast("int")
              if others else F.lit(0))
    big_salted = (big.join(hot, keys, "left")
                  .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(spread))
                  .drop("_salts"))
    totals_salted = (totals.drop(rows_col).join(hot, keys, "left")
                     .withColumn("_salt", F.explode(
                         F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                         .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
                     .drop("_salts"))
    return big_salted.join(totals_salted.hint("shuffle_hash"), keys + ["_salt"]).drop("_salt")
