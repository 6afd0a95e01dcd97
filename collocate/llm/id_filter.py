"""Splits a large table by a set of ids without moving its rows.

Joining documents with a few ids would move every text. A filter of fixed size, broadcast instead,
tells most documents apart where they lie; only those that it lets through need an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has 2 ** 26 bits in rows of 64, so 2 ** 20 rows at most, however many ids there are.
_ROW_BITS = 20


def _row_and_bit(ids: str) -> tuple[Column, Column]:
    hashed = F.xxhash64(ids)
    return F.shiftrightunsigned(hashed, 64 - _ROW_BITS), hashed.bitwiseAND(63).cast("int")


def mark_likely(rows: DataFrame, ids: DataFrame, name: str = "doc_id") -> DataFrame:
    """``row``, each whole row, and ``likely``: true if its id is in ``ids``, false for most others.

    The more ids there are, the more others are marked; from about 10 million on that is a share
    worth noting, and costs time only. Null ids are in no set.
    """
    row, bit = _row_and_bit(name)
    # Spark shifts by columns in SQL only.
    marked = (ids.where(F.col(name).isNotNull()).select(row.alias("filter_row"), bit.alias("filter_bit"))
              .groupBy("filter_row").agg(F.bit_or(F.expr("shiftleft(1L, filter_bit)")).alias("filter_bits")))
    packed = rows.select(F.struct("*").alias("row"), row.alias("filter_row"), bit.alias("filter_bit"))
    likely = F.coalesce(F.expr("shiftright(filter_bits, filter_bit) & 1 = 1"), F.lit(False)) & F.col(f"row.{name}").isNotNull()
    return packed.join(F.broadcast(marked), "filter_row", "left").select("row", likely.alias("likely"))
