"""Incremental merge of load batches into a stored pair-count table.

Each batch adds a folder ``v<day>`` (``v<day>.2`` and so on for further batches of a day):
``records`` holds the kept load records that were new, ``id_blocks`` the ranges in which their ids
lie, and ``counts`` their sums per ``(decade, w1, w2)``. The table is the sum over all folders, so a merge writes only what it adds.
Which records are new is decided by their ids alone: one that arrives late, for a day merged
before, is counted, and merging the same batch again changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collocate.operators import cleaning
from collocate.sources import paths, staging

PAIR_COUNTS_SCHEMA = T.StructType([
    T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()), T.StructField("c12", T.LongType()),
])
SECONDS_PER_DAY = 86_400
IDS_SCHEMA = T.StructType([T.StructField("rec_id", T.LongType())])

# Ids that share all but their last 16 bits lie in one block. Ids rise with time, so a day's
# records fill few blocks, and another day has hardly any of them.
BLOCK_BITS = 16
BLOCKS_SCHEMA = T.StructType([T.StructField("block", T.LongType())])


def id_blocks(records: DataFrame) -> DataFrame:
    return records.select(F.shiftright("rec_id", BLOCK_BITS).alias("block")).distinct()


def kept_load_records(loads: DataFrame, corpus: str = "eng-all", stop_list: str = "eng") -> DataFrame:
    """``rec_id, day, decade, w1, w2, match_count`` of kept load records, one row per record.

    ``day`` is the UTC day of a record's first delivery, counted from 1970-01-01.
    """
    typed = loads.where((F.col("corpus") == corpus) & F.col("year").isNotNull()
                        & F.col("match_count").isNotNull() & (F.col("match_count") > 0)
                        & F.col("ngram").isNotNull())
    day = F.floor(F.unix_seconds("loaded_at") / SECONDS_PER_DAY)
    typed = typed.select("rec_id", day.alias("day"), "ngram", "year", "match_count")
    kept = cleaning.decade_bucket(cleaning.word_rules(typed, stop_list))
    first = F.min(F.struct("day", "decade", "w1", "w2", "match_count")).alias("first")
    return kept.groupBy("rec_id").agg(first).select("rec_id", "first.*")


class PairCountStore:
    """A stored pair-count table under ``root`` that grows by one folder for each batch.

    A folder is complete once ``counts``, written last, has committed; others are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self) -> list[str]:
        folders = [f"{self.root}/{n}" for n in paths.list_names(self.spark, self.root) if n.startswith("v")]
        return [f for f in folders if paths.is_complete(self.spark, f + "/counts")]

    def merged_days(self) -> list[str]:
        """Days with at least one merged batch, in order."""
        return sorted({f.rsplit("/v", 1)[1].split(".")[0] for f in self._complete()})

    def _read(self, part: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
        found = [f"{f}/{part}" for f in (self._complete() if folders is None else folders)]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def folders_with(self, records: DataFrame) -> list[str]:
        """The merged folders that may hold ids of these records; no other can."""
        complete = self._complete()
        if not complete:
            return []
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(v[^/]+)/id_blocks/[^/]+$", 1)
        shared = self._read("id_blocks", BLOCKS_SCHEMA, complete).select("block", folder.alias("folder")) \
            .join(id_blocks(records), "block", "left_semi").select("folder").distinct().collect()
        return sorted(f"{self.root}/{r.folder}" for r in shared)

    def table(self) -> DataFrame:
        """The counts of all merged batches (empty before the first)."""
        return self._read("counts", PAIR_COUNTS_SCHEMA).groupBy("decade", "w1", "w2").agg(F.sum("c12").alias("c12"))

    def merge(self, batch: DataFrame, day: str) -> bool:
        """Add the kept records of a batch that were not merged before; False if there are none."""
        batch = batch.checkpoint()
        new = batch.join(self._read("records", IDS_SCHEMA, self.folders_with(batch)), "rec_id", "left_anti")
        if new.isEmpty():
            return False
        folder = staging.free_attempt(self.spark, f"{self.root}/v{day}")
        records = staging.stage(new, folder + "/records")
        staging.save_table(id_blocks(records), folder + "/id_blocks")
        staging.save_table(records.groupBy("decade", "w1", "w2").agg(F.sum("match_count").alias("c12")), folder + "/counts")
        return True


def merge_daily(spark: SparkSession, loads: DataFrame, root: str, corpus: str = "eng-all",
                stop_list: str = "eng") -> DataFrame:
    """Merge every UTC day of ``loads`` into the store at ``root``; returns the table.

    The day list (one short string per day, from a scan of ``loaded_at`` alone) is the only thing
    brought to the driver. Each batch is a ``loaded_at`` range, which the Parquet scan filters.
    """
    store = PairCountStore(spark, root)
    utc_day = F.floor(F.unix_seconds("loaded_at") / SECONDS_PER_DAY)
    days = [r.d for r in loads.select(utc_day.alias("d")).where(F.col("d").isNotNull())
            .distinct().orderBy("d").collect()]
    for d in days:
        start, end = F.timestamp_seconds(F.lit(d * SECONDS_PER_DAY)), F.timestamp_seconds(F.lit((d + 1) * SECONDS_PER_DAY))
        batch = loads.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        name = (datetime.date(1970, 1, 1) + datetime.timedelta(days=d)).isoformat()
        store.merge(kept_load_records(batch, corpus, stop_list).drop("day"), name)
    return store.table()
