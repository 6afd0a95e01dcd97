"""Structured Streaming jobs over the load log.

The log arrives as Parquet files in any order and batching. Every job:

* counts a record once, whatever batch its copies arrive in: ``dropDuplicates(["rec_id"])``
  keeps the ids seen so far in the state store. There is no watermark, because a copy may arrive
  arbitrarily late and no row may be dropped; the state is keyed by ``rec_id`` and spread over
  all shuffle partitions (use the RocksDB state store for large logs);
* aggregates in ``update`` mode and appends each micro-batch's changed rows, tagged with the
  batch id, to a table (``UpdateLog``). The current result is, per key, the row of the latest
  batch. Every so many batches the current result is stored as a snapshot, and reads start from the
  last one. Rewriting a batch that was already committed is skipped, so a replay after a failure
  changes nothing;
* keeps its progress in a checkpoint folder, so a stopped job restarts where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from collocate.operators import cleaning
from collocate.operators.joins import checked_broadcast
from collocate.operators.loads import load_reason
from collocate.plans.job import DEFAULT_MIN_NPMI, DEFAULT_MIN_REL_NPMI, CollocationJob
from collocate.sources import paths, staging
from collocate.sources.tables import LOADS_SCHEMA

# Batches after which the current result is stored whole.
SNAPSHOT_BATCHES = 10

TOUCHED_SCHEMA = T.StructType([T.StructField("decade", T.IntegerType())])
COLLOCATIONS_SCHEMA = T.StructType([
    T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()), T.StructField("npmi", T.DoubleType()),
])


def read_load_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """The load log as a stream of Parquet files in ``folder`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(LOADS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class UpdateLog:
    """A table of aggregate updates: each micro-batch's changed rows, stored under their batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batch(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def has(self, batch_id: int) -> bool:
        return staging.complete_attempt(self.spark, self._batch(batch_id)) is not None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's rows once; a batch already committed is not written again."""
        if not self.has(batch_id):
            rows.write.mode("errorifexists").parquet(staging.free_attempt(self.spark, self._batch(batch_id)))

    def _stored(self, kind: str) -> list[tuple[int, str]]:
        """Committed folders of a kind as ``(batch id, folder)``; incomplete attempts are skipped."""
        done = []
        for name in paths.list_names(self.spark, self.root):
            if name.startswith(f"{kind}=") and "." not in name:
                folder = staging.complete_attempt(self.spark, f"{self.root}/{name}")
                if folder is not None:
                    done.append((int(name.split("=")[1]), folder))
        return done

    def batches(self) -> list[tuple[int, str]]:
        """Committed batches since the last snapshot as ``(batch id, folder)``."""
        last = max((i for i, _ in self._stored("snapshot")), default=-1)
        return [(i, folder) for i, folder in self._stored("batch") if i > last]

    def batch_rows(self, batch_id: int, schema) -> DataFrame:
        """The rows that one committed batch stored."""
        return self.spark.read.schema(schema).parquet(staging.complete_attempt(self.spark, self._batch(batch_id)))

    def rows(self, schema) -> DataFrame:
        """The last snapshot and all rows stored since, with their ``batch`` id."""
        tagged = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        snapshots, folders = self._stored("snapshot"), [folder for _, folder in self.batches()]
        found = self.spark.read.schema(tagged).parquet(max(snapshots)[1]) if snapshots else self.spark.createDataFrame([], tagged)
        if folders:
            batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)[^/]*/[^/]*$", 1).cast("long")
            since = self.spark.read.schema(schema).parquet(*folders).withColumn("batch", batch)
            found = found.unionByName(since) if snapshots else since
        return found

    def _latest(self, keys: Sequence[str], schema) -> DataFrame:
        """Per key, the values and the id of the latest batch that updated it (a partial aggregate)."""
        values = [f.name for f in schema.fields if f.name not in keys]
        latest = F.max_by(F.struct(*values, "batch"), F.col("batch")).alias("_v")
        return self.rows(schema).groupBy(*keys).agg(latest).select(*keys, *[f"_v.{v}" for v in values], "_v.batch")

    def latest(self, keys: Sequence[str], schema) -> DataFrame:
        """Per key, the values of the latest batch that updated it."""
        return self._latest(keys, schema).drop("batch")

    def snapshot(self, keys: Sequence[str], schema) -> None:
        """Store the current result, so that later reads skip all batches so far. These stay on disk."""
        batches = self.batches()
        if batches:
            path = staging.free_attempt(self.spark, f"{self.root}/snapshot={batches[-1][0]:012d}")
            self._latest(keys, schema).select(*schema.fieldNames(), "batch").write.mode("errorifexists").parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(updates: DataFrame, log: UpdateLog, keys: Sequence[str], checkpoint: str, on_batch=None) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if on_batch is not None:
            on_batch(batch_id)
        if len(log.batches()) >= SNAPSHOT_BATCHES:
            log.snapshot(keys, updates.schema)
    return (updates.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def kept_load_stream(loads: DataFrame, corpus: str = "eng-all", stop_list: str = "eng") -> DataFrame:
    """Kept records of one corpus, each ``rec_id`` once across all batches."""
    typed = loads.where((F.col("corpus") == corpus) & F.col("year").isNotNull()
                        & F.col("match_count").isNotNull() & (F.col("match_count") > 0)
                        & F.col("ngram").isNotNull())
    kept = cleaning.word_rules(typed.select("rec_id", "ngram", "year", "match_count"), stop_list)
    once = kept.select("rec_id", "w1", "w2", "year", "match_count").dropDuplicates(["rec_id"])
    return cleaning.decade_bucket(once)


def stream_pair_counts(loads: DataFrame, out_dir: str, corpus: str = "eng-all") -> DataFrame:
    """Maintain ``c12`` per ``(decade, w1, w2)``; runs until the available input is consumed."""
    spark = loads.sparkSession
    updates = kept_load_stream(loads, corpus).groupBy("decade", "w1", "w2") \
        .agg(F.sum("match_count").alias("c12"))
    log = UpdateLog(spark, f"{out_dir}/pair_counts")
    keys = ["decade", "w1", "w2"]
    _run(_start(updates, log, keys, f"{out_dir}/checkpoint"))
    return log.latest(keys, updates.schema)


def stream_decade_totals(loads: DataFrame, out_dir: str, corpus: str = "eng-all") -> DataFrame:
    """Maintain ``n`` per decade."""
    spark = loads.sparkSession
    updates = kept_load_stream(loads, corpus).groupBy("decade").agg(F.sum("match_count").alias("n"))
    log = UpdateLog(spark, f"{out_dir}/decade_totals")
    keys = ["decade"]
    _run(_start(updates, log, keys, f"{out_dir}/checkpoint"))
    return log.latest(keys, updates.schema)


def stream_hourly_volume(loads: DataFrame, out_dir: str) -> DataFrame:
    """Records and positive occurrences per corpus and UTC hour of loading, late rows included."""
    spark = loads.sparkSession
    once = loads.select("rec_id", "corpus", "match_count", "loaded_at").dropDuplicates(["rec_id"])
    positive = F.when(F.col("match_count") > 0, F.col("match_count"))
    updates = (once.groupBy("corpus", F.window("loaded_at", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("records"), F.sum(positive).alias("occurrences"))
               .select("corpus", F.col("w.start").alias("window_start"), "records", "occurrences"))
    log = UpdateLog(spark, f"{out_dir}/hourly_volume")
    keys = ["corpus", "window_start"]
    _run(_start(updates, log, keys, f"{out_dir}/checkpoint"))
    return log.latest(keys, updates.schema)


def stream_invalid_counts(loads: DataFrame, out_dir: str) -> DataFrame:
    """Invalid records per shard and first failing check."""
    spark = loads.sparkSession
    invalid = (loads.select("rec_id", "shard", load_reason().alias("reason"))
               .where(F.col("reason").isNotNull()).dropDuplicates(["rec_id"]))
    updates = invalid.groupBy("shard", "reason").agg(F.count(F.lit(1)).alias("records"))
    log = UpdateLog(spark, f"{out_dir}/invalid_counts")
    keys = ["shard", "reason"]
    _run(_start(updates, log, keys, f"{out_dir}/checkpoint"))
    return log.latest(keys, updates.schema)


def stream_collocations(loads: DataFrame, out_dir: str, corpus: str = "eng-all",
                        min_npmi: float = DEFAULT_MIN_NPMI,
                        min_rel_npmi: float = DEFAULT_MIN_REL_NPMI) -> DataFrame:
    """Keep each decade's collocations current as loads arrive.

    Pair counts are maintained as in ``stream_pair_counts``. After each micro-batch, only the
    decades it touched are re-scored (counts, totals and sums are all per decade) with the
    batch job, and their collocations are stored under the batch id. The current result holds,
    per decade, the collocations of the latest batch that touched it.
    """
    spark = loads.sparkSession
    updates = kept_load_stream(loads, corpus).groupBy("decade", "w1", "w2") \
        .agg(F.sum("match_count").alias("c12"))
    pair_log = UpdateLog(spark, f"{out_dir}/pair_counts")
    coll_log = UpdateLog(spark, f"{out_dir}/collocations")
    touched_log = UpdateLog(spark, f"{out_dir}/touched_decades")
    pair_schema, pair_keys = updates.schema, ["decade", "w1", "w2"]

    def refresh(batch_id: int) -> None:
        if touched_log.has(batch_id):  # written last: the whole refresh was done before a restart
            return
        touched = pair_log.batch_rows(batch_id, pair_schema).select("decade").distinct()
        current = pair_log.latest(pair_keys, pair_schema) \
            .join(checked_broadcast(touched)[0], "decade", "left_semi")
        bigrams = current.select("decade", "w1", "w2", F.col("c12").alias("match_count"))
        job = CollocationJob(bigrams, staging.free_attempt(spark, f"{out_dir}/rescore/batch={batch_id:012d}"),
                             min_npmi=min_npmi, min_rel_npmi=min_rel_npmi)
        coll_log.write(job.collocation_set(), batch_id)
        touched_log.write(touched, batch_id)

    _run(_start(updates, pair_log, pair_keys, f"{out_dir}/checkpoint", refresh))
    latest_per_decade = touched_log.rows(TOUCHED_SCHEMA).groupBy("decade").agg(F.max("batch").alias("batch"))
    colls = coll_log.rows(COLLOCATIONS_SCHEMA)
    return colls.join(checked_broadcast(latest_per_decade)[0], ["decade", "batch"], "left_semi") \
        .select("decade", "w1", "w2", "npmi")
