"""Streaming jobs: copies in different batches count once, and a restart resumes exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from collocate.operators.loads import load_bigrams
from collocate.operators import counts
from collocate.sources.tables import read_loads
from collocate.streaming import loads as S


def _split_into_files(spark, data_dir, folder, parts=3):
    """Write the load log as several files, each holding some copies of records of the others."""
    loads = read_loads(spark, os.path.join(data_dir, "sf0.001", "gram_loads.parquet"))
    shuffled = loads.withColumn("_part", F.abs(F.hash("rec_id", "loaded_at", F.rand(7))) % parts)
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/in/batch{i}")
    # A second copy of every record lands in the last file as well.
    loads.coalesce(1).write.parquet(f"{folder}/in/batch{parts}")
    return loads


def test_pair_counts_across_batches(spark, data_dir, out_dir):
    loads = _split_into_files(spark, data_dir, out_dir)
    result = S.stream_pair_counts(S.read_load_stream(spark, f"{out_dir}/in/*", files_per_batch=1), f"{out_dir}/job")
    expected = counts.pair_counts(load_bigrams(loads))
    assert sorted(result.collect()) == sorted(expected.collect())


def test_reads_start_from_the_last_snapshot(spark, data_dir, out_dir, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_BATCHES", 2)
    loads = _split_into_files(spark, data_dir, out_dir)
    result = S.stream_pair_counts(S.read_load_stream(spark, f"{out_dir}/in/*", files_per_batch=1), f"{out_dir}/job")
    assert sorted(result.collect()) == sorted(counts.pair_counts(load_bigrams(loads)).collect())
    log = S.UpdateLog(spark, f"{out_dir}/job/pair_counts")
    assert len(log.batches()) < 2 and any("/snapshot=" in f for f in result.inputFiles())


def test_restart_from_checkpoint_counts_each_record_once(spark, data_dir, out_dir):
    loads = _split_into_files(spark, data_dir, out_dir)
    job = f"{out_dir}/job"
    src = f"{out_dir}/in/*"
    S.stream_decade_totals(S.read_load_stream(spark, src, files_per_batch=2), job)
    # Restart with the same checkpoint: nothing new arrives, nothing is counted twice.
    again = S.stream_decade_totals(S.read_load_stream(spark, src, files_per_batch=2), job)
    expected = load_bigrams(loads).groupBy("decade").agg(F.sum("match_count").alias("n"))
    assert sorted(again.collect()) == sorted(expected.collect())


def test_stream_stopped_halfway_goes_on_with_new_files(spark, data_dir, out_dir):
    loads = read_loads(spark, os.path.join(data_dir, "sf0.001", "gram_loads.parquet"))
    early = F.col("rec_id") % 2 == 0
    loads.where(early).coalesce(1).write.parquet(f"{out_dir}/in")
    S.stream_decade_totals(S.read_load_stream(spark, f"{out_dir}/in"), f"{out_dir}/job")
    # The new files hold the other records and second copies of the early ones.
    loads.coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
    result = S.stream_decade_totals(S.read_load_stream(spark, f"{out_dir}/in"), f"{out_dir}/job")
    expected = load_bigrams(loads).groupBy("decade").agg(F.sum("match_count").alias("n"))
    assert sorted(result.collect()) == sorted(expected.collect())


def test_stream_of_a_folder_equals_that_of_one_file(spark, data_dir, out_dir):
    from collocate.queries.streams import streaming_decade_totals

    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/gram_loads.parquet").repartition(3).write.parquet(f"{out_dir}/gram_loads.parquet")
    found = streaming_decade_totals(spark, out_dir).collect()
    assert found and sorted(found) == sorted(streaming_decade_totals(spark, source).collect())
