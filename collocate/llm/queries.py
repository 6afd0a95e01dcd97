"""Ready-made queries ``(spark, data_dir)`` over documents and embeddings.

Each reads ``<data_dir>/<table>.parquet``. Tokenizer files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names, and the key of surrogates is ``SURROGATE_KEY``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm import (byte_bpe, decontamination, exact_topk, license_scan, license_templates, phrases,
                           simhash, site_quality, surrogates, token_counts, token_files, toxicity, warc)
from collocate.sources.paths import new_run_folder

MAX_TOKENS = 2_048  # longest document that a training sequence holds whole


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret that surrogates depend on; without one, a random key that only this run knows."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how much was replaced."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    replaced = F.aggregate(F.map_values("replaced"), F.lit(0), lambda a, n: a + n)
    return surrogates.replace_personal(docs, surrogate_key()).select("doc_id", "text", replaced.alias("n_replaced"), "replaced")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = decontamination.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", F.col("n_words"), decontamination.words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def token_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as Arrow sequence files and reads each one back: position, length, checksum."""
    folder = new_run_folder(spark, "sequences")
    token_files.write_sequences(read(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, folder)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its text, its source and the language section of the source."""
    return site_quality.score_sites(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def byte_bpe_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests of ids and bytes."""
    coded = byte_bpe.encode_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a model that never saw the labels of the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth vector among all others."""
    return exact_topk.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names or quotes, and how much of it is licence text."""
    found = license_scan.scan_licenses(read(spark, data_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["label"].isin(*license_templates.PHRASES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(phrases, lambda m: m["start"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        (F.col("covered") / F.greatest("n_words", F.lit(1))).alias("score"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page as a WARC record, each payload once, and describes the records read back."""
    folder = new_run_folder(spark, "archive")
    pages = read(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.current_timestamp().alias("captured_at"),
                                                  F.col("html").alias("payload"))
    warc.write_archive(pages, folder)
    return warc.read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), warc.base32_sha1("payload").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"), warc.refers_to().cast("long").alias("refers_to"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to five words in each language."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))
