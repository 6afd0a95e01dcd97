"""Prepares a document corpus for training: filter, deduplicate, decontaminate, anonymise, encode.

Each stage takes the session, the documents that the stage before it kept, and the folder with
the other tables. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collocate.llm import byte_bpe, decontamination, simhash, surrogates, toxicity
from collocate.llm.queries import read, surrogate_key, tokenizer_file
from collocate.sources.paths import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return toxicity.remove_toxic(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document stays."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark passages go."""
    return decontamination.remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data gives way to surrogates; every document stays."""
    return surrogates.anonymise(docs, surrogate_key())


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as byte-level BPE token ids."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next."""
    docs, folder = read(spark, data_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
