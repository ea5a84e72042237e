"""Each operator over its whole table: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spamsift.llm import (collocations, decontamination, divergence, licenses, near_dedup, neighbours, packing, quality, sharding,
                          substring, suffix_dedup, token_counts, warc)
from spamsift.session import ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by four-word shingles, one of each group kept."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back through the URL index."""
    return warc.archive_round_trip(_table(spark, folder, "pages")).drop("payload")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document."""
    return token_counts.length_report(token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(quality.judge_quality(_table(spark, folder, "documents"), ["doc_id"]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 words and more that stand elsewhere too."""
    return substring.passage_digests(substring.cut_repeated_passages(_table(spark, folder, "documents")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark item."""
    return decontamination.contamination_report(decontamination.find_benchmark_text(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards."""
    return sharding.shard_table(sharding.deal_into_shards(_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_sequences(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 100 bytes that occurred earlier."""
    return suffix_dedup.string_digests(suffix_dedup.drop_earlier_strings(_table(spark, folder, "documents")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_report(licenses.find_licenses(_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all vectors, for every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words attract each other most."""
    return collocations.collocations(_table(spark, folder, "documents"))
