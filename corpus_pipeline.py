"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of tables.  ``run`` writes
every stage's result as Parquet in the shared folder and reads it again, so a later failure repeats no finished stage.

Rows may share a ``doc_id`` or have none, so the first stage gives every row a key of its own, in the column
``row_key``, and later stages tell rows apart by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.decontamination import contamination_report, find_benchmark_text
from spamsift.llm.near_dedup import near_duplicates
from spamsift.llm.packing import pack_sequences
from spamsift.llm.quality import judge_quality
from spamsift.llm.queries import tokenizer_file
from spamsift.llm.storage import stored
from spamsift.llm.substring import cut_repeated_passages
from spamsift.session import ship_package


def _by_row(docs: DataFrame) -> DataFrame:
    """Texts with the row's key as their ``doc_id``."""
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules, and give every row its key."""
    # Stored once with their keys, so that a key is drawn once and the rules carry no texts along.
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    kept = judge_quality(keyed, ["row_key"]).where("kept").select("document.row_key")
    return keyed.join(kept, "row_key", "left_semi").select(keyed.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles: the smallest ``doc_id``, if any has one."""
    ship_package(spark)
    groups = near_duplicates(_by_row(docs)).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = docs.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    return docs.join(first, "row_key", "left_semi").select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words and more that stand more than once; ``n_chars`` follows the text."""
    ship_package(spark)
    others = [c for c in docs.columns if c != "text"]
    cuts = cut_repeated_passages(docs, columns=others)
    length = {"n_chars": F.length("rest").cast(docs.schema["n_chars"].dataType)} if "n_chars" in others else {}
    return cuts.select(*(length.get(c, F.col("document")[c]).alias(c) if c != "text" else F.col("rest").alias(c) for c in docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with 5 % or more of their words in benchmark items."""
    ship_package(spark)
    found = find_benchmark_text(_by_row(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    contaminated = contamination_report(found).where("contaminated").select(F.col("doc_id").alias("row_key"))
    return docs.join(contaminated, "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    ship_package(spark)
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_shared_passages),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
