"""Readers and declared schemas for the landing area.

Every table is read with a declared schema, so a drifted file fails loudly
instead of being silently re-typed, and Parquet column pruning and filter
pushdown apply to the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One row per line read from a delivered tab-separated file.
LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

#: One row per delivery of a file, as declared by the sender.
LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("sha256", T.StringType()),
])

#: Unlabelled messages delivered at least once by the gateway.
INBOUND_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("body", T.StringType()),
])

_RANGE = T.StructType([
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("step", T.StringType()),
])

#: Raw answers to the search prompts; every range is an untrusted string triple.
SEARCH_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("featurizer", T.StringType()),
    T.StructField("num_features", _RANGE),
    T.StructField("min_doc_freq", _RANGE),
    T.StructField("classifier", T.StringType()),
    T.StructField("smoothing", _RANGE),
    T.StructField("max_iter", _RANGE),
    T.StructField("reg_param", _RANGE),
    T.StructField("elastic_net_param", _RANGE),
    T.StructField("threshold", _RANGE),
])

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_LINES_SCHEMA).parquet(path)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_FILES_SCHEMA).parquet(path)


def read_inbound_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INBOUND_MESSAGES_SCHEMA).parquet(path)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(path)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(path)


def latest_delivery(lines: DataFrame, payload: tuple[str, ...] = ("value", "sender")) -> DataFrame:
    """Keep, per ``(file_name, line_no)``, the version with the latest ``landed_at``.

    Re-sent files may correct lines, so the newest delivery wins.  Rows loaded
    twice are identical copies, so the struct maximum (landed_at first, then
    the payload columns) is deterministic whatever the input order.  Only the
    ``payload`` columns are carried (and read from Parquet).  The result is
    hash-partitioned by the line key, which later per-line aggregations reuse
    without another shuffle.
    """
    latest = F.max(F.struct("landed_at", *payload)).alias("v")
    return (lines.groupBy("file_name", "line_no").agg(latest)
            .select("file_name", "line_no", "v.landed_at", *[f"v.{c}" for c in payload]))


def distinct_inbound(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``; redelivered copies are identical rows."""
    return messages.dropDuplicates(["msg_id"])
