"""Streaming jobs over the at-least-once inbound message feed.

The gateway may deliver a message more than once (identical rows), so every
job drops repeated ``msg_id`` values with Structured Streaming's stateful
deduplication; the state and the source offsets live in the checkpoint, so a
restarted job neither loses nor repeats a message.  Results go to Spark's file
sink, whose commit log makes the written table exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions import text as tx
from spamsift.operators import corpus as cp
from spamsift.operators import naive_bayes as nb
from spamsift.sources.landed import INBOUND_MESSAGES_SCHEMA
from spamsift.streaming.landing import read_log, write_batch


def inbound_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(INBOUND_MESSAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run_to_files(df: DataFrame, out_dir: str, checkpoint: str) -> None:
    q = (df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def run_inbound_dedup(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1) -> None:
    """Write each distinct message once, all columns unchanged."""
    _run_to_files(inbound_stream(spark, source_dir, files_per_batch).dropDuplicates(["msg_id"]),
                  f"{root}/messages", f"{root}/checkpoint")


def deduplicated_inbound(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INBOUND_MESSAGES_SCHEMA).parquet(f"{root}/messages")


def scored_columns(msgs: DataFrame, group: nb.ScoreGroup, stop_words: DataFrame) -> DataFrame:
    """Score message bodies like corpus messages; a null body scores on the priors."""
    toks = cp.remove_stop_words(msgs.withColumn("_raw", tx.message_tokens("body")), stop_words, "_raw", "_filtered")
    s = toks.withColumn("_s", nb.row_scorer(group)("_filtered"))
    return s.select(*msgs.columns, *nb.predict_columns(F.col("_s")))


def run_inbound_scoring(spark: SparkSession, source_dir: str, root: str, group: nb.ScoreGroup,
                        stop_words: DataFrame, files_per_batch: int = 1) -> None:
    """Score each distinct message once with a model fitted before the stream starts."""
    msgs = inbound_stream(spark, source_dir, files_per_batch).dropDuplicates(["msg_id"])
    scored = scored_columns(msgs, group, stop_words).select("msg_id", "prediction", "p_spam")
    _run_to_files(scored, f"{root}/scores", f"{root}/checkpoint")


def streamed_scores(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("msg_id bigint, prediction int, p_spam double").parquet(f"{root}/scores")


#: A message is too late when it reaches the table more than this after it was received.
LATE_AFTER = "INTERVAL 24 HOURS"
HOURLY_LOG_SCHEMA = "window_start timestamp, n_messages bigint, n_spam bigint, n_dropped_late bigint"


def run_hourly_spam_counts(spark: SparkSession, source_dir: str, root: str, group: nb.ScoreGroup,
                           stop_words: DataFrame, files_per_batch: int = 1) -> None:
    """Per receive hour: on-time messages, predicted spam among them, and too-late messages.

    Each distinct message is counted once; per-batch partial counts are
    written to a log keyed by batch, and the hourly table is their sum, so the
    result depends neither on arrival order nor on restarts.
    """
    msgs = inbound_stream(spark, source_dir, files_per_batch).dropDuplicates(["msg_id"])
    scored = scored_columns(msgs, group, stop_words)
    late = (F.col("ingested_at") - F.col("received_at")) > F.expr(LATE_AFTER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(tx.hour_start("received_at").alias("window_start")).agg(
            F.count_if(~late).alias("n_messages"),
            F.count_if(~late & (F.col("prediction") == 1)).alias("n_spam"),
            F.count_if(late).alias("n_dropped_late"))
        write_batch(part, f"{root}/hourly_log", batch_id)

    q = (scored.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def hourly_spam_counts(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, f"{root}/hourly_log", HOURLY_LOG_SCHEMA)
    return log.groupBy("window_start").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                             ("n_messages", "n_spam", "n_dropped_late")])
