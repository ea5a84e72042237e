"""Corpus profile jobs with bounded error (see ``operators.sketches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamsift.operators import corpus as cp
from spamsift.operators import sketches as sk
from spamsift.plans.feature_jobs import labelled_rows
from spamsift.plans.tables import Landing
from spamsift.sources.landed import latest_delivery


def approx_vocabulary_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 most frequent terms of labelled rows with their occurrence counts."""
    return sk.top_terms(labelled_rows(spark, folder), 1000)


def approx_distinct_terms_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct terms of ham rows and of spam rows."""
    return sk.distinct_terms_by_label(labelled_rows(spark, folder))


def approx_token_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of filtered tokens per row, per label code."""
    land = Landing(spark, folder)
    return sk.token_count_quantiles(cp.prepare_corpus(land.lines(), land.stop_words()))


def approx_sender_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Senders with at least 1% of current lines (null senders count in the total only)."""
    return sk.heavy_hitters(latest_delivery(Landing(spark, folder).lines(), ("sender",)), "sender", 0.01)
