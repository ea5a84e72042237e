"""Corpus profiles with bounded error: distinct counts, quantiles and heavy hitters.

* distinct terms per class -- ``approx_count_distinct`` (HyperLogLog++, a
  fixed-size sketch per task merged across tasks);
* tokens-per-line quantiles -- ``percentile_approx`` (a mergeable quantile
  summary; the returned values are observed lengths);
* most frequent terms and heaviest senders -- ``approx_top_k`` (a mergeable
  frequent-items sketch of at most ``TRACKED`` counters; counts are exact until
  more distinct values than that appear).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Values that a frequent-items sketch counts at once.
TRACKED = 100_000


def distinct_terms_by_label(rows: DataFrame, rsd: float = 0.01, tokens: str = "filtered") -> DataFrame:
    """``label, approx_distinct``: estimated distinct terms per class (relative error about ``rsd``)."""
    e = rows.select("label", F.explode(tokens).alias("term"))
    return e.groupBy("label").agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("approx_distinct"))


def token_count_quantiles(rows: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000,
                          tokens: str = "filtered") -> DataFrame:
    """``label, q, value``: approximate quantiles of tokens per row, per class (rank error ~1/accuracy)."""
    n = F.size(tokens)
    g = rows.groupBy("label").agg(F.percentile_approx(n, list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    e = g.select("label", F.explode(pairs).alias("p"))
    return e.select("label", F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value"))


def top_terms(rows: DataFrame, k: int = 1000, tokens: str = "filtered") -> DataFrame:
    """``term, approx_tf``: the ``k`` most frequent terms; which of several equally frequent ones come last is open."""
    top = rows.select(F.explode(tokens).alias("term")).agg(F.expr(f"approx_top_k(term, {k}, {TRACKED})").alias("top"))
    return top.select(F.inline("top").alias("term", "approx_tf"))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of all rows (nulls count in the total only)."""
    most = int(2 / share) + 1
    top = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{col}`, {most}, {TRACKED})").alias("top"))
    return (top.select("n", F.inline("top").alias(col, "approx_lines"))
            .where(F.col(col).isNotNull() & (F.col("approx_lines") >= share * F.col("n"))).drop("n"))
