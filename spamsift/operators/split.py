"""Reproducible train/test holdout.

A line is a test row when the first 8 hex digits of ``md5('<seed>:<file_name>:<line_no>')``,
read as an unsigned number, fall in the top share of 10,000 buckets.  The
assignment depends only on the line key and the seed: it is the same on any
number of partitions, in any row order, on every re-run and after an executor
loss.  ``randomSplit`` is offered as an option but depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 11
DEFAULT_TEST_FRACTION = 0.1
BUCKETS = 10_000


def holdout_key(file_name: str = "file_name", line_no: str = "line_no") -> Column:
    return F.concat(F.col(file_name), F.lit(":"), F.col(line_no).cast("string"))


def holdout_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("bigint"), F.lit(BUCKETS))


def is_test(key: Column | None = None, seed: int = DEFAULT_SEED,
            test_fraction: float = DEFAULT_TEST_FRACTION) -> Column:
    key = holdout_key() if key is None else key
    cutoff = int(round(BUCKETS * (1.0 - test_fraction)))
    return holdout_bucket(key, seed) >= F.lit(cutoff)


def assign_holdout(df: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = DEFAULT_TEST_FRACTION,
                   method: str = "hash") -> DataFrame:
    """Add ``is_test``.  ``method='random'`` reproduces ``randomSplit([1-f, f], seed)``."""
    if method == "hash":
        return df.withColumn("is_test", is_test(seed=seed, test_fraction=test_fraction))
    if method == "random":
        train, test = df.randomSplit([1.0 - test_fraction, test_fraction], seed)
        return train.withColumn("is_test", F.lit(False)).unionByName(test.withColumn("is_test", F.lit(True)))
    raise ValueError(f"unknown split method {method!r}")
