"""The labelled corpus with its holdout, prepared once and shared by every model job.

Featurizers are fitted on all labelled rows by default (test rows shape the
vocabulary and IDF, the classic holdout setup); ``basis='train'`` variants
use training rows only.  The prepared rows are written to the shared folder,
test rows apart from training rows, so that the many jobs of a search read only
the part and the columns they need instead of recomputing the corpus.  Their term
statistics are checkpointed there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.operators import corpus as cp
from spamsift.operators import features as ft
from spamsift.operators.split import DEFAULT_SEED, assign_holdout
from spamsift.plans.tables import Landing
from spamsift.session import cut_lineage, new_table_dir


@dataclass
class ModelData:
    rows: DataFrame        # file_name, line_no, label, filtered, is_test (labelled rows only)
    n_rows: int            # labelled rows
    n_test: int
    n_train_ham: int
    n_train_spam: int
    n_test_ham: int
    n_test_spam: int
    checkpoint: bool = True
    _stats: DataFrame | None = field(default=None, repr=False)

    @property
    def stats(self) -> DataFrame:
        """Term statistics over ``rows``, computed (and checkpointed) on first use."""
        if self._stats is None:
            stats = ft.term_statistics(self.rows)
            self._stats = cut_lineage(stats) if self.checkpoint else stats
        return self._stats

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))


def prepare_model_data(lines: DataFrame, stop_words: DataFrame, seed: int = DEFAULT_SEED,
                       checkpoint: bool = True) -> ModelData:
    """Labelled rows with their holdout, written as a table, and their class counts.

    A table read back no longer carries the line-key partitioning, so
    regrouping its rows by line shuffles their (map-side reduced) partial results.
    """
    corpus = cp.labelled(cp.prepare_corpus(lines, stop_words))
    rows = assign_holdout(corpus, seed=seed)
    return model_data_of(_stored(rows) if checkpoint else rows, checkpoint)


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a table with a folder for each value of ``is_test``."""
    path = new_table_dir(rows.sparkSession, "labelled_rows")
    rows.write.partitionBy("is_test").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def model_data_of(rows: DataFrame, checkpoint: bool = True) -> ModelData:
    """Labelled rows that already have their holdout, with their class counts."""
    counts = {(r["is_test"], r["label"]): r["n"] for r in
              rows.groupBy("is_test", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    g = counts.get
    return ModelData(rows=rows, n_rows=sum(counts.values()),
                     n_test=(g((True, 0), 0) + g((True, 1), 0)),
                     n_train_ham=g((False, 0), 0), n_train_spam=g((False, 1), 0),
                     n_test_ham=g((True, 0), 0), n_test_spam=g((True, 1), 0), checkpoint=checkpoint)


def load_model_data(spark, folder: str, checkpoint: bool = True, lines: DataFrame | None = None) -> ModelData:
    """Model data of the landing tables in ``folder``, or of only these of its ``lines``."""
    land = Landing(spark, folder)
    return prepare_model_data(land.lines() if lines is None else lines, land.stop_words(), checkpoint=checkpoint)
