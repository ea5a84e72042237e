"""Feature extraction as corpus-wide aggregations.

Two featurizers are supported:

* **counts** -- a vocabulary of the ``size`` most frequent terms among those
  in at least ``min_df`` rows (ties by term, ascending code point); a row's
  value at a term's index is the term's number of occurrences.
* **tfidf** -- hashed term counts at width ``w`` times
  ``idf = ln((N + 1) / (df + 1))`` when the bucket's document frequency is at
  least ``min_doc_freq``, else 0.

Both are fitted from sufficient statistics that are computed once per corpus
and shared by every setting of a grid:

* ``term_statistics``: one aggregate over exploded tokens, map-side combined,
  giving occurrences and row counts per term, overall, per class and over
  training rows.  Every vocabulary of every size and cut-off is a top-k over it.
* ``bucket_statistics``: hashed counts summed for all widths in one pass,
  giving per-bucket document frequency and per-class training counts.  Every TF-IDF setting of a width is a mask over it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.functions.term_blocks import hashed, row_counts


def _class_sum(value, cond):
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast("bigint")


def term_counts(rows: DataFrame, by: Sequence[str], tokens: str = "filtered") -> DataFrame:
    """``term``, the columns ``by``, and the term's occurrences ``o`` and rows ``d`` among the rows that are equal in them.

    A row contributes each of its tokens, followed by each of its distinct tokens.  Counts are combined map-side, so a
    term found in a third of all rows is reduced inside each task before the shuffle.
    """
    n, both = F.size(tokens).alias("n"), F.concat(F.col(tokens), F.array_distinct(tokens))
    return (rows.select(*by, n, F.posexplode(both).alias("at", "term")).groupBy("term", *by)
            .agg(F.count_if(F.col("at") < F.col("n")).alias("o"), F.count_if(F.col("at") >= F.col("n")).alias("d")))


def term_statistics(rows: DataFrame, tokens: str = "filtered") -> DataFrame:
    """Per-term occurrence (``tf``) and row (``df``) counts, overall, per class and on train rows.

    ``rows`` needs ``label`` and ``is_test``; the empty string is a term.  Terms are counted per class and part of the
    holdout first, so that the many sums run over these few counts and not over every token.
    """
    o, d = F.col("o"), F.col("d")
    ham, spam, train = F.col("label") == 0, F.col("label") == 1, ~F.col("is_test")
    return term_counts(rows, ["label", "is_test"], tokens).groupBy("term").agg(
        F.sum(o).cast("bigint").alias("tf"),
        F.sum(d).cast("bigint").alias("df"),
        _class_sum(o, ham).alias("tf_ham"),
        _class_sum(d, ham).alias("df_ham"),
        _class_sum(o, spam).alias("tf_spam"),
        _class_sum(d, spam).alias("df_spam"),
        _class_sum(o, train).alias("tf_train"),
        _class_sum(d, train).alias("df_train"),
        _class_sum(o, train & ham).alias("tf_train_ham"),
        _class_sum(o, train & spam).alias("tf_train_spam"),
        _class_sum(d, train & ham).alias("df_train_ham"),
        _class_sum(d, train & spam).alias("df_train_spam"),
    )


def ranked_terms(stats: DataFrame, size: int, min_df: int, basis: str = "all") -> DataFrame:
    """Vocabulary(size, min_df): ``idx, term`` plus the statistics columns.

    ``basis='all'`` ranks with counts over all labelled rows, ``'train'`` with
    counts over training rows only.  The top-k runs as a bounded
    ``TakeOrderedAndProject`` (k rows per task, merged), not a global sort;
    the index is then numbered over at most ``size`` rows.
    """
    tf, df = ("tf", "df") if basis == "all" else ("tf_train", "df_train")
    top = (stats.where(F.col(df) >= F.lit(min_df))
           .orderBy(F.col(tf).desc(), F.col("term").asc())
           .limit(size))
    w = Window.orderBy(F.col(tf).desc(), F.col("term").asc())
    return top.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def vocabularies(stats: DataFrame, size: int, min_dfs: Sequence[int], basis: str = "all") -> DataFrame:
    """Ranked vocabularies for several cut-offs in one job: ``min_doc_freq, idx, term, ...``.

    A vocabulary of a smaller size with the same cut-off is the prefix ``idx < size``.
    """
    parts = [ranked_terms(stats, size, d, basis).withColumn("min_doc_freq", F.lit(d).cast("int"))
             for d in min_dfs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collect_vocabularies(vocab: DataFrame, columns: Sequence[str]) -> dict[int, dict[str, np.ndarray]]:
    """Bring ranked vocabularies (bounded by size x cut-offs) to the driver as arrays."""
    pdf = vocab.select("min_doc_freq", "idx", "term", *columns).toPandas()
    out = {}
    for d, g in pdf.groupby("min_doc_freq"):
        g = g.sort_values("idx")
        out[int(d)] = {"term": g["term"].to_numpy(dtype=object),
                       **{c: g[c].to_numpy(dtype=np.float64) for c in columns}}
    return out


def vector_entries(rows: DataFrame, vector: str, key: Sequence[str]) -> DataFrame:
    """``idx, value`` of every stored entry of a sparse vector column, one row each."""
    v = F.unwrap_udt(F.col(vector))
    return (rows.select(*key, F.explode(F.arrays_zip(v["indices"].alias("idx"), v["values"].alias("value"))).alias("e"))
            .select(*key, "e.idx", "e.value"))


def count_features_long(rows: DataFrame, terms: Sequence[str], key: Sequence[str] = ("file_name", "line_no"),
                        tokens: str = "filtered") -> DataFrame:
    """Long-form count features: one row per (row key, index in ``terms``) with value > 0.

    A row's terms are counted where the row is, so nothing is shuffled.
    """
    if not len(terms):
        return rows.limit(0).select(*key, F.lit(0).alias("idx"), F.lit(0.0).alias("value"))
    model = CountVectorizerModel.from_vocabulary(list(terms), inputCol=tokens, outputCol="counts")
    return vector_entries(model.transform(rows), "counts", key)


# ---------------------------------------------------------------- hashing


def hashing_tf_long(rows: DataFrame, width: int, key: Sequence[str] = ("file_name", "line_no"),
                    tokens: str = "filtered") -> DataFrame:
    """Long-form hashed counts: one row per (row key, bucket) holding at least one term, without a shuffle."""
    hashed = HashingTF(numFeatures=width, inputCol=tokens, outputCol="counts").transform(rows)
    return vector_entries(hashed, "counts", key)


def bucket_statistics(rows: DataFrame, widths: Sequence[int], tokens: str = "filtered") -> dict:
    """Per width: bucket document frequency over all rows and class counts over train rows.

    One pass: each task sums, per class and side of the holdout, the counts of
    each bucket and the rows having a term in it.  The result is bounded by the
    widths (a few vectors per width), never by the data.

    Returns ``{"n_rows": N, "n_train_rows": N_train, w: {"df": array, "df_train": array,
    "train_counts": {0: array, 1: array}}}``.
    """
    places = hashed(widths)
    # Training ham, training spam, and test rows.
    groups = 3
    ends = np.cumsum([groups, *(2 * groups * w for w in widths)])

    def count(batches):
        total = np.zeros(ends[-1])
        for batch in batches:
            group = batch.column("in").to_numpy()
            total[:groups] += np.bincount(group, minlength=groups)
            for w, end, (row, at, n) in zip(widths, ends, row_counts(batch.column("tokens"), places)):
                cell = group[row] * w + at
                total[end:end + groups * w] += np.bincount(cell, minlength=groups * w)
                total[end + groups * w:end + 2 * groups * w] += np.bincount(cell, n, groups * w)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    kept = rows.select(F.when(F.col("is_test"), 2).otherwise(F.col("label")).cast("int").alias("in"), F.col(tokens).alias("tokens"))
    total = (np.zeros(ends[-1]) + kept.mapInArrow(count, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
             .treeAggregate(0, np.add, np.add))
    out: dict = {"n_rows": int(total[:groups].sum()), "n_train_rows": int(total[:2].sum())}
    for w, end in zip(widths, ends):
        df, counts = total[end:end + 2 * groups * w].reshape(2, groups, w)
        out[w] = {"df": df.sum(axis=0), "df_train": df[:2].sum(axis=0), "train_counts": {0: counts[0], 1: counts[1]}}
    return out


def bucket_document_frequency(rows: DataFrame, widths: Sequence[int], tokens: str = "filtered") -> DataFrame:
    """``num_features, idx, df`` for every bucket of every width (all buckets, zeros included), in one scan."""
    df = rows.select(tokens)
    for w in widths:
        df = HashingTF(numFeatures=w, inputCol=tokens, outputCol=f"v{w}", binary=True).transform(df)
    sums = df.agg(*[vector_to_array(Summarizer.sum(F.col(f"v{w}"))).alias(f"s{w}") for w in widths])
    by_width = F.array(*[F.struct(F.lit(w).cast("int").alias("num_features"), F.col(f"s{w}").alias("s")) for w in widths])
    return (sums.select(F.explode(by_width).alias("b"))
            .select("b.num_features", F.posexplode("b.s").alias("idx", "df"))
            .select("num_features", "idx", F.col("df").cast("bigint")))


def idf_vector(df: np.ndarray, n_rows: int, min_doc_freq: int) -> np.ndarray:
    """``ln((N + 1) / (df + 1))`` where ``df >= min_doc_freq``, else 0."""
    idf = np.log((n_rows + 1.0) / (df + 1.0))
    return np.where(df >= min_doc_freq, idf, 0.0)


def idf_column(n_rows, min_doc_freq: int, df_col: str = "df"):
    return F.when(F.col(df_col) >= F.lit(min_doc_freq),
                  F.log((F.lit(n_rows).cast("double") + 1.0) / (F.col(df_col) + 1.0))).otherwise(F.lit(0.0))
