"""Naive Bayes: fitting from class sums, and grid scoring in one pass over test rows.

Let ``l`` be the smoothing, ``N_c`` the training rows of class ``c``,
``N = N_0 + N_1`` and ``S_cj`` the sum of feature ``j`` over training rows of
class ``c``.  Both classes always exist.

* prior ``pi_c = ln((N_c + l) / (N + 2 l))``
* multinomial ``theta_cj = ln((S_cj + l) / (sum_j S_cj + D l))``; a row scores
  ``pi_c + sum_j x_j theta_cj``
* Bernoulli ``p_cj = (B_cj + l) / (N_c + 2 l)`` with ``B_cj`` the training rows
  of class ``c`` having feature ``j``; a row scores
  ``pi_c + sum_j [x_j ln p_cj + (1 - x_j) ln(1 - p_cj)]``

The prediction is 1 when ``score_1 > score_0`` (ties go to 0).

Fitting needs only per-feature class sums, which the feature statistics
already hold, so no model is refitted per smoothing value.  Scoring is a
sparse product of each test row with a small weight table.  For a grid, one
``mapInPandas`` task scores every setting of the grid on its own rows and emits
only per-setting correct counts, so the shuffle after it carries
``settings x tasks`` rows instead of ``settings x test rows``.  Weight tables
are bounded by the grid parameters (vocabulary sizes, widths), not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ------------------------------------------------------------------ fitting


def log_priors(n0: float, n1: float, smoothing: np.ndarray) -> np.ndarray:
    """(2, L) smoothed log priors for each smoothing value."""
    lam = np.asarray(smoothing, dtype=np.float64)
    n = n0 + n1
    with np.errstate(divide="ignore"):
        return np.stack([np.log((n0 + lam) / (n + 2 * lam)), np.log((n1 + lam) / (n + 2 * lam))])


def multinomial_table(vocab: DataFrame, n0: int, n1: int, smoothing: float,
                      s0: str = "tf_train_ham", s1: str = "tf_train_spam") -> DataFrame:
    """``label, idx, log_prob``: two prior rows (idx null) and one row per class and feature.

    ``vocab`` holds one row per feature index with its class sums; it is
    bounded by the vocabulary size.
    """
    lam = float(smoothing)
    whole = Window.partitionBy()
    d = F.count(F.lit(1)).over(whole)
    rows = []
    for c, s in ((0, s0), (1, s1)):
        total = F.sum(F.col(s)).over(whole)
        rows.append(vocab.select(F.lit(c).cast("int").alias("label"), F.col("idx").cast("int"),
                                 F.log((F.col(s) + lam) / (total + d * lam)).alias("log_prob")))
    spark = vocab.sparkSession
    n = n0 + n1
    priors = spark.createDataFrame(
        [(0, None, float(np.log((n0 + lam) / (n + 2 * lam)))), (1, None, float(np.log((n1 + lam) / (n + 2 * lam))))],
        "label int, idx int, log_prob double")
    return priors.unionByName(rows[0]).unionByName(rows[1])


# ------------------------------------------------------------------ scoring kernel


def _banded_cumsums(n_rows: int, occ_row: np.ndarray, occ_band: np.ndarray, values: np.ndarray,
                    n_bands: int) -> np.ndarray:
    """Sum ``values`` per (row, band), then accumulate over bands: (n_rows, n_bands, K).

    A feature in band ``k`` belongs to every setting whose prefix covers band
    ``k``, so the cumulative sum over bands gives each prefix setting's total.
    """
    k = values.shape[1]
    out = np.zeros((n_rows * n_bands, k))
    if len(occ_row):
        key = occ_row * n_bands + occ_band
        order = np.argsort(key, kind="stable")
        ks = key[order]
        uniq, start = np.unique(ks, return_index=True)
        out[uniq] = np.add.reduceat(values[order], start, axis=0)
    return np.cumsum(out.reshape(n_rows, n_bands, k), axis=1)


@dataclass
class ScoreGroup:
    """Settings that share a feature lookup and differ by a prefix of it (bands) and by smoothing.

    ``kind``: ``counts`` (multinomial on vocabulary counts), ``bernoulli``
    (on vocabulary presence) or ``tfidf`` (multinomial on hashed TF-IDF).
    ``sizes`` are the prefix lengths scored (ascending); for ``tfidf`` the
    single size is the width.
    """

    kind: str
    sizes: list[int]
    smoothing: np.ndarray
    n0: float
    n1: float
    terms: np.ndarray | None = None          # counts/bernoulli: ranked vocabulary
    class_sums: np.ndarray | None = None     # (2, V): S_cj (or B_cj for bernoulli)
    idf: np.ndarray | None = None            # tfidf: (w,)
    tag: dict = field(default_factory=dict)  # caller's labels for this group
    _index: pd.Index | None = field(default=None, repr=False)

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_index"] = None
        return state

    # -- model constants per (band, class, smoothing)

    def _constants(self) -> tuple[np.ndarray, np.ndarray]:
        lam = self.smoothing
        prior = log_priors(self.n0, self.n1, lam)                     # (2, L)
        nb = len(self.sizes)
        const = np.repeat(prior[None], nb, axis=0)                    # (nb, 2, L)
        ln_t = np.zeros((nb, 2, len(lam)))
        s = self.class_sums
        if self.kind == "counts":
            csum = np.concatenate([np.zeros((2, 1)), np.cumsum(s, axis=1)], axis=1)
            for b, m in enumerate(self.sizes):
                dsize = min(m, s.shape[1])
                if dsize > 0:
                    ln_t[b] = np.log(csum[:, dsize][:, None] + dsize * lam[None, :])
        elif self.kind == "tfidf":
            w = self.sizes[0]
            total = (self.idf[None, :] * s).sum(axis=1)               # (2,)
            ln_t[0] = np.log(total[:, None] + w * lam[None, :])
        elif self.kind == "bernoulli":
            n_c = np.array([self.n0, self.n1])
            with np.errstate(divide="ignore"):
                log_not = np.log(1.0 - (s[:, :, None] + lam) / (n_c[:, None, None] + 2 * lam))  # (2, V, L)
            cum_not = np.concatenate([np.zeros((2, 1, len(lam))), np.cumsum(log_not, axis=1)], axis=1)
            for b, m in enumerate(self.sizes):
                const[b] += cum_not[:, min(m, s.shape[1])]
        return const, ln_t

    def _occurrences(self, row_of: np.ndarray, flat_terms: np.ndarray, buckets=None):
        """(rows, bands, per-occurrence values) of the features present in the batch."""
        lam = self.smoothing
        if self.kind in ("counts", "bernoulli"):
            if self._index is None:
                self._index = pd.Index(self.terms)
            idx = self._index.get_indexer(flat_terms) if len(flat_terms) else np.zeros(0, dtype=np.int64)
            keep = (idx >= 0) & (idx < self.sizes[-1])
            rows, idx = row_of[keep], idx[keep]
            if self.kind == "bernoulli":
                pairs = np.unique(np.stack([rows, idx]), axis=1) if len(rows) else np.zeros((2, 0), dtype=np.int64)
                rows, idx = pairs[0], pairs[1]
                n_c = np.array([self.n0, self.n1])
                p = (self.class_sums[:, idx][:, :, None] + lam) / (n_c[:, None, None] + 2 * lam)  # (2, n, L)
                with np.errstate(divide="ignore"):
                    vals = np.log(p) - np.log(1.0 - p)
                vals = np.concatenate([vals[0], vals[1], np.zeros((len(idx), 1))], axis=1)
            else:
                s = self.class_sums[:, idx]
                vals = np.concatenate([np.log(s[0][:, None] + lam), np.log(s[1][:, None] + lam),
                                       np.ones((len(idx), 1))], axis=1)
            bands = np.searchsorted(np.asarray(self.sizes), idx, side="right")
            return rows, bands, vals
        # tfidf: buckets with their counts; zero-idf buckets add nothing.
        rows, b, count = buckets[self.sizes[0]]
        keep = self.idf[b] != 0
        rows, b, count = rows[keep], b[keep], count[keep]
        s = self.class_sums[:, b] * self.idf[b]
        x = (count * self.idf[b])[:, None]
        vals = np.concatenate([x * np.log(s[0][:, None] + lam), x * np.log(s[1][:, None] + lam), x], axis=1)
        return rows, np.zeros(len(rows), dtype=np.int64), vals

    def scores(self, row_of: np.ndarray, n_rows: int, flat_terms: np.ndarray, buckets=None) -> np.ndarray:
        """Class scores (n_rows, bands, 2, L) for one batch."""
        lam_n = len(self.smoothing)
        nb = len(self.sizes)
        rows, bands, vals = self._occurrences(row_of, flat_terms, buckets)
        cum = _banded_cumsums(n_rows, rows, bands, vals, nb)
        const, ln_t = self._constants()
        sums = cum[..., : 2 * lam_n].reshape(n_rows, nb, 2, lam_n)
        x = cum[..., 2 * lam_n][..., None, None]
        return const[None] + sums - x * ln_t[None]


def _flatten(tokens: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    lengths = tokens.map(lambda a: 0 if a is None else len(a)).to_numpy(dtype=np.int64)
    row_of = np.repeat(np.arange(len(tokens), dtype=np.int64), lengths)
    parts = [np.asarray(a, dtype=object) for a in tokens if a is not None and len(a)]
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=object)
    return row_of, flat


def _hashed(pdf: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, buckets, counts) of a batch's hashed terms at ``width``."""
    row_of, at = _flatten(pdf[f"at_{width}"])
    return row_of, at.astype(np.int64), _flatten(pdf[f"n_{width}"])[1].astype(np.float64)


def _widths(groups: Sequence[ScoreGroup]) -> list[int]:
    return sorted({g.sizes[0] for g in groups if g.kind == "tfidf"})


#: Rows scored at a time; each takes some kilobytes for all the settings of a group.
SCORED_ROWS = 2000
GRID_COUNTS_SCHEMA = "group_no int, band int, lam_no int, n_rows long, n_correct long"


def grid_correct_counts(groups: Sequence[ScoreGroup], tokens: str = "filtered", label: str = "label"):
    """A ``mapInPandas`` function: per batch, correct predictions of every (group, band, smoothing)."""
    groups = list(groups)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for pdf in (batch[i:i + SCORED_ROWS] for batch in batches for i in range(0, len(batch), SCORED_ROWS)):
            n = len(pdf)
            row_of, flat = _flatten(pdf[tokens])
            buckets = {w: _hashed(pdf, w) for w in _widths(groups)}
            y = pdf[label].to_numpy(dtype=np.int64)
            for g_no, g in enumerate(groups):
                sc = g.scores(row_of, n, flat, buckets)
                pred = (sc[:, :, 1, :] > sc[:, :, 0, :]).astype(np.int64)         # (n, nb, L)
                hit = pred == y[:, None, None]
                mask_col = g.tag.get("mask")
                if mask_col is not None:
                    m = pdf[mask_col].to_numpy(dtype=bool)
                    hit, n_g = hit[m], int(m.sum())
                else:
                    n_g = n
                correct = hit.sum(axis=0)
                prev = totals.get(g_no)
                totals[g_no] = (correct if prev is None else prev[0] + correct, n_g + (0 if prev is None else prev[1]))
        out = []
        for g_no, (correct, n) in totals.items():
            nb, nl = correct.shape
            bb, ll = np.meshgrid(np.arange(nb), np.arange(nl), indexing="ij")
            out.append(pd.DataFrame({"group_no": g_no, "band": bb.ravel(), "lam_no": ll.ravel(),
                                     "n_rows": n, "n_correct": correct.ravel()}))
        if out:
            yield pd.concat(out, ignore_index=True).astype(
                {"group_no": "int32", "band": "int32", "lam_no": "int32", "n_rows": "int64", "n_correct": "int64"})
    return run


def grid_counts(test_rows: DataFrame, groups: Sequence[ScoreGroup], tokens: str = "filtered") -> DataFrame:
    """Correct counts per (group_no, band, lam_no) over ``test_rows`` (label + tokens).

    A group whose ``tag`` names a boolean ``mask`` column only counts the rows
    where that column is true (for example its own holdout).
    """
    masks = sorted({g.tag["mask"] for g in groups if g.tag.get("mask")})
    rows, hashed = test_rows, []
    for w in _widths(groups):
        rows = HashingTF(numFeatures=w, inputCol=tokens, outputCol=f"hashed_{w}").transform(rows)
        v = F.unwrap_udt(F.col(f"hashed_{w}"))
        hashed += [v["indices"].alias(f"at_{w}"), v["values"].alias(f"n_{w}")]
    partial = (rows.select("label", tokens, *masks, *hashed)
               .mapInPandas(grid_correct_counts(groups, tokens), GRID_COUNTS_SCHEMA))
    return partial.groupBy("group_no", "band", "lam_no").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct"))


SCORE_TYPE = T.StructType([T.StructField("score_0", T.DoubleType()), T.StructField("score_1", T.DoubleType())])


def row_scorer(group: ScoreGroup):
    """A pandas UDF giving ``(score_0, score_1)`` per row for a single-setting group on a vocabulary."""
    if len(group.sizes) != 1 or len(group.smoothing) != 1 or group.kind == "tfidf":
        raise ValueError("row scoring needs exactly one setting on a vocabulary")

    @F.pandas_udf(SCORE_TYPE)
    def score(tokens: pd.Series) -> pd.DataFrame:
        n = len(tokens)
        row_of, flat = _flatten(tokens)
        sc = group.scores(row_of, n, flat)[:, 0, :, 0]
        return pd.DataFrame({"score_0": sc[:, 0], "score_1": sc[:, 1]})
    return score


def predict_columns(scores: Column) -> list[Column]:
    """``prediction`` (1 when score_1 > score_0) and ``p_spam`` from a score struct."""
    s0, s1 = scores["score_0"], scores["score_1"]
    return [F.when(s1 > s0, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
            (F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))).alias("p_spam")]
