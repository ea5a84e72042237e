"""Search requests: validate the raw prompt answers and expand each accepted one into its grid.

A request names a featurizer (``0`` hashed TF-IDF, ``1`` vocabulary counts)
and a classifier (``0`` Naive Bayes, ``1`` logistic regression) as integer
literals, plus ``start, end, step`` string ranges.  A null range takes its
default.  Integer fields accept an optional sign and digits only; decimal
fields accept a decimal number with surrounding spaces.  Ranges of the other
classifier are ignored.  A bad field or a zero step rejects the request.

Ranges are expanded in exact decimal arithmetic of any precision, so the end is
included when a step lands on it; a step pointing away from the end gives no
values.  Integers outside 32 bits count as malformed.
"""

from __future__ import annotations

import re
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.functions import ranges
from spamsift.plans import search
from spamsift.plans.model_jobs import model_data
from spamsift.plans.tables import Landing, write_table

FEATURIZERS = {0: "tfidf", 1: "counts"}
CLASSIFIERS = {0: "naive_bayes", 1: "logistic_regression"}

_INTEGER = re.compile(r"[+-]?[0-9]+")
_DECIMAL = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", re.ASCII)

#: (field, kind, default range) in expansion order after the featurizer axes.
FEATURIZER_FIELDS = [("num_features", "int", ranges.DEFAULT_NUM_FEATURES),
                     ("min_doc_freq", "int", ranges.DEFAULT_MIN_DOC_FREQ)]
NAIVE_BAYES_FIELDS = [("smoothing", "dec", ranges.DEFAULT_SMOOTHING)]
LOGISTIC_FIELDS = [("max_iter", "int", ranges.DEFAULT_MAX_ITER),
                   ("reg_param", "dec", ranges.DEFAULT_REG_PARAM),
                   ("elastic_net_param", "dec", ranges.DEFAULT_ELASTIC_NET_PARAM),
                   ("threshold", "dec", ranges.DEFAULT_THRESHOLD)]
ALL_FIELDS = FEATURIZER_FIELDS + NAIVE_BAYES_FIELDS + LOGISTIC_FIELDS


def _choice(col: str) -> Column:
    """0 or 1 from an integer literal; null when the text is not one."""
    v = F.when(F.col(col).rlike(r"^[+-]?[0-9]+\z"), F.expr(f"try_cast({col} as bigint)"))
    return F.when(v.isin(0, 1), v.cast("int"))


@F.udf(T.ArrayType(T.StringType()))
def _range_values(start: str | None, end: str | None, step: str | None, kind: str) -> list[str] | None:
    """All values of one range in plain notation; null when a bound is malformed or the step is zero."""
    bounds = (start, end, step)
    if not all(b is not None and (_INTEGER if kind == "int" else _DECIMAL).fullmatch(b) for b in bounds):
        return None
    if kind == "int" and not all(-2**31 <= int(b) < 2**31 for b in bounds):
        return None
    with localcontext(prec=sum(map(len, bounds)) + 10):
        numbers = [Decimal(b.strip()) for b in bounds]
        return [format(v, "f") for v in ranges.decimal_range(*numbers)] if numbers[2] else None


def _field_values(field: str, kind: str, default: tuple[str, str, str]) -> Column:
    given = F.col(field).isNotNull()
    return _range_values(*(F.when(given, F.col(f"{field}.{part}")).otherwise(F.lit(value))
                           for part, value in zip(("start", "end", "step"), default)), F.lit(kind))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each request with its choices, per-field value arrays and the first failing field (null if accepted)."""
    cols = [F.col("request_id"), _choice("featurizer").alias("f_code"), _choice("classifier").alias("c_code")]
    checks = [(F.col("f_code").isNull(), "featurizer"), (F.col("c_code").isNull(), "classifier")]
    for field, kind, default in ALL_FIELDS:
        cols.append(_field_values(field, kind, default).alias(f"v_{field}"))
    v = requests.select(*cols)
    for field, _k, _d in FEATURIZER_FIELDS:
        checks.append((F.col(f"v_{field}").isNull(), field))
    for field, _k, _d in NAIVE_BAYES_FIELDS:
        checks.append(((F.col("c_code") == 0) & F.col(f"v_{field}").isNull(), field))
    for field, _k, _d in LOGISTIC_FIELDS:
        checks.append(((F.col("c_code") == 1) & F.col(f"v_{field}").isNull(), field))
    failing = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        failing = F.when(cond, F.lit(name)).otherwise(failing)
    return v.withColumn("failing_field", failing)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """``request_id, failing_field`` of every rejected request."""
    return validate_requests(requests).where(F.col("failing_field").isNotNull()).select("request_id", "failing_field")


def _expand(v: DataFrame, fields: list[tuple], classifier_code: int) -> DataFrame:
    """One row per setting with ``setting_no`` from the axis positions (first axis outermost)."""
    out = v.where(F.col("c_code") == classifier_code)
    sizes = []
    for field, kind, _d in fields:
        out = out.select("*", F.posexplode(f"v_{field}").alias(f"i_{field}", f"x_{field}"))
        sizes.append(F.size(f"v_{field}").cast("bigint"))
    setting = F.lit(0).cast("bigint")
    for (field, _k, _d), size in zip(fields, sizes):
        setting = setting * size + F.col(f"i_{field}")
    out = out.withColumn("setting_no", setting + 1)
    for field, kind, _d in fields:
        out = out.withColumn(field, F.col(f"x_{field}").cast("int" if kind == "int" else "double"))
    return out


def expand_requests(requests: DataFrame) -> DataFrame:
    """One row per setting of every accepted request, in grid order."""
    v = validate_requests(requests).where(F.col("failing_field").isNull())
    feat = F.when(F.col("f_code") == 0, F.lit(FEATURIZERS[0])).otherwise(F.lit(FEATURIZERS[1]))
    out_cols = ["request_id", "setting_no", "featurizer", "num_features", "min_doc_freq", "classifier",
                "smoothing", "max_iter", "reg_param", "elastic_net_param", "threshold"]
    nbx = _expand(v, FEATURIZER_FIELDS + NAIVE_BAYES_FIELDS, 0)
    lrx = _expand(v, FEATURIZER_FIELDS + LOGISTIC_FIELDS, 1)
    nbx = nbx.select("request_id", "setting_no", feat.alias("featurizer"), "num_features", "min_doc_freq",
                     F.lit(CLASSIFIERS[0]).alias("classifier"), "smoothing",
                     *[F.lit(None).cast(t).alias(n) for n, t in
                       (("max_iter", "int"), ("reg_param", "double"), ("elastic_net_param", "double"),
                        ("threshold", "double"))])
    lrx = lrx.select("request_id", "setting_no", feat.alias("featurizer"), "num_features", "min_doc_freq",
                     F.lit(CLASSIFIERS[1]).alias("classifier"), F.lit(None).cast("double").alias("smoothing"),
                     "max_iter", "reg_param", "elastic_net_param", "threshold")
    return nbx.unionByName(lrx).select(*out_cols)


def request_axes(requests: DataFrame) -> list[dict]:
    """Accepted requests with their axis values in order (for running their grids).

    The request table is a small configuration table; the axes of each
    request are bounded by its ranges.
    """
    v = validate_requests(requests).where(F.col("failing_field").isNull())
    out = []
    for r in v.collect():
        axes = {f: [float(x) if k == "dec" else int(x) for x in r[f"v_{f}"] or []] for f, k, _d in ALL_FIELDS}
        out.append({"request_id": r["request_id"], "featurizer": FEATURIZERS[r["f_code"]],
                    "classifier": CLASSIFIERS[r["c_code"]], **axes})
    return out


def expand_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the search requests (rejections written to their own table) and expand the accepted ones."""
    req = Landing(spark, folder).requests()
    write_table(rejected_requests(req), "rejected_requests")
    return expand_requests(req)


def run_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run every accepted request's grid on the corpus and holdout; write trials tagged with the request."""
    land = Landing(spark, folder)
    req = land.requests()
    write_table(rejected_requests(req), "rejected_requests")
    axes = request_axes(req)
    md = model_data(spark, folder)
    parts = []
    for a in axes:
        if a["classifier"] == "naive_bayes":
            rows = search.naive_bayes_trials(md, a["featurizer"], a["num_features"], a["min_doc_freq"], a["smoothing"])
        else:
            rows = search.logistic_trials(md, a["featurizer"], a["num_features"], a["min_doc_freq"], a["max_iter"],
                                          a["reg_param"], a["elastic_net_param"], a["threshold"])
        parts.extend((a["request_id"], *r) for r in rows)
    schema = "request_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in search.TRIAL_SCHEMA)
    trials = write_table(spark.createDataFrame(parts, schema), "request_trials")
    best = search.best_per_group(trials, ["request_id"])
    write_table(best, "request_best_trials")
    return trials
