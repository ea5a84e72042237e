"""Reference SQL (DuckDB dialect) for search-request expansion, used to test it.

Integer fields: optional sign and digits; decimal fields: a decimal number
with surrounding spaces; null ranges take their defaults; values
``start + i * step`` in exact decimals while not past the end.
"""

from spamsift.functions import ranges

_INT = r"[+-]?[0-9]+"
_DEC = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"
_FIELDS = [("num_features", "int", ranges.DEFAULT_NUM_FEATURES), ("min_doc_freq", "int", ranges.DEFAULT_MIN_DOC_FREQ),
           ("smoothing", "dec", ranges.DEFAULT_SMOOTHING), ("max_iter", "int", ranges.DEFAULT_MAX_ITER),
           ("reg_param", "dec", ranges.DEFAULT_REG_PARAM),
           ("elastic_net_param", "dec", ranges.DEFAULT_ELASTIC_NET_PARAM),
           ("threshold", "dec", ranges.DEFAULT_THRESHOLD)]


def _part(field: str, part: str, kind: str, default: str) -> str:
    text = f"(CASE WHEN {field} IS NULL THEN '{default}' ELSE {field}.{part} END)"
    pattern = _INT if kind == "int" else _DEC
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(trim({text}) AS DECIMAL(38,12)) END)"


def _field_columns(field: str, kind: str, default) -> str:
    s, e, st = (_part(field, p, kind, d) for p, d in zip(("start", "end", "step"), default))
    ok = f"({s} IS NOT NULL AND {e} IS NOT NULL AND {st} IS NOT NULL AND {st} <> 0)"
    n = f"CAST(floor(({e} - {s}) / {st}) AS BIGINT) + 1"
    vals = f"(CASE WHEN {ok} AND {n} > 0 THEN list_transform(range(0, {n}), lambda i: {s} + i * {st}) ELSE [] END)"
    return f"{ok} AS ok_{field}, {vals} AS v_{field}"


def _choice(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{_INT}') AND TRY_CAST({col} AS BIGINT) IN (0, 1) "
            f"THEN TRY_CAST({col} AS BIGINT) END)")


_VALIDATED = (
    "WITH v AS (SELECT request_id, " + _choice("featurizer") + " AS f, " + _choice("classifier") + " AS c, " +
    ", ".join(_field_columns(f, k, d) for f, k, d in _FIELDS) + " FROM search_requests), " +
    "accepted AS (SELECT * FROM v WHERE f IS NOT NULL AND c IS NOT NULL AND ok_num_features AND ok_min_doc_freq " +
    "AND ((c = 0 AND ok_smoothing) OR (c = 1 AND ok_max_iter AND ok_reg_param AND ok_elastic_net_param " +
    "AND ok_threshold)))")

#: expand_search_requests: one row per setting of every accepted request.
EXPANDED_REQUESTS_SQL = _VALIDATED + """
SELECT request_id, CAST((i1 * len(v_min_doc_freq) + i2) * len(v_smoothing) + i3 + 1 AS BIGINT) AS setting_no,
       CASE WHEN f = 0 THEN 'tfidf' ELSE 'counts' END AS featurizer,
       CAST(v_num_features[i1 + 1] AS INTEGER) AS num_features, CAST(v_min_doc_freq[i2 + 1] AS INTEGER) AS min_doc_freq,
       'naive_bayes' AS classifier, CAST(v_smoothing[i3 + 1] AS DOUBLE) AS smoothing,
       CAST(NULL AS INTEGER) AS max_iter, CAST(NULL AS DOUBLE) AS reg_param,
       CAST(NULL AS DOUBLE) AS elastic_net_param, CAST(NULL AS DOUBLE) AS threshold
FROM accepted, range(len(v_num_features)) a(i1), range(len(v_min_doc_freq)) b(i2), range(len(v_smoothing)) c3(i3)
WHERE c = 0
UNION ALL
SELECT request_id,
       CAST(((((i1 * len(v_min_doc_freq) + i2) * len(v_max_iter) + i3) * len(v_reg_param) + i4)
             * len(v_elastic_net_param) + i5) * len(v_threshold) + i6 + 1 AS BIGINT),
       CASE WHEN f = 0 THEN 'tfidf' ELSE 'counts' END,
       CAST(v_num_features[i1 + 1] AS INTEGER), CAST(v_min_doc_freq[i2 + 1] AS INTEGER), 'logistic_regression',
       CAST(NULL AS DOUBLE), CAST(v_max_iter[i3 + 1] AS INTEGER), CAST(v_reg_param[i4 + 1] AS DOUBLE),
       CAST(v_elastic_net_param[i5 + 1] AS DOUBLE), CAST(v_threshold[i6 + 1] AS DOUBLE)
FROM accepted, range(len(v_num_features)) a(i1), range(len(v_min_doc_freq)) b(i2), range(len(v_max_iter)) c3(i3),
     range(len(v_reg_param)) d(i4), range(len(v_elastic_net_param)) e(i5), range(len(v_threshold)) g(i6)
WHERE c = 1
"""
