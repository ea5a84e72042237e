"""Hashed term counts: known buckets, odd terms, and plans without a shuffle."""

import random

from murmur import term_hash

from spamsift.operators import features as ft

KNOWN = {"": 372, "u": 783, "ok": 645, "win": 398, "free": 73, "prize": 213, "tomorrow": 25}


def test_known_buckets_at_width_1000(spark):
    df = spark.createDataFrame([(t, [t, t]) for t in KNOWN] + [("none", [])], "name string, filtered array<string>")
    got = {r["name"]: (r.idx, r.value) for r in ft.hashing_tf_long(df, 1000, key=["name"]).collect()}
    assert got == {t: (b, 2.0) for t, b in KNOWN.items()}


def test_odd_terms(spark):
    rng = random.Random(7)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789éß€😀 "
    terms = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 23))) for _ in range(400)})
    terms.append("x" * 5001)
    df = spark.createDataFrame([(t, [t]) for t in terms], "name string, filtered array<string>")
    for width in (700, 1000, 1 << 20):
        got = {r["name"]: r.idx for r in ft.hashing_tf_long(df, width, key=["name"]).collect()}
        assert got == {t: term_hash(t) % width for t in terms}


def test_features_need_no_shuffle_and_no_python(spark):
    df = spark.createDataFrame([("a", ["win", "cash", "win"])], "name string, filtered array<string>")
    for out in (ft.hashing_tf_long(df, 1000, key=["name"]), ft.count_features_long(df, ["cash", "win"], key=["name"])):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan.replace("PythonRDD", "")
    assert sorted(map(tuple, out.collect())) == [("a", 0, 1.0), ("a", 1, 2.0)]
    assert ft.count_features_long(df, [], key=["name"]).count() == 0
