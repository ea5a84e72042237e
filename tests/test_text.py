"""Text rules: first-tab split, trimming, label codes, tokens and stop words."""

from pyspark.sql import functions as F

from spamsift.functions import text as tx
from spamsift.operators import corpus as cp

LINES = [
    ("ham\tSee You", 0, "see you"),
    (" spam \t WIN \r", 1, "win"),
    ("ham\ta\tb", 0, "a\tb"),
    ('ham\t"whole"', 0, '"whole"'),
    ("ham\t", 0, ""),
    ("Spam\tx", -1, "x"),
    ("spam\x0b\tWin  £5 now!", 1, "win  £5 now!"),
]


def test_label_and_text_rules(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in LINES], "value string")
    got = df.select(tx.encode_label(tx.label_name("value")).alias("label"),
                    tx.normalize_text(tx.text_part("value")).alias("text")).collect()
    assert [(r.label, r.text) for r in got] == [(lab, t) for _, lab, t in LINES]


def test_lines_without_tab_have_no_parts(spark):
    df = spark.createDataFrame([("notab",), ("",)], "value string")
    got = df.select(tx.has_tab("value").alias("ok"), tx.label_part("value").alias("l"),
                    tx.text_part("value").alias("t")).collect()
    assert [(r.ok, r.l, r.t) for r in got] == [(False, None, None), (False, None, None)]


TOKENS = [
    ("Win a FREE prize!", ["win", "a", "free", "prize"], ["win", "free", "prize"]),
    ("I don't know", ["i", "dont", "know"], ["dont", "know"]),
    ("it's well...done", ["its", "welldone"], ["welldone"]),
    ("pay  now", ["pay", "", "now"], ["pay", ""]),
    ("call me :)", ["call", "me", ""], ["call", ""]),
    (":)", [""], [""]),
    ("", [""], [""]),
    ("£1.50 café", ["150", "caf"], ["150", "caf"]),
    ("one\ntwo\tthree", ["onetwothree"], ["onetwothree"]),
    ("\t hi \r", ["hi"], ["hi"]),
    ("the and of", ["the", "and", "of"], []),
]


def test_tokens_and_stop_words(spark, stop_words):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKENS)], "file_name int, text string")
    tok = df.select("file_name", tx.clean_tokens(tx.normalize_text("text")).alias("raw"))
    out = cp.remove_stop_words(tok, stop_words, "raw", "filtered").orderBy("file_name").collect()
    assert [r.raw for r in out] == [raw for _, raw, _ in TOKENS]
    assert [r.filtered for r in out] == [f for _, _, f in TOKENS]


def test_latest_delivery_wins_and_no_tab_removes_line(spark, stop_words):
    # Made-up landed rows: a line re-sent with a corrected label, and a line whose re-send lost its tab.
    rows = [
        ("f.tsv", 1, "Spam\tWin now", None, "2026-01-01 10:00:00"),
        ("f.tsv", 1, "spam\tWin now", None, "2026-01-03 10:00:00"),
        ("f.tsv", 2, "ham\tsee you", "acct-1", "2026-01-01 10:00:00"),
        ("f.tsv", 2, "see you", "acct-1", "2026-01-03 10:00:00"),
        ("f.tsv", 3, "ham\tok", "acct-1", "2026-01-01 10:00:00"),
        ("f.tsv", 3, "ham\tok", "acct-1", "2026-01-01 10:00:00"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string, sender string, landed_at string")
    lines = lines.withColumn("landed_at", F.to_timestamp("landed_at"))
    got = {(r.line_no): (r.label, r.filtered) for r in cp.prepare_corpus(lines, stop_words).collect()}
    assert got == {1: (1, ["win"]), 3: (0, ["ok"])}
    q = {r.line_no: r.reason for r in cp.quarantined_lines(lines).collect()}
    assert q == {2: "no_tab"}


def test_merging_an_increment_twice_changes_nothing(spark, data_root, stop_words):
    import os

    from spamsift.plans.corpus_jobs import CORPUS_COLUMNS, merge_increment
    from spamsift.sources.landed import read_landed_lines
    lines = read_landed_lines(spark, os.path.join(data_root, "odd", "sms_lines.parquet"))
    cut = F.to_timestamp(F.lit("2026-04-01 00:00:00"))
    base = cp.prepare_corpus(lines.where(F.col("landed_at") < cut), stop_words).select(*CORPUS_COLUMNS)
    inc = lines.where(F.col("landed_at") >= cut)
    once = merge_increment(base, inc, stop_words)
    twice = merge_increment(once, inc, stop_words)
    full = cp.prepare_corpus(lines, stop_words).select(*CORPUS_COLUMNS)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in full.collect())
    keys = [(r[0], r[1]) for r in rows]
    assert len(keys) == len(set(keys))


def test_corpus_options(spark, stop_words):
    import pytest
    # Made-up landed rows: one usable line, one without a tab.
    rows = [("f.tsv", 1, "ham\tpay  now", None, "2026-01-01 10:00:00"),
            ("f.tsv", 2, "no tab here", None, "2026-01-01 10:00:00")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string, sender string, landed_at string")
    lines = lines.withColumn("landed_at", F.to_timestamp("landed_at"))
    assert [r.filtered for r in cp.prepare_corpus(lines, stop_words, drop_empty=True).collect()] == [["pay"]]
    with pytest.raises(cp.MalformedLinesError):
        cp.prepare_corpus(lines, stop_words, on_invalid="error")


def test_hour_start_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-14 10:59:59.5",)], "t string").select(F.to_timestamp("t").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = df.select(F.unix_seconds(tx.hour_start("t")).alias("h")).first().h
        want = df.select(F.unix_seconds("t").alias("s")).first().s // 3600 * 3600
        assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cleaning_keeps_ascii_letters_digits_and_spaces_only(spark):
    # Every ASCII character and some others, made up for the test.
    text = "".join(map(chr, range(128))) + "\u0080éİK٣ \U0001f600z"
    kept = "".join(c for c in text if c == " " or c.isascii() and c.isalnum())
    row = spark.createDataFrame([(text,)], "text string").select(tx.clean_tokens("text"), tx.clean_piece("text")).first()
    assert tuple(row) == (kept.split(" "), kept.replace(" ", ""))
