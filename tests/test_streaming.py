"""Streaming jobs: restarts and replayed batches leave the maintained tables unchanged."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from spamsift.streaming import landing as sl
from spamsift.operators import corpus as cp
from spamsift.sources.landed import LANDED_LINES_SCHEMA, read_landed_lines


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_corpus_stream_survives_restart_and_replay(spark, data_root, stop_words, tmp_path):
    lines = read_landed_lines(spark, os.path.join(data_root, "sf0.001", "sms_lines.parquet"))
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    days = [r[0] for r in lines.select(F.to_date("landed_at")).distinct().orderBy(F.col("to_date(landed_at)")).collect()]
    half = len(days) // 2
    lines.where(F.to_date("landed_at") <= days[half]).coalesce(1).write.parquet(f"{src}/a")
    paths = sl.CorpusStreamPaths(root)
    sl.run_corpus_stream(spark, f"{src}/*", stop_words, paths)
    lines.where(F.to_date("landed_at") > days[half]).coalesce(1).write.parquet(f"{src}/b")
    sl.run_corpus_stream(spark, f"{src}/*", stop_words, paths)
    sl.run_corpus_stream(spark, f"{src}/*", stop_words, paths)
    want = _rows(cp.prepare_corpus(lines, stop_words))
    assert _rows(sl.streamed_corpus(spark, paths)) == want
    stats = _rows(sl.streamed_term_statistics(spark, paths))
    # Replaying the last batch rewrites its own partition and changes nothing.
    handler = sl.corpus_batch_writer(stop_words, paths)
    last = max(int(p.split("=")[1]) for p in os.listdir(paths.corpus_log) if p.startswith("batch_id="))
    handler(lines.where(F.to_date("landed_at") > days[half]), last)
    assert _rows(sl.streamed_corpus(spark, paths)) == want
    assert _rows(sl.streamed_term_statistics(spark, paths)) == stats


def test_compaction_keeps_the_corpus(spark, data_root, stop_words, tmp_path):
    lines = read_landed_lines(spark, os.path.join(data_root, "sf0.001", "sms_lines.parquet"))
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    days = sorted(r[0] for r in lines.select(F.to_date("landed_at").alias("d")).distinct().collect())
    paths = sl.CorpusStreamPaths(root)
    for i, day in enumerate(days):
        lines.where(F.to_date("landed_at") == day).coalesce(1).write.parquet(f"{src}/d{i:03d}")
        sl.run_corpus_stream(spark, f"{src}/*", stop_words, paths, compact_after=1)
    assert sl.snapshot_batches(spark, paths)
    assert _rows(sl.streamed_corpus(spark, paths)) == _rows(cp.prepare_corpus(lines, stop_words))
    assert _rows(sl.publish_corpus_snapshot(spark, paths).drop("landed_at")) == _rows(cp.prepare_corpus(lines, stop_words))
    early = lines.where(F.to_date("landed_at") <= days[0])
    until = early.agg(F.max("landed_at")).first()[0]
    assert _rows(sl.publish_corpus_snapshot(spark, paths, until).drop("landed_at")) == _rows(cp.prepare_corpus(early, stop_words))


def test_earlier_corpus_keeps_lines_replaced_in_the_same_batch(spark, stop_words, tmp_path):
    # Deliveries made up for the test; all arrive in one file and so in one batch.
    day = [datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [("f", 1, "ham\tlunch", None, day[0]), ("f", 1, "spam\tprize", None, day[1]), ("f", 1, "spam\tprize", None, day[1]),
            ("f", 2, "ham\tpark", None, day[0]), ("f", 2, "gone", None, day[2]), ("f", 3, "ham\tpark", None, day[2])]
    src, paths = str(tmp_path / "src"), sl.CorpusStreamPaths(str(tmp_path / "state"))
    spark.createDataFrame(rows, LANDED_LINES_SCHEMA).coalesce(1).write.parquet(src)
    sl.run_corpus_stream(spark, src, stop_words, paths, compact_after=1)
    as_of = lambda until: [(r.line_no, r.label, r.filtered) for r in sl.publish_corpus_snapshot(spark, paths, until).orderBy("line_no").collect()]
    assert as_of(day[0]) == [(1, 0, ["lunch"]), (2, 0, ["park"])]
    assert as_of(day[1]) == [(1, 1, ["prize"]), (2, 0, ["park"])]
    assert as_of(day[2]) == as_of(None) == [(1, 1, ["prize"]), (3, 0, ["park"])]
    assert {r.term: (r.tf_ham, r.tf_spam) for r in sl.streamed_term_statistics(spark, paths).collect()} == {"prize": (0, 1), "park": (1, 0)}


def test_many_tasks_write_few_files_per_bucket(spark, tmp_path):
    lines = spark.range(0, 4000, 1, 40).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"))
    sl.write_by_bucket(lines, str(tmp_path / "log"))
    files = list((tmp_path / "log").glob("bucket=*/*.parquet"))
    assert 0 < len(files) <= sl.BUCKET_PARTS
    assert spark.read.parquet(str(tmp_path / "log")).select("line_no").distinct().count() == 4000
