"""Merging landed lines into a corpus stored by batch date."""

import os
from datetime import datetime

from spamsift.operators import corpus as cp
from spamsift.plans import corpus_jobs as cj
from spamsift.sources.landed import LANDED_LINES_SCHEMA


def test_only_touched_dates_are_rewritten(spark, stop_words, tmp_path):
    # Lines made up for the test.
    file = lambda day: f"in/2026/01/{day:02d}/a.txt"
    lines = lambda rows, day: spark.createDataFrame([(f, n, v, None, datetime(2026, 2, day)) for f, n, v in rows], LANDED_LINES_SCHEMA)
    path = str(tmp_path / "corpus")
    files = lambda: {d: sorted(f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")) for d in os.listdir(path) if "=" in d}
    rows = lambda: sorted((r.file_name, r.line_no, r.label, r.filtered) for r in cj._read_dates(spark, path).where("filtered IS NOT NULL").collect())
    cj._write_dates(cp.prepare_corpus(lines([(file(1), 1, "ham\tlunch"), (file(2), 1, "ham\tpark"), (file(3), 1, "spam\tprize"), ("x", 1, "ham\tlunch")], 1), stop_words), path)
    before = files()
    assert set(before) == {"batch_date=2026-01-01", "batch_date=2026-01-02", "batch_date=2026-01-03", "batch_date=undated"}
    increment = lines([(file(2), 1, "gone"), (file(3), 1, "ham\tprize"), (file(3), 2, "spam\twin"), (file(4), 1, "ham\tpark")], 2)
    want = [(file(1), 1, 0, ["lunch"]), (file(3), 1, 0, ["prize"]), (file(3), 2, 1, ["win"]), (file(4), 1, 0, ["park"]), ("x", 1, 0, ["lunch"])]
    for _ in range(2):
        cj._merge_into_dates(path, increment, stop_words)
        assert rows() == want
    after = files()
    assert {d for d in after if after[d] != before.get(d)} == {f"batch_date=2026-01-0{d}" for d in (2, 3, 4)}
