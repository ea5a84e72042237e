"""Deliveries written as text files and read back in several blocks."""

import glob

from spamsift.plans import corpus_jobs


def test_files_read_in_blocks_come_back_exactly(spark, tmp_path):
    # Lines made up for the test: with CR endings, blanks, text beyond ASCII, and one longer than a block.
    text = lambda i: "z" * 5000 if i == 4 else ["", "ham\tok\r", " spam\té x ", "ham\t" + "y" * (i % 50), f"line {i}"][i % 5]
    rows = [("a/b=1.tsv", i + 1, text(i), stamp) for stamp in ("2026-01-02 03:04:05.000006", "2026-01-09 00:00:00") for i in range(3000)]
    rows += [("c.tsv", 1, "", "2026-01-02 00:00:00"), ("c.tsv", 1, "", "2026-01-02 00:00:00")]
    lines = (spark.createDataFrame(rows, "file_name string, line_no long, value string, landed string").repartition(7)
             .selectExpr("file_name", "line_no", "value", "CAST(landed AS timestamp) AS landed_at"))
    corpus_jobs.write_deliveries_as_text(lines, f"{tmp_path}/text")
    assert len(glob.glob(f"{tmp_path}/text/*/*/*.txt")) == 3
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        back = corpus_jobs.read_deliveries_text(spark, f"{tmp_path}/text")
        assert back.rdd.getNumPartitions() > 10
        found = [(r.file_name, r.landed_at, r.line_no, r.value) for r in back.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(found) == sorted({(r.file_name, r.landed_at, r.line_no, r.value) for r in lines.collect()})
