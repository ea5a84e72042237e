"""Streaming maintenance of the corpus, its term statistics and landing monitors.

Landed lines arrive as files in a folder and are read with Structured
Streaming (declared schema, file source).  Each micro-batch is handled in
``foreachBatch`` and written to logs partitioned by ``batch_id``:

* ``corpus_log``  -- every delivered version of every line seen in the batch, with
  label and filtered tokens, or ``has_tab`` false for a version that removes the
  line; partitioned by batch and by a hash bucket of the file name;
* ``term_log``    -- per-term changes to the statistics: the new version's
  terms added, the replaced version's terms withdrawn;
* ``quarantine_log`` -- versions without a tab;
* ``landing_log`` -- per (hour, delivery) row counts for the landing monitor;
* ``corpus_snapshot`` -- the latest version per line as of a batch, written by
  compaction so that lookups and reads skip the older log batches.

A batch always overwrites its own ``batch_id`` partition, so a batch replayed
after a failure or restart rewrites the same rows: together with the source
checkpoint this gives exactly-once tables without a state store.  The current
corpus is the latest version per line over the log (merge on read), and term
statistics are the sums of the term changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions import text as tx
from spamsift.operators import corpus as cp
from spamsift.operators.features import term_counts
from spamsift.plans.tables import write_table
from spamsift.sources.landed import LANDED_LINES_SCHEMA

VERSION_COLUMNS = ["file_name", "line_no", "landed_at", "has_tab", "label", "filtered"]


@dataclass
class CorpusStreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def corpus_log(self) -> str:
        return f"{self.root}/corpus_log"

    @property
    def term_log(self) -> str:
        return f"{self.root}/term_log"

    @property
    def quarantine_log(self) -> str:
        return f"{self.root}/quarantine_log"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/corpus_snapshot"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_log(spark: SparkSession, path: str, schema: str, before_batch: int | None = None,
             partitions: str = "batch_id long") -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], f"{schema}, {partitions}")
    log = spark.read.schema(f"{schema}, {partitions}").parquet(path)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    return log


VERSION_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, has_tab boolean, label int, filtered array<string>"
#: The corpus log is partitioned by a hash bucket of the file name: every
#: version of a line (re-sends included) lands in its file's bucket, so looking
#: up previous versions for a batch reads only the buckets of its files.
LOG_BUCKETS = 64
#: Tasks that share the lines of a bucket when it is written.
BUCKET_PARTS = 8


def file_bucket(buckets: int = LOG_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")


def write_by_bucket(versions: DataFrame, path: str) -> None:
    """Write line versions into a folder per bucket, with a few files each however many tasks there are."""
    placed = versions.withColumn("bucket", file_bucket())
    (placed.repartition("bucket", F.pmod(F.xxhash64("line_no"), F.lit(BUCKET_PARTS)))
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


TERM_DELTA_SCHEMA = "term string, tf bigint, df bigint, tf_ham bigint, df_ham bigint, tf_spam bigint, df_spam bigint"


def line_versions(batch: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Every delivered version of each line in a batch, cleaned; versions without a tab keep only the key.

    A version replaced within its batch stays too, as the corpus may be asked for as it stood before the replacement.
    """
    delivered = batch.dropDuplicates(["file_name", "line_no", "landed_at"])
    tok = delivered.select("file_name", "line_no", "landed_at", tx.has_tab("value").alias("has_tab"),
                        tx.encode_label(tx.label_name("value")).alias("label"),
                        F.coalesce(tx.clean_tokens(tx.normalize_text(tx.text_part("value"))),
                                   F.array().cast("array<string>")).alias("raw"))
    out = cp.remove_stop_words(tok, stop_words, "raw", "filtered")
    return out.select("file_name", "line_no", "landed_at", "has_tab",
                      F.when(F.col("has_tab"), F.col("label")).alias("label"),
                      F.when(F.col("has_tab"), F.col("filtered")).alias("filtered"))


def _list_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()
            and st.getPath().getName().startswith(prefix)]


def snapshot_batches(spark: SparkSession, paths: CorpusStreamPaths) -> list[int]:
    """Batches up to which a committed corpus snapshot exists, ascending."""
    out = []
    for name in _list_dirs(spark, paths.snapshots, "as_of="):
        if _exists(spark, f"{paths.snapshots}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_versions(spark: SparkSession, paths: CorpusStreamPaths, before_batch: int | None = None) -> DataFrame:
    """All line versions needed to know the current corpus before ``before_batch``.

    That is the newest snapshot taken before it, plus the log batches written
    after the snapshot; older log batches are already folded into the snapshot.
    """
    snaps = [b for b in snapshot_batches(spark, paths) if before_batch is None or b < before_batch]
    log = read_log(spark, paths.corpus_log, VERSION_SCHEMA, before_batch=before_batch,
                   partitions="batch_id long, bucket int").drop("batch_id")
    if not snaps:
        return log
    as_of = snaps[-1]
    snap = spark.read.schema(VERSION_SCHEMA + ", bucket int").parquet(f"{paths.snapshots}/as_of={as_of}")
    recent = read_log(spark, paths.corpus_log, VERSION_SCHEMA, before_batch=before_batch,
                      partitions="batch_id long, bucket int").where(F.col("batch_id") > as_of).drop("batch_id")
    return snap.unionByName(recent)


def compact_corpus_log(spark: SparkSession, paths: CorpusStreamPaths) -> int | None:
    """Fold every committed log batch into a new snapshot of the latest version per line.

    The snapshot is bucketed like the log, written with Spark's commit
    protocol under ``as_of=<last batch>``, and used by later lookups and
    reads instead of the older log batches.  Returns the batch it is as of.
    """
    batches = [int(n.split("=", 1)[1]) for n in _list_dirs(spark, paths.corpus_log, "batch_id=")]
    if not batches:
        return None
    last = max(batches)
    if last in snapshot_batches(spark, paths):
        return last
    write_by_bucket(current_versions(read_versions(spark, paths, before_batch=last + 1)), f"{paths.snapshots}/as_of={last}")
    return last


def current_versions(log: DataFrame) -> DataFrame:
    """The latest version of every line in a corpus log."""
    latest = F.max(F.struct("landed_at", "has_tab", "label", "filtered")).alias("v")
    return (log.groupBy("file_name", "line_no").agg(latest)
            .select("file_name", "line_no", "v.landed_at", "v.has_tab", "v.label", "v.filtered"))


def term_changes(versions: DataFrame) -> DataFrame:
    """Changes to the term statistics by labelled versions; those with ``sign`` -1 are withdrawn."""
    lab = versions.where(F.col("has_tab") & F.col("label").isin(0, 1))
    occurrences, rows = F.col("o") * F.col("sign"), F.col("d") * F.col("sign")
    ham, spam = F.col("label") == 0, F.col("label") == 1

    def part(v, cond):
        return F.sum(F.when(cond, v).otherwise(0)).cast("bigint")
    return term_counts(lab, ["label", "sign"]).groupBy("term").agg(
        F.sum(occurrences).cast("bigint").alias("tf"), F.sum(rows).cast("bigint").alias("df"),
        part(occurrences, ham).alias("tf_ham"), part(rows, ham).alias("df_ham"),
        part(occurrences, spam).alias("tf_spam"), part(rows, spam).alias("df_spam"))


def corpus_batch_writer(stop_words: DataFrame, paths: CorpusStreamPaths, with_terms: bool = True):
    """The ``foreachBatch`` function that maintains the corpus, quarantine and term logs."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written = f"{paths.corpus_log}/batch_id={batch_id}"
        write_by_bucket(line_versions(batch, stop_words), written)
        write_batch(batch.where(~tx.has_tab("value")), paths.quarantine_log, batch_id)
        if with_terms:
            versions = spark.read.schema(VERSION_SCHEMA + ", bucket int").parquet(written)
            # The batch's buckets are bounded by LOG_BUCKETS; filtering on them prunes the log's folders.
            touched = [r.bucket for r in versions.select("bucket").distinct().collect()]
            newest = current_versions(versions)
            keys = versions.select("file_name", "line_no").distinct()
            known = read_versions(spark, paths, before_batch=batch_id)
            prev = current_versions(known.where(F.col("bucket").isin(touched))
                                    .join(keys, ["file_name", "line_no"], "left_semi"))
            p = prev.select(*[F.col(c).alias(f"p_{c}") for c in VERSION_COLUMNS])
            j = newest.join(p, (F.col("file_name") == F.col("p_file_name")) &
                              (F.col("line_no") == F.col("p_line_no")), "left")
            newer = F.col("p_landed_at").isNull() | (F.col("landed_at") > F.col("p_landed_at"))
            changed = ["has_tab", "label", "filtered"]
            added = F.struct(F.lit(1).alias("sign"), *changed)
            withdrawn = F.struct(F.lit(-1).alias("sign"), *[F.col(f"p_{c}").alias(c) for c in changed])
            write_batch(term_changes(j.where(newer).select(F.inline(F.array(added, withdrawn)))), paths.term_log, batch_id)
    return handle


def run_corpus_stream(spark: SparkSession, source_dir: str, stop_words: DataFrame, paths: CorpusStreamPaths,
                      files_per_batch: int = 1, with_terms: bool = True, compact_after: int | None = None) -> None:
    """Consume every landed-line file available now, then stop (resumes from the checkpoint).

    With ``compact_after``, the log is folded into a new snapshot once that
    many batches have been written since the last one.
    """
    stream = (spark.readStream.schema(LANDED_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    q = (stream.writeStream.foreachBatch(corpus_batch_writer(stop_words, paths, with_terms))
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if compact_after:
        batches = [int(n.split("=", 1)[1]) for n in _list_dirs(spark, paths.corpus_log, "batch_id=")]
        snaps = snapshot_batches(spark, paths)
        newer = [b for b in batches if not snaps or b > snaps[-1]]
        if len(newer) >= compact_after:
            compact_corpus_log(spark, paths)


def streamed_corpus(spark: SparkSession, paths: CorpusStreamPaths) -> DataFrame:
    """The maintained corpus: one row per line whose latest version has a tab."""
    cur = current_versions(read_versions(spark, paths))
    return cur.where(F.col("has_tab")).select("file_name", "line_no", "label", "filtered")


def publish_corpus_snapshot(spark: SparkSession, paths: CorpusStreamPaths, landed_until: datetime | None = None) -> DataFrame:
    """Write the corpus as one table that is read without the stream's logs, and return it.

    The table has the latest version of every line with its ``landed_at``; a line whose latest version lacks a tab is absent.
    ``landed_until`` is the last landing time of an earlier batch and gives the corpus as it stood after that batch.
    """
    if landed_until is None:
        versions = read_versions(spark, paths)
    else:
        log = read_log(spark, paths.corpus_log, VERSION_SCHEMA, partitions="batch_id long, bucket int")
        versions = log.where(F.col("landed_at") <= F.lit(landed_until))
    rows = current_versions(versions).where("has_tab").select("file_name", "line_no", "label", "filtered", "landed_at")
    return write_table(rows, "corpus_snapshot")


def streamed_term_statistics(spark: SparkSession, paths: CorpusStreamPaths) -> DataFrame:
    """Current term statistics: sums of all term changes; terms that fell to zero are absent."""
    log = read_log(spark, paths.term_log, TERM_DELTA_SCHEMA)
    cols = ("tf", "df", "tf_ham", "df_ham", "tf_spam", "df_spam")
    s = log.groupBy("term").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    return s.where(F.col("tf") != 0)


# ------------------------------------------------------------------ landing monitor

LANDING_LOG_SCHEMA = ("window_start timestamp, file_name string, landed_at timestamp, "
                      "n_rows bigint, n_no_tab bigint, n_unknown_label bigint")


def landing_batch_writer(log_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        name = tx.label_name("value")
        part = batch.groupBy(tx.hour_start("landed_at").alias("window_start"), "file_name", "landed_at").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~tx.has_tab("value")).alias("n_no_tab"),
            F.count_if(tx.has_tab("value") & ~name.isin("ham", "spam")).alias("n_unknown_label"))
        write_batch(part, log_path, batch_id)
    return handle


def run_landing_monitor(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1) -> None:
    stream = (spark.readStream.schema(LANDED_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    q = (stream.writeStream.foreachBatch(landing_batch_writer(f"{root}/landing_log"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def landing_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour: distinct deliveries, rows, rows without a tab, rows with an unknown label."""
    log = read_log(spark, f"{root}/landing_log", LANDING_LOG_SCHEMA)
    return log.groupBy("window_start").agg(
        F.count_distinct("file_name", "landed_at").alias("n_deliveries"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_no_tab").cast("bigint").alias("n_no_tab"),
        F.sum("n_unknown_label").cast("bigint").alias("n_unknown_label"))
