"""Corpus jobs over one dataset folder: cleaning, quarantine, validation and corpus profiles.

Each job takes ``(spark, folder)``, reads the landing tables of ``folder`` and
returns a DataFrame.  Jobs that maintain a table write it under the shared
folder (``spark.checkpoint.dir``) and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import text as tx
from spamsift.operators import corpus as cp
from spamsift.plans.tables import Landing, write_table
from spamsift.session import new_table_dir
from spamsift.sources.landed import latest_delivery

CORPUS_COLUMNS = ["file_name", "line_no", "label", "filtered"]


def prepare_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean corpus and return it.

    The quarantine table is written first, then the corpus table.  Both come from
    the same latest deliveries, which are persisted for the two writes (lost blocks
    are recomputed from the scan).
    """
    land = Landing(spark, folder)
    latest = latest_delivery(land.lines(), ("value",)).persist()
    try:
        quarantine = latest.where(~tx.has_tab("value")).select(
            "file_name", "line_no", "landed_at", "value", F.lit("no_tab").alias("reason"))
        write_table(quarantine, "quarantine")
        return write_table(cp.corpus_from_latest(latest, land.stop_words()), "corpus")
    finally:
        latest.unpersist()


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines without a tab or with a label other than ham/spam, written to their own table."""
    lines = Landing(spark, folder).lines()
    return write_table(cp.quarantined_lines(lines), "quarantine")


def parse_labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row split at its first tab (no trimming); rows without a tab are flagged invalid."""
    return cp.parse_lines(Landing(spark, folder).lines())


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """The normalized message of each current line with a tab."""
    return cp.current_lines(Landing(spark, folder).lines(), with_sender=False).select("file_name", "line_no", "text")


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """The trimmed label and its class code for each current line with a tab."""
    cur = cp.current_lines(Landing(spark, folder).lines(), with_sender=False)
    return cur.select("file_name", "line_no", "label_name", tx.encode_label("label_name").alias("label"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """The normalized message of each current line split at single spaces, empty pieces kept."""
    cur = cp.current_lines(Landing(spark, folder).lines(), with_sender=False)
    return cur.select("file_name", "line_no", tx.split_pieces("text").alias("pieces"))


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned token with its 1-based position among the line's pieces."""
    cur = cp.current_lines(Landing(spark, folder).lines(), with_sender=False)
    toks = cur.select("file_name", "line_no", F.posexplode(tx.clean_tokens("text")).alias("p", "token"))
    return toks.select("file_name", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "token")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token kept after stop-word removal, with its 1-based position in ``filtered``."""
    land = Landing(spark, folder)
    corpus = cp.prepare_corpus(land.lines(), land.stop_words())
    toks = corpus.select("file_name", "line_no", F.posexplode("filtered").alias("p", "token"))
    return toks.select("file_name", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "token")


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized texts that appear both as ham and as spam on different current lines."""
    cur = cp.current_lines(Landing(spark, folder).lines(), with_sender=False)
    lab = cur.select("text", tx.encode_label("label_name").alias("label")).where(F.col("label").isin(0, 1))
    g = lab.groupBy("text").agg(F.sum((F.col("label") == 0).cast("long")).alias("n_ham"),
                                F.sum((F.col("label") == 1).cast("long")).alias("n_spam"))
    return g.where((F.col("n_ham") > 0) & (F.col("n_spam") > 0))


def batch_date(file_name) -> F.Column:
    """The batch date in a landing path ``.../YYYY/MM/DD/...``."""
    part = F.regexp_extract(F.col(file_name), r"(\d{4}/\d{2}/\d{2})/", 1)
    return F.try_to_date(F.when(part != "", part), "yyyy/MM/dd")


def label_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per batch date and label code, over current lines with a tab."""
    cur = cp.current_lines(Landing(spark, folder).lines(), with_sender=False)
    return (cur.select(batch_date("file_name").alias("batch_date"), tx.encode_label("label_name").alias("label"))
            .groupBy("batch_date", "label").agg(F.count(F.lit(1)).alias("n_lines")))


def sender_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and label mix per sender (null senders form one group).

    The grouping is combined map-side, so a bulk sender with a tenth of all
    lines is reduced inside each task before the shuffle.
    """
    cur = cp.current_lines(Landing(spark, folder).lines())
    lab = tx.encode_label("label_name")
    return cur.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((lab == 0).cast("long")).alias("n_ham"),
        F.sum((lab == 1).cast("long")).alias("n_spam"),
        F.sum((lab == -1).cast("long")).alias("n_unknown"))


def sender_spam_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and batch date: labelled lines, spam lines and the spam share among them.

    Watches bulk senders drift from day to day; null senders form one group.
    Grouping is combined map-side, so a bulk sender's lines are reduced inside
    each task before the shuffle.
    """
    cur = cp.current_lines(Landing(spark, folder).lines())
    lab = tx.encode_label("label_name")
    g = (cur.where(lab.isin(0, 1))
         .groupBy("sender", batch_date("file_name").alias("batch_date"))
         .agg(F.count(F.lit(1)).alias("n_labelled"), F.sum((lab == 1).cast("long")).alias("n_spam")))
    return g.withColumn("spam_share", F.col("n_spam").cast("double") / F.col("n_labelled").cast("double"))


def token_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per label code: rows, tokens, empty tokens, rows without tokens and the longest row."""
    land = Landing(spark, folder)
    corpus = cp.prepare_corpus(land.lines(), land.stop_words())
    n = F.size("filtered")
    empties = F.size(F.filter("filtered", lambda t: t == F.lit("")))
    return corpus.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(n).cast("long").alias("n_tokens"),
        F.sum(empties).cast("long").alias("n_empty_tokens"),
        F.sum((n == 0).cast("long")).alias("n_rows_without_tokens"),
        F.max(n).cast("long").alias("max_tokens"))


def delivery_report(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every delivery found in the manifest or the lines, checked against the manifest."""
    present = lines.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("present_lines"), F.countDistinct("line_no").alias("distinct_lines"))
    declared = (manifest.groupBy("file_name", "landed_at")
                .agg(F.max("line_count").alias("declared_lines")))
    j = declared.join(present, ["file_name", "landed_at"], "full_outer")
    pl = F.coalesce(F.col("present_lines"), F.lit(0)).cast("long")
    dl = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    decl = F.col("declared_lines").cast("long")
    status = (F.when(decl.isNull(), F.lit("missing_manifest"))
              .when(dl < pl, F.lit("duplicated"))
              .when(dl < decl, F.lit("short"))
              .when(dl > decl, F.lit("extra"))
              .otherwise(F.lit("ok")))
    return j.select("file_name", "landed_at", decl.alias("declared_lines"), pl.alias("present_lines"),
                    dl.alias("distinct_lines"), status.alias("status"))


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery check written as a table; failed deliveries are visible before any corpus build."""
    land = Landing(spark, folder)
    return write_table(delivery_report(land.lines(), land.manifest()), "delivery_report")


# ------------------------------------------------------------------ incremental corpus


def merge_increment(corpus: DataFrame, increment_lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Merge newly landed lines into a corpus keyed by file line.

    Each key present in the increment takes its latest version there (all
    increment rows landed after the corpus was built): a version with a tab
    replaces or inserts the row, one without a tab removes the key.  Other
    keys stay.  Merging the same increment twice gives the same table.
    """
    touched = latest_delivery(increment_lines, ()).select("file_name", "line_no")
    fresh = cp.prepare_corpus(increment_lines, stop_words).select(*CORPUS_COLUMNS)
    kept = corpus.select(*CORPUS_COLUMNS).join(touched, ["file_name", "line_no"], "left_anti")
    return kept.unionByName(fresh)


def _write_dates(corpus: DataFrame, path: str) -> None:
    """Write corpus rows to the folders of their batch dates at ``path``, replacing these dates and no others."""
    date = F.coalesce(batch_date("file_name").cast("string"), F.lit("undated"))
    # Rebalancing gives a small date one file and spreads a very large one over several tasks.
    (corpus.select(*CORPUS_COLUMNS, date.alias("batch_date")).hint("rebalance", F.col("batch_date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path))


def _read_dates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("file_name string, line_no bigint, label int, filtered array<string>, batch_date string").parquet(path)


def _merge_into_dates(path: str, increment_lines: DataFrame, stop_words: DataFrame) -> None:
    """Merge newly landed lines into the corpus at ``path``, reading and rewriting only the batch dates of their files.

    A removed line stays as a row without tokens, so that a date whose lines are all removed is rewritten as well.
    """
    # A few dates per increment, never more than days have passed.
    files = increment_lines.select(F.coalesce(batch_date("file_name").cast("string"), F.lit("undated")).alias("batch_date"))
    dates = [r.batch_date for r in files.distinct().collect()]
    removed = (latest_delivery(increment_lines, ("value",)).where(~tx.has_tab("value"))
               .select("file_name", "line_no", F.lit(None).cast("int").alias("label"), F.lit(None).cast("array<string>").alias("filtered")))
    touched = _read_dates(increment_lines.sparkSession, path).where(F.col("batch_date").isin(dates))
    _write_dates(merge_increment(touched, increment_lines, stop_words).unionByName(removed), path)


#: Cut-off of the incremental corpus job (UTC).
INCREMENT_CUTOFF = "2026-04-01 00:00:00"


def upsert_corpus_increment(spark: SparkSession, folder: str, cutoff: str = INCREMENT_CUTOFF) -> DataFrame:
    """Store the corpus built before ``cutoff`` by batch date, then merge the lines landed since into the dates they touch."""
    land = Landing(spark, folder)
    lines, stop = land.lines(), land.stop_words()
    t = F.to_timestamp(F.lit(cutoff))
    path = new_table_dir(spark, "corpus_by_date")
    _write_dates(cp.prepare_corpus(lines.where(F.col("landed_at") < t), stop), path)
    _merge_into_dates(path, lines.where(F.col("landed_at") >= t), stop)
    return _read_dates(spark, path).where("filtered IS NOT NULL").select(*CORPUS_COLUMNS)


# ------------------------------------------------------------------ text round trip


def write_deliveries_as_text(lines: DataFrame, path: str) -> None:
    """Write each delivery ``(file_name, landed_at)`` as one UTF-8 text file, line by line and in order.

    Every line ends with LF.  The rows of a delivery meet in one task, which sorts them (on disk if need be) and
    writes one after the other.
    """
    # Deliveries are named by epoch microseconds, so folder names do not depend on a time zone.
    delivery = ["file_name", "landed_us"]
    # A name that can't be null needs no conversion on writing, which would sort the rows anew.
    rows = lines.select(F.coalesce("file_name", F.lit("")).alias("file_name"), F.unix_micros("landed_at").alias("landed_us"), "line_no", "value")
    (rows.distinct().repartition(*delivery).sortWithinPartitions(*delivery, "line_no").drop("line_no")
     .write.partitionBy(*delivery).text(path))


def read_deliveries_text(spark: SparkSession, path: str) -> DataFrame:
    """Read delivery text files back with a declared one-column schema, one row per line.

    Large files are read in several blocks at once.  A line's number is its place in its block plus the lines of all
    blocks before it, so no row and no task holds a whole file.
    """
    block = ["file_name", "landed_us", "block_start"]
    rows = (spark.read.schema("value string, file_name string, landed_us bigint").option("lineSep", "\n").text(path)
            .select("value", "file_name", "landed_us", F.col("_metadata.file_block_start").alias("block_start"), F.monotonically_increasing_id().alias("id")))
    earlier = Window.partitionBy("file_name", "landed_us").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # Ids count up by one along a block.
    blocks = (rows.groupBy(*block).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return (rows.join(blocks, block)
            .select("file_name", F.timestamp_micros("landed_us").alias("landed_at"),
                    (F.col("id") - F.col("first_id") + F.col("lines_before") + 1).alias("line_no"), "value"))


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip every delivery through plain text files and read the lines back."""
    path = new_table_dir(spark, "delivery_text")
    write_deliveries_as_text(Landing(spark, folder).lines(), path)
    return read_deliveries_text(spark, path)
