"""Access to the landing tables of one dataset folder, and written result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamsift.session import new_table_dir, ship_package
from spamsift.sources import landed


class Landing:
    """The tables of one dataset folder (``<folder>/<name>.parquet``), read with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        ship_package(spark)

    def lines(self) -> DataFrame:
        return landed.read_landed_lines(self.spark, landed.table_path(self.folder, "sms_lines"))

    def manifest(self) -> DataFrame:
        return landed.read_landed_files(self.spark, landed.table_path(self.folder, "landed_files"))

    def inbound(self) -> DataFrame:
        return landed.read_inbound_messages(self.spark, landed.table_path(self.folder, "inbound_messages"))

    def requests(self) -> DataFrame:
        return landed.read_search_requests(self.spark, landed.table_path(self.folder, "search_requests"))

    def stop_words(self) -> DataFrame:
        return landed.read_stop_words(self.spark, landed.table_path(self.folder, "stop_words"))


def write_table(df: DataFrame, name: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh shared folder) and return the table read back."""
    spark = df.sparkSession
    path = path or new_table_dir(spark, name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)
