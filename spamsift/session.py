"""Session helpers: a local session for tools and tests, and shared output folders.

Jobs that persist intermediate tables or cut lineage write under the folder the
cluster names in ``spark.checkpoint.dir``.  Where that is unset, a session whose
tasks all run in one process gets a fresh local folder; any other session fails.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs are tuned for.

    AQE coalesces and splits shuffle partitions at run time; skew-join handling
    splits hot partitions.  The UI is off: no web server is started.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("spamsift")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also registers it for ``checkpoint()``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A local session has one machine, so a fresh local folder is shared by all its tasks.
        folder = tempfile.mkdtemp(prefix="spamsift-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one written table."""
    return f"{shared_dir(spark)}/spamsift-tables/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return the reloaded frame.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``spamsift`` importable in the Python workers of a local session.

    Vectorized UDFs and ``mapInPandas`` functions refer to this package.  On a
    cluster the package is installed on the executors (or passed with
    ``--py-files``); in a local session it is zipped once and added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="spamsift-pkg-"), "spamsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
