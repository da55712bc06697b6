"""Session helpers: UTC semantics and the shared folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def configure_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    * All times in the data are UTC, so dates and buckets are taken in UTC.
    * Exchange reuse is off: with adaptive execution on, a plan that reads the same
      windowed subplan twice (for example a self-union over a checkpointed grid and a
      Parquet scan) returned too few rows with reuse enabled in this Spark version. Jobs
      checkpoint what they read twice instead.
    * Java compiles no method of more than 8,000 bytes, and plans that parse many text cells
      generate longer ones. Such plans run operator by operator, in methods short enough.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application.

    Pandas UDFs and ``mapInPandas`` functions refer to package code, so executors need it
    the way ``spark-submit --py-files`` provides it. The package is zipped on the driver
    and handed to ``addPyFile``, which serves it to every executor, including ones that
    join later.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="metricwatch-pyfiles-"), "metricwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write reports, tables and stream checkpoints below it, so that every executor
    and a restarted driver see the same files. Only a session that runs in one process
    (master ``local``) gets a scratch folder when none is set.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="metricwatch-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def stage(df: DataFrame) -> DataFrame:
    """Write an intermediate table once to the shared folder and continue from the written copy.

    This cuts the lineage (a lost executor costs a re-read, not a recomputation) and lets
    later reads prune columns. Unlike ``DataFrame.checkpoint``, the plan runs only once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/metricwatch/_stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of ``job`` for one data folder, the same in every run: a restarted job goes on from what it finds there."""
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{jobs_root(spark)}/{job}/{digest}"


def jobs_root(spark: SparkSession) -> str:
    """Parent of all stable job folders. ``setCheckpointDir`` adds a folder of its own for each session, which is left out here."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return f"{(configured or shared_dir(spark)).rstrip('/')}/metricwatch"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/metricwatch/{job}/{uuid.uuid4().hex}"
