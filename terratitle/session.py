"""Spark session settings and shared work folders.

Jobs that cut lineage (iterative graph work) or keep state (streams, upserts,
rebuilt tables) need a folder every executor can reach.  The cluster names it
in ``spark.checkpoint.dir`` (or through ``SparkContext.setCheckpointDir``); the
library reads it from the session.  Only a local-mode session without one gets
a fresh private folder under the system temp directory, so tests and laptops
work unchanged while cluster runs never write to machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "terratitle", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _setting(spark: SparkSession) -> str | None:
    try:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        conf = None
    return conf or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def _configured_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or _setting(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, creating a private one only in local mode."""
    found = _configured_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    made = tempfile.mkdtemp(prefix="terratitle-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which one job over one input folder keeps its state from run to run.

    It lies in ``spark.checkpoint.dir`` itself: ``getCheckpointDir`` is a new subfolder in each application.
    """
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{(_setting(spark) or shared_dir(spark)).rstrip('/')}/terratitle/{job}/{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/terratitle/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
