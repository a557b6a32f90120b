"""A SparkSession configured for the warehouse jobs, for scripts and tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "sluice") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session from the site's configuration instead;
    the jobs only need ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("SLUICE_DRIVER_MEMORY", "6g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
