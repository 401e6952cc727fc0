"""Spark session helpers.

``local_session`` builds a single-machine session for development and tests. On a
cluster, create the session with the cluster's own settings and pass it in; nothing in
the library depends on how the session was built.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "aevault",
) -> SparkSession:
    """A local session with AQE on, UTC time, no UI and small shuffle fan-out."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("AEVAULT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Surrogate keys checkpoint their positioned rows; let the cleaner remove those
        # files once the DataFrames that use them are gone.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Where none is set, a
    ``_checkpoints`` folder under the catalog's warehouse location is used, which on a
    cluster is shared storage like the tables themselves.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir() or shared_dir(spark)


def shared_dir(spark: SparkSession) -> str:
    """The folder that holds the checkpoint folders of all applications, the same for each of them."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints").rstrip("/")
