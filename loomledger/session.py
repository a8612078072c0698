"""Spark session settings used by the command line, tests and benchmarks.

Library jobs take any ``SparkSession``; they never create one themselves.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job expects: ANSI-safe casts are used throughout, times are
#: zone-less wall clock, and AQE re-plans joins and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "loomledger", extra: dict | None = None) -> SparkSession:
    """A local-mode session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    It must be on storage every executor can reach. Only a session whose
    driver and executors are one local process gets a folder of its own when
    none is named; on a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="loomledger-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")
