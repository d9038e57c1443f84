"""Session settings and the shared work area for checkpoints and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Time buckets never depend on the session zone (see
# tillwave.functions.time), but UTC keeps printed timestamps readable.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tillwave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, landed topics and written tables live below it, so
    that they survive the loss of any executor. The library never invents a
    machine-local fallback: set ``spark.checkpoint.dir`` on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (for example an object store or HDFS path)")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root.

    Each run takes a new folder, so no run ever needs to clear an old one.
    """
    return f"{checkpoint_root(spark)}/tillwave/{job}-{uuid.uuid4().hex[:12]}"
