"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Default window length and slide, as in the served detector.
WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "5 seconds"
#: Event-time watermark delay of the live job.
WATERMARK_DELAY = "1 minute"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, micro-batch outputs and lineage cuts are written
    below it, so they survive the loss of any executor. The setting is read
    from the session (or the SparkContext); a job never invents a local
    folder on its own.
    """
    ctx_dir = spark.sparkContext.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir and not ctx_dir:
        # DataFrame.checkpoint() writes to the context's folder; align it.
        spark.sparkContext.setCheckpointDir(conf_dir)
        ctx_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
