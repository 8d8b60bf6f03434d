"""Session defaults and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast switch from measured
# sizes) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fareflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Get or create a session with the library's defaults.

    On a cluster the launcher names ``spark.checkpoint.dir``; when it is unset
    (local runs and tests) a fresh scratch folder is taken.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and work tables.

    It is ``spark.checkpoint.dir``, or the context's checkpoint folder if one
    was set directly. Only a local-mode session without either (a laptop, a
    test) gets a fresh scratch folder; on a cluster a missing setting is an
    error, because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareflow-ckpt-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "work", f"{purpose}-{uuid.uuid4().hex[:12]}")
