"""Session construction and the shared scratch location for lineage cuts and streams."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Where a local session without spark.checkpoint.dir keeps its scratch folder once chosen.
LOCAL_SCRATCH_KEY = "targetflow.localScratchDir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "targetflow") -> SparkSession:
    """Return a session configured for the planning jobs.

    Adaptive execution stays on so that joins may switch to broadcast once
    runtime sizes are known, small shuffle partitions coalesce, and skewed
    partitions (one customer or pillar can hold a large share of rows) split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream progress and staged tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh temporary folder, which is then
    recorded in the session (``spark.checkpoint.dir`` itself cannot change
    while a session runs) so later calls agree.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    chosen = spark.conf.get(LOCAL_SCRATCH_KEY, None)
    if chosen:
        return chosen
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for checkpoints "
            "and stream progress before running on a cluster")
    folder = tempfile.mkdtemp(prefix="targetflow-")
    spark.conf.set(LOCAL_SCRATCH_KEY, folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{label}/{uuid.uuid4().hex}"


def _spark_context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared scratch root.

    A remote session checkpoints where the server's ``spark.checkpoint.dir``
    points, so only a local SparkContext without a directory gets one here.
    """
    root = scratch_root(spark)
    context = _spark_context(spark)
    if context is None:
        return root
    current = context.getCheckpointDir()
    if current:
        return current
    folder = root + "/rdd"
    context.setCheckpointDir(folder)
    return folder
