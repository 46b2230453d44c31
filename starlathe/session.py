"""Session settings shared by every job.

All calendar logic assumes a UTC session; every job calls :func:`use_utc` on the session it is
handed.  Output that must survive executor loss goes to the shared folder the cluster names in
``spark.checkpoint.dir``; :func:`work_dir` hands out a fresh subfolder of it per run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, so epoch decoding and calendar parts agree everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is taken and registered, as tests
    do; on a cluster the setting is required, because a machine-local folder would not be visible
    to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on {master}")
    local = tempfile.mkdtemp(prefix="starlathe-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/starlathe/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a shared folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def build_session(
    master: str = "local[*]",
    app: str = "starlathe",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE with skew handling and no web UI.  The number of
    shuffle partitions is Spark's own setting unless ``shuffle_partitions`` is given.

    ``checkpoint_dir`` names the shared folder for checkpoints and job outputs; it is a static
    setting, so it can only be given when the session is first built.  ``driver_memory`` sizes
    the driver's heap, which on a local master also holds every task; it too only takes effect
    when the session starts its JVM.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
