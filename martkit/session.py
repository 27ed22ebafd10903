"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that write stage folders, keyed tables or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage. Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "martkit") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """Root folder for everything a job writes.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Without
    either, a local session gets a new temporary folder, which also becomes the
    checkpoint folder; a cluster session must name shared storage itself.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs on {master}")
    root = tempfile.mkdtemp(prefix="martkit-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the workspace."""
    return f"{workspace(spark)}/martkit-runs/{job}-{uuid.uuid4().hex[:12]}"
