"""Spark session helpers and the shared work folder.

Jobs that persist state (resumable tables, stream checkpoints, lineage cuts)
write below the folder named by ``spark.checkpoint.dir``. On a cluster that
setting names shared storage; it is only filled in here when it is unset,
which is the case for local runs and tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; a local session without one gets a private temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, job: str, *keys: str) -> str:
    """Stable folder for the persisted state of one job over one input.

    The folder name carries a digest of ``keys`` (normally the input folder),
    so reruns over the same input resume and different inputs never mix.
    """
    root = ensure_checkpoint_dir(spark)
    digest = hashlib.sha1("\x1f".join(keys).encode()).hexdigest()[:12]
    return os.path.join(_strip_scheme_dir(root), "tessera", f"{job}-{digest}")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names."""
    return _strip_scheme_dir(ensure_checkpoint_dir(spark))


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _strip_scheme_dir(root: str) -> str:
    # Spark returns the checkpoint folder with a unique child folder appended
    # by setCheckpointDir; keep the parent so every session shares job state.
    return root.rsplit("/", 1)[0] if "/" in root.rstrip("/") else root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage, so later plans and retries start there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
