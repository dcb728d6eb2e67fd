"""Session-level helpers: where durable scratch data may live.

Jobs that must cut a long lineage, or must store progress that survives the
loss of an executor, write into the folder the cluster names in
``spark.checkpoint.dir`` (the reliable checkpoint directory). When a session
has none set, a folder under the session's warehouse directory is used, unless
that is a machine's own folder while the executors run on others.

Checkpoints that are no longer used are deleted by Spark itself if the session
starts with ``spark.cleaner.referenceTracking.cleanCheckpoints=true``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """The session's managed-table root (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """A folder that every executor reaches; raises on a cluster that names none."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named.rstrip("/")
    warehouse = warehouse_dir(spark)
    machine_local = warehouse.startswith(("/", "file:"))
    if machine_local and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{warehouse}/_scratch"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, choosing one only if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared scratch area."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe identifier that no earlier run can have used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
