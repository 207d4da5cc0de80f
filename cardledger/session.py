"""Session settings and the shared working folder.

Jobs that write (tables, reports, checkpoints, models) put their files under
the folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage on a cluster. Only a local session may fall back to a fresh folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# dynamic partition overwrite keeps untouched periods when a period is
# replaced.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.session.timeZone": "UTC",
}


# Sizing for a large cluster, to pass at submit time or to ``configure(cluster=True)``:
# many initial shuffle partitions that adaptive execution coalesces to about
# 256 MB each, 256 MB input splits, and runtime broadcast of join sides whose
# measured size is under 64 MB (anything larger is sort-merge joined, with
# skewed partitions split).
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Apply the recommended runtime settings to an existing session (and the cluster sizing if asked)."""
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **(overrides or {})}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if a local session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="cardledger-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/cardledger/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet under the shared folder and read again.

    Joining rows to their own aggregate puts the aggregate between the join and
    its shuffle, and Spark then can't split a skewed key. Joined to a stored
    aggregate, both sides are plain shuffles and a hot key is split.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog identifier that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
