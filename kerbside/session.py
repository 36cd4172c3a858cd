"""Session settings the library relies on, and the shared work folder.

Times in the lake are naive local times, so the session time zone is pinned to
UTC: then ``hour(at)``, ``to_date(at)`` and file modification times all read
the same wall-clock values on every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every session running the library should carry.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles still fan out to several tasks: a write of many hour
    # partitions holding few rows is bound by files opened, not bytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "kerbside",
    extra: dict[str, str] | None = None,
    listing_parallelism: int = 32,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, pass the cluster's master, a shuffle partition count sized so
    a partition holds roughly 128 to 256 MB of shuffled data, and a
    ``listing_parallelism`` near the executor core count: the lake has one
    folder per hour, and Spark lists large folder sets with a job of up to that
    many tasks (its default of 10,000 tasks swamps a small cluster).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listing_parallelism))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the library depends on in an existing session.

    Also bounds the folder-listing job by the cluster's own parallelism when the
    session still has Spark's default (10,000 tasks, which for a lake of hour
    folders means one task per folder).
    """
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    if spark.conf.get(_LISTING, "10000") == "10000":
        spark.conf.set(_LISTING, str(max(8, 2 * spark.sparkContext.defaultParallelism)))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises if none is set: jobs that cut lineage or stage data must write to
    storage every executor can reach, never to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No checkpoint folder is set; set spark.checkpoint.dir to shared storage"
        )
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/kerbside-{purpose}-{uuid.uuid4().hex}"
