"""Spark session settings for the flow-failure jobs.

The jobs are plain DataFrame plans, so almost every setting here is about
letting Spark adapt at run time: adaptive query execution coalesces small
shuffle partitions, splits skewed ones (one customer can hold a large share of
all rows) and turns joins into broadcasts when a side proves small.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings applied by build_session; a cluster deployment passes its own
# master and may raise the shuffle partition count.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024 ** 2) -> dict:
    """Settings sized for a fact table of ``input_bytes`` on ``total_cores`` executor cores.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` each
    (so a task's share fits executor memory and spills rarely), with at least
    three tasks per core; adaptive execution then coalesces partitions that
    turn out small after partial aggregation and splits skewed ones.
    """
    partitions = max(3 * total_cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(total_cores),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(app_name: str = "flowlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables or cut lineage write below this folder, which a
    cluster points at shared storage. It is read from the session. Only a
    local-mode session without the setting (a test or a laptop run) gets a
    fresh scratch folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        value = tempfile.mkdtemp(prefix="flowlens-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """Folder for one job's output tables below the shared folder."""
    return f"{shared_dir(spark)}/flowlens/{name}"
