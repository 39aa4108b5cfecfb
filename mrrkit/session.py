"""Spark session settings and lineage cutting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the revenue jobs are written for: adaptive execution (runtime
# broadcast of small join sides, skew-join splitting, partition coalescing)
# and a UTC session zone for any date formatting.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(input_bytes: int, executor_cores: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan sizing for a cluster run over ``input_bytes`` of sources.

    Shuffles start with enough partitions for roughly ``target_partition_bytes``
    each, at least two per core, and adaptive execution coalesces them at run time to the same advisory size, so partitions fit in
    executor memory at any scale without hand tuning per job. Scan splits use
    the same size. Skewed shuffle partitions (a hot invoice, price or account)
    are split by the skew-join rule once they exceed five times the median.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(2 * executor_cores, by_size)
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
    }


def build_session(master: str = "local[*]", app_name: str = "mrrkit", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings. On a cluster, submit with your
    own master and leave ``master`` to spark-submit by passing ``None``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A cluster names a shared folder there. Only when it is unset, as in a
    local run, a fresh private folder is created and registered."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
    folder = tempfile.mkdtemp(prefix="mrrkit-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder, which survives
    the loss of the executors that computed it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def default_output_root(spark: SparkSession) -> str:
    """Where published tables go by default: a folder in the SQL warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "mrrkit") if "://" not in warehouse else warehouse.rstrip("/") + "/mrrkit"
