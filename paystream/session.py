"""Session settings for running the jobs at scale.

The library never changes a session it is given; these helpers build one for
command-line runs and document the settings the jobs are designed around.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on at cluster scale.
SCALE_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join partitions,
    # and switch to broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Input splits of about 128 MB keep JSON parsing tasks in memory and in balance.
    "spark.sql.files.maxPartitionBytes": "128m",
    # Top-k per group is limited per task before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    # Streaming state for deduplication and per-user rules.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 128 * 1024 * 1024,
                           minimum: int = 8) -> int:
    """Initial shuffle partition count for an input size; AQE coalesces from there."""
    return max(minimum, -(-input_bytes // target_partition_bytes))


def build_session(app: str = "paystream", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
