"""Topic envelopes: the rows a Kafka source yields, or a Parquet dump of them.

Every reader returns the same envelope shape, so operators do not care
whether messages come from a broker or from files landed by a producer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# A backlog is taken in micro-batches of at most so many files, or messages of a broker.
FILES_PER_TRIGGER = 500
OFFSETS_PER_TRIGGER = 20_000_000


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """A batch of envelopes stored as Parquet files."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def spread_by_position(df: DataFrame, partitions: int) -> DataFrame:
    """Hash-spread envelopes on their (partition, offset) position.

    Deterministic, unlike round-robin, so a retried task gets the same rows and
    Spark can reuse the shuffle when a plan reads the same input twice.
    """
    return df.repartition(partitions, "partition", "offset")


def spread_scan(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread a scan that yields fewer splits than ``min_partitions`` over that many tasks.

    JSON parsing is the costly step after the scan; a dump stored as a few
    large row groups would otherwise be parsed by a few cores. Large inputs
    already have enough splits and are returned unchanged, without a shuffle.
    """
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: leave the scan as it is
        return df
    return spread_by_position(df, min_partitions) if splits < min_partitions else df


def stream_dump(
    spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER, recursive: bool = False
) -> DataFrame:
    """Envelopes as a stream over Parquet files landing at ``path`` (a file or folder).

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch; ``recursive`` also picks up files in subfolders.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("latestFirst", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_stream_path(path))


def _as_stream_path(path: str) -> str:
    """The file source takes a plain path as a folder; a single file is given
    as a one-name glob, which matches exactly that file."""
    import os

    clean = path.rstrip("/")
    if os.path.isfile(clean):
        parent, name = clean.rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = OFFSETS_PER_TRIGGER,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Envelopes from a Kafka topic (needs the spark-sql-kafka package on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """A bounded batch read of a Kafka topic, earliest to latest offsets."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
