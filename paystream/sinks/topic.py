"""Publishing envelopes: to a folder split by partition, or to Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_folder(envelopes: DataFrame, path: str, compression: str = "gzip", mode: str = "append") -> None:
    """Write (key, value, partition) envelopes, one subfolder per topic partition."""
    envelopes.write.mode(mode).partitionBy("partition").option("compression", compression).parquet(path)


def publish_to_kafka(envelopes: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write envelopes to a Kafka topic, gzip-compressed (needs the spark-sql-kafka package).

    Without a column ``partition``, the topic deals the keys to its partitions.
    """
    w = (
        envelopes.select(*[c for c in ("key", "value", "partition") if c in envelopes.columns]).write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.compression.type", "gzip")
    )
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def stream_to_kafka(envelopes: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, output_mode: str = "append"):
    """Continuously publish a streaming DataFrame of (key, value) to Kafka."""
    return (
        envelopes.select("key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .start()
    )
