"""Topic sources and sinks.

Live topics are read and written through Spark's Kafka connector, which must
be on the classpath.  Captured topic records (Parquet files with the Kafka
source's columns) can be replayed as a stream through the file source, which
is how the jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from astroflux.operators.records import decode_records


def topic_list(topics: str) -> list[str]:
    """A comma-separated topic list as names."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def kafka_records(
    spark: SparkSession,
    brokers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a comma-separated set of topics on a broker list (raw records)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topic_list(topics)))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def subscribed(records: DataFrame, topics: str) -> DataFrame:
    """Only the records of the listed topics."""
    return records.where(F.col("topic").isin(topic_list(topics)))


def topic_stream(records: DataFrame, topics: str) -> DataFrame:
    """Records of the listed topics with key and value decoded to text."""
    return decode_records(subscribed(records, topics))


def lines_as_records(lines: DataFrame, topic: str, line_col: str = "value") -> DataFrame:
    """Lines as topic records to publish: NULL key, the line's UTF-8 bytes as value."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(line_col), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_to_kafka(
    lines: DataFrame, brokers: str, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Forward a stream of lines to a topic, batch by batch, unparsed."""
    writer = (
        lines_as_records(lines, topic)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def publish_to_folder(lines: DataFrame, path: str, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Forward a stream of lines as captured topic records (Parquet) to a folder."""
    writer = (
        lines_as_records(lines, topic)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()
