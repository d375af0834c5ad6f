"""Publishing transactions to a topic: keyed JSON messages, for replays and downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Write (key, value) text messages to a Kafka topic from the executors."""
    writer = (messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
              .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_files(messages: DataFrame, folder: str) -> None:
    """Write (key, value) messages as Parquet message files with the topic's binary columns."""
    (messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
     .write.mode("errorifexists").parquet(folder))


def read_message_files(spark, folder: str) -> DataFrame:
    """Message files back as (key, value) text."""
    return spark.read.parquet(folder).selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
