"""Message topic sinks. A message is a row with a single ``value`` column and no key."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tideline.sinks.base import BatchSink
from tideline.sources.tables import empty_table
from tideline.storage import Location

MESSAGE_SCHEMA = "value STRING"

# Kafka producer settings, such as {"security.protocol": "SASL_SSL"}.
ProducerConfig = Mapping[str, str] | None


class Topic(BatchSink):
    """A sink for streaming or static data. Delivery is at least once: replayed batches are resent."""

    @abstractmethod
    def publish(self, messages_df: DataFrame) -> None:
        """Publish every row of a static DataFrame."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.publish(batch_df)


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, brokers: str, topic: str, producer: ProducerConfig = None):
        settings = {"bootstrap.servers": brokers, **(producer or {})}
        self.options = {"topic": topic} | {
            f"kafka.{k}": value for k, value in settings.items()
        }

    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.select("value")
            .writeStream.format("kafka")
            .options(**self.options)
        )

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.select("value").write.format("kafka").options(**self.options).save()


class FolderTopic(Topic):
    """A topic backed by a directory of Parquet files, for use without a broker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.select("value").write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return empty_table(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


def open_topic(
    spark: SparkSession,
    brokers: str | None,
    topic: str,
    fallback_dir: str,
    producer: ProducerConfig = None,
) -> Topic:
    """Return a Kafka topic if ``brokers`` is set, otherwise a file-backed one in ``fallback_dir``."""
    if brokers:
        return KafkaTopic(brokers, topic, producer)
    return FolderTopic(spark, f"{fallback_dir}/{topic}")
