"""Message topics: Kafka when a broker is configured, otherwise a folder of topic tables.

A frame handed to a topic writer has ``topic`` and ``value`` columns (and
optionally ``key``).  With ``rowgate.kafka.bootstrap.servers`` set in the
session, rows go to Kafka through Spark's Kafka sink (the deployment must
ship ``spark-sql-kafka-0-10`` for its Spark version).  Without it, rows are
appended to ``<root>/topic=<name>/`` as Parquet, which keeps a dry run's
messages inspectable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_SERVERS_CONF = "rowgate.kafka.bootstrap.servers"


class KafkaTopics:
    """Publish ``topic, value[, key]`` rows with Spark's batch Kafka sink."""

    def __init__(self, servers: str, options: dict | None = None):
        self.servers = servers
        self.options = dict(options or {})

    def publish(self, messages: DataFrame) -> None:
        writer = messages.write.format("kafka").option("kafka.bootstrap.servers", self.servers)
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.save()


class FolderTopics:
    """Append ``topic, value[, key]`` rows to one Parquet folder per topic."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def publish(self, messages: DataFrame) -> None:
        cols = ["topic", "value"] + (["key"] if "key" in messages.columns else [])
        messages.select(*cols).write.mode("append").partitionBy("topic").parquet(self.root)

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        df = spark.read.parquet(self.root)
        return df if topic is None else df.filter(F.col("topic") == topic)


def topic_writer(spark: SparkSession, folder_root: str):
    """Kafka when the session names a broker, else a topic folder under ``folder_root``."""
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if servers:
        return KafkaTopics(servers)
    return FolderTopics(folder_root)
