"""Publishing incident lines to the topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.sinks.result_tables import RowTable

_WRITER_OPTIONS = {"topic", "includeHeaders"}


def check_publish_options(options: Mapping[str, str]) -> dict[str, str]:
    """Validate Kafka writer options before anything is published."""
    opts = dict(options)
    if not opts.get("kafka.bootstrap.servers"):
        raise ValueError("kafka.bootstrap.servers is required")
    if not opts.get("topic"):
        raise ValueError("a target topic is required")
    unknown = [k for k in opts if not k.startswith("kafka.") and k not in _WRITER_OPTIONS]
    if unknown:
        raise ValueError(f"unknown publish options: {sorted(unknown)}")
    return opts


def publish(records: DataFrame, options: Mapping[str, str]) -> None:
    """Publish (key, value) rows, one message each; needs the Spark Kafka connector.

    Each task sends its slice in order, so rows ordered by file and line
    (``ingest.ordered_topic_records``) keep their order within a task.
    """
    records.select("key", "value").write.format("kafka").options(**check_publish_options(options)).save()


def publish_stream(records: DataFrame, options: Mapping[str, str], checkpoint: str) -> StreamingQuery:
    """Publish a stream of (key, value) rows; the checkpoint records what was sent."""
    return (records.select("key", "value").writeStream.format("kafka")
            .options(**check_publish_options(options))
            .option("checkpointLocation", checkpoint).start())


class MessageArchive(RowTable):
    """Published messages kept as Parquet, each micro-batch once: a topic for where no broker is at hand."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "key binary, value binary")

    def publish(self, records: DataFrame, batch_id: int) -> None:
        self.deliver(records, batch_id)
