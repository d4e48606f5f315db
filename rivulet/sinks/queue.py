"""Message-queue sink: rows in the queue's layout, written to a topic.

The queue connector needs its package on the classpath and a reachable
broker; both are deployment concerns, so servers and topics are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_queue_rows(df: DataFrame, topic: str, payload: str = "payload") -> DataFrame:
    """Keyless queue rows: ``topic``, ``key`` (null) and ``value`` (the
    payload's UTF-8 bytes)."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(payload), "UTF-8").alias("value"),
    )


def write_topic(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Batch write of queue rows to a topic (``topic`` overrides the rows'
    own topic column)."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def stream_to_topic(
    df: DataFrame, servers: str, topic: str, checkpoint: str
) -> StreamingQuery:
    """Streaming write of queue rows to a topic, committed with the
    checkpoint."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
