"""Message-queue source: a topic read as a stream of queue rows.

The connector needs its package on the classpath and a reachable broker;
servers, topic and consumer group are parameters. Offline, a topic is a
folder of Parquet files in the same row layout, read with
:func:`stream_topic_folder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import QUEUE_MESSAGES


def read_topic(
    spark: SparkSession, servers: str, topic: str, group_id_prefix: str = "rivulet"
) -> DataFrame:
    """Stream of one topic from the earliest offset, keys left as they are
    (null when the producer sent none), no event-time watermark."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("groupIdPrefix", group_id_prefix)
        .load()
    )


def stream_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A stored topic (Parquet files in the queue's row layout) as a stream."""
    return spark.readStream.schema(QUEUE_MESSAGES).parquet(folder)
