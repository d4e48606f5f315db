"""Validated, de-duplicated ingest of an event stream into a table.

Redelivered events repeat their row exactly, so the first row of each ``seq``
is kept. The state store remembers every ``seq`` seen: a watermark would bound
it, but Spark then drops every row that arrives behind the watermark, not only
copies. The keys live on disk (RocksDB), a few dozen bytes each.

Each micro-batch is written once to the clean table and once to the
quarantine, into folders named by batch id; a re-run of a batch after a
failure overwrites its own folders, so nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.streaming.runner import state_partitions, use_rocksdb


def dedup_stream(df: DataFrame, *key: str) -> DataFrame:
    """One row per event key (by default ``seq``) on a stream, whatever order
    the rows come in."""
    use_rocksdb(df.sparkSession)
    return df.dropDuplicates([*(key or ("seq",))])


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark, root: str, schema=None) -> DataFrame:
    """All committed batch folders of a table written by :func:`write_batch`."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root).drop("batch")


def ingest(
    stream: DataFrame,
    valid: Column,
    table: str,
    quarantine: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest: de-duplicate, split rows by ``valid`` (null counts
    as invalid), write valid rows (through ``shape``) to ``table`` and the
    others to ``quarantine``. ``trigger`` defaults to ``availableNow``."""
    checked = dedup_stream(stream).withColumn(
        "_valid", F.coalesce(valid, F.lit(False))
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(shape(batch.where("_valid").drop("_valid")), table, batch_id)
            write_batch(batch.where(~F.col("_valid")).drop("_valid"), quarantine, batch_id)
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    with state_partitions(stream.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()
