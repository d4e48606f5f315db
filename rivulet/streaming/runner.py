"""Running a streaming query over the data available now."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import ROCKSDB_PROVIDER


def use_rocksdb(spark: SparkSession) -> None:
    """Keep stream state in RocksDB: on disk, and as per-key processors need."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streams inside this block with ``n`` state partitions (default:
    the application's parallelism, i.e. its cores).

    A stream fixes its number of state partitions when it first starts (the
    session is cloned at start and the value is kept in the checkpoint), so
    the session's own shuffle setting is restored as soon as the block ends.
    Hundreds of state partitions for a stream that a few cores serve would
    make every micro-batch open hundreds of state stores.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def finish(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait until a query ends: an ``availableNow`` query when its input is
    consumed, a live one when it is stopped. Raises the query's failure, and
    with ``timeout_s`` a timeout error if it is still running by then."""
    if timeout_s is None:
        query.awaitTermination()
        return
    done = query.awaitTermination(timeout_s)
    if not done:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} still running")
    if query.exception() is not None:
        raise query.exception()


def to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    timeout_s: int | None = None,
) -> None:
    """Append a stream to a Parquet table until the available input is
    consumed. The file sink commits each micro-batch with the checkpoint."""
    with state_partitions(df.sparkSession):
        query = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .outputMode(output_mode)
            .trigger(availableNow=True)
            .start()
        )
    finish(query, timeout_s)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
