"""Streaming jobs built on ``foreachBatch``: rule lookups that re-read the
rules every micro-batch, fan-out to several sinks and printing; and Spark's own
event-time windows.

Every batch writes into folders named by its batch id and overwrites only
those, so re-running a batch after a failure never writes a row twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.joins import window_join
from rivulet.sinks.console import print_rows
from rivulet.streaming.ingest import write_batch
from rivulet.streaming.runner import state_partitions

BatchSink = Callable[[DataFrame, int], None]


def _start(df: DataFrame, each_batch, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    with state_partitions(df.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def watermarked_window_counts(
    stream: DataFrame, ts: str, size: str, delay: str = "500 milliseconds"
) -> DataFrame:
    """Spark's own event-time windows: rows per tumbling window under
    ``withWatermark(ts, delay)``, emitted in append mode once the watermark
    passes a window's end (``delay="0 seconds"`` follows the newest event
    time). Spark moves the watermark once per micro-batch, from the batch
    before, so a late row in the very next batch still counts; use
    :class:`rivulet.streaming.live.EventWindows` for the per-row rule."""
    from rivulet.operators.windows import event_time

    return (
        stream.withColumn("_et", event_time(ts))
        .withWatermark("_et", delay)
        .groupBy(F.window("_et", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    )


def lookup_per_batch(
    stream: DataFrame,
    lookup: Callable[[DataFrame], DataFrame],
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Applies ``lookup`` to every micro-batch and appends the result to
    ``root``. ``lookup`` reads its reference table itself, so changes to
    that table apply from the next batch on and never revise earlier
    output."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(lookup(batch), root, batch_id)

    return _start(stream, each_batch, checkpoint, trigger)


def fan_out(
    stream: DataFrame, sinks: Sequence[BatchSink], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Delivers every micro-batch to each sink. The batch is computed once
    (persisted) for all sinks; sinks must be idempotent per batch id."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, each_batch, checkpoint, trigger)


def print_stream(stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Prints every row of every micro-batch from the task that holds it."""
    return _start(stream, lambda batch, _id: print_rows(batch), checkpoint, trigger)


def join_windows(
    left: DataFrame, right: DataFrame, key: str, time: str, seconds: int, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends the pairs of two streams with equal ``key`` whose ``time`` falls
    in the same window to ``root/table``, with the columns of each side named
    ``left_`` and ``right_``. The streams have equal columns, among them ``seq``.

    Either stream may be ahead of the other by any time, so all events are kept,
    in ``root/events``. A micro-batch is joined with itself and with those
    earlier events that lie in the span of time which it covers; only these are
    read. Redelivered copies have the time of their event and are found there.
    """
    size = seconds * 1_000_000
    events = left.withColumn("side", F.lit("left")).unionByName(right.withColumn("side", F.lit("right")))
    schema = f"{', '.join(f'{name} {kind}' for name, kind in events.dtypes)}, batch bigint"

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        sides = [
            rows.where(F.col("side") == side).select(key, *(F.col(c).alias(f"{side}_{c}") for c in left.columns if c != key))
            for rows, side in ((a, "left"), (b, "right"))
        ]
        return window_join(*sides, key, f"left_{time}", f"right_{time}", f"{seconds} seconds")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(["side", "seq"]), f"{root}/events", batch_id)
        stored = batch.sparkSession.read.schema(schema).parquet(f"{root}/events")
        fresh = stored.where(F.col("batch") == batch_id).drop("batch")
        first, last = fresh.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
        found = pairs(fresh, fresh)
        if batch_id and first is not None:
            near = F.col(time).between(F.timestamp_micros(F.lit(first - size)), F.timestamp_micros(F.lit(last + size)))
            before = stored.where((F.col("batch") < batch_id) & near).drop("batch").dropDuplicates(["side", "seq"])
            fresh = fresh.join(before.select("side", "seq"), ["side", "seq"], "left_anti")
            found = pairs(fresh, fresh.unionByName(before)).unionByName(pairs(before, fresh))
        write_batch(found, f"{root}/table", batch_id)

    return _start(events, each_batch, checkpoint, trigger)
