"""Event time, watermarks and late rows, replayed exactly on stored data.

A streaming engine advances its watermark as rows arrive: after a row, the
watermark is the greatest event time seen so far minus the tolerated
disorder. A row is late when its window has already closed, i.e. its window
end is at or before the watermark left by the rows that arrived before it.
On stored data the same rule is a running maximum over arrival order,
computed in two levels so no task holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import running
from rivulet.operators.windows import event_time


def with_watermark_replay(
    df: DataFrame, ts: str, order: str, size: str, delay_ms: int,
    initial_max: Column | None = None,
    distinct_on: str | None = None,
) -> DataFrame:
    """Adds ``window_start``, ``window_end`` (tumbling windows of ``size``
    over ``ts``), ``watermark`` (greatest ``ts`` among earlier rows in
    ``order``, minus ``delay_ms``; null for the first row) and ``late``.
    ``initial_max`` is the greatest ``ts`` seen before ``df`` (when ``df``
    continues a stream). Rows repeating ``distinct_on`` are copies and are
    kept once."""
    w = F.window(event_time(ts), size)
    staged = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    prior = running(
        staged, [], order, {"_m": ("max", event_time(ts))}, exclusive=True,
        distinct_on=distinct_on,
    )
    if initial_max is not None:
        prior = prior.withColumn("_m", F.greatest(F.col("_m"), initial_max))
    watermark = F.col("_m") - F.expr(f"INTERVAL {int(delay_ms)} MILLISECONDS")
    return (
        prior.withColumn("watermark", watermark)
        .withColumn(
            "late",
            F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)),
        )
        .drop("_m")
    )


def counted_windows(replayed: DataFrame, name: str = "events") -> DataFrame:
    """Rows per window among the rows that were not late."""
    return (
        replayed.where(~F.col("late"))
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias(name))
    )
