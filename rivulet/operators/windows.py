"""Time windows, sessions and count triggers.

Tumbling and sliding windows are half-open ``[start, end)`` and aligned to the
epoch, as Spark's ``window`` function assigns them. A window without rows
emits nothing. Aggregations are grouped by the window, so Spark combines
partial counts map-side and shuffles one row per window and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import running
from rivulet.session import materialize


def event_time(ts: str | Column) -> Column:
    """Event time in whole milliseconds (sub-millisecond digits dropped)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("millisecond", col)


def _window(ts: str | Column, size: str, slide: str | None) -> Column:
    col = event_time(ts)
    return F.window(col, size, slide) if slide else F.window(col, size)


def window_counts(
    df: DataFrame,
    ts: str,
    size: str,
    slide: str | None = None,
    keys: Sequence[str] = (),
    count_if: Column | None = None,
    name: str = "events",
) -> DataFrame:
    """Rows per window (and key). With ``count_if`` the value counts only the
    rows meeting the condition, and windows holding only other rows give 0.

    Output: ``*keys, window_start, window_end, <name>``.
    """
    value = F.count(F.lit(1)) if count_if is None else F.count_if(count_if)
    return (
        df.groupBy(*keys, _window(ts, size, slide).alias("w"))
        .agg(value.alias(name))
        .select(
            *keys,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            name,
        )
    )


def busiest_window(counts: DataFrame, value: str) -> DataFrame:
    """The window with the highest ``value``; on a tie the latest start wins.

    Planned as a top-1 per partition followed by one merge of those rows.
    """
    return counts.orderBy(F.col(value).desc(), F.col("window_start").desc()).limit(1)


def sessions(
    df: DataFrame,
    ts: str,
    gap: str | Column = "1 millisecond",
    count_if: Column | None = None,
    chunk: str = "1 minute",
    name: str = "registrations",
) -> DataFrame:
    """Sessions over all rows together (no key).

    Sorted by time, a row joins the current session when its time is at most
    ``gap`` after the furthest reach (time + gap) of the earlier rows, else it
    starts a new session. A session spans ``[first time, max(time + gap))``.
    ``gap`` is an interval string or a per-row column of day-time intervals;
    it must be positive.

    See :func:`merge_intervals` for how this stays parallel.
    """
    gap_col = F.expr(f"INTERVAL {gap}") if isinstance(gap, str) else gap
    flag = F.lit(1) if count_if is None else F.when(count_if, 1).otherwise(0)
    covers = df.select(
        F.unix_micros(event_time(ts)).alias("t"),
        F.unix_micros(event_time(ts) + gap_col).alias("reach"),
        flag.cast("long").alias("n"),
    )
    return merge_intervals(covers, chunk).select(
        F.timestamp_micros("t").alias("session_start"), F.timestamp_micros("reach").alias("session_end"), F.col("n").alias(name)
    )


def merge_intervals(intervals: DataFrame, chunk: str = "1 minute") -> DataFrame:
    """Merge intervals ``t, reach`` (microseconds) that overlap or touch and sum
    their ``n``; one row per merged interval, with the same columns.

    Intervals of equal start are combined first; then the reach of all earlier
    ones is a running maximum, done in two levels over time chunks (``chunk``)
    so no single task sorts the whole table. The table of starts and the merged
    starts are written once to the shared folder, since each two-level pass
    reads its input twice.
    """
    per_time = materialize(intervals.groupBy("t").agg(F.max("reach").alias("reach"), F.sum("n").cast("long").alias("n")), "sessions")
    chunk_len = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {chunk}"))
    bucket = F.floor(F.col("t") / chunk_len).cast("long")
    prior = running(per_time, [], "t", {"prior_reach": ("max", F.col("reach"))}, exclusive=True, bucket=bucket)
    opens = F.col("prior_reach").isNull() | (F.col("t") > F.col("prior_reach"))
    starts = materialize(prior.withColumn("start_t", F.when(opens, F.col("t"))), "sessions")
    marked = running(starts, [], "t", {"session_t": ("max", F.col("start_t"))}, bucket=bucket)
    return marked.groupBy(F.col("session_t").alias("t")).agg(F.max("reach").alias("reach"), F.sum("n").alias("n"))


def count_trigger_global(
    df: DataFrame,
    order: str,
    every: int,
    count_if: Column,
    name: str = "registrations",
    distinct_on: str | None = None,
) -> DataFrame:
    """Fires at every ``every``-th row in ``order`` with the number of rows
    meeting ``count_if`` since the start; rows after the last full multiple
    fire nothing. Output: ``firing, <order>, <name>``. Rows repeating
    ``distinct_on`` are copies and count once."""
    flag = F.when(count_if, 1).otherwise(0)
    numbered = running(
        df.select(order, flag.alias("_flag")),
        [],
        order,
        {"_n": ("sum", F.lit(1)), name: ("sum", F.col("_flag"))},
        distinct_on=distinct_on,
    )
    return numbered.where(F.col("_n") % every == 0).select(
        (F.col("_n") / every).cast("long").alias("firing"), order, name
    )


def _numbered_in_window(
    df: DataFrame, ts: str, size: str, order: str, distinct_on: str | None
) -> DataFrame:
    """Each row's window and its number within the window in ``order``,
    from the two-level running count, so a window holding a large share of
    the rows is still numbered by many tasks."""
    w = _window(ts, size, None)
    staged = df.select(w.start.alias("window_start"), w.end.alias("window_end"), order)
    return running(
        staged, ["window_start", "window_end"], order, {"_rn": ("sum", F.lit(1).cast("long"))},
        distinct_on=distinct_on,
    )


def count_trigger_window(
    df: DataFrame, ts: str, size: str, order: str, every: int, distinct_on: str | None = None
) -> DataFrame:
    """Within each tumbling window, fires after every ``every``-th row (in
    ``order``) with the count so far; the remainder and the window end fire
    nothing. Rows repeating ``distinct_on`` are copies and count once."""
    numbered = _numbered_in_window(df, ts, size, order, distinct_on)
    return numbered.where(F.col("_rn") % every == 0).select(
        "window_start", "window_end", F.col("_rn").alias("fired_count")
    )


def count_trigger_purging(
    df: DataFrame, ts: str, size: str, order: str, every: int, distinct_on: str | None = None
) -> DataFrame:
    """Within each tumbling window, cuts rows (in ``order``) into consecutive
    chunks of ``every`` and fires once per complete chunk; an incomplete last
    chunk is dropped. Output: ``window_start, window_end, chunk, events,
    first_seq`` (the chunk's first ``order`` value). Rows repeating
    ``distinct_on`` are copies and count once."""
    numbered = _numbered_in_window(df, ts, size, order, distinct_on)
    chunk = (F.floor((F.col("_rn") - 1) / every) + 1).cast("long").alias("chunk")
    chunks = numbered.groupBy("window_start", "window_end", chunk).agg(
        F.count(F.lit(1)).alias("events"), F.min(order).alias("first_seq")
    )
    return chunks.where(F.col("events") == every).select(
        "window_start", "window_end", "chunk", "events", "first_seq"
    )
