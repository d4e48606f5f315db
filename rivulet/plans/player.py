"""Jobs over game-server player events: windows, sessions and count triggers.

Each job takes ``(spark, data_dir)``, reads ``player_events`` from the folder,
keeps one row per event (``seq``) and returns a DataFrame. The SQL constants
state the same results in plain SQL over views named after the tables; the
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.render import window_line
from rivulet.functions.udf import CountIf, aggregate_groups, apply_to_groups, seqs_of_window
from rivulet.operators.dedup import distinct_events
from rivulet.operators.windows import (
    busiest_window,
    count_trigger_global,
    event_time,
    sessions,
    window_counts,
)
from rivulet.session import configure, materialize
from rivulet.sinks.console import print_rows
from rivulet.sources.tables import read_table



def registered() -> F.Column:
    """Rows of kind exactly ``registered``."""
    return F.col("kind") == F.lit("registered")


def player_events(spark: SparkSession, data_dir: str, only: Column | str = "true") -> DataFrame:
    """Player events, one row per event (redelivered copies dropped). Copies
    are equal, so the condition ``only`` is applied first, at the scan."""
    configure(spark)
    return distinct_events(read_table(spark, data_dir, "player_events").where(only))


def tumbling_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 3 s event-time window; windows holding only other
    kinds of event count 0."""
    return window_counts(
        player_events(spark, data_dir), "ts", "3 seconds",
        count_if=registered(), name="registrations",
    )


def tumbling_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts as an incremental aggregate, emitted without bounds."""
    return tumbling_count_if(spark, data_dir).select("registrations")


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All player events per 3 s event-time window."""
    return window_counts(player_events(spark, data_dir), "ts", "3 seconds")


def tumbling_count_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player events per kind and 3 s event-time window."""
    return window_counts(
        player_events(spark, data_dir), "ts", "3 seconds", keys=["kind"]
    )


def sliding_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 3 s window sliding by 1 s, zeros kept."""
    return window_counts(
        player_events(spark, data_dir), "ts", "3 seconds", "1 second",
        count_if=registered(), name="registrations",
    )


def sliding_count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 2 s window sliding by 1 s, filtered before
    windowing, so no zero counts."""
    regs = player_events(spark, data_dir, registered())
    return window_counts(
        regs, "ts", "2 seconds", "1 second", name="registrations"
    )


def session_count_if(
    spark: SparkSession, data_dir: str, gap: str = "1 millisecond"
) -> DataFrame:
    """Registrations per session over all player events (not per player)."""
    return sessions(
        player_events(spark, data_dir), "ts", gap, count_if=registered()
    )


def count_trigger_every_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every tenth event in arrival order, registrations since the start."""
    configure(spark)
    raw = read_table(spark, data_dir, "player_events")
    return count_trigger_global(raw, "seq", 10, registered(), distinct_on="seq")


def registrations_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration events narrowed to the registration record."""
    return (
        player_events(spark, data_dir, registered())
        .select("seq", "ts", "player_id", "username")
    )


def busiest_registration_window(
    spark: SparkSession, data_dir: str, show: bool = True
) -> DataFrame:
    """Prints every 2 s sliding window's registration count, then returns
    the busiest window (the latest on a tie)."""
    counts = sliding_count_filtered(spark, data_dir)
    if show:
        # Written once, then both printed and ranked from the table.
        counts = materialize(counts, "busiest_registration_window")
        print_rows(counts)
    return busiest_window(counts, "registrations")


def window_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 3 s window as report lines."""
    counts = tumbling_count_if(spark, data_dir)
    return counts.select(
        window_line("window_start", "window_end", "registrations").alias("line")
    )


def _with_window(events: DataFrame, size: str) -> DataFrame:
    w = F.window(event_time("ts"), size)
    return events.withColumn("window_start", w.start).withColumn("window_end", w.end)


def registrations_by_user_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 3 s window from a user aggregate (create, add,
    merge, result), combined per task before the shuffle."""
    events = _with_window(player_events(spark, data_dir), "3 seconds")
    return aggregate_groups(
        events.select("window_start", "window_end", "kind"),
        ["window_start", "window_end"],
        CountIf("kind", "registered"),
        "window_start timestamp, window_end timestamp",
        "registrations bigint",
    )


def window_function_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over each kind's 3 s window: it sees the key, the
    bounds and all of the window's events."""
    events = _with_window(player_events(spark, data_dir), "3 seconds")
    return apply_to_groups(
        events.select("kind", "window_start", "window_end", "seq"),
        ["kind", "window_start", "window_end"],
        seqs_of_window,
        "kind string, window_start timestamp, window_end timestamp, events bigint, seqs array<bigint>",
    )


def event_ms(ts: str) -> F.Column:
    """Event time as epoch milliseconds."""
    return F.unix_millis(event_time(ts))


# Expected results in SQL, over views named after the tables.

_EVENTS = "WITH e AS (SELECT DISTINCT * FROM player_events)"


def _ts(ms: str) -> str:
    return f"timezone('UTC', make_timestamp(({ms}) * 1000))"


TUMBLING_COUNT_IF_SQL = f"""{_EVENTS},
w AS (SELECT (epoch_ms(ts) // 3000) * 3000 AS ws, kind FROM e)
SELECT {_ts('ws')} AS window_start, {_ts('ws + 3000')} AS window_end,
       CAST(count(*) FILTER (WHERE kind = 'registered') AS BIGINT) AS registrations
FROM w GROUP BY ws"""

TUMBLING_AGGREGATE_SQL = f"""SELECT registrations FROM ({TUMBLING_COUNT_IF_SQL})"""

TUMBLING_COUNT_SQL = f"""{_EVENTS},
w AS (SELECT (epoch_ms(ts) // 3000) * 3000 AS ws FROM e)
SELECT {_ts('ws')} AS window_start, {_ts('ws + 3000')} AS window_end,
       CAST(count(*) AS BIGINT) AS events
FROM w GROUP BY ws"""

TUMBLING_COUNT_KEYED_SQL = f"""{_EVENTS},
w AS (SELECT kind, (epoch_ms(ts) // 3000) * 3000 AS ws FROM e)
SELECT kind, {_ts('ws')} AS window_start, {_ts('ws + 3000')} AS window_end,
       CAST(count(*) AS BIGINT) AS events
FROM w GROUP BY kind, ws"""

SLIDING_COUNT_IF_SQL = f"""{_EVENTS},
w AS (SELECT (epoch_ms(ts) // 1000) * 1000 - k * 1000 AS ws, kind
      FROM e CROSS JOIN range(0, 3) AS r(k))
SELECT {_ts('ws')} AS window_start, {_ts('ws + 3000')} AS window_end,
       CAST(count(*) FILTER (WHERE kind = 'registered') AS BIGINT) AS registrations
FROM w GROUP BY ws"""

SLIDING_COUNT_FILTERED_SQL = f"""{_EVENTS},
w AS (SELECT (epoch_ms(ts) // 1000) * 1000 - k * 1000 AS ws
      FROM e CROSS JOIN range(0, 2) AS r(k) WHERE kind = 'registered')
SELECT {_ts('ws')} AS window_start, {_ts('ws + 2000')} AS window_end,
       CAST(count(*) AS BIGINT) AS registrations
FROM w GROUP BY ws"""

BUSIEST_WINDOW_SQL = f"""SELECT * FROM ({SLIDING_COUNT_FILTERED_SQL})
ORDER BY registrations DESC, window_start DESC LIMIT 1"""

SESSION_COUNT_IF_SQL = f"""{_EVENTS},
t AS (SELECT epoch_ms(ts) AS t, kind FROM e),
s AS (SELECT t, kind,
        CASE WHEN max(t) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING
                               AND 1 PRECEDING) + 1 >= t THEN 0 ELSE 1 END AS st
      FROM t),
g AS (SELECT t, kind, sum(st) OVER (ORDER BY t, st DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT {_ts('min(t)')} AS session_start, {_ts('max(t) + 1')} AS session_end,
       CAST(count(*) FILTER (WHERE kind = 'registered') AS BIGINT) AS registrations
FROM g GROUP BY sid"""

COUNT_TRIGGER_GLOBAL_SQL = f"""{_EVENTS},
n AS (SELECT seq, row_number() OVER (ORDER BY seq) AS rn,
             sum(CASE WHEN kind = 'registered' THEN 1 ELSE 0 END)
               OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS regs
      FROM e)
SELECT CAST(rn // 10 AS BIGINT) AS firing, seq, CAST(regs AS BIGINT) AS registrations
FROM n WHERE rn % 10 = 0"""

WHOLE_WINDOW_SQL = f"""{_EVENTS},
w AS (SELECT kind, (epoch_ms(ts) // 3000) * 3000 AS ws, seq FROM e)
SELECT kind, {_ts('ws')} AS window_start, {_ts('ws + 3000')} AS window_end,
       CAST(count(*) AS BIGINT) AS events, list(seq ORDER BY seq) AS seqs
FROM w GROUP BY kind, ws"""

FILTER_KIND_SQL = """SELECT DISTINCT seq, ts, player_id, username
FROM player_events WHERE kind = 'registered'"""

WINDOW_LINES_SQL = f"""SELECT 'Window A [' || CAST(epoch_ms(window_start) AS VARCHAR) || ' - '
  || CAST(epoch_ms(window_end) AS VARCHAR) || '] ' || CAST(registrations AS VARCHAR) AS line
FROM ({TUMBLING_COUNT_IF_SQL})"""
