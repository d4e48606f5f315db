"""Jobs on live streams whose results depend on the order of arrival.

Each reads its tables as streams, runs until the available input is consumed
and returns all results, with those that are still open. ``out_dir``,
``trigger`` and ``max_files_per_trigger`` are as in
:mod:`rivulet.plans.streams`; with the same ``out_dir`` a job goes on where it
stopped. Event times are whole milliseconds unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.windows import event_time
from rivulet.session import configure, materialize, new_run_dir
from rivulet.sinks.keyed import BucketTable
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.live import (
    EventWindows,
    GlobalTrigger,
    IntervalJoin,
    RunningShare,
    Sessions,
    WindowTriggers,
)
from rivulet.streaming.ordered import OrderedJob, results, run_in_order
from rivulet.streaming.runner import finish

_SECOND = 1_000_000


def _run(
    spark: SparkSession, name: str, job: OrderedJob, streams: dict[str, DataFrame], out_dir: str | None, trigger: dict | None
) -> DataFrame:
    out = out_dir or new_run_dir(spark, name)
    finish(run_in_order(streams, job, f"{out}/{name}", f"{out}/{name}_checkpoint", trigger))
    return results(spark, job, f"{out}/{name}")


def _window(report: str, kind: Column, start: Column, n: Column) -> Column:
    """One of the 3 s windows that take a row, with what it adds to its value."""
    return F.struct(
        F.lit(report).alias("report"),
        kind.cast("string").alias("kind"),
        start.alias("start"),
        (start + 3 * _SECOND).alias("stop"),
        n.cast("long").alias("n"),
    )


def _whole(t: Column, seconds: int) -> Column:
    return t - F.pmod(t, F.lit(seconds * _SECOND))


def player_window_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Three reports on the player stream from one state: registrations per 3 s
    window, the same in windows that start every second, and events per kind
    and 3 s window. Each window drops events that come 500 ms after its end."""
    configure(spark)
    t, registered, named = F.col("t"), F.col("kind") == "registered", F.lit("registered")
    sliding = [_window("sliding", named, _whole(t, 1) - back * _SECOND, registered) for back in range(3)]
    windows = F.array(
        _window("tumbling", named, _whole(t, 3), registered), _window("kind", F.col("kind"), _whole(t, 3), F.lit(1)), *sliding
    )
    events = stream_table(spark, data_dir, "player_events", max_files_per_trigger).select(
        "seq", "kind", F.unix_micros(event_time("ts")).alias("t")
    )
    return _run(spark, "player_windows", EventWindows(windows), {"players": events}, out_dir, trigger)


def player_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    gap_us: str = "1000", longest_gap: int = 1000,
) -> DataFrame:
    """Registrations per session of all players together. ``gap_us``, an
    expression of the event's columns, is how long it keeps its session open."""
    configure(spark)
    events = stream_table(spark, data_dir, "player_events", max_files_per_trigger).select(
        "seq",
        F.unix_micros(event_time("ts")).alias("t"),
        F.expr(gap_us).cast("long").alias("gap"),
        (F.col("kind") == "registered").cast("long").alias("n"),
    )
    return _run(spark, "player_sessions", Sessions(longest_gap), {"players": events}, out_dir, trigger)


def live_view_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each cart event with the same user's views less than 2 s before or after
    it, from two live streams; times in microseconds."""
    configure(spark)
    carts, views = (
        stream_table(spark, data_dir, name, max_files_per_trigger).select("seq", F.col("user_id").alias("key"), F.unix_micros("ts").alias("t"))
        for name in ("cart_events", "catalog_views")
    )
    job = IntervalJoin("cart", "view")
    return _run(spark, "view_pairs", job, {"cart": carts, "view": views}, out_dir, trigger).select(
        F.col("left_seq").alias("cart_seq"),
        F.col("right_seq").alias("view_seq"),
        F.col("key").alias("user_id"),
        F.timestamp_micros("left_t").alias("cart_ts"),
        F.timestamp_micros("right_t").alias("view_ts"),
    )


def live_cart_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """After every event of the two shop streams, the cart events and views so
    far and the share of cart events."""
    configure(spark)
    streams = {
        source: stream_table(spark, data_dir, name, max_files_per_trigger).select("seq")
        for source, name in (("cart", "cart_events"), ("view", "catalog_views"))
    }
    return _run(spark, "cart_share", RunningShare("cart"), streams, out_dir, trigger).select(
        "seq", F.col("lefts").alias("carts"), F.col("others").alias("views"), "share"
    )


def live_count_triggers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Firings on event counts: at every fifth cart event of a 5 s window of
    arrival, with and without emptying it, and at every tenth player event."""
    configure(spark)
    out = out_dir or new_run_dir(spark, "count_triggers")
    carts = stream_table(spark, data_dir, "cart_events", max_files_per_trigger).select("seq", F.unix_micros("arrival_ts").alias("t"))
    players = stream_table(spark, data_dir, "player_events", max_files_per_trigger).select(
        "seq", (F.col("kind") == "registered").cast("long").alias("n")
    )
    fired = _run(spark, "window_triggers", WindowTriggers(), {"carts": carts}, out, trigger)
    return fired.unionByName(_run(spark, "global_trigger", GlobalTrigger(), {"players": players}, out, trigger))


def streamed_cart_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cart events per 3 s window as the live stream counts them, without those
    that come 500 ms after their window's end."""
    configure(spark)
    events = stream_table(spark, data_dir, "cart_events", max_files_per_trigger).select("seq", F.unix_micros(event_time("ts")).alias("t"))
    windows = F.array(_window("events", F.lit(None), _whole(F.col("t"), 3), F.lit(1)))
    return _run(spark, "cart_windows", EventWindows(windows), {"carts": events}, out_dir, trigger).select(
        "window_start", "window_end", F.col("value").alias("events")
    )


def cart_window_table(spark: SparkSession, out_dir: str) -> BucketTable:
    """The stored table of cart events per window, in buckets of a day."""
    day = F.floor(F.unix_micros("window_start") / (86_400 * _SECOND)).cast("long")
    return BucketTable(spark, f"{out_dir}/counts", "window_start timestamp, window_end timestamp, events long", day)


def corrected_cart_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Repairs the stored window counts of the live cart stream after late events.

    The stream's counts are put into the table ``out_dir/counts`` once. Then
    all events are counted anew, and the windows whose stored count is too low
    are corrected; only the days they lie in are rewritten. Returns these
    windows with both counts; a second run finds nothing to correct."""
    configure(spark)
    out = out_dir or new_run_dir(spark, "window_correction")
    table = cart_window_table(spark, out)
    streamed = materialize(streamed_cart_windows(spark, data_dir, out, trigger, max_files_per_trigger), "window_correction")

    def greatest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "window_end").agg(F.max("events").alias("events"))

    def lower(stored: DataFrame, counted: DataFrame) -> DataFrame:
        """Windows whose stored count is lower than the one in ``counted``."""
        now = stored.select("window_start", F.col("events").alias("streamed"))
        both = counted.join(now, "window_start", "left").withColumn("streamed", F.coalesce("streamed", F.lit(0)))
        return both.where("streamed < events")

    # A window only ever gains events, in the stream and by correction.
    table.merge(lower(table.read(), streamed), greatest)
    window = F.window(event_time("ts"), "3 seconds")
    events = read_table(spark, data_dir, "cart_events").select("seq", "ts").dropDuplicates(["seq"])
    counted = events.groupBy(window.start.alias("window_start"), window.end.alias("window_end")).agg(F.count("*").alias("events"))
    wrong = materialize(lower(table.read(), counted), "window_correction")
    table.merge(wrong, greatest)
    return wrong.select("window_start", "window_end", "streamed", F.col("events").alias("corrected"))


def _at(us: str) -> str:
    return f"timezone('UTC', make_timestamp({us}))"


_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_PLAYERS = f"""WITH e AS (SELECT DISTINCT seq, kind, epoch_ms(ts) * 1000 AS t FROM player_events),
m AS (SELECT *, max(t) OVER (ORDER BY seq {_BEFORE}) AS newest FROM e)"""

PLAYER_WINDOW_REPORTS_SQL = f"""{_PLAYERS},
w AS (
  SELECT 'tumbling' AS report, 'registered' AS kind, t // 3000000 * 3000000 AS s, CAST(kind = 'registered' AS BIGINT) AS n, newest FROM m
  UNION ALL SELECT 'kind', kind, t // 3000000 * 3000000, 1, newest FROM m
  UNION ALL SELECT 'sliding', 'registered', (t // 1000000 - back) * 1000000, CAST(kind = 'registered' AS BIGINT), newest
    FROM m, (SELECT unnest(range(3)) AS back))
SELECT report, kind, {_at('s')} AS window_start, {_at('s + 3000000')} AS window_end, CAST(sum(n) AS BIGINT) AS value
FROM w WHERE newest IS NULL OR s + 3000000 > newest - 500000 GROUP BY report, kind, s"""


def player_sessions_sql(gap_us: str = "1000") -> str:
    """Expected result of :func:`player_sessions`; the gap is an expression of ``seq``."""
    return f"""{_PLAYERS},
k AS (SELECT t, t + {gap_us} AS reach, kind FROM m WHERE newest IS NULL OR t + {gap_us} > newest - 500000),
o AS (SELECT *, max(reach) OVER (ORDER BY t, reach {_BEFORE}) AS prior FROM k),
s AS (SELECT *, count(*) FILTER (prior IS NULL OR t > prior) OVER (ORDER BY t, reach ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT {_at('min(t)')} AS session_start, {_at('max(reach)')} AS session_end, count(*) FILTER (kind = 'registered') AS registrations
FROM s GROUP BY session"""


PLAYER_SESSIONS_SQL = player_sessions_sql()

_SHOP = f"""WITH e AS (
  SELECT DISTINCT seq, user_id, ts, true AS cart FROM cart_events
  UNION ALL SELECT DISTINCT seq, user_id, ts, false FROM catalog_views),
m AS (SELECT *, max(ts) FILTER (cart) OVER (ORDER BY seq {_BEFORE}) AS c, max(ts) FILTER (NOT cart) OVER (ORDER BY seq {_BEFORE}) AS v FROM e)"""

LIVE_VIEW_PAIRS_SQL = f"""{_SHOP},
k AS (SELECT * FROM m WHERE user_id IS NOT NULL AND (c IS NULL OR v IS NULL OR ts >= least(c, v) - INTERVAL 500 MILLISECOND))
SELECT a.seq AS cart_seq, b.seq AS view_seq, a.user_id, a.ts AS cart_ts, b.ts AS view_ts
FROM k a JOIN k b ON a.cart AND NOT b.cart AND a.user_id = b.user_id
  AND b.ts > a.ts - INTERVAL 2 SECOND AND b.ts < a.ts + INTERVAL 2 SECOND"""

LIVE_CART_SHARE_SQL = f"""{_SHOP}, n AS (
  SELECT seq, count(*) FILTER (cart) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS carts,
    count(*) FILTER (NOT cart) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS views FROM m)
SELECT *, 100.0::DOUBLE * carts / (carts + views) AS share FROM n"""

LIVE_COUNT_TRIGGERS_SQL = f"""WITH c AS (
  SELECT seq, epoch_us(arrival_ts) // 5000000 * 5000000 AS s FROM (SELECT DISTINCT seq, arrival_ts FROM cart_events)),
w AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY seq) AS n FROM c),
p AS (SELECT seq, row_number() OVER (ORDER BY seq) AS n, count(*) FILTER (kind = 'registered') OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS r
  FROM (SELECT DISTINCT seq, kind FROM player_events))
SELECT 'window' AS trigger, seq, {_at('s')} AS window_start, n AS value FROM w WHERE n % 5 = 0
UNION ALL SELECT 'purging', seq, {_at('s')}, 5 FROM w WHERE n % 5 = 0
UNION ALL SELECT 'global', seq, NULL, r FROM p WHERE n % 10 = 0"""

CORRECTED_CART_WINDOWS_SQL = f"""WITH e AS (SELECT DISTINCT seq, epoch_ms(ts) * 1000 AS t FROM cart_events),
m AS (SELECT t // 3000000 * 3000000 AS s, max(t) OVER (ORDER BY seq {_BEFORE}) AS newest FROM e)
SELECT {_at('s')} AS window_start, {_at('s + 3000000')} AS window_end,
  count(*) FILTER (newest IS NULL OR s + 3000000 > newest - 500000) AS streamed, count(*) AS corrected
FROM m GROUP BY s HAVING streamed < corrected"""
