"""Jobs over shop events: cart changes (``cart_events``) and product views
(``catalog_views``).

Each job takes ``(spark, data_dir)``, keeps one row per event (``seq``) and
returns a DataFrame. ``user_id`` is compared exactly as stored; jobs keyed
by user leave out rows without one. The SQL constants state the same
results over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.render import (
    alert_line,
    cart_record,
    history_line,
    join_line,
)
from rivulet.functions.udf import KindCounter, UnitsTableFunction, fold_keyed
from rivulet.operators.dedup import distinct_events
from rivulet.operators.event_time import counted_windows, with_watermark_replay
from rivulet.operators.joins import interval_join, rules_in_force, running_share, window_join
from rivulet.operators.running import (
    overflow_buffer_contents,
    overflow_buffer_sizes,
    running_count,
    running_history,
    running_kind_counts,
    running_total,
    ttl_buffer,
    ttl_overflow_buffer,
)
from rivulet.operators.transforms import (
    expand_units,
    partition_by_java_hash,
    partition_by_key,
    route,
)
from rivulet.operators.windows import (
    count_trigger_purging,
    count_trigger_window,
    event_time,
    window_counts,
)
from rivulet.session import configure, expect_wide_rows, new_run_dir
from rivulet.sources.tables import read_table

SIDE_USER = "mira.vale.7"
TTL_US = 20_000_000
BUFFER_LIMIT = 10


def cart_events(spark: SparkSession, data_dir: str, only: Column | str = "true") -> DataFrame:
    """Cart events, one row per event (redelivered copies dropped). Copies
    are equal, so the condition ``only`` is applied first, at the scan."""
    configure(spark)
    return distinct_events(read_table(spark, data_dir, "cart_events").where(only))


def catalog_views(spark: SparkSession, data_dir: str, only: Column | str = "true") -> DataFrame:
    """Product views that meet ``only``, one row per event."""
    configure(spark)
    return distinct_events(read_table(spark, data_dir, "catalog_views").where(only))


def user_cart_events(spark: SparkSession, data_dir: str, only: Column | str = "true") -> DataFrame:
    """Cart events that carry a user and meet ``only``."""
    only = F.expr(only) if isinstance(only, str) else only
    return cart_events(spark, data_dir, F.col("user_id").isNotNull() & only)


def raw_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events as stored, redelivered copies included; for operators
    that drop copies themselves inside their own shuffle."""
    configure(spark)
    return read_table(spark, data_dir, "cart_events")


# Running state per key -----------------------------------------------------


def sku_running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 64-bit total of quantity per SKU, all kinds, null as 0."""
    events = raw_cart_events(spark, data_dir).select("seq", "sku", "user_id", "quantity")
    return running_total(
        events, "sku", "seq", F.col("quantity"), "running_quantity", distinct_on="seq"
    ).select(
        "seq", "sku", "user_id", "running_quantity"
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, the seq values of the user's events so far."""
    expect_wide_rows(spark)
    events = user_cart_events(spark, data_dir).select("seq", "user_id")
    return running_history(events, "user_id", "seq")


def user_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, the user's count of each kind seen so far."""
    events = user_cart_events(spark, data_dir).select("seq", "user_id", "kind")
    return running_kind_counts(events, "user_id", "seq", "kind").select(
        "seq", "user_id", "kind_counts"
    )


def overflow_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each user's buffer that empties when it passes ten entries."""
    events = raw_cart_events(spark, data_dir).where(F.col("user_id").isNotNull())
    counted = running_count(events.select("seq", "user_id"), "user_id", "seq", "_n", distinct_on="seq")
    return counted.select(
        "seq", "user_id", overflow_buffer_sizes(F.col("_n"), BUFFER_LIMIT).alias("buffer_size")
    )


def overflow_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's user buffer (emptied past ten entries) as a line of
    record texts."""
    events = raw_cart_events(spark, data_dir).where(F.col("user_id").isNotNull())
    counted = running_count(events, "user_id", "seq", "_n", distinct_on="seq")
    buffers = overflow_buffer_contents(
        counted, "user_id", "seq", "_n", cart_record(), BUFFER_LIMIT, "_records"
    )
    return buffers.select("seq", history_line("user_id", "_records").alias("line"))


def recent_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's user buffer of events that arrived less than 20 s ago."""
    events = user_cart_events(spark, data_dir).select("seq", "user_id", "arrival_ts")
    out = ttl_buffer(events, "user_id", "seq", "arrival_ts", TTL_US)
    return out.select(
        "seq", "user_id", F.size("buffer_seqs").alias("buffer_size"), "buffer_seqs"
    )


def expiring_overflow_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's user buffer with 20 s expiry and clearing past ten."""
    events = user_cart_events(spark, data_dir).select("seq", "user_id", "arrival_ts")
    return ttl_overflow_buffer(
        events, "user_id", "seq", "arrival_ts", TTL_US, BUFFER_LIMIT
    ).select("seq", "user_id", "buffer_size", "buffer_seqs")


def high_quantity_adds(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """For each add above ``threshold`` units, the user's count of such adds
    so far."""
    adds = raw_cart_events(spark, data_dir).where(
        F.col("user_id").isNotNull() & (F.col("kind") == "add") & (F.col("quantity") > threshold)
    )
    return running_count(
        adds.select("seq", "user_id"), "user_id", "seq", "high_adds", distinct_on="seq"
    )


def sku_kind_counts_by_step_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU kind counts from a user step function run over each SKU's
    events in arrival order."""
    events = cart_events(spark, data_dir).select("seq", "sku", "kind")
    return fold_keyed(
        events, "sku", "seq", KindCounter("sku"),
        "seq bigint, sku string, kind_counts map<string,bigint>",
    )


# Windows and triggers -------------------------------------------------------


def arrival_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events per 3 s of arrival (processing) time."""
    return window_counts(cart_events(spark, data_dir), "arrival_ts", "3 seconds")


def arrival_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each 5 s arrival-time window, fire at every fifth event."""
    return count_trigger_window(
        raw_cart_events(spark, data_dir), "arrival_ts", "5 seconds", "seq", 5, distinct_on="seq"
    )


def arrival_purging_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each 5 s arrival-time window, one firing per complete chunk of
    five events."""
    return count_trigger_purging(
        raw_cart_events(spark, data_dir), "arrival_ts", "5 seconds", "seq", 5, distinct_on="seq"
    )


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's time in whole milliseconds, also as epoch milliseconds."""
    return cart_events(spark, data_dir).select(
        "seq",
        event_time("ts").alias("event_time"),
        F.unix_millis(event_time("ts")).alias("event_ms"),
    )


def watermark_replay(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    """Cart events with their 3 s window, the watermark left by earlier
    events and whether they are late."""
    events = raw_cart_events(spark, data_dir).select("seq", "ts")
    return with_watermark_replay(events, "ts", "seq", "3 seconds", delay_ms, distinct_on="seq")


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events a 500 ms watermark on 3 s windows drops as late."""
    replayed = watermark_replay(spark, data_dir, 500)
    return replayed.where("late").select("seq", "ts", "window_start", "watermark")


def late_rows_job(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Writes the late events to a quarantine table (in the shared folder by
    default) and returns the table."""
    path = quarantine or f"{new_run_dir(spark, 'late_cart_rows')}/quarantine"
    late_rows(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def on_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 3 s event-time window, without rows a 500 ms watermark
    drops as late."""
    return counted_windows(watermark_replay(spark, data_dir, 500)).select(
        "window_start", "window_end", "events"
    )


def ascending_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 3 s window when the watermark is the newest event time."""
    return counted_windows(watermark_replay(spark, data_dir, 0)).select(
        "window_start", "window_end", "events"
    )


# Routing, layout and expansion ----------------------------------------------


def user_routes(spark: SparkSession, data_dir: str, user: str = SIDE_USER) -> DataFrame:
    """``side`` for one user's events (exact match), ``main`` for the rest."""
    return cart_events(spark, data_dir).select(
        "seq", route(F.col("user_id") == F.lit(user)).alias("route")
    )


def split_user_job(spark: SparkSession, data_dir: str, user: str = SIDE_USER) -> DataFrame:
    """Writes the main and side events to two outputs (``route=main`` and
    ``route=side`` under one folder, in a single pass) and returns both."""
    run_dir = new_run_dir(spark, "split_user")
    routed = cart_events(spark, data_dir).withColumn(
        "route", route(F.col("user_id") == F.lit(user))
    )
    routed.write.partitionBy("route").parquet(f"{run_dir}/routes")
    return spark.read.parquet(f"{run_dir}/routes").select("seq", "route")


def java_hash_partitions(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Events placed in partition ``String.hashCode(user_id) mod n``."""
    events = user_cart_events(spark, data_dir).select("seq", "user_id")
    return partition_by_java_hash(events, "user_id", partitions).select(
        "seq", "user_id", "user_hash", "partition"
    )


def user_colocated(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Events laid out so each user's events share one partition."""
    events = cart_events(spark, data_dir).select("seq", "user_id")
    return partition_by_key(events, "user_id", partitions).select("seq", "user_id", "part")


def units_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit of each add."""
    adds = cart_events(spark, data_dir, "kind = 'add'")
    return expand_units(adds, "quantity", "seq", "user_id", "sku").select(
        "seq", "unit", "user_id", "sku"
    )


def units_by_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units of each add, from a Python table function with per-task
    set-up and tear-down that is given the table in batches."""
    events = cart_events(spark, data_dir, "kind = 'add'")
    return UnitsTableFunction(events.select("seq", "kind", "sku", "quantity").asTable())


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's record text."""
    return cart_events(spark, data_dir).select("seq", cart_record().alias("line"))


# Two inputs -----------------------------------------------------------------


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and catalog events in one shape, every row kept (redeliveries
    included)."""
    configure(spark)
    carts = read_table(spark, data_dir, "cart_events").select(
        "seq", "kind", "user_id", "ts", F.col("sku").alias("item")
    )
    views = read_table(spark, data_dir, "catalog_views").select(
        "seq", "kind", "user_id", "ts", F.col("product_id").alias("item")
    )
    return carts.unionByName(views)


def cart_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every cart or catalog event, the share of cart events so far."""
    views = read_table(spark, data_dir, "catalog_views")
    return running_share(
        raw_cart_events(spark, data_dir), views, "seq", "cart", "view", distinct_on="seq"
    )


def same_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart/view pairs of a user arriving in the same 5 s window."""
    carts = user_cart_events(spark, data_dir).select(
        F.col("seq").alias("cart_seq"), "user_id", "arrival_ts"
    )
    views = catalog_views(spark, data_dir, "user_id IS NOT NULL").select(
        F.col("seq").alias("view_seq"), "user_id", F.col("arrival_ts").alias("view_arrival")
    )
    return window_join(carts, views, "user_id", "arrival_ts", "view_arrival", "5 seconds").select(
        "cart_seq", "view_seq", "user_id", "window_start", "window_end"
    )


def near_view_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cart event paired with the user's views less than 2 s away."""
    carts = user_cart_events(spark, data_dir).select(
        F.col("seq").alias("cart_seq"), "user_id", F.col("ts").alias("cart_ts"), "sku"
    )
    views = catalog_views(spark, data_dir, "user_id IS NOT NULL").select(
        F.col("seq").alias("view_seq"), "user_id", F.col("ts").alias("view_ts"), "product_id"
    )
    return interval_join(carts, views, "user_id", "cart_ts", "view_ts", "2 seconds").select(
        "cart_seq", "view_seq", "user_id", "cart_ts", "view_ts", "sku", "product_id"
    )


def near_view_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-view pairs as sentences."""
    return near_view_pairs(spark, data_dir).select(
        "cart_seq", "view_seq", join_line("user_id", "view_ts", "cart_ts").alias("line")
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds whose quantity is strictly above the rule in force at their
    time (0 before the first rule)."""
    adds = user_cart_events(spark, data_dir, "kind = 'add' AND quantity IS NOT NULL").select(
        "seq", "user_id", "quantity", "sku", "ts"
    )
    rules = read_table(spark, data_dir, "threshold_rules")
    return (
        rules_in_force(adds, rules, "ts", "effective_ts", "threshold", F.lit(0))
        .where(F.col("quantity") > F.col("threshold"))
        .select("seq", "user_id", "quantity", "sku", "threshold")
    )


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold alerts as sentences."""
    return threshold_alerts(spark, data_dir).select(
        "seq", alert_line("user_id", "quantity", "sku", "threshold").alias("line")
    )


# Expected results in SQL, over views named after the tables.

_CARTS = "WITH e AS (SELECT DISTINCT * FROM cart_events)"
_USER_CARTS = "WITH e AS (SELECT DISTINCT * FROM cart_events WHERE user_id IS NOT NULL)"


def _ts(us: str) -> str:
    return f"timezone('UTC', make_timestamp({us}))"


def _iso(ts: str) -> str:
    """ISO-8601 UTC text of a timestamp, like Java's Instant.toString."""
    us = f"epoch_us({ts})"
    frac = (
        f"CASE WHEN {us} % 1000000 = 0 THEN '' "
        f"WHEN {us} % 1000 = 0 THEN '.' || lpad(CAST(({us} % 1000000) // 1000 AS VARCHAR), 3, '0') "
        f"ELSE '.' || lpad(CAST({us} % 1000000 AS VARCHAR), 6, '0') END"
    )
    return f"(strftime(make_timestamp({us}), '%Y-%m-%dT%H:%M:%S') || {frac} || 'Z')"


def _record(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    q = "''"
    return (
        f"('ShoppingCartEvent{{userId={q}' || coalesce({p}user_id, 'null') "
        f"|| '{q}, time=' || {_iso(p + 'ts')} "
        f"|| ', sku={q}' || coalesce({p}sku, 'null') "
        f"|| '{q}, quantity=' || coalesce(CAST({p}quantity AS VARCHAR), 'null') || '}}')"
    )


RUNNING_QUANTITY_SQL = f"""{_CARTS}
SELECT seq, sku, user_id,
  CAST(sum(coalesce(quantity, 0)) OVER (PARTITION BY sku ORDER BY seq
       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_quantity
FROM e"""

RUNNING_HISTORY_SQL = f"""{_USER_CARTS}
SELECT seq, user_id,
  list(seq) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS history
FROM e"""

RUNNING_KIND_COUNTS_SQL = f"""{_USER_CARTS},
k AS (SELECT DISTINCT user_id, kind FROM e),
x AS (SELECT r.seq, r.user_id, k.kind AS k,
        sum(CASE WHEN r.kind = k.kind THEN 1 ELSE 0 END) OVER (
          PARTITION BY r.user_id, k.kind ORDER BY r.seq ROWS UNBOUNDED PRECEDING) AS c
      FROM e r JOIN k ON r.user_id = k.user_id)
SELECT seq, user_id, map(list(k ORDER BY k), list(CAST(c AS BIGINT) ORDER BY k)) AS kind_counts
FROM x WHERE c > 0 GROUP BY seq, user_id"""

BUFFER_CLEAR_SQL = f"""{_USER_CARTS}
SELECT seq, user_id,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY seq) % 11 AS INTEGER) AS buffer_size
FROM e"""

BUFFER_TTL_SQL = f"""{_USER_CARTS}
SELECT r.seq, r.user_id, CAST(count(*) AS INTEGER) AS buffer_size,
  list(b.seq ORDER BY b.seq) AS buffer_seqs
FROM e r JOIN e b ON b.user_id = r.user_id AND b.seq <= r.seq
  AND b.arrival_ts > r.arrival_ts - INTERVAL 20 SECOND
GROUP BY r.seq, r.user_id"""

HISTORY_LINES_SQL = f"""{_USER_CARTS},
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM e),
c AS (SELECT *, (rn - 1) // 11 AS cyc, {_record()} AS rec FROM n)
SELECT seq, 'User ' || user_id || ' - [' ||
  CASE WHEN rn % 11 = 0 THEN '' ELSE array_to_string(
    list(rec) OVER (PARTITION BY user_id, cyc ORDER BY seq ROWS UNBOUNDED PRECEDING), ', ')
  END || ']' AS line
FROM c"""

HIGH_QUANTITY_SQL = f"""{_USER_CARTS}
SELECT seq, user_id,
  CAST(count(*) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS high_adds
FROM e WHERE kind = 'add' AND quantity > 5"""

KEYED_PROCESS_SQL = f"""{_CARTS},
k AS (SELECT DISTINCT sku, kind FROM e),
x AS (SELECT r.seq, r.sku, k.kind AS k,
        sum(CASE WHEN r.kind = k.kind THEN 1 ELSE 0 END) OVER (
          PARTITION BY r.sku, k.kind ORDER BY r.seq ROWS UNBOUNDED PRECEDING) AS c
      FROM e r JOIN k ON r.sku = k.sku)
SELECT seq, sku, map(list(k ORDER BY k), list(CAST(c AS BIGINT) ORDER BY k)) AS kind_counts
FROM x WHERE c > 0 GROUP BY seq, sku"""

PROCESSING_TIME_COUNT_SQL = f"""{_CARTS},
w AS (SELECT (epoch_us(arrival_ts) // 3000000) * 3000000 AS ws FROM e)
SELECT {_ts('ws')} AS window_start, {_ts('ws + 3000000')} AS window_end,
  CAST(count(*) AS BIGINT) AS events
FROM w GROUP BY ws"""

_ARRIVAL_RANKS = f"""{_CARTS},
w AS (SELECT seq, (epoch_us(arrival_ts) // 5000000) * 5000000 AS ws FROM e),
n AS (SELECT seq, ws, row_number() OVER (PARTITION BY ws ORDER BY seq) AS rn,
        lag(seq, 4) OVER (PARTITION BY ws ORDER BY seq) AS first_seq FROM w)"""

COUNT_TRIGGER_WINDOW_SQL = f"""{_ARRIVAL_RANKS}
SELECT {_ts('ws')} AS window_start, {_ts('ws + 5000000')} AS window_end,
  CAST(rn AS BIGINT) AS fired_count
FROM n WHERE rn % 5 = 0"""

COUNT_TRIGGER_PURGING_SQL = f"""{_ARRIVAL_RANKS}
SELECT {_ts('ws')} AS window_start, {_ts('ws + 5000000')} AS window_end,
  CAST(rn // 5 AS BIGINT) AS chunk, CAST(5 AS BIGINT) AS events, first_seq
FROM n WHERE rn % 5 = 0"""

ASSIGN_EVENT_TIME_SQL = f"""{_CARTS}
SELECT seq, {_ts('epoch_ms(ts) * 1000')} AS event_time, epoch_ms(ts) AS event_ms FROM e"""

_REPLAY = f"""{_CARTS},
m AS (SELECT seq, ts, epoch_ms(ts) AS t, (epoch_ms(ts) // 3000) * 3000 AS ws,
        max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING) AS mx
      FROM e)"""

LATE_ROWS_SQL = f"""{_REPLAY}
SELECT seq, ts, {_ts('ws * 1000')} AS window_start, {_ts('(mx - 500) * 1000')} AS watermark
FROM m WHERE ws + 3000 <= mx - 500"""

ON_TIME_COUNTS_SQL = f"""{_REPLAY}
SELECT {_ts('ws * 1000')} AS window_start, {_ts('(ws + 3000) * 1000')} AS window_end,
  CAST(count(*) AS BIGINT) AS events
FROM m WHERE mx IS NULL OR ws + 3000 > mx - 500 GROUP BY ws"""

ASCENDING_COUNTS_SQL = f"""{_REPLAY}
SELECT {_ts('ws * 1000')} AS window_start, {_ts('(ws + 3000) * 1000')} AS window_end,
  CAST(count(*) AS BIGINT) AS events
FROM m WHERE mx IS NULL OR ws + 3000 > mx GROUP BY ws"""

SPLIT_USER_SQL = f"""{_CARTS}
SELECT seq, CASE WHEN user_id = 'mira.vale.7' THEN 'side' ELSE 'main' END AS route FROM e"""

UNITS_SQL = f"""{_CARTS}
SELECT seq, CAST(u AS INTEGER) AS unit, user_id, sku
FROM e, LATERAL (SELECT unnest(range(0, quantity)) AS u)
WHERE kind = 'add' AND quantity > 0"""

UNITS_TABLE_FUNCTION_SQL = f"""SELECT seq, unit, sku FROM ({UNITS_SQL})"""

RECORD_LINES_SQL = f"""{_CARTS}
SELECT seq, {_record()} AS line FROM e"""

UNION_ALL_SQL = """SELECT seq, kind, user_id, ts, sku AS item FROM cart_events
UNION ALL SELECT seq, kind, user_id, ts, product_id AS item FROM catalog_views"""

CART_SHARE_SQL = """WITH u AS (
  SELECT DISTINCT seq, 'cart' AS source FROM cart_events
  UNION ALL SELECT DISTINCT seq, 'view' AS source FROM catalog_views)
SELECT seq, source,
  CAST(100.0 * sum(CASE WHEN source = 'cart' THEN 1 ELSE 0 END) OVER (ORDER BY seq
    ROWS UNBOUNDED PRECEDING) AS DOUBLE) / row_number() OVER (ORDER BY seq) AS share
FROM u"""

WINDOW_JOIN_SQL = f"""WITH c AS (SELECT DISTINCT * FROM cart_events WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM catalog_views WHERE user_id IS NOT NULL)
SELECT c.seq AS cart_seq, v.seq AS view_seq, c.user_id,
  {_ts('(epoch_us(c.arrival_ts) // 5000000) * 5000000')} AS window_start,
  {_ts('(epoch_us(c.arrival_ts) // 5000000) * 5000000 + 5000000')} AS window_end
FROM c JOIN v ON c.user_id = v.user_id
  AND epoch_us(c.arrival_ts) // 5000000 = epoch_us(v.arrival_ts) // 5000000"""

INTERVAL_JOIN_SQL = """WITH c AS (SELECT DISTINCT * FROM cart_events WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM catalog_views WHERE user_id IS NOT NULL)
SELECT c.seq AS cart_seq, v.seq AS view_seq, c.user_id, c.ts AS cart_ts, v.ts AS view_ts,
  c.sku, v.product_id
FROM c JOIN v ON c.user_id = v.user_id
  AND v.ts > c.ts - INTERVAL 2 SECOND AND v.ts < c.ts + INTERVAL 2 SECOND"""

JOIN_LINES_SQL = f"""SELECT cart_seq, view_seq,
  'User ' || user_id || ' browsed at ' || {_iso('view_ts')} || ' and bought at '
  || {_iso('cart_ts')} AS line
FROM ({INTERVAL_JOIN_SQL})"""

THRESHOLD_ALERTS_SQL = """WITH e AS (SELECT DISTINCT * FROM cart_events
  WHERE user_id IS NOT NULL AND kind = 'add' AND quantity IS NOT NULL),
r AS (SELECT effective_ts, arg_max(threshold, seq) AS threshold
      FROM threshold_rules GROUP BY effective_ts),
x AS (SELECT e.seq, e.user_id, e.quantity, e.sku, coalesce(r.threshold, 0) AS threshold
      FROM e ASOF LEFT JOIN r ON e.ts >= r.effective_ts)
SELECT seq, user_id, quantity, sku, threshold FROM x WHERE quantity > threshold"""

ALERT_LINES_SQL = f"""SELECT seq, 'User ' || user_id || ' attempting to purchase '
  || CAST(quantity AS VARCHAR) || ' items of ' || sku || ' when threshold is '
  || CAST(threshold AS VARCHAR) AS line
FROM ({THRESHOLD_ALERTS_SQL})"""

# Java's String.hashCode over UTF-16 code units (code points above U+FFFF
# become surrogate pairs), kept modulo 2^32 and then read as signed.
JAVA_HASH_PARTITIONS_SQL = """WITH e AS (SELECT DISTINCT seq, user_id FROM cart_events
  WHERE user_id IS NOT NULL),
u AS (SELECT seq, user_id, flatten(list_transform(
        list_filter(string_split(user_id, ''), lambda c: c <> ''),
        lambda c: CASE WHEN unicode(c) > 65535
          THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
          ELSE [unicode(c)] END)) AS units
      FROM e),
h AS (SELECT seq, user_id,
        list_reduce(list_prepend(0::BIGINT, units), lambda acc, x: (acc * 31 + x) % 4294967296) AS hu
      FROM u)
SELECT seq, user_id,
  CAST(CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END AS INTEGER) AS user_hash,
  CAST(hu % 4 AS INTEGER) AS partition
FROM h"""

# The expiring overflow buffer as a fold: one recursion step per position,
# all users at once; the buffer is a list of (seq, arrival in µs).
EXPIRING_BUFFER_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT seq, user_id, epoch_us(arrival_ts) AS t FROM cart_events WHERE user_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM e),
r(user_id, rn, seq, buf) AS (
  SELECT user_id, rn, seq, [{'s': seq, 't': t}] FROM n WHERE rn = 1
  UNION ALL
  SELECT n.user_id, n.rn, n.seq,
    CASE WHEN len(list_filter(r.buf, lambda x: x.t > n.t - 20000000)) + 1 > 10
      THEN list_filter(r.buf, lambda x: false)
      ELSE list_append(list_filter(r.buf, lambda x: x.t > n.t - 20000000), {'s': n.seq, 't': n.t})
    END
  FROM r JOIN n ON n.user_id = r.user_id AND n.rn = r.rn + 1)
SELECT seq, user_id, CAST(len(buf) AS INTEGER) AS buffer_size,
  list_transform(buf, lambda x: x.s) AS buffer_seqs
FROM r"""
