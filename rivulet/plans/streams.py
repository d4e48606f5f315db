"""Streaming jobs over the event tables.

Each job reads a table as a stream (a folder watched by the file source),
runs until the available input is consumed (``availableNow``) and returns
what it wrote, read back. Outputs, quarantines and checkpoints live under
``out_dir`` - by default a fresh folder under the shared folder - so running
a job again with the same ``out_dir`` resumes from its checkpoint and adds
only what arrived since. Pass ``trigger={"processingTime": "5 seconds"}`` to
run live instead (state is then committed at least every 5 s), and
``max_files_per_trigger`` to bound each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.udf import KindCounter
from rivulet.operators.joins import rules_in_force
from rivulet.operators.windows import event_time
from rivulet.schemas import CART_EVENTS, PLAYER_EVENTS
from rivulet.session import configure, new_run_dir
from rivulet.sinks.console import print_rows
from rivulet.sinks.keyed import BucketTable, hash_bucket
from rivulet.sources.tables import read_table, stream_folder, stream_table
from rivulet.streaming.ingest import dedup_stream, ingest, read_batches, write_batch
from rivulet.streaming.jobs import fan_out, join_windows, lookup_per_batch
from rivulet.streaming.runner import finish, state_partitions
from rivulet.streaming.stateful import expiring_buffer_stream, running_count_stream, step_stream

CART_COLUMNS = ["seq", "kind", "user_id", "ts", "arrival_ts", "sku", "quantity"]


def _source(
    spark: SparkSession, data_dir: str, name: str, folder: str | None, max_files: int | None = None
) -> DataFrame:
    configure(spark)
    if folder:
        return stream_folder(spark, folder, name, max_files)
    return stream_table(spark, data_dir, name, max_files)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def _to_table(df: DataFrame, out: str, trigger: dict | None) -> None:
    """Append a stream to ``out/table`` (Parquet, committed with the
    checkpoint in ``out/checkpoint``) and wait for the available input."""
    with state_partitions(df.sparkSession):
        query = (
            df.writeStream.format("parquet")
            .option("path", f"{out}/table")
            .option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    finish(query)


def ingest_cart_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean cart events: a user, a kind of exactly ``add`` or ``remove`` and
    a quantity; one row per seq, columns unchanged. Other rows go to the
    quarantine with their seq."""
    out = _out(spark, "ingest_cart_events", out_dir)
    stream = _source(spark, data_dir, "cart_events", folder, max_files_per_trigger)
    valid = (
        F.col("user_id").isNotNull()
        & F.col("kind").isin("add", "remove")
        & F.col("quantity").isNotNull()
    )
    finish(ingest(stream, valid, f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint", trigger=trigger))
    return read_batches(spark, f"{out}/table", CART_EVENTS).select(*CART_COLUMNS)


def ingest_player_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean player events: a kind of exactly ``registered`` or ``online``
    and a player; ``ts`` in whole milliseconds. Other rows are quarantined."""
    out = _out(spark, "ingest_player_events", out_dir)
    stream = _source(spark, data_dir, "player_events", folder, max_files_per_trigger)
    valid = F.col("kind").isin("registered", "online") & F.col("player_id").isNotNull()

    def shape(df: DataFrame) -> DataFrame:
        return df.withColumn("ts", event_time("ts"))

    finish(ingest(stream, valid, f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint", shape, trigger=trigger))
    return read_batches(spark, f"{out}/table", PLAYER_EVENTS).select(
        "seq", "kind", "ts", "arrival_ts", "player_id", "username"
    )


def high_quantity_checkpoint_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, threshold: int = 5,
) -> DataFrame:
    """For each add above ``threshold`` units, the user's count of such adds
    so far, kept in checkpointed per-user state."""
    out = _out(spark, "high_quantity", out_dir)
    events = dedup_stream(_source(spark, data_dir, "cart_events", folder, max_files_per_trigger))
    adds = events.where(
        F.col("user_id").isNotNull() & (F.col("kind") == "add") & (F.col("quantity") > threshold)
    )
    counted = running_count_stream(adds, "user_id", "seq", "high_adds")
    _to_table(counted, out, trigger)
    return spark.read.schema("seq bigint, user_id string, high_adds bigint").parquet(f"{out}/table")


def expiring_buffer_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    ttl_us: int = 20_000_000, limit: int = 10,
) -> DataFrame:
    """Per-user buffer of recent cart events: entries expire ``ttl_us``
    after arrival and the buffer empties past ``limit`` entries; the buffer
    is checkpointed per user, so a restart continues where it stopped."""
    out = _out(spark, "expiring_buffer", out_dir)
    events = dedup_stream(_source(spark, data_dir, "cart_events", folder, max_files_per_trigger)).where(
        F.col("user_id").isNotNull()
    )
    buffers = expiring_buffer_stream(events, "user_id", "seq", "arrival_ts", ttl_us, limit)
    _to_table(buffers, out, trigger)
    return spark.read.schema(
        "seq bigint, user_id string, buffer_size int, buffer_seqs array<bigint>"
    ).parquet(f"{out}/table")


def keyed_step_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-SKU kind counts by a user step function whose state is kept in
    the state store across micro-batches and restarts."""
    out = _out(spark, "keyed_step", out_dir)
    events = dedup_stream(_source(spark, data_dir, "cart_events", folder, max_files_per_trigger))
    schema = "seq bigint, sku string, kind_counts map<string,bigint>"
    stepped = step_stream(events.select("seq", "sku", "kind"), "sku", "seq", KindCounter("sku"), schema)
    _to_table(stepped, out, trigger)
    return spark.read.schema(schema).parquet(f"{out}/table")


def threshold_alert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, rules_dir: str | None = None,
) -> DataFrame:
    """Alerts on adds above the rule in force at their time; the rules table
    is read again for every micro-batch."""
    out = _out(spark, "threshold_alerts", out_dir)
    events = dedup_stream(_source(spark, data_dir, "cart_events", folder, max_files_per_trigger))

    def alerts(batch: DataFrame) -> DataFrame:
        rules = read_table(batch.sparkSession, rules_dir or data_dir, "threshold_rules")
        adds = batch.where(
            F.col("user_id").isNotNull() & (F.col("kind") == "add") & F.col("quantity").isNotNull()
        ).select("seq", "user_id", "quantity", "sku", "ts")
        return (
            rules_in_force(adds, rules, "ts", "effective_ts", "threshold", F.lit(0))
            .where(F.col("quantity") > F.col("threshold"))
            .select("seq", "user_id", "quantity", "sku", "threshold")
        )

    finish(lookup_per_batch(events, alerts, f"{out}/alerts", f"{out}/checkpoint", trigger=trigger))
    return read_batches(
        spark, f"{out}/alerts", "seq bigint, user_id string, quantity int, sku string, threshold int"
    )


def sink_fanout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivers the distinct cart events to two sinks from one computation
    of each micro-batch; returns the first sink's rows."""
    out = _out(spark, "fanout", out_dir)
    events = dedup_stream(_source(spark, data_dir, "cart_events", folder, max_files_per_trigger)).select(*CART_COLUMNS)
    sinks = [
        lambda batch, batch_id: write_batch(batch, f"{out}/first", batch_id),
        lambda batch, batch_id: write_batch(batch, f"{out}/second", batch_id),
    ]
    finish(fan_out(events, sinks, f"{out}/checkpoint", trigger=trigger))
    return read_batches(spark, f"{out}/first", CART_EVENTS).select(*CART_COLUMNS)


def sink_console(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Prints the distinct cart events of the stream, every row, from the
    tasks holding them; returns the events that were printed."""
    out = _out(spark, "console", out_dir)
    events = dedup_stream(_source(spark, data_dir, "cart_events", folder, max_files_per_trigger)).select(*CART_COLUMNS)
    sinks = [
        lambda batch, _id: print_rows(batch),
        lambda batch, batch_id: write_batch(batch, f"{out}/printed", batch_id),
    ]
    finish(fan_out(events, sinks, f"{out}/checkpoint", trigger=trigger))
    return read_batches(spark, f"{out}/printed", CART_EVENTS).select(*CART_COLUMNS)


def current_cart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    folder: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Units of each SKU in every user's cart after all adds and removes.

    Each micro-batch is merged into the stored table of carts, of which it
    rewrites the buckets that its changes fall into. The order of changes
    doesn't matter, so a balance may be below 0 for a while; only those above
    are returned."""
    out = _out(spark, "current_cart", out_dir)
    rows = _source(spark, data_dir, "cart_events", folder, max_files_per_trigger).where(
        F.col("user_id").isNotNull() & F.col("kind").isin("add", "remove")
    )
    units = F.coalesce(F.col("quantity").cast("long"), F.lit(0))
    changes = dedup_stream(
        rows.select("seq", "user_id", "sku", F.when(F.col("kind") == "add", units).otherwise(-units).alias("units"))
    )

    def carts(session: SparkSession) -> BucketTable:
        schema = "user_id string, sku string, units bigint"
        return BucketTable(session, f"{out}/cart", schema, hash_bucket(["user_id", "sku"]))

    def net(changes: DataFrame) -> DataFrame:
        return changes.groupBy("user_id", "sku").agg(F.sum("units").alias("units")).where("units <> 0")

    def merge(batch: DataFrame, batch_id: int) -> None:
        carts(batch.sparkSession).merge(net(batch), net, version=batch_id)

    finish(fan_out(changes, [merge], f"{out}/checkpoint", trigger=trigger))
    return carts(spark).read().where("units > 0")


def window_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cart events and views of a user that arrive in the same 5 s window,
    joined as two streams. Either stream may be ahead of the other by any
    time, so the job keeps all events that have a user."""
    out = _out(spark, "window_pairs", out_dir)
    carts, views = (
        _source(spark, data_dir, name, None, max_files_per_trigger)
        .where(F.col("user_id").isNotNull())
        .select("seq", "user_id", "ts", "arrival_ts")
        for name in ("cart_events", "catalog_views")
    )
    finish(join_windows(carts, views, "user_id", "arrival_ts", 5, out, f"{out}/checkpoint", trigger))
    pairs = read_batches(
        spark, f"{out}/table",
        "left_seq bigint, right_seq bigint, user_id string, left_ts timestamp, right_ts timestamp, window_start timestamp",
    )
    return pairs.withColumnsRenamed({"left_seq": "cart_seq", "right_seq": "view_seq", "left_ts": "cart_ts", "right_ts": "view_ts"})


CURRENT_CART_SQL = """SELECT user_id, sku,
  CAST(sum(CASE kind WHEN 'add' THEN coalesce(quantity, 0) ELSE -coalesce(CAST(quantity AS BIGINT), 0) END) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM cart_events WHERE user_id IS NOT NULL AND kind IN ('add', 'remove'))
GROUP BY user_id, sku HAVING units > 0"""

WINDOW_PAIRS_SQL = """WITH c AS (SELECT DISTINCT * FROM cart_events WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM catalog_views WHERE user_id IS NOT NULL)
SELECT c.seq AS cart_seq, v.seq AS view_seq, c.user_id, c.ts AS cart_ts, v.ts AS view_ts,
  time_bucket(INTERVAL 5 SECOND, c.arrival_ts) AS window_start
FROM c JOIN v ON c.user_id = v.user_id
  AND time_bucket(INTERVAL 5 SECOND, c.arrival_ts) = time_bucket(INTERVAL 5 SECOND, v.arrival_ts)"""
