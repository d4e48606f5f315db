"""Small literal inputs with known results, one per operator boundary.

All inputs here are made up for the tests: a dozen player events, a few
cart and catalog events, a few rules and short number lists.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions.render import cart_record, iso_instant
from rivulet.operators.event_time import with_watermark_replay
from rivulet.operators.joins import interval_join, rules_in_force, running_share, window_join
from rivulet.operators.windows import (
    busiest_window,
    count_trigger_global,
    count_trigger_purging,
    count_trigger_window,
    sessions,
    window_counts,
)
from rivulet.sources.tables import from_rows

BASE = dt.datetime(2031, 5, 17, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


PLAYERS = [
    (1, "registered", 0.5, "ana"), (2, "registered", 1, "bo"), (3, "online", 1.5, "ana"),
    (4, "registered", 4, "cy"), (5, "online", 5, "bo"), (6, "online", 7, "cy"),
    (7, "registered", 7.5, "di"), (8, "registered", 8, "ed"), (9, "registered", 8.5, "flo"),
    (10, "online", 13, "di"), (11, "online", 14, "ed"),
]


@pytest.fixture
def players(spark):
    rows = [(s, k, at(sec), p) for s, k, sec, p in PLAYERS]
    return from_rows(spark, rows, "seq bigint, kind string, ts timestamp, player_id string")


def by_start(df, value):
    return sorted(
        (int((r.window_start - BASE.replace(tzinfo=None)).total_seconds()) if r.window_start.tzinfo is None
         else int((r.window_start - BASE).total_seconds()), r[value])
        for r in df.collect()
    )


def reg():
    return F.col("kind") == "registered"


def test_windows(spark, players):
    assert by_start(window_counts(players, "ts", "3 seconds", count_if=reg(), name="n"), "n") == [
        (0, 2), (3, 1), (6, 3), (12, 0)]
    assert by_start(window_counts(players, "ts", "3 seconds"), "events") == [(0, 3), (3, 2), (6, 4), (12, 2)]
    assert by_start(window_counts(players, "ts", "3 seconds", "1 second", count_if=reg(), name="n"), "n") == [
        (-2, 1), (-1, 2), (0, 2), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 3), (7, 3), (8, 2),
        (11, 0), (12, 0), (13, 0), (14, 0)]
    filtered = window_counts(players.where(reg()), "ts", "2 seconds", "1 second", name="n")
    assert by_start(filtered, "n") == [(-1, 1), (0, 2), (1, 1), (3, 1), (4, 1), (6, 1), (7, 3), (8, 2)]
    assert by_start(busiest_window(filtered, "n"), "n") == [(7, 3)]


def test_sessions(spark, players):
    def starts(out):
        return sorted((int((r.session_start.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()), r.registrations)
                      for r in out.collect())

    alone = starts(sessions(players, "ts", "1 millisecond", count_if=reg()))
    assert alone == [(0, 1), (1, 0), (1, 1), (4, 1), (5, 0), (7, 0), (7, 1), (8, 1), (8, 1), (13, 0), (14, 0)]
    assert starts(sessions(players, "ts", "2 seconds", count_if=reg())) == [(0, 2), (4, 4), (13, 0)]


def test_global_count_trigger(spark, players):
    rows = count_trigger_global(players, "seq", 10, reg()).collect()
    assert [(r.firing, r.registrations) for r in rows] == [(1, 6)]


def cart_rows(spark, rows):
    return from_rows(
        spark,
        [(s, k, "u", at(sec), at(sec), "sku", q) for s, k, sec, q in rows],
        "seq bigint, kind string, user_id string, ts timestamp, arrival_ts timestamp, sku string, quantity int",
    )


def test_joins_and_share(spark):
    carts = cart_rows(spark, [(1, "add", 5, 1)])
    views = from_rows(
        spark, [(10 + s, "viewed", "u", at(s), at(s), "p") for s in (3, 4, 5, 6, 7)],
        "seq bigint, kind string, user_id string, ts timestamp, arrival_ts timestamp, product_id string",
    )
    c = carts.select(F.col("seq").alias("cart_seq"), "user_id", F.col("ts").alias("cts"))
    v = views.select(F.col("seq").alias("view_seq"), "user_id", F.col("ts").alias("vts"))
    assert sorted(r.view_seq for r in window_join(c, v, "user_id", "cts", "vts", "5 seconds").collect()) == [15, 16, 17]
    assert sorted(r.view_seq for r in interval_join(c, v, "user_id", "cts", "vts", "2 seconds").collect()) == [14, 15, 16]
    left = from_rows(spark, [(2,), (3,)], "seq bigint")
    right = from_rows(spark, [(1,), (4,)], "seq bigint")
    shares = [round(r.share, 2) for r in running_share(left, right, "seq", "cart", "view").orderBy("seq").collect()]
    assert shares == [0.0, 50.0, 66.67, 50.0]


def test_rules_in_force(spark):
    rules = from_rows(
        spark, [(i, at(i), t) for i, t in enumerate([2, 0, 4, 5, 6, 3], start=1)],
        "seq bigint, effective_ts timestamp, threshold int",
    )
    adds = cart_rows(spark, [(1, "add", 0, 1), (2, "add", 1, 2), (3, "add", 2, 1), (4, "add", 5, 6), (5, "add", 7, 4)])
    out = rules_in_force(adds, rules, "ts", "effective_ts", "threshold", F.lit(0))
    alerts = out.where(F.col("quantity") > F.col("threshold")).orderBy("seq").collect()
    assert [(r.seq, r.threshold) for r in alerts] == [(1, 0), (3, 0), (5, 3)]


def test_triggers(spark):
    rows = [(i, "add", 0.1 * i, 1) for i in range(1, 13)] + [(100 + i, "add", 5 + 0.1 * i, 1) for i in range(4)]
    carts = cart_rows(spark, rows)
    fired = sorted(r.fired_count for r in count_trigger_window(carts, "arrival_ts", "5 seconds", "seq", 5).collect())
    assert fired == [5, 10]
    chunks = count_trigger_purging(carts, "arrival_ts", "5 seconds", "seq", 5).orderBy("chunk").collect()
    assert [(r.chunk, r.events, r.first_seq) for r in chunks] == [(1, 5, 1), (2, 5, 6)]


def test_late_rows_replay(spark):
    rows = [(i, at(s)) for i, s in enumerate([1, 10, 2, 2, 9, 20], start=1)]
    df = from_rows(spark, rows, "seq bigint, ts timestamp")
    out = with_watermark_replay(df, "ts", "seq", "3 seconds", 500).where("NOT late")
    counts = sorted(
        (int((r.window_start.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()), r.c)
        for r in out.groupBy("window_start").agg(F.count("*").alias("c")).collect()
    )
    assert counts == [(0, 1), (9, 2), (18, 1)]


def test_record_text(spark):
    df = from_rows(
        spark, [(None, at(196.789), "SKU-1", None), ("u", at(196), "S", 3)],
        "user_id string, ts timestamp, sku string, quantity int",
    )
    lines = sorted(r.l for r in df.select(cart_record().alias("l")).collect())
    assert lines == [
        "ShoppingCartEvent{userId='null', time=2031-05-17T00:03:16.789Z, sku='SKU-1', quantity=null}",
        "ShoppingCartEvent{userId='u', time=2031-05-17T00:03:16Z, sku='S', quantity=3}",
    ]
    assert df.select(iso_instant("ts").alias("i")).first().i == "2031-05-17T00:03:16.789Z"


@pytest.mark.parametrize("buckets", [1, 4, 13])
def test_split_step_function_matches_sequential(spark, small_dir, buckets):
    from rivulet.functions.udf import KindCounter, fold_keyed
    from rivulet.plans import cart

    events = cart.cart_events(spark, small_dir).select("seq", "sku", "kind")
    schema = "seq bigint, sku string, kind_counts map<string,bigint>"

    class Sequential(KindCounter):
        splittable = False

    split = {r.seq: dict(r.kind_counts) for r in fold_keyed(events, "sku", "seq", KindCounter("sku"), schema, buckets).collect()}
    whole = {r.seq: dict(r.kind_counts) for r in fold_keyed(events, "sku", "seq", Sequential("sku"), schema).collect()}
    assert split == whole and len(split) == events.count()


def test_keyed_upsert_nulls_overwrite_and_rerun_is_idempotent(spark, scratch_dir):
    from rivulet.sinks.keyed import merge_latest

    # Made-up person writes: four people, then a later write for one of
    # them with no city.
    writes = from_rows(
        spark,
        [(1, "Anna", 30, "Riga"), (2, "Boris", 41, "Tartu"), (3, "Chen", 25, "Oslo"),
         (4, "Dana", 35, "Bern"), (5, "Boris", 42, None)],
        "seq bigint, name string, age int, city string",
    )
    root = f"{scratch_dir}/persons"
    first = sorted(merge_latest(spark, root, writes, ["name"], "seq").select("name", "age", "city").collect())
    again = sorted(merge_latest(spark, root, writes, ["name"], "seq").select("name", "age", "city").collect())
    assert first == again
    assert len(first) == 4
    assert [r for r in first if r.name == "Boris"][0].city is None


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    from rivulet.sinks.keyed import BucketTable, latest_rows

    table = BucketTable(spark, f"{scratch_dir}/t", "k long, v string, seq long", F.col("k") % 10)

    def merge(rows, **version):
        changes = spark.createDataFrame(rows, "k long, v string, seq long")
        return table.merge(changes, lambda both: latest_rows(both, ["k"], "seq"), **version)

    assert table.read().isEmpty()
    merge([(k, "a", k) for k in range(100)])
    before = table.read().inputFiles()
    assert merge([(7, "b", 200), (17, None, 201), (103, "new", 202), (4, "old", 0)]) == 2
    kept = set(before) & set(table.read().inputFiles())
    assert len(kept) == 7 and table.manifest() == {b: 2 if b in (3, 4, 7) else 1 for b in range(10)}
    expected = {k: "a" for k in range(100)} | {7: "b", 17: None, 103: "new"}
    assert dict(table.read().select("k", "v").collect()) == expected
    # Repeating a numbered merge starts from the version before it.
    assert merge([(5, "c", 300)], version=2) == 2
    assert dict(table.read().select("k", "v").collect()) == {k: "a" for k in range(100)} | {5: "c"}
    assert merge([]) == 2 and table.versions() == [1, 2]


def test_rules_in_force_shuffled_path_matches_broadcast(spark, small_dir):
    from rivulet.plans import cart
    from rivulet.sources.tables import read_table

    adds = cart.user_cart_events(spark, small_dir).where("kind = 'add' AND quantity IS NOT NULL")
    rules = read_table(spark, small_dir, "threshold_rules")
    found = rules_in_force(adds, rules, "ts", "effective_ts", "threshold", F.lit(0)).select("seq", "threshold")
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    broadcast = sorted(found.collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = rules_in_force(adds, rules, "ts", "effective_ts", "threshold", F.lit(0)).select("seq", "threshold")
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(found.collect()) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
