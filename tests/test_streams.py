"""Streaming jobs: equal to their batch results, also across a restart."""

from __future__ import annotations

import os
import subprocess
import sys

import duckdb
import pytest

from conftest import check_against_sql, data_root
from rivulet.plans import cart, player, streams

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

INGEST_CART_SQL = """SELECT DISTINCT * FROM cart_events
WHERE user_id IS NOT NULL AND kind IN ('add', 'remove') AND quantity IS NOT NULL"""

INGEST_PLAYER_SQL = """SELECT DISTINCT seq, kind,
  timezone('UTC', make_timestamp(epoch_ms(ts) * 1000)) AS ts, arrival_ts, player_id, username
FROM player_events WHERE kind IN ('registered', 'online') AND player_id IS NOT NULL"""

FANOUT_SQL = "SELECT DISTINCT * FROM cart_events"


def split_table(data_dir: str, name: str, folder: str, parts: int) -> list[str]:
    """Writes the table's rows in seq order into ``parts`` files, as a
    stream source would receive them."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{data_dir}/{name}.parquet'").fetchall()[0][0]
    step = n // parts + 1
    files = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        con.execute(
            f"COPY (SELECT * FROM '{data_dir}/{name}.parquet' ORDER BY seq "
            f"LIMIT {step} OFFSET {i * step}) TO '{path}' (FORMAT parquet)"
        )
        # A stream takes files by their time of change.
        os.utime(path, (1_600_000_000 + i,) * 2)
        files.append(path)
    return files


def staged(data_dir, name, scratch, parts=6):
    """Folder with the first half of the files; returns (folder, rest)."""
    all_dir = f"{scratch}/all"
    files = split_table(data_dir, name, all_dir, parts)
    live = f"{scratch}/live"
    os.makedirs(live)
    for f in files[: parts // 2]:
        os.link(f, f"{live}/{os.path.basename(f)}")
    return live, files[parts // 2:]


def release(live, rest):
    for f in rest:
        os.link(f, f"{live}/{os.path.basename(f)}")


CASES = [
    (streams.ingest_cart_events, "cart_events", INGEST_CART_SQL, ()),
    (streams.ingest_player_events, "player_events", INGEST_PLAYER_SQL, ()),
    (streams.high_quantity_checkpoint_job, "cart_events", cart.HIGH_QUANTITY_SQL, ()),
    (streams.keyed_step_job, "cart_events", cart.KEYED_PROCESS_SQL, ()),
    (streams.threshold_alert_job, "cart_events", cart.THRESHOLD_ALERTS_SQL, ()),
    (streams.current_cart, "cart_events", streams.CURRENT_CART_SQL, ()),
    (streams.sink_fanout, "cart_events", FANOUT_SQL, ()),
]


@pytest.mark.parametrize("job,table,sql,floats", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_across_restart(spark, job, table, sql, floats, scratch_dir):
    data_dir = f"{data_root()}/odd"
    live, rest = staged(data_dir, table, scratch_dir)
    out = f"{scratch_dir}/out"
    kwargs = {"out_dir": out, "folder": live, "max_files_per_trigger": 1}
    if job is streams.threshold_alert_job:
        kwargs["rules_dir"] = data_dir
    job(spark, data_dir, **kwargs)
    release(live, rest)
    check_against_sql(job(spark, data_dir, **kwargs), data_dir, sql, floats)


@pytest.mark.parametrize("job,table,sql,floats", CASES[:2], ids=["cart", "player"])
def test_registered_stream_jobs(spark, small_dir, job, table, sql, floats):
    check_against_sql(job(spark, small_dir), small_dir, sql, floats)


def test_fanout_second_sink_holds_same_rows(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/fan"
    first = streams.sink_fanout(spark, small_dir, out_dir=out)
    second = spark.read.parquet(f"{out}/second").drop("batch")
    assert sorted(first.collect()) == sorted(second.select(*first.columns).collect())


def folder_table(data_dir, name, root):
    """The table as a folder of part files, whose names don't follow seq."""
    files = split_table(data_dir, name, f"{root}/parts", 4)
    os.makedirs(f"{root}/{name}.parquet")
    for number, file in enumerate(reversed(files)):
        os.link(file, f"{root}/{name}.parquet/part-{number:03d}.parquet")
    return root


@pytest.mark.parametrize("job,table,sql,floats", [CASES[0], CASES[1], CASES[-1]], ids=["cart", "player", "fanout"])
def test_no_row_is_lost_whatever_the_file_order(spark, job, table, sql, floats, scratch_dir):
    data_dir = f"{data_root()}/odd"
    got = job(spark, folder_table(data_dir, table, scratch_dir), max_files_per_trigger=1)
    check_against_sql(got, data_dir, sql, floats)


def test_pairs_of_two_streams_across_restart(spark, scratch_dir):
    data_dir = f"{data_root()}/odd"
    rest = []
    for name, first in (("cart_events", 1), ("catalog_views", 2)):
        files = split_table(data_dir, name, f"{scratch_dir}/{name}", 3)
        live = f"{scratch_dir}/live/{name}.parquet"
        os.makedirs(live)
        for file in files[:first]:
            os.link(file, f"{live}/{os.path.basename(file)}")
        rest.append((live, files[first:]))
    kwargs = {"out_dir": f"{scratch_dir}/out"}
    streams.window_pairs(spark, f"{scratch_dir}/live", **kwargs)
    for live, files in rest:
        release(live, files)
    check_against_sql(streams.window_pairs(spark, f"{scratch_dir}/live", **kwargs), data_dir, streams.WINDOW_PAIRS_SQL)


def test_pairs_come_once_without_a_state_store(spark, scratch_dir):
    import datetime

    # Made-up events: the views are far ahead of the carts, and a cart event is delivered in both runs.
    def add(name, number, rows):
        os.makedirs(f"{scratch_dir}/in/{name}.parquet", exist_ok=True)
        at = datetime.datetime(2026, 3, 2)
        frame = [(seq, "u", at, at + datetime.timedelta(seconds=s)) for seq, s in rows]
        made = spark.createDataFrame(frame, "seq bigint, user_id string, ts timestamp, arrival_ts timestamp").toPandas()
        made.to_parquet(f"{scratch_dir}/in/{name}.parquet/{number}.parquet", coerce_timestamps="us")

    def pairs():
        found = streams.window_pairs(spark, f"{scratch_dir}/in", out_dir=f"{scratch_dir}/out")
        return sorted((r.cart_seq, r.view_seq) for r in found.collect())

    add("catalog_views", 0, [(1, 0), (2, 4), (3, 5), (4, 900)])
    add("cart_events", 0, [(11, 1), (11, 1)])
    assert pairs() == [(11, 1), (11, 2)]
    add("cart_events", 1, [(11, 1), (12, 9), (13, 901)])
    add("catalog_views", 1, [(5, 3)])
    assert pairs() == [(11, 1), (11, 2), (11, 5), (12, 3), (13, 4)]
    assert not os.path.exists(f"{scratch_dir}/out/checkpoint/state")


def test_rows_that_go_back_in_order_are_an_error(spark, small_dir, scratch_dir):
    files = split_table(small_dir, "cart_events", f"{scratch_dir}/parts", 2)
    live = f"{scratch_dir}/live"
    os.makedirs(live)
    kwargs = {"out_dir": f"{scratch_dir}/out", "folder": live}
    os.link(files[1], f"{live}/late.parquet")
    streams.keyed_step_job(spark, small_dir, **kwargs)
    os.link(files[0], f"{live}/early.parquet")
    with pytest.raises(Exception, match="micro-batches must follow that order"):
        streams.keyed_step_job(spark, small_dir, **kwargs)


def test_console_prints_every_row(small_dir):
    # Tasks print to the output of the process that runs them.
    code = (
        "import sys; from pyspark.sql import SparkSession; from rivulet.plans.streams import sink_console; "
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', '2').getOrCreate(); print('rows', sink_console(spark, sys.argv[1]).count())"
    )
    run = subprocess.run([sys.executable, "-c", code, small_dir], capture_output=True, text=True, cwd=ROOT, timeout=300)
    lines = (run.stdout + run.stderr).splitlines()
    expected = duckdb.sql(f"SELECT count(DISTINCT seq) FROM '{small_dir}/cart_events.parquet'").fetchall()[0][0]
    assert f"rows {expected}" in lines
    assert sum(line.count(", ") == 6 and line.split(", ")[0].isdigit() for line in lines) == expected
