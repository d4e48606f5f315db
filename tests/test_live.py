"""Order-dependent stream jobs: the same result for any cut into batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, data_root, duck
from rivulet.plans import cart, live
from test_streams import split_table

# Made-up gaps that depend on the row, long enough to connect sessions.
ROW_GAP = "(1000 + seq % 7 * 400000)"

CASES = [
    (live.player_window_reports, live.PLAYER_WINDOW_REPORTS_SQL, {}),
    (live.player_sessions, live.PLAYER_SESSIONS_SQL, {}),
    (live.player_sessions, live.player_sessions_sql(ROW_GAP), {"gap_us": ROW_GAP, "longest_gap": 2_401_000}),
    (live.live_view_pairs, live.LIVE_VIEW_PAIRS_SQL, {}),
    (live.live_cart_share, live.LIVE_CART_SHARE_SQL, {}),
    (live.live_count_triggers, live.LIVE_COUNT_TRIGGERS_SQL, {}),
    (live.streamed_cart_windows, cart.ON_TIME_COUNTS_SQL, {}),
]
NAMES = ["windows", "sessions", "row_gaps", "pairs", "share", "triggers", "counts"]


class Feed:
    """Tables as folders to which part files are released in order."""

    def __init__(self, data_dir: str, root: str, **parts: int) -> None:
        self.root = f"{root}/live"
        self.waiting = {}
        for name, n in parts.items():
            self.waiting[name] = split_table(data_dir, name, f"{root}/{name}", n)
            os.makedirs(f"{self.root}/{name}.parquet")

    def release(self, name: str, n: int) -> None:
        for file in self.waiting[name][:n]:
            os.link(file, f"{self.root}/{name}.parquet/{os.path.basename(file)}")
        del self.waiting[name][:n]


@pytest.mark.parametrize(("job", "sql", "options"), CASES, ids=NAMES)
def test_cuts_and_restarts_do_not_matter(spark, scratch_dir, job, sql, options):
    data_dir = f"{data_root()}/odd"
    feed = Feed(data_dir, scratch_dir, cart_events=3, catalog_views=2, player_events=3)
    options = {"out_dir": f"{scratch_dir}/out", "max_files_per_trigger": 1, **options}
    # At first the views are ahead of the carts, then behind them.
    for carts, views, players in ((1, 1, 1), (1, 0, 1), (1, 1, 1)):
        feed.release("cart_events", carts)
        feed.release("catalog_views", views)
        feed.release("player_events", players)
        got = job(spark, feed.root, **options)
    floats = ("share",) if job is live.live_cart_share else ()
    check_against_sql(got, data_dir, sql, floats)


@pytest.mark.parametrize(("job", "sql"), [(j, s) for j, s, o in CASES if not o], ids=[n for n in NAMES if n != "row_gaps"])
def test_whole_table_as_one_batch(spark, small_dir, job, sql):
    check_against_sql(job(spark, small_dir), small_dir, sql, ("share",) if job is live.live_cart_share else ())


def test_one_stream_alone_waits_for_the_other(spark, small_dir, scratch_dir):
    feed = Feed(small_dir, scratch_dir, cart_events=1, catalog_views=1)
    feed.release("cart_events", 1)
    options = {"out_dir": f"{scratch_dir}/out"}
    shares = live.live_cart_share(spark, feed.root, **options)
    assert shares.where("views <> 0 OR share <> 100").isEmpty() and not shares.isEmpty()
    assert spark.read.parquet(f"{scratch_dir}/out/cart_share/output").isEmpty()
    feed.release("catalog_views", 1)
    check_against_sql(live.live_cart_share(spark, feed.root, **options), small_dir, live.LIVE_CART_SHARE_SQL, ("share",))


def test_join_forgets_events_that_cannot_pair(spark, small_dir, scratch_dir):
    live.live_view_pairs(spark, small_dir, out_dir=f"{scratch_dir}/out")
    waiting = spark.read.parquet(f"{scratch_dir}/out/view_pairs/waiting/batch=0")
    assert 0 < waiting.count() < 20
    newest = spark.read.parquet(f"{scratch_dir}/out/view_pairs/newest/batch=0").agg(F.min("t")).first()[0]
    assert waiting.where(F.col("t") <= newest - 2_500_000).isEmpty()


def test_closed_windows_are_final(spark, small_dir, scratch_dir):
    feed = Feed(small_dir, scratch_dir, cart_events=2)
    for _ in range(2):
        feed.release("cart_events", 1)
        final = live.streamed_cart_windows(spark, feed.root, out_dir=f"{scratch_dir}/out")
    closed = spark.read.parquet(f"{scratch_dir}/out/cart_windows/output").where("batch = 0").select("window_start", "value")
    assert closed.count() > 0
    assert closed.join(final.where("events > 0"), "window_start").where("value <> events").isEmpty()
    assert closed.groupBy("window_start").count().where("count > 1").isEmpty()


def test_batches_out_of_order_are_an_error(spark, small_dir, scratch_dir):
    feed = Feed(small_dir, scratch_dir, cart_events=2)
    feed.waiting["cart_events"].reverse()
    options = {"out_dir": f"{scratch_dir}/out"}
    feed.release("cart_events", 1)
    live.streamed_cart_windows(spark, feed.root, **options)
    feed.release("cart_events", 1)
    with pytest.raises(Exception, match="micro-batches must follow that order"):
        live.streamed_cart_windows(spark, feed.root, **options)


def test_a_gap_over_the_longest_is_an_error(spark, small_dir):
    with pytest.raises(Exception, match="a gap must be from 1 to 1000, not 1001"):
        live.player_sessions(spark, small_dir, gap_us="1001").count()


def test_window_correction(spark, small_dir, scratch_dir):
    options = {"out_dir": f"{scratch_dir}/out"}
    got = live.corrected_cart_windows(spark, small_dir, **options)
    check_against_sql(got, small_dir, live.CORRECTED_CART_WINDOWS_SQL)

    def files():
        root = f"{scratch_dir}/out/counts"
        return {f"{path}/{file}" for path, _, names in os.walk(root) for file in names if file.endswith(".parquet")}

    before = files()
    assert live.corrected_cart_windows(spark, small_dir, **options).isEmpty()
    assert files() == before
    stored = live.cart_window_table(spark, f"{scratch_dir}/out").read()
    everything = """SELECT timezone('UTC', time_bucket(INTERVAL 3 SECOND, timezone('UTC', ts))) AS window_start, count(DISTINCT seq) AS events
        FROM cart_events GROUP BY 1"""
    expected = {(r[0].timestamp(), r[1]) for r in duck(small_dir).sql(everything).fetchall()}
    assert {(r.window_start.timestamp(), r.events) for r in stored.collect()} == expected
