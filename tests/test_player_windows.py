"""Windowed counts over player events compared with SQL results."""

from __future__ import annotations

import pytest

from conftest import check_against_sql
from rivulet.plans import player

CASES = [
    (player.tumbling_count_if, player.TUMBLING_COUNT_IF_SQL),
    (player.tumbling_aggregate, player.TUMBLING_AGGREGATE_SQL),
    (player.tumbling_count, player.TUMBLING_COUNT_SQL),
    (player.tumbling_count_keyed, player.TUMBLING_COUNT_KEYED_SQL),
    (player.sliding_count_if, player.SLIDING_COUNT_IF_SQL),
    (player.sliding_count_filtered, player.SLIDING_COUNT_FILTERED_SQL),
    (player.session_count_if, player.SESSION_COUNT_IF_SQL),
    (player.count_trigger_every_tenth, player.COUNT_TRIGGER_GLOBAL_SQL),
    (player.registrations_only, player.FILTER_KIND_SQL),
    (player.window_report_lines, player.WINDOW_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_busiest_window(spark, small_dir):
    out = player.busiest_registration_window(spark, small_dir, show=False)
    check_against_sql(out, small_dir, player.BUSIEST_WINDOW_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_aggregate_and_window_function(spark, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    check_against_sql(
        player.registrations_by_user_aggregate(spark, data_dir), data_dir, player.TUMBLING_COUNT_IF_SQL
    )
    check_against_sql(player.window_function_per_kind(spark, data_dir), data_dir, player.WHOLE_WINDOW_SQL)


def test_user_aggregate_ignores_partitioning(spark, small_dir):
    from pyspark.sql import functions as F

    from rivulet.functions.udf import CountIf, aggregate_groups

    events = player.player_events(spark, small_dir)
    w = F.window(F.col("ts"), "3 seconds")
    staged = events.select(w.start.alias("window_start"), w.end.alias("window_end"), "kind")
    results = []
    for n in (1, 3, 17):
        out = aggregate_groups(
            staged.repartition(n), ["window_start", "window_end"], CountIf("kind", "registered"),
            "window_start timestamp, window_end timestamp", "registrations bigint",
        )
        results.append(sorted(out.collect()))
    assert results[0] == results[1] == results[2]
