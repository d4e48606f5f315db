"""Cart and catalog jobs compared with SQL results."""

from __future__ import annotations

import pytest

from conftest import check_against_sql, data_root
from rivulet.plans import cart

CASES = [
    (cart.sku_running_quantity, cart.RUNNING_QUANTITY_SQL),
    (cart.user_history, cart.RUNNING_HISTORY_SQL),
    (cart.user_kind_counts, cart.RUNNING_KIND_COUNTS_SQL),
    (cart.overflow_buffer, cart.BUFFER_CLEAR_SQL),
    (cart.overflow_history_lines, cart.HISTORY_LINES_SQL),
    (cart.recent_buffer, cart.BUFFER_TTL_SQL),
    (cart.high_quantity_adds, cart.HIGH_QUANTITY_SQL),
    (cart.sku_kind_counts_by_step_function, cart.KEYED_PROCESS_SQL),
    (cart.arrival_time_count, cart.PROCESSING_TIME_COUNT_SQL),
    (cart.arrival_count_trigger, cart.COUNT_TRIGGER_WINDOW_SQL),
    (cart.arrival_purging_trigger, cart.COUNT_TRIGGER_PURGING_SQL),
    (cart.event_times, cart.ASSIGN_EVENT_TIME_SQL),
    (cart.late_rows, cart.LATE_ROWS_SQL),
    (cart.on_time_window_counts, cart.ON_TIME_COUNTS_SQL),
    (cart.ascending_watermark_counts, cart.ASCENDING_COUNTS_SQL),
    (cart.user_routes, cart.SPLIT_USER_SQL),
    (cart.split_user_job, cart.SPLIT_USER_SQL),
    (cart.units_bought, cart.UNITS_SQL),
    (cart.units_by_table_function, cart.UNITS_TABLE_FUNCTION_SQL),
    (cart.record_lines, cart.RECORD_LINES_SQL),
    (cart.merged_events, cart.UNION_ALL_SQL),
    (cart.cart_share, cart.CART_SHARE_SQL),
    (cart.same_window_pairs, cart.WINDOW_JOIN_SQL),
    (cart.near_view_pairs, cart.INTERVAL_JOIN_SQL),
    (cart.near_view_lines, cart.JOIN_LINES_SQL),
    (cart.threshold_alerts, cart.THRESHOLD_ALERTS_SQL),
    (cart.alert_lines, cart.ALERT_LINES_SQL),
]

FLOATS = {"cart_share": ["share"]}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    check_against_sql(job(spark, data_dir), data_dir, sql, FLOATS.get(job.__name__, ()))
