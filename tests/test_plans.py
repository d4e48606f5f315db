"""Plan properties: native operators stay in the JVM, no raw rows are
funnelled into one partition, filters and column pruning reach the scan,
and running values do not depend on how the input is partitioned."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators.prefix import running
from rivulet.plans import cart, numbers, player


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


NATIVE = [
    player.tumbling_count_if,
    player.session_count_if,
    player.count_trigger_every_tenth,
    cart.sku_running_quantity,
    cart.overflow_buffer,
    cart.recent_buffer,
    cart.user_kind_counts,
    cart.user_history,
    cart.late_rows,
    cart.cart_share,
    cart.near_view_pairs,
    cart.threshold_alerts,
    cart.java_hash_partitions,
    numbers.parity_running_sums,
]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_have_no_python_and_no_single_partition_of_rows(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert not re.search(r"(ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF)", plan)
    # Single-partition exchanges are allowed only for tables of bucket
    # totals, rule ranges and partial global aggregates (one row per task),
    # never for the event rows themselves.
    small = ("_tot_", "_from", "effective_ts", "max#", "min#", "sum#", "count#")
    for block in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: SinglePartition", plan):
        assert any(marker in block for marker in small), block


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = executed_plan(cart.high_quantity_adds(spark, small_dir))
    scans = re.findall(r"Scan parquet.*?\nOutput.*?\n.*?PushedFilters: \[(.*?)\]\n.*?ReadSchema: (.*?)\n", plan, re.S)
    assert scans
    assert any("kind" in pushed and "quantity" in pushed for pushed, _ in scans)
    assert all("arrival_ts" not in schema and "sku" not in schema for _, schema in scans)


@pytest.mark.parametrize("parts,buckets", [(1, 3), (7, 8), (23, 50)])
def test_running_values_do_not_depend_on_partitioning(spark, small_dir, parts, buckets):
    events = cart.raw_cart_events(spark, small_dir).repartition(parts)
    out = running(
        events.select("seq", "sku", "quantity"), ["sku"], "seq",
        {"total": ("sum", F.coalesce(F.col("quantity").cast("long"), F.lit(0)))},
        buckets=buckets, distinct_on="seq",
    )
    expected = cart.sku_running_quantity(spark, small_dir).select("seq", F.col("running_quantity").alias("total"))
    assert sorted(out.select("seq", "total").collect()) == sorted(expected.collect())


def test_expansion_law(spark, small_dir):
    units = cart.units_bought(spark, small_dir).count()
    total = (
        cart.cart_events(spark, small_dir)
        .where("kind = 'add' AND quantity > 0")
        .agg(F.sum("quantity"))
        .first()[0]
    )
    assert units == total


def test_routes_lose_no_rows(spark, odd_dir):
    routes = cart.user_routes(spark, odd_dir)
    assert routes.count() == cart.cart_events(spark, odd_dir).count()
    assert routes.select("seq").distinct().count() == routes.count()


@pytest.mark.parametrize("job", [player.registrations_only, player.sliding_count_filtered, cart.units_bought, cart.threshold_alerts])
def test_kind_is_filtered_at_the_scan(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(kind," in plan


def test_more_rows_get_more_tasks_not_larger_ones(spark, small_dir, monkeypatch):
    from rivulet.operators import prefix

    expected = sorted(cart.late_rows(spark, small_dir).collect())
    monkeypatch.setattr(prefix, "TASK_ROWS", 100)
    rows = cart.raw_cart_events(spark, small_dir).count()
    out = cart.late_rows(spark, small_dir)
    assert f", {-(-rows // 100)}), REPARTITION_BY_NUM" in out._jdf.queryExecution().executedPlan().toString()
    assert sorted(out.collect()) == expected
