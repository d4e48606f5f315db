"""Number-feed jobs compared with SQL results."""

from __future__ import annotations

import pytest

from conftest import check_against_sql, data_root
from rivulet.plans import numbers

CASES = [
    (numbers.doubled, numbers.MAP_PROJECT_SQL),
    (numbers.not_three, numbers.FILTER_PREDICATE_SQL),
    (numbers.with_successor, numbers.FLAT_MAP_FIXED_SQL),
    (numbers.multiples_of_ten, numbers.FLAT_MAP_RANGE_SQL),
    (numbers.divisibility_labels, numbers.CLASSIFY_SQL),
    (numbers.parity_running_sums, numbers.PARITY_RUNNING_SUM_SQL),
    (numbers.number_transformations_job, numbers.PARITY_RUNNING_SUM_SQL),
    (numbers.times_ten_with_setup, numbers.TIMES_TEN_SQL),
    (numbers.increment_stream_job, numbers.INCREMENT_SQL),
    (numbers.number_lines_stream, numbers.NUMBER_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_running_sum_ends_at_group_total(spark, small_dir):
    from pyspark.sql import functions as F

    out = numbers.parity_running_sums(spark, small_dir)
    last = out.groupBy("even").agg(F.max_by("running_sum", "seq").alias("last"))
    feed = numbers.number_feed(spark, small_dir).where(F.col("value").isNotNull())
    totals = feed.groupBy((F.col("value") % 2 == 0).alias("even")).agg(F.sum("value").alias("last"))
    assert sorted(last.collect()) == sorted(totals.collect())


def test_written_lines_replace_earlier_output(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/lines"
    numbers.number_transformations_job(spark, small_dir, out)
    numbers.number_transformations_job(spark, small_dir, out)
    lines = spark.read.text(out)
    rows = numbers.parity_running_sums(spark, small_dir)
    assert lines.count() == rows.count()


def test_file_sink_goes_on_after_a_restart(spark, scratch_dir):
    import os

    from test_streams import split_table

    data_dir = f"{data_root()}/odd"
    files = split_table(data_dir, "number_feed", f"{scratch_dir}/parts", 3)
    live = f"{scratch_dir}/in/number_feed.parquet"
    os.makedirs(live)
    written = set()
    for released in (files[:1], files[1:]):
        for file in released:
            os.link(file, f"{live}/{os.path.basename(file)}")
        got = numbers.number_lines_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", 1)
        now = set(got.inputFiles())
        assert written < now
        written = now
    check_against_sql(got, data_dir, numbers.NUMBER_LINES_SQL)


def test_ranges_stay_balanced_beside_stray_values(spark):
    from pyspark.sql import functions as F

    from rivulet.operators.prefix import range_buckets

    # Made-up order values: two dense stretches far apart, and a stray one.
    df = spark.range(20_000).select(F.expr("IF(id % 2 = 0, id, 700000000000000000 + id * 1000)").alias("seq"))
    df = df.union(spark.createDataFrame([(9_000_000_000_000_000_000,)], "seq long"))
    placed = df.select("seq", range_buckets(df, "seq", 64).alias("b"))
    sizes = placed.groupBy("b").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("b").collect()
    assert len(sizes) > 32 and max(r.n for r in sizes) < 20_000 / 16
    assert all(x.hi < y.lo for x, y in zip(sizes, sizes[1:]))
