"""Jobs over the numeric feed: projections, filters, expansion, labels,
running sums by parity, user batch functions and the packaged stream job.

Each job takes ``(spark, data_dir)`` and reads ``number_feed`` (``seq``,
``value``). Jobs with a sink write under the shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.udf import TimesTen, map_with_setup
from rivulet.operators.prefix import running
from rivulet.operators.transforms import divisibility_label, multiples, successor_pairs
from rivulet.session import configure, new_run_dir
from rivulet.sinks.console import console_stream
from rivulet.sinks.text import stream_lines, write_lines
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import finish


def number_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric feed as stored (``seq`` is unique)."""
    configure(spark)
    return read_table(spark, data_dir, "number_feed")


def doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doubled = 2 * value`` (64-bit); null stays null."""
    return number_feed(spark, data_dir).select(
        "seq", (F.col("value") * 2).alias("doubled")
    )


def not_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers that are neither null nor 3."""
    return number_feed(spark, data_dir).where(
        F.col("value").isNotNull() & (F.col("value") != 3)
    )


def with_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number (step 0) and its successor (step 1)."""
    return successor_pairs(number_feed(spark, data_dir))


def multiples_of_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ``n > 0``, the ``n`` values ``n * i * 10``, ``i = 0..n-1``."""
    return multiples(number_feed(spark, data_dir))


def divisibility_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null number labelled by divisibility by 3, 5 and 15."""
    return (
        number_feed(spark, data_dir)
        .where(F.col("value").isNotNull())
        .select("seq", "value", divisibility_label("value").alias("label"))
    )


def parity_running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of the numbers by parity in arrival (``seq``) order.

    There are only two keys, so a plain per-key window would run in two
    tasks; the two-level scan spreads each parity over many ranges of seq.
    """
    feed = number_feed(spark, data_dir).where(F.col("value").isNotNull())
    keyed = feed.select("seq", "value", (F.col("value") % 2 == 0).alias("even"))
    return running(
        keyed, ["even"], "seq", {"running_sum": ("sum", F.col("value"))}
    ).select("seq", "even", "running_sum")


def number_transformations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parity running sums, written as one decimal text line per row to
    ``out_dir`` (replacing earlier output). The full rows are written once to
    a table in the shared folder, the lines are derived from that table, and
    the table is returned."""
    run_dir = new_run_dir(spark, "number_transformations")
    table = f"{run_dir}/table"
    parity_running_sums(spark, data_dir).write.parquet(table)
    result = spark.read.parquet(table)
    write_lines(result, F.col("running_sum"), out_dir or f"{run_dir}/lines")
    return result


def times_ten_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``value10 = value * 10`` by a batch function with per-task set-up and
    tear-down."""
    return map_with_setup(
        number_feed(spark, data_dir), TimesTen, "seq bigint, value10 bigint"
    )


def increment(df: DataFrame) -> DataFrame:
    """``value + 1`` as a 64-bit integer, keeping ``seq``; null stays null."""
    return df.select("seq", (F.col("value").cast("long") + 1).alias("value"))


def increment_stream(
    spark: SparkSession,
    source: Callable[[SparkSession], DataFrame],
    sink: Callable[[DataFrame], StreamingQuery] | None = None,
) -> StreamingQuery:
    """The packaged job: numbers from ``source``, plus one, into ``sink``
    (printed when no sink is given). Returns the started query."""
    out = increment(source(spark))
    return sink(out) if sink is not None else console_stream(out)


def increment_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs :func:`increment_stream` with the feed as a stream and a Parquet
    table in the shared folder as the sink, then reads the table back."""
    configure(spark)
    run_dir = new_run_dir(spark, "increment_stream")
    table = f"{run_dir}/table"

    def sink(df: DataFrame) -> StreamingQuery:
        return (
            df.writeStream.format("parquet")
            .option("path", table)
            .option("checkpointLocation", f"{run_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    query = increment_stream(
        spark, lambda s: stream_table(s, data_dir, "number_feed"), sink
    )
    finish(query)
    return spark.read.parquet(table)


def number_lines_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the non-null numbers as decimal text lines into rolling part
    files, then reads the committed lines back. With the ``out_dir`` of an
    earlier run it goes on from its checkpoint and adds to its files."""
    configure(spark)
    run_dir = out_dir or new_run_dir(spark, "number_lines")
    feed = stream_table(spark, data_dir, "number_feed", max_files_per_trigger).where(
        F.col("value").isNotNull()
    )
    finish(stream_lines(feed, F.col("value"), f"{run_dir}/lines", f"{run_dir}/checkpoint"))
    return spark.read.text(f"{run_dir}/lines").select(F.col("value").alias("line"))


# Expected results in SQL, over views named after the tables.

MAP_PROJECT_SQL = "SELECT seq, value * 2 AS doubled FROM number_feed"

FILTER_PREDICATE_SQL = """SELECT seq, value FROM number_feed
WHERE value IS NOT NULL AND value <> 3"""

FLAT_MAP_FIXED_SQL = """SELECT seq, CAST(k AS INTEGER) AS step, value + k AS out
FROM number_feed CROSS JOIN range(0, 2) AS r(k) WHERE value IS NOT NULL"""

FLAT_MAP_RANGE_SQL = """SELECT seq, CAST(i AS INTEGER) AS i, value * i * 10 AS out
FROM number_feed, LATERAL (SELECT unnest(range(0, value)) AS i)
WHERE value > 0"""

CLASSIFY_SQL = """SELECT seq, value,
  CASE WHEN value % 15 = 0 THEN 'feezbuzz' WHEN value % 3 = 0 THEN 'feez'
       WHEN value % 5 = 0 THEN 'buzz' ELSE CAST(value AS VARCHAR) END AS label
FROM number_feed WHERE value IS NOT NULL"""

PARITY_RUNNING_SUM_SQL = """SELECT seq, value % 2 = 0 AS even,
  CAST(sum(value) OVER (PARTITION BY value % 2 = 0 ORDER BY seq
                        ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM number_feed WHERE value IS NOT NULL"""

TIMES_TEN_SQL = "SELECT seq, value * 10 AS value10 FROM number_feed"

INCREMENT_SQL = "SELECT seq, value + 1 AS value FROM number_feed"

NUMBER_LINES_SQL = """SELECT CAST(value AS VARCHAR) AS line FROM number_feed
WHERE value IS NOT NULL"""
