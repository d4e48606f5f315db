"""Two-input operators: window join, interval join, as-of rule lookup and a
running share across two merged streams.

Range conditions are turned into equi-joins on time buckets followed by the
exact condition, so Spark can hash-partition both sides (or broadcast a side
that it finds to be small) instead of comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import running
from rivulet.operators.windows import event_time
from rivulet.session import materialize

def _interval_us(interval: str) -> Column:
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {interval}"))


def window_join(
    left: DataFrame, right: DataFrame, key: str, time_left: str, time_right: str, size: str
) -> DataFrame:
    """Pairs of rows with equal ``key`` whose times fall in the same tumbling
    window of ``size``. Both sides carry ``window_start``/``window_end`` and
    are joined on ``(key, window)``, so a hot key is split by window."""
    wl = F.window(event_time(time_left), size)
    wr = F.window(event_time(time_right), size)
    lhs = left.withColumn("window_start", wl.start).withColumn("window_end", wl.end)
    rhs = right.withColumn("window_start", wr.start).withColumn("window_end", wr.end)
    return lhs.join(rhs, [key, "window_start", "window_end"])


def interval_join(
    left: DataFrame, right: DataFrame, key: str, time_left: str, time_right: str, bound: str
) -> DataFrame:
    """Pairs with equal ``key`` and ``left - bound < right < left + bound``
    (both bounds exclusive).

    Time is cut into buckets ``bound`` long; a right row can only pair with
    left rows in its own or a neighbouring bucket, so each right row is
    offered to three buckets and the join runs on ``(key, bucket)``.
    """
    width = _interval_us(bound)
    tl = F.unix_micros(F.col(time_left))
    tr = F.unix_micros(F.col(time_right))
    lhs = left.withColumn("_tb", F.floor(tl / width).cast("long")).withColumn("_tl", tl)
    rhs = right.withColumn("_tr", tr).withColumn(
        "_tb",
        F.explode(
            F.array(*[F.floor(tr / width).cast("long") + d for d in (-1, 0, 1)])
        ),
    )
    joined = lhs.join(rhs, [key, "_tb"]).where(
        (F.col("_tr") > F.col("_tl") - width) & (F.col("_tr") < F.col("_tl") + width)
    )
    return joined.drop("_tb", "_tl", "_tr")


def rules_in_force(
    events: DataFrame,
    rules: DataFrame,
    ts: str,
    effective: str,
    value: str,
    default: Column,
    bucket: str = "1 hour",
) -> DataFrame:
    """Adds ``value`` of the rule in force at each event's ``ts``: the rule
    with the greatest ``effective`` time at or before it, the higher ``seq``
    winning a tie; ``default`` before the first rule.

    Rules become ``[from, to)`` ranges, spread over the time buckets they
    cover; events find their range by an equi-join on the bucket plus the
    range condition. The last rule is open-ended, so an event later than the
    last rule's bucket looks in that bucket. Spark broadcasts the spread
    rules if they are small when it gets to join them, else both sides are
    shuffled on the bucket.
    """
    width = _interval_us(bucket)
    latest = rules.groupBy(F.unix_micros(F.col(effective)).alias("_from")).agg(
        F.max_by(F.col(value), F.col("seq")).alias("_rule_value")
    )
    t_ev = F.unix_micros(F.col(ts))
    # Each range ends where the next rule starts: a suffix minimum over the
    # later start times, computed in two levels like any running value.
    ranges = running(
        latest, [], "_from", {"_to": ("min", F.col("_from"))}, exclusive=True, descending=True
    ).select("_from", "_to", "_rule_value")
    spread = ranges.select(
        "_from",
        "_to",
        "_rule_value",
        F.explode(
            F.sequence(
                F.floor(F.col("_from") / width).cast("long"),
                F.floor(F.coalesce(F.col("_to") - 1, F.col("_from")) / width).cast("long"),
            )
        ).alias("_tb"),
    )
    spread = materialize(spread, "rules")
    last_bucket = spread.agg(F.max("_tb")).first()[0]
    bucket_of = F.floor(F.col("_t") / width).cast("long")
    if last_bucket is not None:
        bucket_of = F.least(bucket_of, F.lit(last_bucket))
    staged = events.withColumn("_t", t_ev).withColumn("_tb", bucket_of)
    cond = (
        (staged["_tb"] == spread["_tb"])
        & (staged["_t"] >= spread["_from"])
        & (spread["_to"].isNull() | (staged["_t"] < spread["_to"]))
    )
    joined = staged.join(spread, cond, "left")
    return joined.select(
        *[staged[c] for c in events.columns],
        F.coalesce(F.col("_rule_value"), default).alias(value),
    )


def running_share(
    left: DataFrame, right: DataFrame, order: str, left_name: str, right_name: str,
    distinct_on: str | None = None,
) -> DataFrame:
    """Merges two streams by ``order`` and, after every row, gives
    ``share = 100 * left rows so far / all rows so far``, with the row's
    ``source``. Unkeyed: a two-level running count over ranges of ``order``.
    Rows repeating ``distinct_on`` are copies and count once.
    """
    merged = left.select(order, F.lit(left_name).alias("source")).unionByName(
        right.select(order, F.lit(right_name).alias("source"))
    )
    counted = running(
        merged,
        [],
        order,
        {
            "_left": ("sum", (F.col("source") == left_name).cast("long")),
            "_all": ("sum", F.lit(1).cast("long")),
        },
        distinct_on=distinct_on,
    )
    return counted.select(
        order,
        "source",
        (F.lit(100.0) * F.col("_left") / F.col("_all")).cast("double").alias("share"),
    )
