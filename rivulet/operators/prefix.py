"""Running (prefix) aggregates that stay parallel under skew.

A running value per key in arrival order is naturally written as an
aggregate over ``Window.partitionBy(key).orderBy(seq)``. That puts every row
of a key into one task, and with no key at all (a global running count) every
row of the table into one task. Here the order column is cut into ranges
(buckets), and the work is done in two levels:

1. within ``(key, bucket)``: the running aggregate over the bucket's rows,
   computed by one windowed pass after one hash shuffle on
   ``(key, bucket)``. Redelivered copies of a row (``distinct_on``) are
   dropped inside that same stage, since copies share key and bucket;
2. across buckets: the bucket totals come from a separate aggregate over the
   input's few needed columns, combined map-side before its shuffle; an
   exclusive prefix of those totals per key runs over a table with one row
   per ``(key, bucket)``, which is joined back on ``(key, bucket)``.

A hot key is spread over as many tasks as it has buckets, the wide rows
cross the network once, and the table of bucket totals is small next to the
input. Aggregates must be associative: sums, counts, maxima and minima.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import shuffle_partitions

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


#: Quantiles that :func:`range_buckets` takes of the order column.
SEGMENTS = 32
#: Rows for one task: larger inputs get more tasks and ranges, not larger ones.
TASK_ROWS = 500_000


def range_buckets(
    bounds_from: DataFrame, order: str, buckets: int
) -> Column:
    """Ranges of ``order`` numbered from 0, each with about as many rows.

    One aggregate over the one column of ``bounds_from`` gives its approximate
    quantiles. Between two of them the ranges are of equal width, so however
    the values are spread, a range holds at most one segment's rows. The
    number of a range is plain arithmetic in double precision, monotone in
    ``order``, which is all the two-level scan needs.
    """
    return _ranges(bounds_from, order, buckets)[0]


def _ranges(bounds_from: DataFrame, order: str, buckets: int | None = None) -> tuple[Column, int]:
    """The ranges of :func:`range_buckets`, by default as many as the number of
    rows asks for, and the number of tasks that suits the rows."""
    x = F.col(order).cast("double")
    shares = [i / SEGMENTS for i in range(SEGMENTS + 1)]
    found, rows = bounds_from.agg(F.percentile_approx(x, shares, 1000), F.count("*")).first()
    tasks = -(-rows // TASK_ROWS)
    knots = sorted(set(found or ()))
    parts = -(-(buckets or max(default_buckets(bounds_from), 4 * tasks)) // SEGMENTS)

    def number(first: int, last: int) -> Column:
        if last - first == 1:
            step = F.floor((x - knots[first]) * (parts / (knots[last] - knots[first])))
            return first * parts + F.least(F.greatest(step, F.lit(0)), F.lit(parts - 1))
        middle = (first + last) // 2
        return F.when(x < knots[middle], number(first, middle)).otherwise(number(middle, last))

    return (number(0, len(knots) - 1) if len(knots) > 1 else F.lit(0)).cast("long"), tasks


def default_buckets(df: DataFrame) -> int:
    return max(8, 4 * shuffle_partitions(df.sparkSession))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Mapping[str, tuple[str, Column]],
    *,
    exclusive: bool = False,
    descending: bool = False,
    bucket: Column | None = None,
    buckets: int | None = None,
    bounds_from: DataFrame | None = None,
    distinct_on: str | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``.

    ``values`` maps an output column to ``(aggregate, expression)`` with the
    aggregate one of ``sum``, ``max``, ``min``; a running count is
    ``("sum", lit(1))``. ``exclusive`` leaves the current row out;
    ``descending`` runs from the last row backwards (suffix aggregates).
    Keys must not be null and ``order`` must be unique within a key.

    ``bucket`` may be given as a column that is monotone in ``order`` (for
    example a time bucket); by default ``order`` is cut into about
    ``buckets`` ranges of equally many rows. With ``distinct_on``, rows repeating that column's
    value are exact copies of one row and are counted once.
    """
    keys = list(keys)
    tasks = 0
    if bucket is None:
        bucket, tasks = _ranges(bounds_from if bounds_from is not None else df, order, buckets)
    b = "_run_bucket"
    part = [*keys, b]
    staged = df.withColumn(b, bucket)
    exprs = {name: expr for name, (_, expr) in values.items()}

    def spread(rows: DataFrame) -> DataFrame:
        many = tasks > shuffle_partitions(df.sparkSession)
        return rows.repartition(tasks, *part) if many else rows.repartition(*part)

    # Bucket totals from the needed columns only, combined map-side. Copies
    # change sums, but neither maxima nor minima.
    if distinct_on and any(agg == "sum" for agg, _ in values.values()):
        per_row = spread(staged).groupBy(*part, distinct_on).agg(
            *[F.first(expr).alias(f"_v_{name}") for name, expr in exprs.items()]
        )
        totals = per_row.groupBy(*part).agg(
            *[_AGG[agg](F.col(f"_v_{name}")).alias(f"_tot_{name}") for name, (agg, _) in values.items()]
        )
    else:
        totals = staged.groupBy(*part).agg(
            *[_AGG[agg](expr).alias(f"_tot_{name}") for name, (agg, expr) in values.items()]
        )

    # Running values within each bucket: one shuffle on (key, bucket); the
    # de-duplication and the window reuse its partitioning.
    clustered = spread(staged)
    if distinct_on:
        clustered = clustered.dropDuplicates([*part, distinct_on])
    sort = F.col(order).desc() if descending else F.col(order).asc()
    last = -1 if exclusive else Window.currentRow
    w_run = Window.partitionBy(*part).orderBy(sort).rowsBetween(
        Window.unboundedPreceding, last
    )
    within = clustered.select(
        "*",
        *[_AGG[agg](expr).over(w_run).alias(f"_in_{name}") for name, (agg, expr) in values.items()],
    )

    bsort = F.col(b).desc() if descending else F.col(b).asc()
    w_prev = Window.partitionBy(*keys).orderBy(bsort).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part,
        *[
            _AGG[agg](F.col(f"_tot_{name}")).over(w_prev).alias(f"_off_{name}")
            for name, (agg, _) in values.items()
        ],
    )
    joined = within.join(offsets, on=part, how="inner")

    out = []
    for name, (agg, _) in values.items():
        off, cur = F.col(f"_off_{name}"), F.col(f"_in_{name}")
        if agg == "sum":
            col = F.coalesce(off, F.lit(0)) + F.coalesce(cur, F.lit(0))
        elif agg == "max":
            col = F.greatest(off, cur)
        else:
            col = F.least(off, cur)
        out.append(col.alias(name))
    return joined.select(*df.columns, *out)
