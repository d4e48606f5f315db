"""Order-dependent operators on streams: event-time windows, sessions, an
interval join, count triggers and a running share (see
:mod:`rivulet.streaming.ordered`).

A row is late by the greatest event time among the rows before it, not by a
watermark that moves once per batch. Times are microseconds in state tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import interval_join
from rivulet.operators.prefix import running
from rivulet.operators.windows import merge_intervals
from rivulet.session import materialize
from rivulet.streaming.ordered import OrderedJob

_NEWEST = "source string, t long"


def _newest(rows: DataFrame, state: DataFrame) -> tuple[dict, dict, DataFrame]:
    """Greatest event time ``t`` by source, before and after ``rows``."""
    before = dict(state.collect())
    after = dict(rows.select("source", "t").union(state).groupBy("source").agg(F.max("t")).collect())
    return before, after, rows.sparkSession.createDataFrame(list(after.items()), _NEWEST)


def _with_newest(rows: DataFrame, before: dict, **sources: str) -> DataFrame:
    """Adds ``newest``, the greatest ``t`` among the rows before each; with
    ``sources`` a column for each of them, over that source's rows only."""
    names = sources or {"newest": None}
    values = {
        name: F.col("t") if source is None else F.when(F.col("source") == source, F.col("t")) for name, source in names.items()
    }
    found = running(rows, [], "seq", {name: ("max", t) for name, t in values.items()}, exclusive=True)
    known = {name: before.get(source) if source else max(before.values(), default=None) for name, source in names.items()}
    return found.withColumns({name: F.greatest(name, F.lit(t).cast("long")) for name, t in known.items()})


class EventWindows(OrderedJob):
    """Sums per event-time window, for any number of reports at once.

    ``windows`` gives a row's windows, an array of ``report, kind, start, stop,
    n``; each takes the row's ``n`` unless it had closed before the row came,
    ``delay_us`` after its end. A window is put out when it closes. Rows need
    ``t``; the state holds the windows still open.
    """

    output = "report string, kind string, window_start timestamp, window_end timestamp, value long"
    states = {"newest": _NEWEST, "open": "report string, kind string, start long, stop long, n long"}

    def __init__(self, windows: Column, delay_us: int = 500_000) -> None:
        self.windows, self.delay_us = windows, delay_us

    def step(self, rows, state):
        before, after, newest = _newest(rows, state["newest"])
        taken = (
            _with_newest(rows.select("seq", "t", self.windows.alias("windows")), before)
            .select("newest", F.inline("windows"))
            .where(F.col("newest").isNull() | (F.col("stop") > F.col("newest") - self.delay_us))
            .drop("newest")
        )
        counted = materialize(
            taken.unionByName(state["open"]).groupBy("report", "kind", "start", "stop").agg(F.sum("n").alias("n")), "windows"
        )
        closed = F.col("stop") <= max(after.values(), default=0) - self.delay_us
        return self._shown(counted.where(closed)), {"newest": newest, "open": counted.where(~closed)}

    def _shown(self, counted: DataFrame) -> DataFrame:
        start, stop = (F.timestamp_micros(c).alias(f"window_{name}") for c, name in (("start", "start"), ("stop", "end")))
        return counted.select("report", "kind", start, stop, F.col("n").alias("value"))

    def rest(self, state):
        return self._shown(state["open"])


class Sessions(OrderedJob):
    """Sessions over all rows: each covers ``[t, t + gap)``, and covers that
    overlap or touch belong together.

    A row whose cover ended ``delay_us`` before the newest time is late and
    dropped. Rows need ``t``, ``gap`` (microseconds, 1 to ``longest_gap``) and
    ``n``, which is summed per session. The state holds the sessions that a row
    can still extend or connect.
    """

    output = "session_start timestamp, session_end timestamp, registrations long"
    states = {"newest": _NEWEST, "open": "t long, reach long, n long"}

    def __init__(self, longest_gap: int = 1000, delay_us: int = 500_000) -> None:
        self.longest_gap, self.delay_us = longest_gap, delay_us

    def step(self, rows, state):
        before, after, newest = _newest(rows, state["newest"])
        allowed = F.col("gap").between(1, self.longest_gap)
        wrong = F.concat(F.lit(f"a gap must be from 1 to {self.longest_gap}, not "), F.coalesce(F.col("gap").cast("string"), F.lit("null")))
        reach = F.col("t") + F.when(allowed, F.col("gap")).otherwise(F.raise_error(wrong).cast("long"))
        covers = _with_newest(rows.select("seq", "t", reach.alias("reach"), "n"), before).where(
            F.col("newest").isNull() | (F.col("reach") > F.col("newest") - self.delay_us)
        )
        merged = materialize(merge_intervals(covers.select("t", "reach", "n").unionByName(state["open"])), "sessions")
        # Rows to come start later than this, or are late.
        closed = F.col("reach") <= max(after.values(), default=0) - self.delay_us - self.longest_gap
        return self._shown(merged.where(closed)), {"newest": newest, "open": merged.where(~closed)}

    def _shown(self, merged: DataFrame) -> DataFrame:
        return merged.select(
            F.timestamp_micros("t").alias("session_start"), F.timestamp_micros("reach").alias("session_end"), F.col("n").alias("registrations")
        )

    def rest(self, state):
        return self._shown(state["open"])


class IntervalJoin(OrderedJob):
    """Pairs of a left and a right row with equal ``key`` whose times are less
    than ``bound_us`` apart.

    A row is late, and joins nothing, if it lies more than ``delay_us`` before
    the newest left time or before the newest right time, whichever is less.
    Rows need ``key`` and ``t``. The state holds the rows that can still pair.
    """

    output = "left_seq long, right_seq long, key string, left_t long, right_t long"
    states = {"newest": _NEWEST, "waiting": "source string, seq long, key string, t long"}

    def __init__(self, left: str, right: str, bound_us: int = 2_000_000, delay_us: int = 500_000) -> None:
        self.left, self.right, self.bound_us, self.delay_us = left, right, bound_us, delay_us

    def _pairs(self, a: DataFrame, b: DataFrame) -> DataFrame:
        left, right = (
            rows.where(F.col("source") == source).select(
                F.col("seq").alias(f"{side}_seq"), "key", F.timestamp_micros("t").alias(f"{side}_ts"), F.col("t").alias(f"{side}_t")
            )
            for rows, source, side in ((a, self.left, "left"), (b, self.right, "right"))
        )
        found = interval_join(left, right, "key", "left_ts", "right_ts", f"{self.bound_us} microseconds")
        return found.select("left_seq", "right_seq", "key", "left_t", "right_t")

    def step(self, rows, state):
        before, after, newest = _newest(rows, state["newest"])
        marked = _with_newest(rows, before, newest_left=self.left, newest_right=self.right)
        behind = F.col("t") < F.least("newest_left", "newest_right") - self.delay_us
        late = F.col("newest_left").isNotNull() & F.col("newest_right").isNotNull() & behind
        columns = ["source", "seq", "key", "t"]
        fresh = materialize(marked.where(F.col("key").isNotNull() & ~late).select(columns), "interval_join")
        waiting = state["waiting"]
        pairs = self._pairs(fresh, fresh.unionByName(waiting)).unionByName(self._pairs(waiting, fresh))
        kept = fresh.unionByName(waiting)
        if len(after) == 2:
            kept = kept.where(F.col("t") > min(after.values()) - self.delay_us - self.bound_us)
        return pairs, {"newest": newest, "waiting": kept}


class RunningShare(OrderedJob):
    """After every row: rows of ``left`` and of all other sources so far, and
    the share of ``left`` in percent."""

    output = "seq long, lefts long, others long, share double"
    states = {"counted": "lefts long, others long"}

    def __init__(self, left: str) -> None:
        self.left = left

    def step(self, rows, state):
        lefts, others = state["counted"].first() or (0, 0)
        is_left = (F.col("source") == self.left).cast("long")
        counted = running(
            rows.select("seq", is_left.alias("is_left")), [], "seq", {"l": ("sum", F.col("is_left")), "r": ("sum", 1 - F.col("is_left"))}
        ).select("seq", (F.col("l") + lefts).alias("lefts"), (F.col("r") + others).alias("others"))
        share = (100.0 * F.col("lefts") / (F.col("lefts") + F.col("others"))).alias("share")
        added = rows.agg(F.coalesce(F.sum(is_left), F.lit(0)), F.count("*")).first()
        total = [(lefts + added[0], others + added[1] - added[0])]
        return counted.select("*", share), {"counted": rows.sparkSession.createDataFrame(total, self.states["counted"])}


class WindowTriggers(OrderedJob):
    """Fires at every ``every``-th row of a tumbling window over arrival time,
    with the window's rows so far (``window``) and since its last firing
    (``purging``).

    Rows need ``t``, their time of arrival. It follows ``seq`` but for the
    clocks of different machines: windows are remembered for ``skew_us``, and
    a row that comes later than that is an error.
    """

    output = "trigger string, seq long, window_start timestamp, value long"
    states = {"newest": _NEWEST, "counted": "start long, before long"}

    def __init__(self, size_us: int = 5_000_000, every: int = 5, skew_us: int = 3_600_000_000) -> None:
        self.size_us, self.every, self.skew_us = size_us, every, skew_us

    def step(self, rows, state):
        before, after, newest = _newest(rows, state["newest"])
        oldest = rows.agg(F.min("t")).first()[0]
        forgotten = max(before.values(), default=0) - self.skew_us
        if before and oldest is not None and oldest < forgotten:
            raise ValueError(f"a row arrived {(forgotten - oldest) // 1_000_000} s after its window had been forgotten")
        start = (F.col("t") - F.pmod("t", F.lit(self.size_us))).alias("start")
        numbered = running(rows.select("seq", start), ["start"], "seq", {"n": ("sum", F.lit(1))})
        so_far = F.col("n") + F.coalesce("before", F.lit(0))
        fired = numbered.join(state["counted"], "start", "left").select("seq", "start", so_far.alias("n")).where(F.col("n") % self.every == 0)
        values = [F.struct(F.lit("window").alias("trigger"), F.col("n").alias("value")), F.struct(F.lit("purging").alias("trigger"), F.lit(self.every).cast("long").alias("value"))]
        out = fired.select("seq", F.timestamp_micros("start").alias("window_start"), F.inline(F.array(*values))).select("trigger", "seq", "window_start", "value")
        counts = rows.select(start, F.lit(1).alias("before")).unionByName(state["counted"]).groupBy("start").agg(F.sum("before").alias("before"))
        # A window still takes rows that arrive until `skew_us` after the newest.
        kept = counts.where(F.col("start") > max(after.values(), default=0) - self.skew_us - self.size_us)
        return out, {"newest": newest, "counted": kept}


class GlobalTrigger(OrderedJob):
    """Fires at every ``every``-th row of the stream with the sum of ``n`` since
    its start."""

    output = WindowTriggers.output
    states = {"counted": "rows long, n long"}

    def __init__(self, every: int = 10) -> None:
        self.every = every

    def step(self, rows, state):
        count, total = state["counted"].first() or (0, 0)
        numbered = running(rows.select("seq", "n"), [], "seq", {"place": ("sum", F.lit(1)), "sum": ("sum", F.col("n"))})
        out = numbered.where((F.col("place") + count) % self.every == 0).select(
            F.lit("global").alias("trigger"), "seq", F.lit(None).cast("timestamp").alias("window_start"), (F.col("sum") + total).alias("value")
        )
        added = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        after = [(count + added[0], total + added[1])]
        return out, {"counted": rows.sparkSession.createDataFrame(after, self.states["counted"])}
