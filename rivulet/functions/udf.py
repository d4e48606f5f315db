"""Extension points for logic that has no native expression.

All of them move data between the JVM and Python in Arrow batches, never a
row at a time:

* :func:`map_with_setup` - a batch function with set-up before a task's first
  batch and tear-down after its last (also when the task fails);
* :class:`UnitsTableFunction` - a Python table function (zero or more rows per
  input row) with the same life cycle, applied to a table;
* :func:`aggregate_groups` - a user aggregate given as create, add, merge and
  result, combined map-side per task before the shuffle;
* :func:`apply_to_groups` - a user function over each group's key and rows;
* :func:`fold_keyed` - a user step function with per-key state over each key's
  rows in order (the batch form of :mod:`rivulet.streaming.stateful`).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.types import _parse_datatype_string


class BatchFunction:
    """Maps Arrow record batches; ``setup`` and ``teardown`` run once per task."""

    def setup(self) -> None:
        pass

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        raise NotImplementedError

    def teardown(self) -> None:
        pass


def map_with_setup(
    df: DataFrame, factory: Callable[[], BatchFunction], schema: str
) -> DataFrame:
    """Run a :class:`BatchFunction` over every partition of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = factory()
        fn.setup()
        try:
            for batch in batches:
                yield fn(batch)
        finally:
            fn.teardown()

    return df.mapInArrow(run, schema)


class TimesTen(BatchFunction):
    """Example batch function: ``value10 = value * 10`` (64-bit, null stays
    null), keeping ``seq``."""

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        value = batch.column("value").cast(pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column("seq"), pc.multiply_checked(value, 10)],
            names=["seq", "value10"],
        )


@arrow_udtf(returnType="seq bigint, unit int, sku string")
class UnitsTableFunction:
    """Example table function over a table's Arrow batches: an add with quantity
    ``q > 0`` yields ``q`` rows numbered ``unit`` 0..q-1 with the event's SKU;
    other events yield nothing. ``__init__`` is the per-task set-up and
    ``cleanup`` the tear-down."""

    def __init__(self) -> None:
        self.batches_seen = 0

    def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        self.batches_seen += 1
        quantity = pc.if_else(pc.equal(batch.column("kind"), "add"), batch.column("quantity"), 0)
        units = np.maximum(np.asarray(pc.fill_null(quantity, 0), np.int64), 0)
        row = np.repeat(np.arange(len(units)), units)
        unit = np.arange(len(row)) - np.repeat(np.cumsum(units) - units, units)
        own = pa.table({"seq": batch.column("seq"), "sku": batch.column("sku")}).take(pa.array(row))
        yield pa.table({"seq": own["seq"], "unit": pa.array(unit.astype(np.int32)), "sku": own["sku"]})

    def cleanup(self) -> None:
        self.batches_seen = 0


class Aggregate:
    """A user aggregate: ``create``, ``add``, ``merge`` and ``result``.

    Accumulators must be picklable. ``add_batch`` may be overridden with a
    vectorised form; by default it calls ``add`` once per row.
    """

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, row: dict) -> Any:
        raise NotImplementedError

    def add_batch(self, acc: Any, rows: pd.DataFrame) -> Any:
        for row in rows.to_dict("records"):
            acc = self.add(acc, row)
        return acc

    def add_grouped(self, rows: pd.DataFrame, keys: list[str]) -> dict[tuple, Any]:
        """Accumulators of one batch per key. Override with a vectorised
        form when the aggregate allows one."""
        out = {}
        for key, group in rows.groupby(keys, sort=False, dropna=False):
            out[key if isinstance(key, tuple) else (key,)] = self.add_batch(self.create(), group)
        return out

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> Any:
        raise NotImplementedError


class CountIf(Aggregate):
    """Example aggregate: rows whose ``column`` equals ``value``."""

    def __init__(self, column: str, value: Any) -> None:
        self.column, self.value = column, value

    def create(self) -> int:
        return 0

    def add(self, acc: int, row: dict) -> int:
        return acc + (1 if row[self.column] == self.value else 0)

    def add_batch(self, acc: int, rows: pd.DataFrame) -> int:
        return acc + int((rows[self.column] == self.value).sum())

    def add_grouped(self, rows: pd.DataFrame, keys: list[str]) -> dict[tuple, int]:
        hits = (rows[self.column] == self.value).astype("int64")
        sums = hits.groupby([rows[k] for k in keys], sort=False, dropna=False).sum()
        return {k if isinstance(k, tuple) else (k,): int(v) for k, v in sums.items()}

    def merge(self, a: int, b: int) -> int:
        return a + b

    def result(self, acc: int) -> int:
        return acc


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    agg: Aggregate,
    key_schema: str,
    result_field: str,
) -> DataFrame:
    """Group ``df`` by ``keys`` and reduce each group with ``agg``.

    Each task first folds its own rows into one accumulator per key
    (``mapInPandas``); only those partial accumulators are shuffled, so a hot
    key sends one small value per task. Partials are then merged per key
    (``applyInPandas``), in whatever order they arrive.
    ``key_schema`` is the DDL of the key columns and ``result_field`` the DDL
    of the result column, e.g. ``"registrations bigint"``.
    """
    keys = list(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for key, acc in agg.add_grouped(pdf, keys).items():
                accs[key] = acc if key not in accs else agg.merge(accs[key], acc)
        if accs:
            out = pd.DataFrame([list(k) for k in accs], columns=keys)
            out["_acc"] = [pickle.dumps(a) for a in accs.values()]
            yield out

    result_name = result_field.split()[0]

    def final(key: tuple, pdf: pd.DataFrame) -> list[dict]:
        acc = agg.create()
        for blob in pdf["_acc"]:
            acc = agg.merge(acc, pickle.loads(blob))
        return [{**dict(zip(keys, key)), result_name: agg.result(acc)}]

    partials = df.mapInPandas(partial, f"{key_schema}, _acc binary")
    return map_groups(partials, keys, final, f"{key_schema}, {result_field}")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], Any],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``fn(key, rows)`` once per group of ``keys`` with all of the
    group's rows (sorted by ``order`` when given). ``fn`` returns a pandas
    DataFrame or an iterable of row dicts.

    Rows are hash-partitioned on the keys and sorted within each partition,
    so every group is one contiguous run of rows; one Python worker per task
    walks the runs and the results of a whole Arrow batch are sent back at
    once. Unlike a per-group pandas call, this costs one Arrow stream per
    task however many small groups there are.
    """
    keys = list(keys)
    names = _parse_datatype_string(schema).names
    staged = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def emit(results: list) -> pd.DataFrame:
        frames = [r for r in results if isinstance(r, pd.DataFrame)]
        records = [row for r in results if not isinstance(r, pd.DataFrame) for row in r]
        if records:
            frames.append(pd.DataFrame.from_records(records, columns=names))
        return pd.concat(frames, ignore_index=True)[names] if frames else pd.DataFrame(columns=names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: pd.DataFrame | None = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = tuple(pdf.iloc[-1][k] for k in keys)
            tail = _same_nulls(pdf, keys, last)
            carry, head = pdf[tail], pdf[~tail]
            if not head.empty:
                yield emit([
                    fn(key if isinstance(key, tuple) else (key,), rows)
                    for key, rows in head.groupby(keys, sort=False, dropna=False)
                ])
        if carry is not None and not carry.empty:
            yield emit([fn(tuple(carry.iloc[0][k] for k in keys), carry)])

    return staged.mapInPandas(run, schema)


def _same_nulls(pdf: pd.DataFrame, keys: list[str], last: tuple) -> pd.Series:
    """Rows whose keys equal ``last`` where equality of two nulls counts."""
    match = pd.Series(True, index=pdf.index)
    for k, v in zip(keys, last):
        col = pdf[k]
        match &= col.isna() if pd.isna(v) else col.eq(v)
    return match


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``fn(key, rows)`` once per group with all of the group's rows."""
    return map_groups(df, keys, fn, schema)


def seqs_of_window(key: tuple, rows: pd.DataFrame) -> list[dict]:
    """Example whole-window function: the number of events and their ``seq``
    values ascending, for a key of ``(kind, window_start, window_end)``."""
    kind, start, end = key
    seqs = sorted(rows["seq"].tolist())
    return [
        {"kind": kind, "window_start": start, "window_end": end, "events": len(seqs), "seqs": seqs}
    ]


class StepFunction:
    """A per-key step function: ``initial()`` gives a fresh state, and
    ``step(state, row)`` returns the new state and the rows to emit.

    A step function whose effect on the state over a run of rows can be
    summarised sets ``splittable`` and implements ``summarize(rows)`` and
    ``combine(state, summary)``, such that folding ``step`` over the rows
    from ``state`` ends in ``combine(state, summarize(rows))``. A key's rows
    can then be folded in blocks in parallel.
    """

    splittable = False

    def initial(self) -> Any:
        raise NotImplementedError

    def step(self, state: Any, row: dict) -> tuple[Any, list[dict]]:
        raise NotImplementedError

    def summarize(self, rows: pd.DataFrame) -> Any:
        raise NotImplementedError

    def combine(self, state: Any, summary: Any) -> Any:
        raise NotImplementedError


class KindCounter(StepFunction):
    """Example step function: a map from kind to its count so far, updated
    and then emitted with the event's ``seq`` and key."""

    def __init__(self, key: str = "sku") -> None:
        self.key = key

    def initial(self) -> dict:
        return {}

    splittable = True

    def step(self, state: dict, row: dict) -> tuple[dict, list[dict]]:
        kind = row["kind"]
        state = dict(state)
        state[kind] = state.get(kind, 0) + 1
        return state, [{"seq": row["seq"], self.key: row[self.key], "kind_counts": dict(state)}]

    def summarize(self, rows: pd.DataFrame) -> dict:
        return {k: int(v) for k, v in rows["kind"].value_counts().items()}

    def combine(self, state: dict, summary: dict) -> dict:
        out = dict(state)
        for kind, n in summary.items():
            out[kind] = out.get(kind, 0) + n
        return out


def fold_keyed(
    df: DataFrame,
    key: str,
    order: str,
    fn: StepFunction,
    schema: str,
    buckets: int | None = None,
) -> DataFrame:
    """Run ``fn`` over each key's rows in ``order``, carrying its state.

    A step function is sequential, so by default each key's rows are folded
    in one task; keep the input narrow (select the needed columns first).
    When ``fn`` is splittable, a key's rows are cut into ranges of ``order``
    instead: every ``(key, range)`` summarises its rows in parallel, the
    summaries are chained per key over the small table of ranges to give
    each range its starting state, and each range is then folded on its own.
    """
    names = _parse_datatype_string(schema).names

    def run_from(state: Any, rows: pd.DataFrame) -> list[dict]:
        out: list[dict] = []
        for row in rows.to_dict("records"):
            state, emitted = fn.step(state, row)
            out.extend(emitted)
        return out

    if not fn.splittable:
        return map_groups(df, [key], lambda _k, rows: run_from(fn.initial(), rows), schema, order=[order])

    from pyspark.sql import functions as F

    from rivulet.operators.prefix import default_buckets, range_buckets

    staged = df.withColumn("_b", range_buckets(df, order, buckets or default_buckets(df)))
    key_type = df.schema[key].dataType.simpleString()

    def summarize(k: tuple, rows: pd.DataFrame) -> list[dict]:
        return [{key: k[0], "_b": int(k[1]), "_summary": pickle.dumps(fn.summarize(rows))}]

    summaries = map_groups(staged, [key, "_b"], summarize, f"{key} {key_type}, _b bigint, _summary binary")

    def chain(k: tuple, rows: pd.DataFrame) -> list[dict]:
        state, out = fn.initial(), []
        for b, blob in zip(rows["_b"].tolist(), rows["_summary"].tolist()):
            out.append({key: k[0], "_b": int(b), "_state": pickle.dumps(state)})
            state = fn.combine(state, pickle.loads(blob))
        return out

    starts = map_groups(summaries, [key], chain, f"{key} {key_type}, _b bigint, _state binary", order=["_b"])

    def fold(_k: tuple, rows: pd.DataFrame) -> list[dict]:
        state = pickle.loads(rows["_state"].iloc[0])
        return run_from(state, rows.drop(columns=["_b", "_state"]))

    return map_groups(
        staged.join(starts, [key, "_b"]).select(*df.columns, "_b", "_state"),
        [key, "_b"], fold, schema, order=[order],
    ).select(*[F.col(n) for n in names])
