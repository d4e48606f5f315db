"""Per-key state across micro-batches with ``transformWithStateInPandas``.

The batch operators in :mod:`rivulet.operators.running` compute the same
results on stored data. On a stream, each key's state lives in the state
store (RocksDB), is committed with every micro-batch and restored on
restart. Rows of a key within a micro-batch are taken in ``seq`` order, so a
stream equals its batch form when micro-batches arrive in ``seq`` order.

A call into Python and a state access cost far more than a step, and many keys
have a few rows only. Keys are therefore handled in groups: one call takes the
rows of all keys of a group, and a slot of the state store holds the states of
the keys that hash to it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import _parse_datatype_string

from rivulet.functions.udf import StepFunction
from rivulet.streaming.runner import use_rocksdb

#: Groups of keys, and slots for their states. Checkpoints depend on both.
GROUPS = 128
SLOTS = 64 * GROUPS
#: Rows that are turned into Python objects at once.
PIECE = 10_000


class RunningCount(StepFunction):
    """Emits, for each row, the key's number of rows so far."""

    def __init__(self, key: str, order: str, name: str) -> None:
        self.key, self.order, self.name = key, order, name

    def initial(self) -> int:
        return 0

    def step(self, state: int, row: dict) -> tuple[int, list[dict]]:
        return state + 1, [{self.order: row[self.order], self.key: row[self.key], self.name: state + 1}]


class ExpiringBuffer(StepFunction):
    """Per key: drop entries that arrived ``ttl_us`` or more before the row,
    append the row, empty the buffer when it holds more than ``limit``
    entries, and emit the buffer's size and ``order`` values. The buffer
    (at most ``limit`` entries) is the key's state."""

    def __init__(self, key: str, order: str, arrival_us: str, ttl_us: int, limit: int) -> None:
        self.key, self.order, self.arrival_us = key, order, arrival_us
        self.ttl_us, self.limit = ttl_us, limit

    def initial(self) -> list[tuple[int, int]]:
        return []

    def step(self, state: list[tuple[int, int]], row: dict) -> tuple[list[tuple[int, int]], list[dict]]:
        seq, t = row[self.order], row[self.arrival_us]
        entries = [(s, a) for s, a in state if a > t - self.ttl_us]
        entries.append((seq, t))
        if len(entries) > self.limit:
            entries = []
        buffer = {"buffer_size": len(entries), "buffer_seqs": [s for s, _ in entries]}
        return entries, [{self.order: seq, self.key: row[self.key], **buffer}]


class StepProcessor(StatefulProcessor):
    """Runs a user :class:`~rivulet.functions.udf.StepFunction` over the rows
    of a group of keys. A slot of the state store holds a pickled table of
    each key's state and the ``order`` of its last row."""

    def __init__(self, fn: StepFunction, key: str, order: str, columns: list[str]) -> None:
        self.fn, self.key, self.order, self.columns = fn, key, order, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.slots = handle.getMapState("slots", "slot int", "states binary")

    def _held(self, rows: Iterator[pd.DataFrame]) -> tuple[list[tuple], np.ndarray, dict[str, pd.Series]]:
        """Keys with their slots, the number of each row's key, and the other
        columns. All rows of a busy key wait here until they can be put in
        order, so each takes no more than its bare values."""
        known: dict[tuple, int] = {}
        numbers: list[np.ndarray] = []
        columns: dict[str, list[pd.Series]] = {}
        for part in rows:
            pairs = zip(part[self.key].tolist(), part["state_slot"].tolist())
            numbers.append(np.fromiter((known.setdefault(pair, len(known)) for pair in pairs), np.int32, len(part)))
            for name in part.columns.difference([self.key, "state_slot", "state_group"], sort=False):
                # A copy, as a column alone would keep the whole part in memory.
                columns.setdefault(name, []).append(part[name].copy())
        batch = {name: pd.concat(columns.pop(name), ignore_index=True) for name in list(columns)}
        return list(known), np.concatenate(numbers), batch

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        keys, numbers, batch = self._held(rows)
        place = np.argsort(batch[self.order].to_numpy(), kind="stable")
        slots: dict[int, dict] = {}
        for slot in {slot for _, slot in keys}:
            stored = self.slots.getValue((slot,))
            slots[slot] = pickle.loads(stored[0]) if stored is not None else {}
        for start in range(0, len(place), PIECE):
            at = place[start : start + PIECE]
            piece = pd.DataFrame({name: column.take(at) for name, column in batch.items()})
            out: list[dict] = []
            for number, row in zip(numbers[at].tolist(), piece.to_dict("records")):
                name, slot = keys[number]
                row[self.key] = name
                states, turn = slots[slot], row[self.order]
                state, last = states[name] if name in states else (self.fn.initial(), turn)
                if turn < last:
                    # Results of later rows are out: an error, never a wrong count.
                    raise ValueError(
                        f"{self.order} {turn} of key {name!r} arrived after {last} had been processed; "
                        "micro-batches must follow that order"
                    )
                state, emitted = self.fn.step(state, row)
                states[name] = (state, turn)
                out.extend(emitted)
            yield pd.DataFrame(out, columns=self.columns)
        for slot, states in slots.items():
            self.slots.updateValue((slot,), (pickle.dumps(states),))

    def close(self) -> None:
        pass


def running_count_stream(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Streaming running count per key (see :class:`RunningCount`)."""
    key_type = df.schema[key].dataType.simpleString()
    order_type = df.schema[order].dataType.simpleString()
    schema = f"{order} {order_type}, {key} {key_type}, {name} bigint"
    return step_stream(df.select(key, order), key, order, RunningCount(key, order, name), schema)


def expiring_buffer_stream(
    df: DataFrame, key: str, order: str, arrival: str, ttl_us: int, limit: int
) -> DataFrame:
    """Streaming form of :func:`rivulet.operators.running.ttl_overflow_buffer`."""
    key_type = df.schema[key].dataType.simpleString()
    staged = df.select(key, order, F.unix_micros(F.col(arrival)).alias("arrival_us"))
    schema = f"{order} bigint, {key} {key_type}, buffer_size int, buffer_seqs array<bigint>"
    return step_stream(staged, key, order, ExpiringBuffer(key, order, "arrival_us", ttl_us, limit), schema)


def step_stream(df: DataFrame, key: str, order: str, fn: StepFunction, schema: str) -> DataFrame:
    """Streaming form of :func:`rivulet.functions.udf.fold_keyed`."""
    use_rocksdb(df.sparkSession)
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")
    placed = df.withColumn("state_slot", slot).withColumn("state_group", F.col("state_slot") % GROUPS)
    return placed.groupBy("state_group").transformWithStateInPandas(
        statefulProcessor=StepProcessor(fn, key, order, _parse_datatype_string(schema).names),
        outputStructType=schema,
        outputMode="Append",
        timeMode="None",
    )
