"""The processor behind keyed stream state, given rows without a stream."""

from __future__ import annotations

import tracemalloc

import pandas as pd

from rivulet.functions.udf import KindCounter
from rivulet.streaming import stateful


class Store:
    """Stands for the state store of one group of keys."""

    def __init__(self) -> None:
        self.values: dict = {}

    def getMapState(self, *_schema):
        return self

    def getValue(self, key):
        return self.values.get(key)

    def updateValue(self, key, value):
        self.values[key] = value


def call(fn, store, columns, *parts):
    processor = stateful.StepProcessor(fn, "k", "seq", columns)
    processor.init(store)
    return list(processor.handleInputRows((0,), iter(parts), None))


def test_one_call_takes_many_keys():
    # Made-up events, out of order, of 500 keys in 4 slots.
    rows = pd.DataFrame({"seq": range(2000), "k": [f"k{i % 500}" for i in range(2000)], "kind": "add"})
    rows["state_slot"] = rows["seq"] % 500 % 4
    store = Store()
    columns = ["seq", "k", "kind_counts"]
    early, late = rows[:1000].sample(frac=1, random_state=1), rows[1000:]
    out = pd.concat(call(KindCounter("k"), store, columns, early[:300], early[300:]) + call(KindCounter("k"), store, columns, late))
    assert len(store.values) == 4
    assert {s: c["add"] for s, c in zip(out["seq"], out["kind_counts"])} == {s: s // 500 + 1 for s in range(2000)}


def test_buffers_of_a_busy_key_leave_in_pieces(monkeypatch):
    # Made-up arrivals, one a second.
    monkeypatch.setattr(stateful, "PIECE", 100)
    rows = pd.DataFrame({"seq": range(1000), "k": "u", "t": range(1000), "state_slot": 0})
    fn = stateful.ExpiringBuffer("k", "seq", "t", 3, 10)
    out = call(fn, Store(), ["seq", "k", "buffer_size", "buffer_seqs"], rows)
    assert [len(part) for part in out] == [100] * 10
    assert pd.concat(out)["buffer_seqs"].tolist() == [list(range(max(s - 2, 0), s + 1)) for s in range(1000)]


def test_rows_of_a_busy_key_wait_as_bare_values(monkeypatch):
    # Made-up arrivals of one key, in parts that are out of order.
    monkeypatch.setattr(stateful, "PIECE", 100)
    n, size = 400_000, 10_000

    def parts():
        for start in range(n - size, -1, -size):
            seq = range(start, start + size)
            yield pd.DataFrame({"k": "u", "seq": seq, "t": seq, "state_slot": 0, "state_group": 0})

    processor = stateful.StepProcessor(stateful.ExpiringBuffer("k", "seq", "t", 3, 10), "k", "seq", ["seq", "buffer_seqs"])
    processor.init(Store())
    tracemalloc.start()
    first = next(processor.handleInputRows((0,), parts(), None))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first["buffer_seqs"].tolist()[:4] == [[0], [0, 1], [0, 1, 2], [1, 2, 3]]
    assert peak < 45 * n
