"""The per-user buffer with 20 s expiry and clearing past ten entries,
checked against a direct fold over each user's events."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import data_root
from rivulet.plans import cart


def brute_force(events: pd.DataFrame, ttl_us: int, limit: int) -> dict[int, tuple[int, list[int]]]:
    out = {}
    for _, rows in events.sort_values("seq").groupby("user_id", sort=False):
        buf: list[tuple[int, int]] = []
        for seq, t in zip(rows["seq"], rows["t"]):
            buf = [(s, a) for s, a in buf if a > t - ttl_us]
            buf.append((seq, t))
            if len(buf) > limit:
                buf = []
            out[int(seq)] = (len(buf), [s for s, _ in buf])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_fold(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    events = (
        cart.user_cart_events(spark, data_dir)
        .selectExpr("seq", "user_id", "unix_micros(arrival_ts) AS t")
        .toPandas()
    )
    expected = brute_force(events, cart.TTL_US, cart.BUFFER_LIMIT)
    got = {
        r.seq: (r.buffer_size, list(r.buffer_seqs))
        for r in cart.expiring_overflow_buffer(spark, data_dir).collect()
    }
    assert got == expected
    assert any(size == 0 for size, _ in expected.values())


def test_stream_form_matches_fold_across_restart(spark, scratch_dir):
    from test_streams import release, staged

    from rivulet.plans import streams

    data_dir = f"{data_root()}/odd"
    live, rest = staged(data_dir, "cart_events", scratch_dir)
    out = f"{scratch_dir}/out"
    streams.expiring_buffer_job(spark, data_dir, out_dir=out, folder=live)
    release(live, rest)
    got = {
        r.seq: (r.buffer_size, list(r.buffer_seqs))
        for r in streams.expiring_buffer_job(spark, data_dir, out_dir=out, folder=live).collect()
    }
    events = (
        cart.user_cart_events(spark, data_dir)
        .selectExpr("seq", "user_id", "unix_micros(arrival_ts) AS t")
        .toPandas()
    )
    assert got == brute_force(events, cart.TTL_US, cart.BUFFER_LIMIT)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder):
    from conftest import check_against_sql

    data_dir = f"{data_root()}/{folder}"
    check_against_sql(cart.expiring_overflow_buffer(spark, data_dir), data_dir, cart.EXPIRING_BUFFER_SQL)
