"""Spark's watermark on a stream of small batches, and the message relay
reading a stored topic as a stream."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import check_against_sql
from rivulet.streaming.jobs import watermarked_window_counts
from rivulet.streaming.runner import finish


def test_spark_watermark_closes_windows_per_batch(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    base = dt.datetime(2022, 2, 2)
    # Made-up event times, one file per micro-batch.
    for i, secs in enumerate([[1, 10], [2], [2, 9], [20]]):
        ts = pa.array([base + dt.timedelta(seconds=s) for s in secs], pa.timestamp("us", tz="UTC"))
        pq.write_table(pa.table({"ts": ts}), f"{folder}/part-{i}.parquet")
        # The source takes files by their time of change.
        os.utime(f"{folder}/part-{i}.parquet", (1_600_000_000 + i,) * 2)
    stream = spark.readStream.schema("ts timestamp").option("maxFilesPerTrigger", "1").parquet(folder)
    counts = watermarked_window_counts(stream, "ts", "3 seconds", "500 milliseconds")
    out = f"{scratch_dir}/out"
    q = (counts.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{scratch_dir}/ckpt").outputMode("append")
         .trigger(availableNow=True).start())
    finish(q)
    got = sorted(
        (int(r.window_start.timestamp() - base.replace(tzinfo=dt.timezone.utc).timestamp()), r.events)
        for r in spark.read.parquet(out).collect()
    )
    # The first late row (second batch) still counts; the second is dropped;
    # the window at 18 s stays open at the end of input.
    assert got == [(0, 2), (9, 2)]
