"""Text sources and sinks, the replay source, and the keyed upsert."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import check_against_sql, data_root
from rivulet.plans import persons, text
from rivulet.sources import replay
from rivulet.streaming.runner import finish


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_sink_and_foreach_keep_every_line(spark, folder, scratch_dir):
    data_dir = f"{data_root()}/{folder}"
    check_against_sql(text.line_sink_job(spark, data_dir), data_dir, text.LINES_SQL)
    check_against_sql(text.foreach_sink_job(spark, data_dir), data_dir, text.LINES_SQL)


def test_line_sink_appends(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/lines"
    text.line_sink_job(spark, small_dir, out)
    twice = text.line_sink_job(spark, small_dir, out)
    once = Counter(r.value for r in text.text_lines(spark, small_dir).collect())
    assert Counter(r.value for r in twice.collect()) == Counter({k: 2 * v for k, v in once.items()})


def test_ingest_lines_reads_files_exactly(spark, odd_dir, scratch_dir):
    folder = f"{scratch_dir}/incoming"
    text.write_text(text.text_lines(spark, odd_dir), folder)
    got = text.ingest_lines(spark, folder, show=False)
    check_against_sql(got, odd_dir, text.LINES_SQL)


def test_replay_source_batch(spark, small_dir):
    check_against_sql(text.replayed_numbers(spark, small_dir), small_dir, text.NUMBERS_SQL)


def test_replay_source_stream_resumes(spark, scratch_dir):
    folder = f"{scratch_dir}/splits"
    import os

    os.makedirs(folder)
    for i in range(2):
        # Made-up numbers for the test, two row groups per file.
        table = pa.table({"seq": list(range(i * 10, i * 10 + 10)), "value": list(range(10))})
        pq.write_table(table, f"{folder}/part-{i}.parquet", row_group_size=5)
    assert len(replay.list_splits(folder)) == 4
    replay.register(spark)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"

    def run():
        q = (
            spark.readStream.format("replay").schema("seq bigint, value bigint")
            .option("path", folder).load()
            .writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
        )
        finish(q)

    run()
    assert spark.read.parquet(out).count() == 20
    pq.write_table(pa.table({"seq": [100, 101], "value": [1, 2]}), f"{folder}/part-9.parquet")
    run()
    # A file whose name sorts before those already read.
    pq.write_table(pa.table({"seq": [200, 201], "value": [1, 2]}), f"{folder}/a-part.parquet")
    run()
    seqs = [r.seq for r in spark.read.parquet(out).collect()]
    assert len(seqs) == 24 and len(set(seqs)) == 24


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_person_upsert(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    check_against_sql(persons.latest_persons(spark, data_dir), data_dir, persons.LATEST_PERSONS_SQL)
    check_against_sql(persons.person_upsert_job(spark, data_dir), data_dir, persons.LATEST_PERSONS_SQL)


def test_stream_foreach_sends_every_line(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from rivulet.sinks.foreach import file_connections, stream_lines_to
    from rivulet.sources.tables import stream_table

    received = f"{scratch_dir}/received"
    stream = stream_table(spark, small_dir, "text_lines")
    finish(stream_lines_to(stream, F.col("value"), file_connections(received), f"{scratch_dir}/ckpt"))
    got = Counter(r.value for r in text.read_lines(spark, received).collect())
    want = Counter(r.value for r in text.text_lines(spark, small_dir).collect())
    assert got == want
