"""Streaming jobs whose result depends on the order of arrival.

A job is a step: it takes the next rows in ``seq`` order and the state tables
that the step before left, and gives its output and the new state. The steps
of a stream are its micro-batches, so the cut into batches must not matter to
what a step computes, and a restart continues from the last state.

Several streams can be merged by ``seq``. One of them may be read ahead of the
others, so rows are held back until every stream has come as far; what is held
goes into the next step. Rows that come after later ones of their own stream
have been processed are an error, never a wrong result.

Per batch, everything is written to folders named after the batch, which a
repeated run of the batch overwrites. Each step sees its rows as a whole table
and works on them with joins and two-level scans; no part of a stream passes
through one task because of its order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import collected_tables, delete_tables, materialize
from rivulet.sinks.keyed import path_exists
from rivulet.streaming.ingest import dedup_stream, write_batch
from rivulet.streaming.runner import state_partitions

_PROGRESS = "source string, last long"


class OrderedJob(ABC):
    """A step function with the schemas of its output and of its state tables.

    State tables should only hold what later rows can still change or need,
    so that a step's work doesn't grow with the age of the stream.
    """

    output: str
    states: dict[str, str]

    @abstractmethod
    def step(self, rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Output and new state after ``rows``, which follow all earlier ones."""

    def rest(self, state: dict[str, DataFrame]) -> DataFrame | None:
        """What the state would put out if the input ended."""
        return None


def _union(*frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _state(spark: SparkSession, job: OrderedJob, root: str, batch: int) -> dict[str, DataFrame]:
    return {name: _read(spark, f"{root}/{name}/batch={batch}", schema) for name, schema in job.states.items()}


def run_in_order(
    streams: dict[str, DataFrame], job: OrderedJob, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start ``job`` over one or more streams of equal columns, among them a
    ``seq`` that is unique over all streams but for redelivered copies. The
    job's rows have one more column, ``source``, with the stream's name."""
    merged = _union(*(dedup_stream(s).withColumn("source", F.lit(name)) for name, s in streams.items()))
    schema = merged.schema
    written: set[int] = set()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = batch_id - 1
        last = dict(_read(spark, f"{root}/progress/batch={before}", _PROGRESS).collect())
        made: list[str] = []
        with collected_tables(made):
            fresh = materialize(batch, "ordered")
            for source, first, newest in fresh.groupBy("source").agg(F.min("seq"), F.max("seq")).collect():
                if first <= last.get(source, first - 1):
                    raise ValueError(
                        f"seq {first} of {source} arrived after {last[source]} had been processed; "
                        "micro-batches must follow that order"
                    )
                last[source] = newest
            rows = fresh.unionByName(_read(spark, f"{root}/held/batch={before}", schema))
            # Up to here, no stream can bring further rows.
            complete = min(last[name] for name in streams) if len(last) == len(streams) else None
            ready = F.lit(len(streams) == 1) if len(streams) == 1 or complete is None else F.col("seq") <= complete
            out, state = job.step(rows.where(ready), _state(spark, job, root, before))
            for name, table in {"output": out, "held": rows.where(~ready), **state}.items():
                write_batch(table, f"{root}/{name}", batch_id)
            write_batch(spark.createDataFrame(list(last.items()), _PROGRESS), f"{root}/progress", batch_id)
        delete_tables(spark, made)
        written.add(batch_id)
        # A restart repeats the last batch at most, which needs the one before.
        if batch_id - 2 in written:
            delete_tables(spark, [f"{root}/{name}/batch={batch_id - 2}" for name in ("held", *job.states)])

    writer = merged.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    with state_partitions(merged.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def results(spark: SparkSession, job: OrderedJob, root: str) -> DataFrame:
    """All output of a job, with what it would still put out if its input ended
    here: rows held back for another stream and what its state holds open."""
    last = _read(spark, f"{root}/progress", _PROGRESS + ", batch long").agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], job.output)
    parts = [spark.read.schema(job.output).parquet(f"{root}/output").drop("batch")]
    state = _state(spark, job, root, last)
    held = spark.read.parquet(f"{root}/held/batch={last}")
    if not held.isEmpty():
        out, state = job.step(held, state)
        parts.append(out)
    rest = job.rest(state)
    return _union(*parts, *([] if rest is None else [rest]))
