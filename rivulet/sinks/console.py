"""Printing sinks.

Rows are printed by the tasks that hold them, so printing a large result
never gathers it on one machine; on a cluster the lines land in the
executors' standard output, as a print sink does in a streaming engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _print_partition(rows) -> None:
    for row in rows:
        print(", ".join("null" if v is None else str(v) for v in row), flush=False)


def print_rows(df: DataFrame) -> None:
    """Print every row of a batch frame, one line per row, from its task."""
    df.foreachPartition(_print_partition)


def console_stream(df: DataFrame):
    """Start a streaming query that prints every row of each micro-batch and
    return the query handle."""
    return df.writeStream.foreachBatch(lambda batch, _id: print_rows(batch)).start()
