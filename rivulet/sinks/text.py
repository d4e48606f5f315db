"""Text-line sinks: one UTF-8 line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "overwrite") -> None:
    """Write ``line`` of every row into part files under ``path``.

    ``overwrite`` replaces earlier output; ``append`` keeps it and adds new
    part files (no order across tasks). Rows are written by the tasks that
    hold them; nothing is gathered into one file.
    """
    df.select(line.cast("string").alias("value")).write.mode(mode).text(path)


def stream_lines(
    df: DataFrame,
    line: Column,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream ``line`` into rolling part files under ``path``.

    The file sink records each micro-batch's files in its metadata log with
    the checkpoint, so a restarted query neither repeats nor loses lines, and
    readers of ``path`` see committed files only.
    """
    writer = (
        df.select(line.cast("string").alias("value"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
