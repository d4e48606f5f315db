"""A sink that sends rows over connections the caller supplies.

``factory(partition_id, epoch_id)`` opens a connection in the task that
holds the rows; the sink sends each row as one text line and closes the
connection when the partition is done, also when sending fails. Delivery is
at least once: a retried task sends its rows again, so receivers that need
exactly once deduplicate on ``(partition_id, epoch_id)``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


class Connection(Protocol):
    def send(self, line: str) -> None: ...

    def close(self) -> None: ...


ConnectionFactory = Callable[[int, int], Connection]


class LineWriter:
    """``foreach`` writer: one connection per partition and epoch."""

    def __init__(self, factory: ConnectionFactory) -> None:
        self.factory = factory
        self.conn: Connection | None = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.factory(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        self.conn.send(row[0])

    def close(self, error) -> None:
        if self.conn is not None:
            self.conn.close()
            self.conn = None


def send_lines(df: DataFrame, line: Column, factory: ConnectionFactory) -> None:
    """Batch form: every row's ``line`` is sent from the task holding it."""
    lines = df.select(line.cast("string").alias("line"))

    def run(rows) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        conn = factory(ctx.partitionId() if ctx else 0, 0)
        try:
            for row in rows:
                conn.send(row[0])
        finally:
            conn.close()

    lines.foreachPartition(run)


def stream_lines_to(
    df: DataFrame, line: Column, factory: ConnectionFactory, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Streaming form: a ``foreach`` sink with :class:`LineWriter`."""
    writer = (
        df.select(line.cast("string").alias("line"))
        .writeStream.foreach(LineWriter(factory))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class FileConnection:
    """A connection that writes lines to its own file in a shared folder, given
    as a path or as the address of a file system that pyarrow can open (such as
    ``hdfs:`` or ``s3:``; others are an error). There is one file per partition
    and epoch, so concurrent tasks never share a file and a retried task
    replaces its own."""

    def __init__(self, folder: str, partition_id: int, epoch_id: int) -> None:
        if folder.startswith("file:"):  # with one slash or three
            folder = "/" + folder.removeprefix("file:").lstrip("/")
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        self.handle = files.open_output_stream(f"{root}/part-{epoch_id:05d}-{partition_id:05d}.txt")

    def send(self, line: str) -> None:
        self.handle.write((("" if line is None else line) + "\n").encode())

    def close(self) -> None:
        self.handle.close()


def file_connections(folder: str) -> ConnectionFactory:
    """A factory of :class:`FileConnection` objects writing into ``folder``."""
    return lambda partition_id, epoch_id: FileConnection(folder, partition_id, epoch_id)
