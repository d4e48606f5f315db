"""A user-defined parallel source that replays caller-supplied splits.

Built on the Python Data Source API. A split names one row group of one
Parquet file; each split is read by its own task, which opens the file
(set-up), streams the row group as Arrow batches and closes the file
(tear-down), also when reading fails. The same splits can be replayed as a
stream with the split number as the offset: each micro-batch takes the
splits listed since the previous one, and a restarted query resumes after
the last committed split. For a folder, files are listed in name order, so
new files must sort after the ones already read.

Options: ``path`` (a Parquet file or a folder of them) or ``splits`` (JSON
list of ``[path, row_group]`` pairs). The schema is given by the reader
(``spark.read.schema(...)``) or taken from the first file.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

_ARROW_TO_DDL = {
    pa.int8(): "tinyint",
    pa.int16(): "smallint",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.float32(): "float",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.large_string(): "string",
    pa.binary(): "binary",
}


def _files(path: str) -> list[str]:
    fs, root = pa.fs.FileSystem.from_uri(path) if "://" in path else (pa.fs.LocalFileSystem(), path)
    info = fs.get_file_info(root)
    if info.type == pa.fs.FileType.File:
        return [path]
    selector = pa.fs.FileSelector(root, recursive=True)
    found = [
        f.path for f in fs.get_file_info(selector)
        if f.type == pa.fs.FileType.File and f.path.endswith(".parquet")
    ]
    prefix = path[: len(path) - len(root)] if "://" in path else ""
    return sorted(prefix + p for p in found)


def list_splits(path: str) -> list[list]:
    """Every ``[file, row_group]`` of the Parquet data at ``path``."""
    return [
        [f, rg]
        for f in _files(path)
        for rg in range(pq.ParquetFile(f).num_row_groups)
    ]


class _Split(InputPartition):
    def __init__(self, path: str, row_group: int) -> None:
        super().__init__((path, row_group))
        self.path, self.row_group = path, row_group


def _read_split(split: _Split, schema: StructType):
    handle = pq.ParquetFile(split.path)
    try:
        table = handle.read_row_group(split.row_group, columns=schema.fieldNames())
        yield from table.to_batches()
    finally:
        handle.close()


class _Reader(DataSourceReader):
    def __init__(self, splits: list[list], schema: StructType) -> None:
        self.splits, self.schema = splits, schema

    def partitions(self):
        return [_Split(p, rg) for p, rg in self.splits]

    def read(self, partition):
        yield from _read_split(partition, self.schema)


class _StreamReader(DataSourceStreamReader):
    """An offset names the files read so far, so a new file is read once
    wherever its name sorts. For folders of very many files use Spark's own
    file source, which keeps a log instead."""

    def __init__(self, list_splits, schema: StructType) -> None:
        self.list_splits, self.schema = list_splits, schema

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": sorted({path for path, _ in self.list_splits()})}

    def partitions(self, start: dict, end: dict):
        new = set(end["files"]) - set(start["files"])
        return [_Split(path, group) for path, group in self.list_splits() if path in new]

    def commit(self, end: dict) -> None:
        pass

    def read(self, partition):
        yield from _read_split(partition, self.schema)


class ReplaySource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "replay"

    def _splits(self) -> list[list]:
        if "splits" in self.options:
            return json.loads(self.options["splits"])
        return list_splits(self.options["path"])

    def schema(self) -> str:
        first = self._splits()[0][0]
        fields = pq.read_schema(first)
        return ", ".join(f"`{f.name}` {_ARROW_TO_DDL.get(f.type, 'timestamp')}" for f in fields)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self._splits(), schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self._splits, schema)


def register(spark: SparkSession) -> None:
    """Make ``format("replay")`` available in this session."""
    spark.dataSource.register(ReplaySource)
