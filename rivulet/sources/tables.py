"""Batch and streaming readers for the stored event tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers always declare the schema, so a change in the files surfaces
as an error rather than a silently different type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(place) and files.getFileStatus(place).isDirectory())


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a table.

    A file source watches a folder: the table itself if it is a folder of part
    files, else the data folder with a filter on the table's file name.
    """
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return stream_folder(spark, path, name, max_files_per_trigger)
    reader = spark.readStream.schema(TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", f"{name}.parquet").load(
        data_dir.rstrip("/")
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of ``name``."""
    reader = spark.readStream.schema(TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """Bounded table from literal rows (tuples, dicts or Rows)."""
    return spark.createDataFrame(rows, schema)


def from_sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Integers ``first`` to ``last``, both ends included, as column ``value``."""
    return spark.range(first, last + 1).withColumnRenamed("id", "value")
