"""Jobs over text lines: file sources and sinks, a per-task connection sink
and the replay source.

Lines are read and written as UTF-8 with ``\\n`` as the only separator, so
empty lines, blank lines, padding and non-ASCII text come back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.schemas import NUMBER_FEED
from rivulet.session import configure, new_run_dir
from rivulet.sinks.console import print_rows
from rivulet.sinks.foreach import file_connections, send_lines
from rivulet.sinks.text import write_lines
from rivulet.sources import replay
from rivulet.sources.tables import read_table, table_path
from rivulet.streaming.runner import finish

LINE_SEP = "\n"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored text lines."""
    configure(spark)
    return read_table(spark, data_dir, "text_lines")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of a folder of text files, one row per line."""
    return spark.read.option("lineSep", LINE_SEP).text(folder)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming read of the text files arriving in a folder."""
    return spark.readStream.option("lineSep", LINE_SEP).text(folder)


def ingest_lines(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Reads the text files of ``folder`` as a stream, prints every line
    from its task, keeps the lines in a table in the shared folder and
    returns that table."""
    configure(spark)
    run_dir = new_run_dir(spark, "line_ingest")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run_dir}/table/batch={batch_id}")
        if show:
            print_rows(batch)

    query = (
        stream_lines(spark, folder)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    return spark.read.parquet(f"{run_dir}/table").select("value")


def write_text(df: DataFrame, folder: str) -> None:
    """Writes each row's ``value`` as one line into ``folder``."""
    write_lines(df, F.col("value"), folder)


def append_lines(df: DataFrame, folder: str) -> None:
    """Appends each row's ``value`` as a line; earlier files are kept."""
    df.select("value").write.mode("append").option("lineSep", LINE_SEP).text(folder)


def line_sink_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Appends every text line to ``folder`` (a fresh folder in the shared
    folder by default) and returns the lines read back."""
    out = folder or f"{new_run_dir(spark, 'line_sink')}/lines"
    append_lines(text_lines(spark, data_dir), out)
    return read_lines(spark, out)


def foreach_sink_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Sends every text line over per-task connections from a factory (here:
    one file per task in the shared folder) and returns what was received."""
    out = folder or f"{new_run_dir(spark, 'foreach_sink')}/received"
    send_lines(text_lines(spark, data_dir), F.col("value"), file_connections(out))
    return read_lines(spark, out)


def replayed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number feed read back through the replay source, one task per
    row group of its files."""
    configure(spark)
    replay.register(spark)
    return (
        spark.read.format("replay")
        .schema(NUMBER_FEED)
        .option("path", table_path(data_dir, "number_feed"))
        .load()
    )


LINES_SQL = "SELECT value FROM text_lines"

NUMBERS_SQL = "SELECT seq, value FROM number_feed"
