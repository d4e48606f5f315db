"""Person records merged into a table keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import configure, new_run_dir
from rivulet.sinks.keyed import latest_rows, merge_latest
from rivulet.sources.tables import read_table


def person_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes to the person table as stored."""
    configure(spark)
    return read_table(spark, data_dir, "person_writes")


def latest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's latest write (greatest seq); names compare exactly."""
    return latest_rows(person_writes(spark, data_dir), ["name"], "seq").select(
        "name", "age", "city"
    )


def person_upsert_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merges the writes into a keyed table (a fresh one in the shared folder
    unless ``table`` is given) and returns its rows. The same writes merged
    again leave them as they are."""
    root = table or f"{new_run_dir(spark, 'person_upsert')}/persons"
    return merge_latest(spark, root, person_writes(spark, data_dir), ["name"], "seq").select("name", "age", "city")


LATEST_PERSONS_SQL = """SELECT name, age, city FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn FROM person_writes)
WHERE rn = 1"""
