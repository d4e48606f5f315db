"""Keyed tables that are merged into, in buckets.

A table is cut into buckets by a whole number computed from its rows, such as
a hash of the key or the hour of a time. A merge reads and rewrites only the
buckets that its changes fall into. Every merge makes a new version: the files
of the rewritten buckets, and a manifest that names for each bucket the version
that wrote it last. Files are never modified, so a failed merge leaves the table
as it was, and the other buckets keep their files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import discard, materialize


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


class BucketTable:
    """The table under ``root`` with columns ``schema`` and the bucket of a row.

    A bucket is read and written by a merge as a whole: choose them so that one
    holds some hundred megabytes.
    """

    _MANIFEST = "bucket long, version long"

    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: Column) -> None:
        self.spark, self.root, self.schema, self.bucket = spark, root, schema, bucket

    def _list(self, path: str) -> list[str]:
        fs, place = _fs(self.spark, path)
        return [s.getPath().getName() for s in fs.listStatus(place)] if fs.exists(place) else []

    def versions(self) -> list[int]:
        """Numbers of the committed merges, oldest first."""
        found = (int(name.split("=")[1]) for name in self._list(f"{self.root}/manifest") if "=" in name)
        return sorted(n for n in found if path_exists(self.spark, f"{self.root}/manifest/version={n}/_SUCCESS"))

    def manifest(self, version: int | None = None) -> dict[int, int]:
        """For each bucket, the merge whose files hold it (by default as of the
        last merge)."""
        done = [n for n in self.versions() if version is None or n <= version]
        if not done:
            return {}
        return dict(self.spark.read.schema(self._MANIFEST).parquet(f"{self.root}/manifest/version={done[-1]}").collect())

    def _rows(self, manifest: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/data/version={v}/bucket={b}" for b, v in sorted(manifest.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The table's rows (by default as of the last merge)."""
        return self._rows(self.manifest(version))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
        """Merge ``changes`` into the table and return the version that has them.

        ``combine`` turns old and new rows together into the new rows; it must
        keep a row in its bucket. Without changes no version is made. Give a
        ``version``, such as the number of a micro-batch, if a merge may be
        repeated after a failure: it then starts from the version before.
        """
        done = self.versions()
        number = version if version is not None else done[-1] + 1 if done else 1
        before = self.manifest(number - 1)
        columns = self.spark.createDataFrame([], self.schema).columns
        changes = materialize(changes.select(*columns), "merge")
        touched = {r[0] for r in changes.select(self.bucket).distinct().collect()}
        if touched:
            old = self._rows({b: v for b, v in before.items() if b in touched})
            data = f"{self.root}/data/version={number}"
            new = combine(old.unionByName(changes)).select(*columns, self.bucket.alias("bucket"))
            new.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(data)
            now = {int(name.split("=")[1]) for name in self._list(data) if name.startswith("bucket=")}
            rows = [(b, v) for b, v in before.items() if b not in touched] + [(b, number) for b in now]
            manifest = self.spark.createDataFrame(rows, self._MANIFEST).coalesce(1)
            manifest.write.mode("overwrite").parquet(f"{self.root}/manifest/version={number}")
        discard(changes)
        return number if touched else max([n for n in done if n < number], default=0)


def hash_bucket(keys: Sequence[str], buckets: int = 64) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def latest_rows(writes: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key; its values replace the
    others, nulls and empty strings included. ``max_by`` is combined
    map-side, so a key written very often sends one row per task."""
    others = [c for c in writes.columns if c not in key]
    latest = writes.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.col(order)).alias("_row")
    )
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_latest(
    spark: SparkSession, root: str, writes: DataFrame, key: Sequence[str], order: str, buckets: int = 64
) -> DataFrame:
    """Merge ``writes`` into the keyed table at ``root`` and return the table.
    It keeps ``order`` so that later merges compare writes."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in writes.schema)
    table = BucketTable(spark, root, schema, hash_bucket(key, buckets))
    table.merge(latest_rows(writes, key, order), lambda rows: latest_rows(rows, key, order))
    return table.read()


def write_cassandra(df: DataFrame, keyspace: str, table: str) -> None:
    """Append rows to a Cassandra table with the Spark Cassandra connector
    (which must be on the classpath). Cassandra upserts by primary key and
    writes null fields as nulls, so the last write per key wins."""
    (
        df.write.format("org.apache.spark.sql.cassandra")
        .options(keyspace=keyspace, table=table)
        .mode("append")
        .save()
    )
