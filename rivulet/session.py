"""Session settings the operators rely on, and the shared folder for job output.

Jobs never pick a machine-local folder themselves: every table a job writes
(stream checkpoints, quarantines, materialised intermediate results) lives
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


_SHIPPED: set[str] = set()


def package_archive(folder: str) -> str:
    """Zip this package into ``folder`` (on the machine submitting the job)
    and return the archive's path."""
    import os
    import shutil

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    return shutil.make_archive(os.path.join(folder, "rivulet"), "zip", root, "rivulet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors of a cluster, where
    Python functions run in task workers (once per application). Spark
    copies the archive to every executor."""
    sc = spark.sparkContext
    if sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    sc.addPyFile(package_archive(tempfile.mkdtemp(prefix="rivulet-pkg-")))
    _SHIPPED.add(sc.applicationId)


def configure(spark: SparkSession) -> SparkSession:
    """Set the runtime options every job assumes.

    Times are UTC so that rendered instants and date arithmetic do not depend
    on the machine; adaptive execution is on so that shuffle partitions are
    coalesced and skewed join partitions are split at run time. On a
    cluster the package is shipped to the executors.
    """
    ship_package(spark)
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        # Python functions get their rows in batches of so many bytes, or long
        # texts would take memory for 10,000 of them at a time.
        ("spark.sql.execution.arrow.maxBytesPerBatch", "4m"),
        # A JSON object may repeat a key; the last one counts.
        ("spark.sql.variant.allowDuplicateKeys", "true"),
    ):
        if conf.get(key, None) != value:
            conf.set(key, value)
    return spark


def expect_wide_rows(spark: SparkSession) -> None:
    """Have Parquet writers look at the size of their buffer every 10 rows.

    By default they go by the rows so far and may take 10,000 more before they
    look again. Where short rows are followed by rows of megabytes, these would
    pile up in memory."""
    for bound in ("min", "max"):
        spark.conf.set(f"parquet.page.size.row.check.{bound}", "10")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``). When neither is set, a session in
    local mode (one machine, nothing to lose) gets a fresh temporary folder;
    any other session raises, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "for checkpoints and written tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/rivulet/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Delete the shuffle files of each query inside the block as it ends.

    Otherwise they stay until the JVM collects its garbage, and those of all
    passes of an operator fill the disk together."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    old = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, old)


_COLLECTORS: list[list[str]] = []


@contextmanager
def collected_tables(paths: list[str]):
    """Add the path of every table that :func:`materialize` writes inside the
    block to ``paths``, to be deleted with :func:`delete_tables` once what was
    made from them has been written itself."""
    _COLLECTORS.append(paths)
    try:
        yield
    finally:
        _COLLECTORS.pop()


def materialize(df, job: str):
    """Write ``df`` once as a Parquet table under the shared folder and
    return a frame reading it back.

    Multi-pass operators read their input several times; reading a written
    table (with column pruning and filter pushdown) replaces recomputing the
    shuffles that produced it, and the table outlives lost executors.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    table.materialized_path = path
    for paths in _COLLECTORS:
        paths.append(path)
    return table


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that :func:`materialize` wrote in this application."""
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def discard(*tables) -> None:
    """Delete tables that :func:`materialize` returned, once everything made
    from them has been written itself. Other frames are refused."""
    for table in tables:
        delete_tables(table.sparkSession, [table.materialized_path])
