"""Session helpers: the shared folder and the package archive."""

from __future__ import annotations

import time
import zipfile

import pyarrow as pa

from rivulet.session import configure, materialize, new_run_dir, package_archive, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert new_run_dir(spark, "job").startswith(f"{folder}/rivulet/job/")
    assert new_run_dir(spark, "job") != new_run_dir(spark, "job")


def test_materialize_reads_back_what_it_wrote(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    back = materialize(df, "test")
    assert sorted(r.n for r in back.collect()) == list(range(10))


def test_package_archive_holds_the_package(scratch_dir):
    path = package_archive(scratch_dir)
    names = zipfile.ZipFile(path).namelist()
    assert "rivulet/__init__.py" in names
    assert "rivulet/operators/prefix.py" in names


def test_wide_rows_after_short_ones_do_not_pile_up(spark, small_dir, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    from rivulet.plans import cart

    cart.user_history(spark, small_dir)
    # Made-up histories: 2,000 short ones, then 200 of 80 KB.
    wide = "transform(sequence(1, if(id < 2000, 1, 10000)), x -> xxhash64(id, x)) AS history"
    rows = spark.range(0, 2200, 1, 1).selectExpr("id", wide)
    rows.write.option("parquet.block.size", 1 << 20).parquet(f"{scratch_dir}/wide")
    written = pq.ParquetFile(glob.glob(f"{scratch_dir}/wide/*.parquet")[0]).metadata
    assert max(written.row_group(i).total_byte_size for i in range(written.num_row_groups)) < 3 << 20


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    table = materialize(spark.range(1000).repartition(3, "id"), "test")
    deadline = time.time() + 5
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000


def test_functions_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = configure(spark).range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    got = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(got) >= 20_000_000 and max(got) < 5 << 20
