"""Java string hash and partition layout, checked by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from rivulet.functions.javahash import java_string_hash
from rivulet.plans import cart


def java_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_known_hashes(spark):
    df = spark.createDataFrame([("masha",), ("sasha",), ("bzhshzheshek",), ("",), (None,)], "s string")
    got = [(r.h, r.p) for r in df.select(
        java_string_hash(F.col("s")).alias("h"), F.pmod(java_string_hash(F.col("s")), F.lit(4)).alias("p")
    ).collect()]
    assert got == [(103667352, 0), (109208478, 2), (-536745939, 1), (0, 0), (None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_partitions_match_brute_force_and_layout(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    out = cart.java_hash_partitions(spark, data_dir, partitions=4)
    rows = out.withColumn("_pid", F.spark_partition_id()).collect()
    assert rows
    for r in rows:
        assert r.user_hash == java_hash(r.user_id)
        assert r.partition == r.user_hash % 4
        assert r._pid == r.partition
    users = cart.user_cart_events(spark, data_dir).count()
    assert len(rows) == users


def test_users_share_one_partition(spark, odd_dir):
    out = cart.user_colocated(spark, odd_dir, partitions=8)
    parts = out.groupBy("user_id").agg(F.countDistinct("part").alias("n"))
    assert parts.where("n > 1").count() == 0
    assert out.where(F.col("part") != F.spark_partition_id()).count() == 0
    nulls = out.where(F.col("user_id").isNull()).select("part").distinct().count()
    assert nulls <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_partitions_match_sql(spark, folder):
    from conftest import check_against_sql

    data_dir = f"{data_root()}/{folder}"
    check_against_sql(cart.java_hash_partitions(spark, data_dir), data_dir, cart.JAVA_HASH_PARTITIONS_SQL)
