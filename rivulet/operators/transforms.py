"""Stateless row operators: projections, filters, expansion and routing.

One definition serves batch and streaming frames. Expansion uses generators
(``explode``/``inline``) inside the same code-generated stage as the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.javahash import java_string_hash


def successor_pairs(df: DataFrame, value: str = "value") -> DataFrame:
    """Each non-null ``value`` emits itself (step 0) and its successor
    (step 1). Output: ``seq, step, out``."""
    v = F.col(value).cast("long")
    pairs = F.array(
        F.struct(F.lit(0).alias("step"), v.alias("out")),
        F.struct(F.lit(1).alias("step"), (v + 1).alias("out")),
    )
    return df.where(F.col(value).isNotNull()).select("seq", F.inline(pairs))


def multiples(df: DataFrame, value: str = "value") -> DataFrame:
    """A row with ``n > 0`` emits ``n`` rows ``i = 0..n-1`` with
    ``out = n * i * 10``; other rows emit nothing."""
    n = F.col(value).cast("long")
    return (
        df.where(n > 0)
        .select("seq", n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("_i"))
        .select("seq", F.col("_i").cast("int").alias("i"), (F.col("_n") * F.col("_i") * 10).alias("out"))
    )


def divisibility_label(value: str | Column = "value") -> Column:
    """``feezbuzz`` for multiples of 15 (0 included), ``feez`` for other
    multiples of 3, ``buzz`` for other multiples of 5, else the number."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v % 15 == 0, F.lit("feezbuzz"))
        .when(v % 3 == 0, F.lit("feez"))
        .when(v % 5 == 0, F.lit("buzz"))
        .otherwise(v.cast("string"))
    )


def expand_units(df: DataFrame, quantity: str = "quantity", *keep: str) -> DataFrame:
    """One row per unit of a positive quantity, numbered ``unit`` from 0.

    The caller filters which rows expand (for example adds only). Rows with
    a null, zero or negative quantity emit nothing.
    """
    q = F.col(quantity)
    return df.where(q > 0).select(
        *keep, F.explode(F.sequence(F.lit(0), q - 1)).alias("unit")
    )


def route(condition: Column, when_true: str = "side", otherwise: str = "main") -> Column:
    """A route name per row; a null condition takes the ``otherwise`` route,
    so every row gets exactly one route."""
    return F.when(condition, F.lit(when_true)).otherwise(F.lit(otherwise))


def partition_by_key(df: DataFrame, key: str, partitions: int, name: str = "part") -> DataFrame:
    """Hash-partitions rows so that all rows of a key (null included) share a
    partition, and records the partition number in ``name``."""
    return df.repartition(partitions, F.col(key)).withColumn(
        name, F.spark_partition_id()
    )


def partition_by_java_hash(
    df: DataFrame, key: str, partitions: int
) -> DataFrame:
    """Adds ``user_hash`` (Java's ``String.hashCode`` of ``key``) and
    ``partition`` (its non-negative remainder by ``partitions``), and places
    each row physically in that partition."""
    staged = df.withColumn("user_hash", java_string_hash(F.col(key))).withColumn(
        "partition", F.pmod(F.col("user_hash"), F.lit(partitions)).cast("int")
    )
    return staged.repartitionById(partitions, F.col("partition"))
