"""Documents dealt into shards of nearly equal size.

Equal texts form an atomic group that no cut divides. Groups are ordered by a
hash of the text; the shards are contiguous runs of them with the smallest
possible greatest size (minimax): a binary search looks for the smallest
capacity for which greedy filling needs no more shards than asked for.

The order is cut into ``UNITS`` hash ranges, whose sizes are all that leaves
the cluster, so the search costs the same for any number of documents and a
shard exceeds the ideal by a few ranges at most, or by one large group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import configure, materialize, shuffle_partitions

UNIT_BITS = 16
UNITS = 1 << UNIT_BITS


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """First unit of each shard after the first, for contiguous shards whose
    greatest size is the smallest possible (a shard may stay empty)."""
    total = np.concatenate([[0], np.cumsum(sizes)])

    def fill(capacity: int) -> list[int] | None:
        cuts, at = [], 0
        for _ in range(shards):
            at = int(np.searchsorted(total, total[at] + capacity, "right")) - 1
            cuts.append(at)
        return cuts[:-1] if at == len(sizes) else None

    low, high = int(max(sizes.max(initial=0), -(-int(total[-1]) // shards))), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        if fill(middle) is None:
            low = middle + 1
        else:
            high = middle
    cuts = fill(low)
    assert cuts is not None
    return cuts


def _shard(unit: Column, cuts: list[int]) -> Column:
    return F.size(F.filter(F.array(*(F.lit(c) for c in cuts)), lambda c: c <= unit)) if cuts else F.lit(0)


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus 1 for its end; a
    null text is empty), ``text_crc32, shard`` and ``slot``, the row's place in
    its shard from 0 without gaps. Repeated rows get a slot each. Only if one
    text's copies exceed a shard's share does its shard grow beyond the rest.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - UNIT_BITS).cast("int").alias("unit"),
        ),
        "shards",
    )
    sizes = np.zeros(UNITS, np.int64)
    for unit, size in rows.groupBy("unit").agg(F.sum("size")).toLocalIterator():
        sizes[unit] = size
    # Slots count through parts of a shard, so that no task holds a whole shard.
    parts = 2 * shuffle_partitions(docs.sparkSession)
    placed = rows.withColumn("shard", _shard(F.col("unit"), cut_points(sizes, shards)).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        placed.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(bases, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place")).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes. ``grown_shard`` is
    null: shards of equal size change when their number does."""
    configure(spark)
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
