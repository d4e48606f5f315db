"""Exact top-k search by inner product over a bit-sliced index.

Components are integers (``floor(scale * x)``). The index holds the vectors in
blocks. For every component of a block, bit slice b is a bitmap over the
block's rows with bit b of the component's quantised value, which is the value
above the block's least one without its lowest ``shift`` bits.

A query adds the slices, weighted by its own components, with bitmap
arithmetic alone: full adders turn three bitmaps of one weight into one of
that weight and one of the next, until the sum is itself bit-sliced. Going
down its slices from the most significant one gives the k-th best quantised
score. What the dropped bits can add is bounded for each query, so a second
walk down the slices selects all rows that might still be among the best, and
only these are scored exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import configure, materialize, shuffle_partitions

#: Vectors in a block of the index, and queries answered together on a block.
BLOCK_ROWS = 16_384
QUERY_ROWS = 512

#: Slices kept of each component.
SLICES = 7

#: Components of a larger size are refused, so that scores fit into 64 bits.
LARGEST = 1 << 23


def _sliced(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Least value of each column, slices (bit, column, word) and the shift."""
    least = values.min(axis=0)
    above = (values - least).T
    shift = max(0, int(above.max()).bit_length() - SLICES)
    padded = np.zeros((len(above), -(-len(values) // 64) * 64), np.int64)
    padded[:, : len(values)] = above >> shift
    bits = [np.packbits(padded >> b & 1, axis=1, bitorder="little") for b in range(SLICES)]
    return least, np.stack(bits).view(np.uint64), shift


def add_slices(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bit slices, lowest first, of the sum of all columns times their weights
    (not negative); ``slices`` is (bit, column, word)."""
    waiting = defaultdict(list)
    for j in range(int(weights.max()).bit_length()):
        chosen = slices[:, weights >> j & 1 == 1]
        for b, bitmaps in enumerate(chosen):
            waiting[j + b].append(bitmaps)
    total = []
    while waiting:
        bitmaps = np.concatenate(waiting.pop(len(total), [slices[0, :0]]))
        while len(bitmaps) > 1:
            third = len(bitmaps) // 3
            if third:
                a, b, c = (bitmaps[k * third : (k + 1) * third] for k in range(3))
                half = a ^ b
                carry = (a & b) | (half & c)
                bitmaps = np.concatenate([half ^ c, bitmaps[3 * third :]])
            else:
                carry = bitmaps[:1] & bitmaps[1:]
                bitmaps = bitmaps[:1] ^ bitmaps[1:]
            waiting[len(total) + 1].append(carry)
        total.append(bitmaps[0] if len(bitmaps) else np.zeros(slices.shape[2], np.uint64))
    return np.stack(total) if total else np.zeros((1, slices.shape[2]), np.uint64)


def kth_largest(total: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among ``rows`` (a bitmap of at least k rows)."""
    value = 0
    for b in range(len(total) - 1, -1, -1):
        with_bit = rows & total[b]
        n = int(np.bitwise_count(with_bit).sum())
        if n >= k:
            rows, value = with_bit, value | 1 << b
        else:
            rows, k = rows & ~total[b], k - n
    return value


def at_least(total: np.ndarray, rows: np.ndarray, value: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``value`` or more, as a bitmap."""
    if value <= 0:
        return rows
    above, equal = np.zeros_like(rows), rows
    for b in range(len(total) - 1, -1, -1):
        if value >> b & 1:
            equal = equal & total[b]
        else:
            above |= equal & total[b]
            equal = equal & ~total[b]
    return above | equal


def build_index(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", scale: int = 256) -> DataFrame:
    """Write the index of ``vectors``: one row per block of about
    :data:`BLOCK_ROWS` rows with ``ids``, integer ``vectors``, ``least``,
    ``slices`` and ``shift``.

    Vectors take no part if their key is null, or if they are null, hold null,
    non-finite or too large components (:data:`LARGEST` after scaling), or have
    another number of components than most have. Of rows that share a key the
    one with the smallest vector counts.
    """
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    # A comparison with null or NaN isn't true, and long components are finite.
    fit = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.when(fit, scaled).alias("v")).where(
        "id IS NOT NULL AND size(v) > 0"
    )
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, count = sizes if sizes else (1, 0)
    blocks = count // BLOCK_ROWS + 1

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending")])
        ids = table.column("id").to_numpy()
        values = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((*values.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ids, values = ids[order], values[order]
        least, slices, shift = _sliced(values)
        row = {
            "block": table.column("block")[0].as_py(),
            "ids": ids.tobytes(),
            "vectors": values.astype(np.int32).tobytes(),
            "least": least.tobytes(),
            "slices": slices.tobytes(),
            "shift": shift,
        }
        return pa.Table.from_pylist([row], schema)

    schema = pa.schema(
        [("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "vectors", "least", "slices")), ("shift", pa.int64())]
    )
    return materialize(
        rows.where(F.size("v") == size)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("block")
        .applyInArrow(build, "block long, ids binary, vectors binary, least binary, slices binary, shift long"),
        "topk",
    )


def _best_of_block(block: dict, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query: ids and scores of its k best rows of the block."""
    own_ids = np.frombuffer(block["ids"], np.int64)
    vectors = np.frombuffer(block["vectors"], np.int32).reshape(len(own_ids), -1)
    least = np.frombuffer(block["least"], np.int64)
    slices = np.frombuffer(block["slices"], np.uint64).reshape(SLICES, len(least), -1)
    both = np.concatenate([slices, ~slices], axis=1)  # a negative weight counts what is missing
    every = np.packbits(np.arange(slices.shape[2] * 64) < len(own_ids), bitorder="little").view(np.uint64)
    for query_id, q in zip(ids, queries.astype(np.int64)):
        rows = every.copy()
        at = int(np.searchsorted(own_ids, query_id))
        if at < len(own_ids) and own_ids[at] == query_id:
            rows[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        left = int(np.bitwise_count(rows).sum())
        if not left:
            continue
        total = add_slices(both, np.concatenate([np.maximum(q, 0), np.maximum(-q, 0)]))
        # A row's dropped bits are worth less than this many quantised units.
        slack = int(np.abs(q).sum()) if block["shift"] else 0
        chosen = at_least(total, rows, kth_largest(total, rows, min(k, left)) - slack)
        places = np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))
        scores = vectors[places].astype(np.int64) @ q
        best = np.lexsort((own_ids[places], -scores))[:k]
        yield query_id, own_ids[places[best]], scores[best]


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of an index for each query (``query_id``, ``blob`` of
    32-bit components): ``query_id, rank`` (from 1), ``vec_id, score``. The
    index row with the query's own id is left out, ties go to the smaller id.

    Queries are put into groups, and each pair of a group and a block of the
    index is one unit of work that emits ``k`` rows per query. If the index has
    fewer blocks than a shuffle has partitions, it is copied, so that groups of
    queries can be answered side by side.
    """
    groups = queries.count() // QUERY_ROWS + 1
    blocks = index.agg(F.max("block")).first()[0]
    blocks = 0 if blocks is None else blocks + 1
    tasks = shuffle_partitions(index.sparkSession)
    copies = tasks // max(blocks, 1) + 1
    grouped = (
        queries.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)))
        .groupBy("group")
        .agg(F.collect_list(F.struct("query_id", "blob")).alias("queries"))
        .select("queries", (F.col("group") % copies).alias("copy"), F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))).alias("block"))
        .repartition(tasks, "block", "copy")
    )
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                unit = {name: batch.column(name)[i] for name in batch.schema.names}
                asked = unit.pop("queries").values
                vectors = np.frombuffer(b"".join(asked.field("blob").to_pylist()), np.int32).reshape(len(asked), -1)
                block = {name: value.as_py() for name, value in unit.items()}
                for query_id, ids, scores in _best_of_block(block, asked.field("query_id").to_numpy(), vectors, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"]
                    )

    found = (
        grouped.join(copied, ["block", "copy"])
        .select("queries", "ids", "vectors", "least", "slices", "shift")
        .mapInArrow(answer, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def indexed_vectors(index: DataFrame, every: int) -> DataFrame:
    """Vectors of the index whose id is divisible by ``every``, as queries."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in zip(batch.column("ids").to_pylist(), batch.column("vectors").to_pylist()):
                ids = np.frombuffer(ids, np.int64)
                chosen = np.flatnonzero(ids % every == 0)
                rows = np.frombuffer(vectors, np.int32).reshape(len(ids), -1)[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chosen]), pa.array([row.tobytes() for row in rows], pa.binary())], ["query_id", "blob"]
                )

    return index.select("ids", "vectors").mapInArrow(take, "query_id long, blob binary")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth one of ``embeddings``."""
    configure(spark)
    index = build_index(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search(index, indexed_vectors(index, 50), 5)


NEAREST_EMBEDDINGS_SQL = """WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, CAST(row_number() OVER best AS INTEGER) AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5"""
