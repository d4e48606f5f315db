"""Groups of documents with similar word shingles (Jaccard join by PartEnum).

Sets whose smaller size lies in one band (a power of two) are compared with
each other. The band cuts the space of shingle hashes into partitions, more
than the greatest number of shingles in which two linked sets can differ.
Linked sets therefore agree on whole partitions, and each set needs to show
only its ``k + 1`` fullest ones, where ``k`` is that greatest difference: of
the partitions on which two sets agree, the fullest is then shown by both.
A shown partition's content is a signature; sets that share one are candidates,
which are compared exactly.

Within a signature's bucket every set is first compared with one centre. Where
a bucket still holds more than one group afterwards, sets of different groups
are compared in blocks, behind a filter on bit sketches that never rejects a
linked pair: first each set with its nearest only, then whatever is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.graph import connected_components
from rivulet.llm.words import SLICE_BYTES, Words, mix, slices, word_hashes
from rivulet.session import configure, discard, materialize

SKETCH_BITS = 1024
BLOCK = 256
#: Partitions beyond the least number, so that the emptiest need not be shown.
SPARE = 1.25


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of ``length`` lower-cased words
    of each text; a shorter text is one shingle, a wordless one has none."""
    words = Words(texts, lower=True)
    codes = word_hashes(words.vocabulary)[words.codes]
    counts = words.counts
    ends = np.cumsum(counts)
    n = len(codes)
    window = np.full(max(n - length + 1, 0), length, np.uint64)
    for k in range(length):
        window = mix(window + codes[k : k + len(window)])
    out = []
    for start, count in zip((ends - counts).tolist(), counts.tolist()):
        if count >= length:
            found = np.sort(window[start : start + count - length + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif count:
            whole = np.array([count], np.uint64)
            for code in codes[start : start + count]:
                whole = mix(whole + code)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set such that sets with a Jaccard similarity of
    ``percent`` or more share one."""
    size = len(shingles)
    hashed = mix(shingles)
    out = []
    own = size.bit_length() - 1
    # As the larger set of a pair, it also meets smaller ones of the band below.
    below = own > 0 and -(-size * percent // 100) < 1 << own
    for band in (own, own - 1) if below else (own,):
        top = (2 << band) - 1
        partitions = int(SPARE * ((100 - percent) * top // percent + 1)) + 1
        shown = (100 - percent) * min(size, top) // percent + 1
        part = ((shingles >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(part, np.arange(partitions + 1))
        fill = np.diff(edges)
        content = np.zeros(partitions, np.uint64)
        filled = fill > 0
        content[filled] = np.add.reduceat(hashed, edges[:-1][filled])
        # Fullness, then content: an order that depends on the partition alone.
        chosen = np.lexsort((np.arange(partitions), content, fill))[partitions - shown :]
        out.append(mix(content[chosen] + mix(chosen.astype(np.uint64) + np.uint64(band << 40))))
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each of ``SKETCH_BITS`` cells: two sketches
    differ in no more bits than their sets in shingles."""
    cells = (shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def _describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Size, identity, sketch and signatures of each document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), length)
            shown = [signatures(s, percent) if len(s) else s for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in shown])]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint64), *shown]).view(np.int64)
            first = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            second = np.array([mix(s ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(first.view(np.int64)),
                    pa.array(second.view(np.int64)),
                    pa.array([sketch(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "signatures"],
            )

    return docs.mapInArrow(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, signatures array<long>"
    )


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, packed, size``: texts compressed, as they are shuffled often."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t.as_buffer() for t in batch.column("text")]
            packed = [pa.compress(t, "zstd", asbytes=True) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array([t.size for t in texts], pa.int64())],
                ["doc_id", "packed", "size"],
            )

    return docs.mapInArrow(pack, "doc_id long, packed binary, size long")


def _linked(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose ``texts`` (see ``_packed``) are similar
    enough, by exact counts."""

    def unpack(packed: pa.Array, size: pa.Array) -> pa.Array:
        texts = [pa.decompress(p.as_buffer(), n, "zstd", asbytes=True) for p, n in zip(packed, size.to_pylist())]
        return pa.array(texts, pa.binary()).cast(pa.string())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed_a", SLICE_BYTES // 4):
            keep = []
            sides = (unpack(batch.column(f"packed_{c}"), batch.column(f"size_{c}")) for c in "ab")
            for x, y in zip(*(shingle_sets(side, length) for side in sides)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs
    for side in "ab":
        own = [F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("packed", "size"))]
        sides = sides.join(texts.select(own), side)
    return sides.select("a", "b", "packed_a", "size_a", "packed_b", "size_b").mapInArrow(compare, "a long, b long")


def _close_pairs(members: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of ``members`` (signature, rep, root, n_shingles, sketch) of one
    signature but different roots whose sketches don't rule out a link; with
    ``nearest``, only the closest such partner of each member in a block."""
    place = F.row_number().over(Window.partitionBy("signature").orderBy("root", "rep")) - 1
    blocks = materialize(
        members.withColumn("block", F.floor(place / BLOCK))
        .groupBy("signature", "block")
        .agg(F.collect_list(F.struct("rep", "root", "n_shingles", "sketch")).alias("m")),
        "similar",
    )
    sides = blocks.alias("x").join(
        blocks.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.block") <= F.col("y.block"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                (a, root_a, n_a, bits_a), (b, root_b, n_b, bits_b) = (
                    (
                        *(np.asarray(s.values.field(k)) for k in range(3)),
                        np.frombuffer(b"".join(s.values.field(3).to_pylist()), np.uint64).reshape(len(s), -1),
                    )
                    for s in (x, y)
                )
                apart = np.zeros((len(a), len(b)), np.int64)
                for k in range(bits_a.shape[1]):
                    apart += np.bitwise_count(bits_a[:, k, None] ^ bits_b[None, :, k])
                smaller = np.minimum(n_a[:, None], n_b[None, :])
                close = (root_a[:, None] != root_b[None, :]) & (apart * percent <= (100 - percent) * smaller)
                if nearest:
                    best = np.where(close, apart, SKETCH_BITS + 1).argmin(axis=1)
                    close &= best[:, None] == np.arange(len(b))[None, :]
                i, j = np.nonzero(close)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a[i], b[j])), pa.array(np.maximum(a[i], b[j]))], ["a", "b"]
                )

    return sides.select(F.col("x.m").alias("x"), F.col("y.m").alias("y")).mapInArrow(compare, "a long, b long").distinct()


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similarity of their word shingles.

    Two documents are linked if the distinct shingles of ``length`` lower-cased
    words (of the whole text) that both have are at least ``percent`` of those
    that either has. Returns for every row ``doc_id, n_shingles`` and
    ``component_id``, the smallest doc_id that links lead to. Texts of fewer
    words are one shingle; wordless and null texts are linked with nothing.
    Rows that share a doc_id are one document; a row without doc_id has the
    group of its text's other rows, or null. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    described = materialize(_describe(rows, length, percent), "similar")

    # Equal sets are one node, named by their smallest doc_id, which alone shows
    # signatures.
    same = described.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    nodes = materialize(
        described.join(same, ["set_a", "set_b"], "left").select(
            "doc_id", "n_shingles", "sketch", F.when(F.col("n_shingles") > 0, F.col("rep")).otherwise(F.col("doc_id")).alias("rep")
        ),
        "similar",
    )
    reps = nodes.where("doc_id = rep").dropDuplicates(["rep"]).select("rep", "n_shingles", "sketch")
    shown = described.withColumnRenamed("doc_id", "rep").join(reps.select("rep"), "rep", "left_semi")
    shown = shown.select(F.explode("signatures").alias("signature"), "rep")
    # Least and greatest are combined before the shuffle, however many sets share a signature.
    shared = shown.groupBy("signature").agg(F.min("rep").alias("centre"), F.max("rep").alias("last")).where("centre < last")
    buckets = materialize(shown.join(shared.drop("last"), "signature"), "similar")
    discard(described)
    pairs = materialize(
        buckets.where("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct(), "similar"
    )
    asked = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    texts = materialize(_packed(rows).join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "similar")
    links = materialize(_linked(pairs, texts, length, percent), "similar")
    roots = connected_components(links)

    # Sets of one bucket that the centre did not bring together: first each with
    # its nearest, which joins most groups, then all that are still apart.
    for nearest in (True, False):
        members = (
            buckets.select("signature", "rep")
            .distinct()
            .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
            .withColumn("root", F.coalesce("root", "rep"))
        )
        split = members.groupBy("signature").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s")
        apart = members.join(split.select("signature"), "signature").join(reps, "rep")
        further = materialize(_close_pairs(apart, percent, nearest).join(pairs, ["a", "b"], "left_anti"), "similar")
        if further.isEmpty():
            continue
        pairs = pairs.union(further)
        links = links.union(materialize(_linked(further, texts, length, percent), "similar"))
        roots = connected_components(links)
    discard(buckets, texts)
    return nodes.join(roots.withColumnRenamed("node", "rep"), "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "rep").alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents of the ``documents`` table: shingles of four
    words, similarity of 85 percent or more."""
    configure(spark)
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 85)
