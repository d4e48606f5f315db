"""Token ids of documents, stored bit-packed in document order.

A token file is a Parquet table of blocks. A block holds the ids of
neighbouring documents, every id in the same number of bits (the fewest that
hold the vocabulary), so id ``i`` starts at bit ``i * width`` and any document
can be unpacked alone with numpy:

    shard, block   position of the block; documents ascend through both
    first          ids of the shard before this block
    width          bits per id
    doc_ids, ends  the documents in the block and where each one's ids end
    packed         the ids, most significant bit first

Parquet carries the files so that they work on any storage Spark writes to
and so that a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.words import IdCache, slices
from rivulet.session import configure, new_run_dir

BLOCK_IDS = 1 << 18
END_ID = 2
#: Words whose ids a worker remembers, some 200 bytes each.
CACHED_WORDS = 700_000

BLOCK_SCHEMA = (
    "shard int, block int, first long, width int, doc_ids array<long>, ends array<int>, packed binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as a bit string of ``width`` bits each, padded to whole bytes."""
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width :]).tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a bit string, without reading the others."""
    a, b = start * width, stop * width
    raw = np.frombuffer(packed, np.uint8)[a // 8 : (b + 7) // 8]
    bits = np.unpackbits(raw)[a % 8 : a % 8 + b - a].reshape(-1, width)
    full = np.zeros((len(bits), 32), np.uint8)
    full[:, 32 - width :] = bits
    return np.packbits(full, axis=1).view(">u4").reshape(-1).astype(np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple:
    """The tokenizer and a cache of its words, kept for the worker's life."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True

    def encode(words: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for k in range(0, len(words), 5000):
            some = words[k : k + 5000]
            joined = tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, np.uint32)
            edges = [*(np.flatnonzero(opens[ids]) * 4).tolist(), len(ids) * 4]
            raw = ids.tobytes()
            out += [raw[a:b] for a, b in zip(edges, edges[1:])]
        return out

    control = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, IdCache(encode, CACHED_WORDS), control


def encode_texts(definition: str, texts: pa.Array) -> list[np.ndarray]:
    """Ids of each text, as the tokenizer gives them for the whole text.

    A byte-level tokenizer splits a text before each blank that stands between
    two words, so such texts are put together from the ids of their words.
    Texts with runs of white space or control strings such as ``<|endoftext|>``,
    and first words, are encoded as they are.
    """
    tokenizer, cache, control = _tokenizer(definition)
    plain = pc.invert(pc.match_substring_regex(texts, r" ([\s\x0b\x{85}\pZ]|$)"))
    # A lone blank and an empty part would be told apart only by their neighbours.
    plain = np.asarray(pc.and_(plain, pc.match_substring(texts, " ")))
    for token in control:
        plain = plain & ~np.asarray(pc.match_substring(texts, token))
    out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
    heads, tails = [], []
    for text in texts.filter(pa.array(plain)).to_pylist():
        head, _, tail = text.partition(" ")
        heads.append(head)
        tails.append(tail)
    encoded = cache.encode_texts(pa.array(tails, pa.string())) if tails else []
    for i, head, ids in zip(np.flatnonzero(plain).tolist(), heads, encoded):
        first = tokenizer.encode(head, add_special_tokens=False).ids
        out[i] = np.concatenate([np.array(first, np.uint32), ids])
    for i in np.flatnonzero(~plain).tolist():
        out[i] = np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
    return out


def write_token_blocks(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write the token file at ``path``.

    Documents are put into ascending order of doc_id by range partitioning;
    null texts count as empty, null ids come first, and rows with the same id
    stay neighbours in no particular order. Each document ends with
    ``end_id``. Other columns are ignored.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    size = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    width = max(size - 1, end_id).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        block, first = 0, 0
        doc_ids: list[int] = []
        held: list[np.ndarray] = []
        count = 0
        end = np.array([end_id], np.uint32)

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held])
            packed = pack(np.concatenate(held), width)
            values = ([shard], [block], [first], [width], [doc_ids], [ends.tolist()], [packed])
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            names = ["shard", "block", "first", "width", "doc_ids", "ends", "packed"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(definition, texts)):
                doc_ids.append(doc_id)
                held.append(np.concatenate([ids, end]))
                count += len(ids) + 1
                if count >= BLOCK_IDS:
                    yield row()
                    block, first = block + 1, first + count
                    doc_ids, held, count = [], [], 0
        if held:
            yield row()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, shard, start (ids of its shard before
    it), n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(row["packed"], row["width"], 0, int(ends[-1])).astype("<u4")
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["shard"]] * len(ends), pa.int32()),
                        pa.array(starts + row["first"]),
                        pa.array(ends - starts),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "shard", "start", "n_tokens", "ids_crc32"],
                )

    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInArrow(
        documents, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long"
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """Ids of one document, unpacked from its block alone (None if absent)."""
    row = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(path)
        .where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
        .first()
    )
    if row is None:
        return None
    at = row.doc_ids.index(doc_id)
    return unpack(bytes(row.packed), row.width, row.ends[at - 1] if at else 0, row.ends[at])


def token_index(spark: SparkSession, data_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Write the token file of the ``documents`` table and read it back: where
    each document's ids start, how many there are, and their checksum."""
    configure(spark)
    tokenizer_json = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{new_run_dir(spark, 'token_files')}/ids"
    write_token_blocks(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_json)
    # One row per shard: how many ids stand in the shards before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    bases = (
        blocks.groupBy("shard")
        .agg(F.sum(F.element_at("ends", -1).cast("long")).alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    return (
        read_token_blocks(spark, path)
        .join(bases, "shard")
        .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
    )
