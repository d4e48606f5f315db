"""Texts as arrays of words: the shared first step of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def slices(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about
    ``slice_bytes`` bytes (a longer text stands alone)."""
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        piece = np.cumsum(size) // slice_bytes
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a slice of texts.

    ``codes`` numbers each word in ``vocabulary``, ``rows`` names the text it
    stands in and ``counts`` has the number of words per text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat = lists.flatten()
        offsets = np.asarray(lists.offsets, np.int64)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        real = np.asarray(pc.binary_length(flat), np.int64) > 0
        coded = flat.dictionary_encode()
        self.codes = np.asarray(coded.indices, np.int64)[real]
        self.rows = rows[real]
        self.vocabulary = coded.dictionary
        self.counts = np.bincount(self.rows, minlength=len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of them behave as hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


class IdCache:
    """Token ids of words; a bounded number of words is remembered, the
    others are encoded whenever a slice holds them."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int):
        self.encode = encode
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def of(self, words: list[str]) -> list[bytes]:
        known = self.known
        missing = [w for w in words if w not in known]
        fresh = dict(zip(missing, self.encode(missing)))
        if len(known) < self.limit:
            known.update(fresh)
        return [known[w] if w in known else fresh[w] for w in words]

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, put together from the ids of the parts between
        its blanks (each part is encoded with a blank in front)."""
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        ids = self.of(coded.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(ids), np.uint32)
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(length) - length
        codes = np.asarray(coded.indices, np.int64)
        n = length[codes]
        end = np.cumsum(n)
        total = int(end[-1]) if len(end) else 0
        out = flat[np.repeat(first[codes] - (end - n), n) + np.arange(total)]
        word_edges = np.asarray(lists.offsets, np.int64)
        word_edges = word_edges - word_edges[0]
        return np.split(out, np.concatenate([[0], end])[word_edges][1:-1])
