"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Comparing all words would be quadratic, and most of the edits that
one could make to a word give no word at all. So the words are entered into
Bloom filters, one for each word length, which every task holds; the edits of
a word are generated as hashes only and looked up there. The few that hit are
spelled out and joined with the vocabulary, which removes the false hits.

A filter lookup reads one 64-bit block. The filters of one pass take at most
``filter_bytes``; a vocabulary that needs more is looked up in several passes,
each with the filters for a part of all hashes, so that a task's memory doesn't
grow with the corpus and the filters never fill up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import mix
from rivulet.session import discard, materialize

#: Maximal runs of these letters are words; all have a code below 256.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Longer words share a filter.
LAST_SHARD = 64

#: Filter bits for each word, and the bits that a word sets in its block.
BITS_PER_WORD = 16
BITS_SET = 4

_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << np.random.default_rng(5).integers(0, 64, (4096, BITS_SET), np.uint64), axis=1
)


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: words of the texts with only A-Z lower-cased, from
    ``least_length`` letters and ``least_count`` occurrences on."""
    lowered = F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase)
    return (
        docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
        .where(F.length("word") >= least_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )


def _letter_hash(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Hash of a letter at a place; a word's hash is the XOR over its letters."""
    return mix((place.astype(np.uint64) << np.uint64(8)) + letter.astype(np.uint64) + np.uint64(1))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length: the rows of its words, and their letters as a matrix."""
    words = np.asarray(words.to_pylist(), object)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) * int(length) // 100_000)):
            yield part, np.frombuffer("".join(words[part]).encode("latin-1"), np.uint8).reshape(len(part), length)


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


def _pattern(hashes: np.ndarray) -> np.ndarray:
    return _PATTERNS[(hashes & np.uint64(4095)).astype(np.int64)]


def _turn(hashes: np.ndarray, passes: int) -> np.ndarray:
    return (hashes >> np.uint64(12)) % np.uint64(passes)


def _build_filters(words: DataFrame, blocks: dict[int, int], turn: int, passes: int) -> dict[int, np.ndarray]:
    """Filters by word length, holding the words whose hash belongs to ``turn``."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word")):
                hashes = np.bitwise_xor.reduce(_letter_hash(np.arange(letters.shape[1]), letters), axis=1)
                hashes = hashes[_turn(hashes, passes) == turn]
                shard = min(letters.shape[1], LAST_SHARD)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(hashes), shard, np.int32)),
                        pa.array(_block(hashes, blocks[shard]).astype(np.int64)),
                        pa.array(_pattern(hashes).view(np.int64)),
                    ],
                    ["shard", "block", "bits"],
                )

    entered = words.select("word").mapInArrow(enter, "shard int, block long, bits long")
    # At most one row for each block of the filters, whose size is bounded.
    table = entered.groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    shards, places, bits = (table.column(c).to_numpy() for c in ("shard", "block", "bits"))
    filters = {shard: np.zeros(n, np.uint64) for shard, n in blocks.items()}
    for shard, filled in filters.items():
        own = shards == shard
        filled[places[own]] = bits[own].view(np.uint64)
    return filters


def _probe(words: DataFrame, filters, alphabet: list[int], turn: int, passes: int) -> DataFrame:
    """``word, n, other``: words that the filters may hold, one deletion or
    replacement away from ``word``. Each pair of near words comes from one of
    its two: the longer one, or the one with the smaller letter."""
    letters_used = np.asarray(alphabet, np.uint8)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = filters.value

        def held(hashes: np.ndarray, length: int) -> np.ndarray:
            table = tables.get(min(length, LAST_SHARD))
            if table is None:
                return np.zeros(hashes.shape, bool)
            bits = _pattern(hashes)
            found = (table[_block(hashes, len(table)).astype(np.int64)] & bits) == bits
            return found if passes == 1 else found & (_turn(hashes, passes) == turn)

        for batch in batches:
            for rows, letters in _by_length(batch.column("word")):
                length = letters.shape[1]
                places = np.arange(length)
                own = _letter_hash(places, letters)
                whole = np.bitwise_xor.reduce(own, axis=1)
                # Without letter i, the letters before it stay and those after it move up.
                moved = _letter_hash(places[:-1], letters[:, 1:])
                before = np.zeros(len(rows), np.uint64)
                after = np.bitwise_xor.reduce(moved, axis=1)
                found_rows, found_words = [], []
                for i in range(length):
                    replaced = (whole ^ own[:, i])[:, None] ^ _letter_hash(np.full(1, i), letters_used)[None, :]
                    hit = held(replaced, length) & (letters_used[None, :] > letters[:, i, None])
                    for row, new in zip(*np.nonzero(hit)):
                        spelled = letters[row].tobytes()
                        found_rows.append(rows[row])
                        found_words.append((spelled[:i] + bytes(letters_used[new : new + 1]) + spelled[i + 1 :]).decode("latin-1"))
                    hit = held(before ^ after, length - 1)
                    if i:  # deleting either of two equal neighbours gives one word
                        hit &= letters[:, i] != letters[:, i - 1]
                    for row in np.flatnonzero(hit):
                        spelled = letters[row].tobytes()
                        found_rows.append(rows[row])
                        found_words.append((spelled[:i] + spelled[i + 1 :]).decode("latin-1"))
                    before = before ^ own[:, i]
                    if i < length - 1:
                        after = after ^ moved[:, i]
                found = batch.take(pa.array(found_rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [found.column("word"), found.column("n"), pa.array(found_words, pa.string())], ["word", "n", "other"]
                )

    return words.select("word", "n").mapInArrow(edits, "word string, n long, other string")


def near_words(words: DataFrame, filter_bytes: int = 32 << 20) -> DataFrame:
    """All pairs of near words of a table ``word, n`` (unique words of
    :data:`LETTERS`), each from both sides: ``word, other, other_n``."""
    spark = words.sparkSession
    shard = F.least(F.length("word"), F.lit(LAST_SHARD)).alias("shard")
    sizes = dict(words.groupBy(shard).count().collect())
    passes = max(1, math.ceil(sum(sizes.values()) * BITS_PER_WORD / 8 / filter_bytes))
    blocks = {s: -(-n * BITS_PER_WORD // 64 // passes) + 1 for s, n in sizes.items()}
    alphabet = sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    candidates = None
    for turn in range(passes):
        filters = spark.sparkContext.broadcast(_build_filters(words, blocks, turn, passes))
        found = materialize(_probe(words, filters, alphabet, turn, passes), "spelling")
        filters.destroy()
        candidates = found if candidates is None else candidates.union(found)
    pairs = candidates.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    sides = F.array(
        F.struct("word", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return pairs.select(F.inline(sides))


def spelling_variants(
    docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, filter_bytes: int = 32 << 20
) -> DataFrame:
    """Words of ``docs`` (text) with the form they are a variant of.

    Returns ``word, form, root, n, n_near, form_n`` for every word of
    :func:`count_words`. ``form`` is the near word with most occurrences (of
    equal ones the first in code-point order) if it has at least ``times`` as
    many as the word, else null; ``root`` follows forms to the last one and is
    the word itself if it has none. Null and empty texts have no words, an
    empty table gives an empty result, and other columns are ignored.
    """
    words = materialize(count_words(docs, least_length, least_count), "spelling")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words, filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = -F.col("best.less") >= times * F.col("n")
    known = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(formed, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, -F.col("best.less")).alias("form_n"),
        ),
        "spelling",
    )
    discard(words)
    # A form has `times` its variant's occurrences, which bounds a chain's length;
    # each round doubles the steps that a root lies ahead.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = known.agg(F.max("n")).first()[0] or 1
    steps = math.log(most, times) + 1 if times > 1 else most
    for _ in range(math.ceil(math.log2(steps + 1))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(
            roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling"
        )
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
