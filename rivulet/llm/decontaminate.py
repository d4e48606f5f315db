"""Benchmark questions that leaked into documents, also with changed values.

A text becomes a template: numbers, names and units turn into typed
placeholders. Windows of template words are joined by hash; windows of one
document and one benchmark item that lie on the same alignment, or on near
ones where words were added or removed, support each other. The values behind the placeholders must then map one to one, as they do
when a question was copied with other parameters. Items that consist of
placeholders for the most part are looked for word by word instead.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import Words, mix, slices, word_hashes
from rivulet.session import configure, materialize

WINDOW = 8
#: A window needs so many words that aren't placeholders.
MIN_LITERAL = 4
#: Share of an item's windows that must be found on near alignments.
MIN_SHARE = 0.5
#: Window hashes of the benchmark are marked in a bit table of this fixed size.
FILTER_BITS = 1 << 24

UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles metre metres meter meters "
    "kilometre kilometres kilometer kilometers mg g kg gram grams kilogram kilograms lb lbs pound pounds oz "
    "ounce ounces ton tons tonne tonnes ml l litre litres liter liters gallon gallons s sec second seconds min "
    "minute minutes h hour hours day days week weeks month months year years percent dollar dollars cent cents "
    "euro euros degree degrees".split()
)
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
#: Bit of a value that has to map one to one.
FIXED = 1

WINDOW_FIELDS = "id long, place int, size int, exact boolean, of int, enough boolean, window long, slots array<long>"


def _template(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code of each word, the hash of the word behind it, and whether
    it opens a sentence, where a capital doesn't tell names from other words."""
    bare = pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"^[^\pL\pN]+|[^\pL\pN]+$", ""))
    value = word_hashes(bare)
    code = value.copy()
    unit = np.asarray(pc.is_in(bare, pa.array(sorted(UNITS))))
    number = np.asarray(pc.match_substring_regex(bare, r"^[0-9][0-9.,:/]*(st|nd|rd|th)?$"))
    capital = np.asarray(pc.match_substring_regex(words.vocabulary, r"^[^\pL\pN]*\p{Lu}[\pL'’-]*\p{Ll}"))
    closes = np.asarray(pc.match_substring_regex(words.vocabulary, r"[.!?:][^\pL\pN]*$"))
    code[unit], code[number] = UNIT, NUMBER
    codes, values = code[words.codes], value[words.codes]
    opens = codes > UNIT
    name = opens & capital[words.codes]
    opens[1:] &= closes[words.codes][:-1] | (words.rows[1:] != words.rows[:-1])
    codes[name | opens] = NAME
    return codes, values, opens


def _windows(words: Words, codes: np.ndarray, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the windows of ``size`` codes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    window = np.full(n, seed, np.uint64)
    for k in range(size):
        window = mix(window + codes[k : k + n])
    start = np.flatnonzero(words.rows[:n] == words.rows[size - 1 :])
    return start, window[start]


def template_windows(texts: DataFrame, kinds: list[tuple[int, bool]], marked: bytes | None = None) -> DataFrame:
    """Windows of ``texts`` (id, text) of the given sizes, of template words or
    of the ``exact`` words: place in the text, number of windows ``of`` the
    text, whether ``enough`` words aren't placeholders, hash and the values in
    placeholders (0 for literal words; the last bits tell FIXED values from
    sentence openers). With ``marked``, only those whose bit is set there."""
    shared = texts.sparkSession.sparkContext.broadcast(marked) if marked else None

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8) if shared else None
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            first = np.cumsum(words.counts) - words.counts
            codes, values, opens = _template(words)
            literal = np.concatenate([[0], np.cumsum((codes > UNIT) | opens)])
            whole = values
            values = values & ~np.uint64(3) | np.where(opens, np.uint64(2), np.uint64(FIXED))
            for size, exact in kinds:
                start, window = _windows(words, whole if exact else codes, size, size + (exact << 32))
                if bits is None and not exact:
                    # Inside a document, a text's first word needn't open a sentence.
                    plain = codes.copy()
                    plain[first[words.counts > 0]] = whole[first[words.counts > 0]]
                    other = _windows(words, plain, size, size)[1]
                    differs = other != window
                    start, window = np.concatenate([start, start[differs]]), np.concatenate([window, other[differs]])
                if bits is not None:
                    slot = (window % np.uint64(FILTER_BITS)).astype(np.int64)
                    hit = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
                    start, window = start[hit], window[hit]
                if not len(start):
                    continue
                rows = words.rows[start]
                inside = start[:, None] + np.arange(size)
                slots = np.where((codes[inside] <= UNIT) & (not exact), values[inside], np.uint64(0)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows)),
                        pa.array((start - first[rows]).astype(np.int32)),
                        pa.array(np.full(len(start), size, np.int32)),
                        pa.array(np.full(len(start), exact)),
                        pa.array((words.counts[rows] - size + 1).astype(np.int32)),
                        pa.array(literal[start + size] - literal[start] >= MIN_LITERAL),
                        pa.array(window.view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(start) + 1, dtype=np.int32) * size), pa.array(slots.reshape(-1))
                        ),
                    ],
                    ["id", "place", "size", "exact", "of", "enough", "window", "slots"],
                )

    return texts.mapInArrow(windows, WINDOW_FIELDS)


def _mark(windows: DataFrame) -> bytes:
    """Bit table of window hashes; its size doesn't depend on the benchmark."""
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    slot = F.expr(f"pmod(cast(window as decimal(20,0)) + 18446744073709551616BD, {FILTER_BITS})").cast("int").alias("slot")
    # Slots are combined into whole 64-bit words of the table before they leave the executors.
    cells = windows.select(slot).groupBy(F.expr("slot div 64").cast("int").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")
    )
    found = cells.toArrow()
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bits.tobytes()


def _fitting(hits: list[dict], forth: dict[int, int], back: dict[int, int]) -> list[dict]:
    """The ``hits`` of one alignment whose values map one to one, also with the
    mapping so far, which they extend; none if numbers, units or names inside
    sentences don't. A changed sentence opener that doesn't fit is a changed
    word: only the windows that hold it are left out."""
    pairs = [[(a, b) for a, b in zip(h["item_slots"], h["slots"]) if a and b] for h in hits]
    there, here = dict(forth), dict(back)

    def fits(a: int, b: int) -> bool:
        if there.get(a, b) != b or here.get(b, a) != a:
            return False
        there[a], here[b] = b, a
        return True

    every = dict.fromkeys(p for found in pairs for p in found)
    if not all(fits(a >> 2, b >> 2) for a, b in every if a & b & FIXED):
        return []
    wrong = {(a, b) for a, b in every if not a & b & FIXED and a >> 2 != b >> 2 and not fits(a >> 2, b >> 2)}
    forth.update(there)
    back.update(here)
    return [h for h, found in zip(hits, pairs) if wrong.isdisjoint(found)]


def best_match(hits: list[dict], of: int, min_share: float) -> tuple[float, bool] | None:
    """Share of an item's windows found on its best alignment with a document
    and those up to a quarter of the item away, and whether values differ on
    all; nothing below ``min_share``."""
    aligned: dict[int, list[dict]] = defaultdict(list)
    for hit in sorted(hits, key=lambda h: h["item_place"]):
        aligned[hit["offset"]].append(hit)
    offsets = sorted(aligned)
    reach = max(2, (of + WINDOW - 1) // 4)
    matches = []
    for base in offsets:
        near = offsets[bisect_left(offsets, base - reach) : bisect_right(offsets, base + reach)]
        if len({h["item_place"] for o in near for h in aligned[o]}) < min_share * of:
            continue
        found: dict[int, dict] = {}
        forth: dict[int, int] = {}
        back: dict[int, int] = {}
        for offset in sorted(near, key=lambda o: (o != base, -len(aligned[o]), abs(o - base))):
            further = [h for h in aligned[offset] if h["item_place"] not in found]
            fitting = _fitting(further, forth, back)
            if offset == base and not fitting:
                break
            found.update((h["item_place"], h) for h in fitting)
        share = len(found) / of
        if found and share >= min_share:
            changed = any(b and a >> 2 != b >> 2 for h in found.values() for a, b in zip(h["item_slots"], h["slots"]))
            matches.append((share, changed))
    return (max(m[0] for m in matches), all(m[1] for m in matches)) if matches else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents (doc_id, text) that contain items of ``benchmark`` (item_id,
    text), one row per pair: ``doc_id, item_id``, the ``share`` of the item's
    windows found on the best alignment and near ones, and ``changed``, whether values in
    placeholders differ from the item's.

    Items shorter than a window are one window. Items that are placeholders for
    the most part match only word by word as a whole; items of fewer than four
    words, null and empty texts match nothing. Repeated
    rows are one pair. A null doc_id can't be reported and is left out.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    n_words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    sizes = [k for (k,) in items.select(F.least(n_words, F.lit(WINDOW))).distinct().collect() if k >= MIN_LITERAL]
    kinds = [(k, exact) for k in sorted(sizes) for exact in (False, True)]
    every = template_windows(items, kinds).where(f"size = {WINDOW} OR of = 1")
    # Where most windows have too few literal words, the item's exact words count, all of them.
    usable = every.groupBy("id", "of").agg(F.count_distinct(F.when(F.expr("enough AND NOT exact"), F.col("place"))).alias("n"))
    asked = materialize(
        every.join(usable, ["id", "of"])
        .where("exact = (2 * n < of) AND (exact OR enough)")
        .withColumn("of", F.expr("IF(exact, of, n)").cast("int")),
        "decontaminate",
    )
    kinds = sorted(tuple(k) for k in asked.select("size", "exact").distinct().collect())
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    found = template_windows(texts, kinds, _mark(asked))
    asked = asked.select(
        "window",
        F.col("id").alias("item_id"),
        F.col("place").alias("item_place"),
        "of",
        F.when(F.col("exact"), 1.0).otherwise(min_share).alias("least"),
        F.col("slots").alias("item_slots"),
    )
    hit = F.struct((F.col("place") - F.col("item_place")).alias("offset"), "item_place", "item_slots", "slots")
    candidates = (
        found.select(F.col("id").alias("doc_id"), "place", "window", "slots")
        .join(asked, "window")
        .groupBy("doc_id", "item_id", "of", "least")
        .agg(F.collect_list(hit).alias("hits"))
        .where(F.size(F.array_distinct("hits.item_place")) >= F.col("least") * F.col("of"))
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                doc_id, item_id, of, least, hits = (c[k].as_py() for c in batch.columns)
                match = best_match(hits, of, least)
                if match:
                    rows.append((doc_id, item_id, *match))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "share", "changed"]
            )

    return (
        candidates.mapInArrow(judge, "doc_id long, item_id long, share double, changed boolean")
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"), F.min("changed").alias("changed"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items they contain."""
    configure(spark)
    return find_leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
