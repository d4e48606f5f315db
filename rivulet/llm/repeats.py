"""Passages that occur more than once anywhere in a corpus, byte by byte.

Every string of ``length`` bytes that starts at two places is repeated. To find
them without comparing all places, each start is assigned to an anchor: the
least hash among the short grams at its first ``window`` places. Equal strings
have their anchor at the same distance, and neighbouring starts mostly share
one, so a run of starts is described by three hashes: of the text after the
anchor, which all equal strings have in common, of all that the run's strings
cover, and, only where two runs have the first but not the second in common, of
each string.

A coarse pass over all texts names those that can hold repeats at all; only
they are read again. Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from rivulet.llm.words import mix, slices, unused_name
from rivulet.session import configure, discard, materialize

#: Starts that are hashed at once; longer texts are hashed in such steps. A step
#: takes some 100 bytes of memory for each start.
STEP = 1 << 18
GRAM = 16
FINE_WINDOW = 64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Hashes:
    """Hashes of any substring of ``data``, from one pass over it."""

    byte_values = mix(np.arange(1, 257, dtype=np.uint64))
    up = down = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.up) < len(data):
            base = 0x9E3779B97F4A7C15
            type(self).up = _powers(base, len(data))
            type(self).down = _powers(pow(base, -1, 1 << 64), len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte_values[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def _parts(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Steps over the joined texts: place of the step, its bytes with those
    that its last strings need, and text and text start of each byte."""
    size = np.diff(np.asarray(pa.array(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1])))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), size)
    for at in range(0, len(data), STEP):
        yield at, data[at : at + STEP + length], row[at : at + STEP + length], offsets - offsets[0]


def anchored_runs(texts: pa.Array, length: int, window: int) -> dict[str, np.ndarray]:
    """Runs of starts with the same anchor: ``row`` of the text, first and last
    start in it (``low``, ``high``), and the hashes ``core`` (text after the
    anchor that each of their strings has) and ``whole`` (all they cover)."""
    found: list[tuple[np.ndarray, ...]] = []
    for at, data, row, first in _parts(texts, length):
        n = min(len(data) - length + 1, STEP)
        if n <= 0:
            continue
        hashes = _Hashes(data)
        places = np.arange(len(data) - GRAM + 1, dtype=np.uint64)
        least = (hashes.of(slice(0, len(places)), slice(GRAM, None)) & np.uint64(0xFFFFFFFF00000000)) | places
        size = 1
        while size < window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        anchor = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = row[:n] == row[length - 1 : length - 1 + n]
        change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (row[1:n] != row[: n - 1]) | (inside[1:] != inside[:-1])) + 1
        low = np.concatenate([[0], change])
        high = np.concatenate([change, [n]]) - 1
        real = inside[low]
        low, high = low[real], high[real]
        anchor = anchor[low]
        core = hashes.of(anchor, anchor + length - window + 1)
        shape = ((anchor - low) << 32 | (high - low)).astype(np.uint64)
        whole = mix(hashes.of(low, high + length) + mix(shape))
        start = first[row[low]]
        found.append((row[low], low + at - start, high + at - start, core, whole))
    names = ("row", "low", "high", "core", "whole")
    if not found:
        return {k: np.empty(0, np.uint64 if k in ("core", "whole") else np.int64) for k in names}
    return dict(zip(names, map(np.concatenate, zip(*found))))


def _batch(names: str, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names.split())


def _runs(texts: DataFrame, length: int, window: int) -> DataFrame:
    """``anchored_runs`` of ``texts`` (uid, text as binary)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", STEP):
            found = anchored_runs(batch.column("text"), length, window)
            yield _batch(
                "uid low high core whole",
                batch.column("uid").take(pa.array(found["row"])),
                pa.array(found["low"].astype(np.int32)),
                pa.array(found["high"].astype(np.int32)),
                pa.array(found["core"].view(np.int64)),
                pa.array(found["whole"].view(np.int64)),
            )

    return texts.mapInArrow(runs, "uid long, low int, high int, core long, whole long")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """Hash of the string at every start of ``texts`` (uid, text, runs)."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", STEP):
            for uid, text, runs in zip(*(batch.column(c) for c in ("uid", "text", "runs"))):
                data = np.frombuffer(text.as_py(), np.uint8)
                low, high = (np.asarray(runs.values.field(k), np.int64) for k in range(2))
                for at in range(0, len(data), STEP):
                    hashes = _Hashes(data[at : at + STEP + length])
                    near = (high >= at) & (low < at + STEP)
                    a, b = np.maximum(low[near], at), np.minimum(high[near], at + STEP - 1)
                    n = b - a + 1
                    start = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
                    yield _batch(
                        "uid start string",
                        pa.array(np.full(len(start), uid.as_py(), np.int64)),
                        pa.array(start.astype(np.int32)),
                        pa.array(hashes.of(start - at, start - at + length).view(np.int64)),
                    )

    return texts.mapInArrow(strings, "uid long, start int, string long")


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by spans that touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    fresh = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[fresh], reach[np.concatenate([fresh[1:], [True]])]


def with_uid(docs: DataFrame) -> DataFrame:
    """``docs`` with a null text as an empty one and ``uid``, a hash of doc_id
    and text that tells rows apart unless they are equal in both."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("text", text).withColumn("uid", F.xxhash64("doc_id", "text"))


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that stand in more than one row, written to a table.

    Counting before the shuffle keeps a value of very many rows from burdening
    one task; so does the table, as Spark splits large partitions of a join only
    if neither side is aggregated on the way to it."""
    return materialize(rows.groupBy(column).count().where("count > 1").select(column), "repeats")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``uid, spans`` of each text of ``docs`` (uid, text; see ``with_uid``) that
    holds strings of ``length`` bytes found elsewhere: pairs of start and stop
    that cover all such strings of its UTF-8 bytes."""
    texts = docs.select("uid", F.col("text").cast("binary").alias("text"))
    coarse = 1 << ((2 * length // 3).bit_length() - 1)
    fine = min(FINE_WINDOW, coarse)
    if length < 4 * GRAM:
        raise ValueError(f"repeats must have {4 * GRAM} bytes or more")

    # Texts in which some anchored core is found that also stands elsewhere.
    cores = materialize(_runs(texts, length, coarse).select("uid", "core"), "repeats")
    shared = _repeated(cores, "core")
    suspects = cores.join(shared, "core", "left_semi").select("uid").distinct()
    texts = materialize(texts.join(suspects, "uid", "left_semi"), "repeats")
    discard(cores, shared)

    # Runs whose whole cover is found twice are settled; of the others, and of one
    # example of the settled ones beside them, the strings are compared.
    every = materialize(_runs(texts, length, fine), "repeats")
    mixed = materialize(
        every.groupBy("core").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b").select("core", F.lit(True).alias("mixed")),
        "repeats",
    )
    covers = (
        every.groupBy("core", "whole")
        .agg(F.count("*").alias("n"), F.min(F.struct("uid", "low")).alias("example"))
        .join(mixed, "core", "left")
        .where("n > 1 OR mixed")
        .select("core", "whole", (F.col("n") > 1).alias("settled"), F.coalesce("mixed", F.lit(False)).alias("mixed"), "example")
    )
    runs = materialize(
        every.join(covers, ["core", "whole"]).select(
            "uid", "low", "high", "settled", (F.col("mixed") & (F.col("example") == F.struct("uid", "low"))).alias("example")
        ),
        "repeats",
    )
    discard(every, mixed)
    examples = runs.where("example").groupBy("uid").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    strings = materialize(_strings(texts.dropDuplicates(["uid"]).join(examples, "uid"), length), "repeats")
    twice = _repeated(strings, "string")
    repeated = strings.join(twice, "string", "left_semi")
    spans = materialize(
        runs.where("settled")
        .select("uid", F.struct(F.col("low").alias("start"), (F.col("high") + length).alias("stop")).alias("span"))
        .union(repeated.select("uid", F.struct("start", F.col("start") + length)))
        .groupBy("uid")
        .agg(F.collect_list("span").alias("spans")),
        "repeats",
    )
    discard(texts, runs, strings, twice)
    return spans


def _merged(spans: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    if not spans.is_valid:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return merge_spans(*(np.asarray(spans.values.field(k), np.int64) for k in range(2)))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each text without its repeated passages.

    Every byte of ``docs`` (doc_id, text) that a string of ``length`` bytes
    covers which also starts anywhere else goes, at each of its places; strings
    never cross texts. Returns per row ``doc_id, n_bytes, n_removed, n_spans``
    (removed runs), ``kept_sha256`` of the remaining bytes and the remaining
    ``text`` (without characters that have lost a part of their bytes). Null
    texts are empty; repeated rows repeat each other's text. Other columns are
    ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_buffer()
                starts, stops = (edges.tolist() for edges in _merged(spans))
                kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)]))
                removed = len(data) - len(kept)
                rows.append((len(data), removed, len(starts), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            yield _batch("doc_id n_bytes n_removed n_spans kept_sha256 text", batch.column("doc_id"), *map(pa.array, zip(*rows)))

    rows = with_uid(docs.select(F.col("doc_id").cast("long"), "text"))
    return (
        rows.join(repeated_spans(rows, length), "uid", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    )


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with their repeated passages cut out of ``text`` and ``n_chars``
    counted anew, if there is such a column.

    As in ``remove_repeats``, but a character goes only if all of its bytes do.
    No row is dropped; texts without repeats, null ones included, stay as they are.
    """

    def without(raw: bytes, spans: pa.Scalar) -> str:
        opens = np.append((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80, True)  # a character starts here
        places = np.flatnonzero(opens)
        starts, stops = _merged(spans)
        starts = places[np.searchsorted(places, starts)].tolist()
        stops = places[np.searchsorted(places, stops, "right") - 1].tolist()
        return b"".join(raw[a:b] for a, b in zip([0, *stops], [*starts, len(raw)])).decode()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without(text.as_buffer().to_pybytes(), spans) if spans.is_valid else text.as_py()
                for text, spans in zip(batch.column("text"), batch.column("spans"))
            ]
            yield _batch("row text changed", batch.column("row"), pa.array(texts, pa.string()), batch.column("spans").is_valid())

    # The other columns travel beside the text; a struct needs at least one.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"), F.lit(0).alias(unused_name(docs, "none")))
    text = F.col("text").cast("string")
    uid = F.xxhash64("doc_id", F.coalesce(text, F.lit("")))
    rows = docs.select(others.alias("row"), text.alias("text"), uid.alias("uid"))
    spans = repeated_spans(rows.select("uid", F.coalesce("text", F.lit("")).alias("text")), length)
    joined = rows.join(spans, "uid", "left").select("row", "text", "spans")
    schema = StructType([joined.schema["row"], StructField("text", StringType()), StructField("changed", BooleanType())])
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("changed"), F.length("text").cast(kind)).otherwise(F.col("row.n_chars"))
    return joined.mapInArrow(cut, schema).select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 400 bytes or more in the ``documents`` table."""
    configure(spark)
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
