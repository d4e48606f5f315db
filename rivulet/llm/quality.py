"""Quality rules for documents: word counts, and the perplexity of a character
n-gram model with modified Kneser-Ney smoothing.

Spark counts the n-grams of characters inside the words of all documents. The
counts and the smoothed probabilities are distributed tables that grow with
the corpus. The commonest n-grams go to every task as arrays sorted by code,
up to a fixed number; a document's other n-grams find their probability by a
join, whose keys are rare by choice. A document's perplexity per character is
then held against the band of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import Words, mix, slices
from rivulet.session import configure, discard, materialize

ORDER = 4
#: N-grams whose probabilities every task holds in memory (16 bytes each).
COMMON_NGRAMS = 1 << 21
#: Bytes of text measured at once; each takes some 60 bytes of memory.
MEASURED_BYTES = 1 << 20
#: Reach of a language's band below and above its middle, in robust standard deviations
#: of log perplexity. Good texts scatter further upwards, by rare words and names.
BELOW, ABOVE = 3.0, 4.5
#: Short texts scatter more: deviations count as those of a text of so many
#: characters, by the square root of the length, which counts up to the second figure.
TYPICAL_CHARS, MOST_CHARS = 1000.0, 2000.0
MIN_SPREAD = 0.01
MIN_WORDS = 50
START, END = "\x02", "\x03"


def _ranges(length: np.ndarray) -> np.ndarray:
    """0 up to each length, one after the other."""
    end = np.cumsum(length)
    return np.arange(int(end[-1]) if len(end) else 0) - np.repeat(end - length, length)


def word_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of all words, and how many each word has: one for
    each of its characters and its end, with the characters before it. A code
    packs ORDER characters of 16 bits; the few characters beyond share codes."""
    length = np.asarray(pc.utf8_length(vocabulary), np.int64) + 1
    joined = "".join(START * (ORDER - 1) + w + END for w in vocabulary.to_pylist())
    symbols = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64) & 0xFFFF
    first = np.cumsum(length + ORDER - 1) - (length + ORDER - 1)
    at = np.repeat(first, length) + _ranges(length)
    codes = np.zeros(len(at), np.int64)
    for k in range(ORDER):
        codes = (codes << 16) | symbols[at + k]
    return codes, length


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``code, n``: uses of every n-gram in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            codes, length = word_ngrams(words.vocabulary)
            uses = np.bincount(words.codes, minlength=len(length))
            different, place = np.unique(codes, return_inverse=True)
            n = np.bincount(place, np.repeat(uses, length), len(different)).astype(np.int64)
            used = n > 0
            yield pa.RecordBatch.from_pydict({"code": pa.array(different[used]), "n": pa.array(n[used])})

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _discounts(grams: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2, and 3 or more."""
    counts = dict(grams.where("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (float(counts.get(k, 0)) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), k - 0.1) for d, k in zip(found, (1, 2, 3))]


def _last(code: str, n: int) -> Column:
    """The last ``n`` characters of a code."""
    return F.col(code).bitwiseAND(F.lit((1 << 16 * n) - 1))


def train_character_model(docs: DataFrame) -> DataFrame:
    """``code, n, log_p``, written to a table: the log probability of each
    n-gram's last character after the others, trained on all texts."""
    tables = {ORDER: materialize(count_ngrams(docs), "quality")}
    for n in range(ORDER - 1, 0, -1):
        # Lower orders count the different characters in front; at a word's start, its uses.
        front = F.shiftrightunsigned("code", 16 * (n - 1)).bitwiseAND(F.lit(0xFFFFFFFF))
        at_start = F.max(front == F.lit((ord(START) << 16) | ord(START)))
        tables[n] = materialize(
            tables[n + 1].groupBy(_last("code", n).alias("code")).agg(F.when(at_start, F.sum("n")).otherwise(F.count("*")).alias("n")),
            "quality",
        )
    p_lower: Column = F.lit(1.0 / (tables[1].count() + 1))
    model: DataFrame | None = None
    for n in range(1, ORDER + 1):
        d1, d2, d3 = _discounts(tables[n])
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        table = tables[n].select("code", "n", F.shiftrightunsigned("code", 16).alias("context"), discount.alias("discount"))
        totals = table.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("weight")
        )
        joined = table.join(totals, "context")
        if model is not None:
            shorter = model.select(F.col("code").alias("shorter"), F.col("p").alias("p_lower"))
            joined = joined.join(shorter, _last("code", n - 1) == F.col("shorter"))
            p_lower = F.col("p_lower")
        model = joined.select(
            "code", "n", ((F.col("n") - F.col("discount")) / F.col("total") + F.col("weight") * p_lower).alias("p")
        )
    written = materialize(model.select("code", "n", F.log("p").alias("log_p")), "quality")
    discard(*tables.values())
    return written


def common_ngrams(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes and log probabilities of the commonest n-grams: all that
    are used at least 2**k times, with the least k that gives at most ``most``."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = dict(model.groupBy(power.alias("k")).count().collect())
    k = max(sizes, default=0) + 1
    held = 0
    while k > 0 and held + sizes.get(k - 1, 0) <= most:
        k -= 1
        held += sizes.get(k, 0)
    table = model.where(power >= k).select("code", "log_p").toPandas().sort_values("code")
    return table["code"].to_numpy(np.int64), table["log_p"].to_numpy(np.float64)


def _twice(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once in their row."""
    _, inverse, count = np.unique(mix(keys + mix(rows.astype(np.uint64))), return_inverse=True, return_counts=True)
    return count[inverse] > 1


def _repeated_words(words: Words) -> np.ndarray:
    """Words per text that stand in a 3-word window found twice in the text."""
    code = words.codes.astype(np.uint64)
    covered = np.zeros(len(code), bool)
    if len(code) > 2:
        start = np.flatnonzero(words.rows[2:] == words.rows[:-2])
        window = mix(mix(mix(code[start]) + code[start + 1]) + code[start + 2])
        start = start[_twice(words.rows[start], window)]
        for k in range(3):
            covered[start + k] = True
    return np.bincount(words.rows[covered], minlength=len(words.counts))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word per text that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    rows = np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets, np.int64)))
    flat = lists.flatten()
    worded = np.asarray(pc.match_substring_regex(flat, r"[^\x20\x09-\x0D]"))
    pairs = np.stack([rows, np.asarray(flat.dictionary_encode().indices, np.int64)], 1)[worded]
    distinct = np.unique(pairs, axis=0)[:, 0]
    return np.bincount(pairs[:, 0], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


MEASURES = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_p double, rare array<long>, text_hash long"
)


def measure(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Counts of each text of ``docs`` (doc_id, lang, text), the log
    probability of its common n-grams and the codes of its other n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_p = shared.value
        for batch in slices(batches, "text", MEASURED_BYTES):
            texts = batch.column("text")
            words = Words(texts)
            size = len(texts)
            chars = np.asarray(pc.utf8_length(words.vocabulary), np.int64)
            codes, length = word_ngrams(words.vocabulary)
            slot = np.searchsorted(known, codes)
            slot[slot == len(known)] = 0
            found = known[slot] == codes if len(known) else np.zeros(len(codes), bool)
            score = np.zeros(len(codes))
            score[found] = log_p[slot[found]]
            word = np.repeat(np.arange(len(length)), length)
            word_score = np.bincount(word, score, len(length))
            # Codes of each word's other n-grams, repeated wherever the word stands.
            others = np.bincount(word[~found], minlength=len(length))
            n_rare = others[words.codes]
            rare = codes[~found][np.repeat((np.cumsum(others) - others)[words.codes], n_rare) + _ranges(n_rare)]
            edges = np.concatenate([[0], np.cumsum(np.bincount(words.rows, n_rare, size))]).astype(np.int32)
            columns = {
                "doc_id": batch.column("doc_id"),
                "lang": batch.column("lang"),
                "n_words": pa.array(words.counts.astype(np.int64)),
                "word_chars": pa.array(np.bincount(words.rows, chars[words.codes], size).astype(np.int64)),
                "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").cast(pa.int64()),
                "n_dup_lines": pa.array(_repeated_lines(texts)),
                "n_repeat_words": pa.array(_repeated_words(words).astype(np.int64)),
                "log_p": pa.array(np.bincount(words.rows, word_score[words.codes], size)),
                "rare": pa.ListArray.from_arrays(pa.array(edges), pa.array(rare)),
                "text_hash": batch.column("text_hash"),
            }
            yield pa.RecordBatch.from_pydict(columns)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    return rows.mapInArrow(measured, MEASURES)


def add_perplexity(measured: DataFrame, model: DataFrame) -> DataFrame:
    """``log_perplexity`` per character for every row of ``measured`` (with a
    unique ``row``); a text without words has none."""
    rare = (
        measured.select("row", F.explode("rare").alias("code"))
        .join(model.select("code", F.col("log_p").alias("rare_log_p")), "code")
        .groupBy("row")
        .agg(F.sum("rare_log_p").alias("rare_log_p"))
    )
    total = F.col("log_p") + F.coalesce("rare_log_p", F.lit(0.0))
    # Each word's end counts as a character.
    symbols = F.col("word_chars") + F.col("n_words")
    return (
        measured.drop("rare")
        .join(rare, "row", "left")
        .withColumn("log_perplexity", F.when(symbols > 0, -total / symbols))
        .drop("row", "log_p", "rare_log_p")
    )


def _scale() -> Column:
    return F.sqrt(F.least(F.col("word_chars"), F.lit(MOST_CHARS)) / TYPICAL_CHARS)


def perplexity_bands(measured: DataFrame) -> DataFrame:
    """``band_lang, middle, spread``: median log perplexity of a language's
    different texts and its robust standard deviation at a typical length.
    Documents without a language form a group of their own."""
    texts = (
        measured.where("log_perplexity IS NOT NULL AND NOT base_failed")
        .select("lang", "text_hash", F.round("log_perplexity", 3).alias("x"), _scale().alias("scale"))
        .dropDuplicates(["lang", "text_hash"])
    )
    middle = texts.groupBy(F.col("lang").alias("band_lang")).agg(F.median("x").alias("middle"))
    deviation = F.round(F.abs(F.col("x") - F.col("middle")) * F.col("scale"), 4)
    return (
        texts.join(middle, F.col("lang").eqNullSafe(F.col("band_lang")))
        .groupBy("band_lang", "middle")
        .agg(F.greatest(1.4826 * F.median(deviation), F.lit(MIN_SPREAD)).alias("spread"))
    )


def judge_quality(
    docs: DataFrame, below: float = BELOW, above: float = ABOVE, most_common: int = COMMON_NGRAMS
) -> DataFrame:
    """Quality verdict for every row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or more than half of them in
    repeated 3-word windows. ``kept``: not base_failed, and the perplexity is
    inside its language's band. Null texts count as empty and fail; repeated
    rows are judged each; other columns are left out.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    model = train_character_model(docs)
    counted = measure(docs, common_ngrams(model, most_common)).withColumn("base_failed", failed)
    rows = materialize(counted.withColumn("row", F.monotonically_increasing_id()), "quality")
    measured = materialize(add_perplexity(rows, model), "quality")
    discard(model, rows)
    bands = perplexity_bands(measured)
    # Short texts vary more; a wordless one has scale 0 and no perplexity.
    distance = (F.col("log_perplexity") - F.col("middle")) * _scale()
    inside = distance.between(-below * F.col("spread"), above * F.col("spread"))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        "log_perplexity",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document of the ``documents`` table."""
    configure(spark)
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
