"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

``STAGES`` are (name, function) pairs; a function takes the session, the
documents that the stage before it kept, and the data folder. All but the last
return the columns they were given. Documents without a doc_id can't be named
in a verdict on quality or leaks and stay in; rows that share a doc_id share
its verdict, so if one of them is rejected, all go.

A stage's documents are read from tables that it wrote on the way, so they must
be written before the next stage gets them. That stage then deletes the tables
behind them, and the disk holds those of one stage at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.decontaminate import find_leaks
from rivulet.llm.pieces import encode_pieces
from rivulet.llm.quality import judge_quality
from rivulet.llm.repeats import cut_repeats
from rivulet.llm.similar import similar_groups
from rivulet.llm.words import unused_name
from rivulet.session import collected_tables, configure, delete_tables, discard, materialize

#: Passages of this many bytes, some 35 to 50 words, are cut if they repeat.
REPEATED_BYTES = 200


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Tables that the stages of this application wrote on the way to their results.
_BEHIND: list[str] = []


def _stage(function: Stage) -> Stage:
    """Clear away the tables of earlier stages, unless ``docs`` still reads them."""

    @wraps(function)
    def staged(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        configure(spark)
        read = {part for file in docs.inputFiles() for part in file.split("/")}
        used_up = [path for path in _BEHIND if not read & {path.split("/")[-2]}]
        delete_tables(spark, used_up)
        _BEHIND[:] = [path for path in _BEHIND if path not in used_up]
        with collected_tables(_BEHIND):
            return function(spark, docs, data_dir)

    return staged


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


@_stage
def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike their language."""
    return _without(docs, judge_quality(docs).where("NOT kept"))


@_stage
def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group with similar five-word shingles,
    one row even where rows repeat or have no doc_id."""
    # Written once, so that every later read sees the same row numbers.
    row = unused_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "pipeline")
    groups = similar_groups(rows.select(F.col(row).alias("doc_id"), "text"), 5, 80)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = (
        groups.select(F.col("doc_id").alias(row), F.col("component_id").alias("group"))
        .join(rows.select(row, "doc_id"), row)
        .groupBy("group")
        .agg(first.alias(row))
    )
    return rows.join(kept, row, "left_semi").select(*(f"`{c}`" for c in docs.columns))


@_stage
def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return cut_repeats(docs, REPEATED_BYTES)


@_stage
def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


@_stage
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts into SentencePiece ids."""
    return encode_pieces(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "pipeline")
        discard(*before)
        before = [docs]
    delete_tables(spark, _BEHIND)
    _BEHIND.clear()
    return docs
