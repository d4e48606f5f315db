"""Declared schemas of the inputs. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CART_EVENTS = _schema(
    ("seq", LongType()),
    ("kind", StringType()),
    ("user_id", StringType()),
    ("ts", TimestampType()),
    ("arrival_ts", TimestampType()),
    ("sku", StringType()),
    ("quantity", IntegerType()),
)

CATALOG_VIEWS = _schema(
    ("seq", LongType()),
    ("kind", StringType()),
    ("user_id", StringType()),
    ("ts", TimestampType()),
    ("arrival_ts", TimestampType()),
    ("product_id", StringType()),
)

PLAYER_EVENTS = _schema(
    ("seq", LongType()),
    ("kind", StringType()),
    ("ts", TimestampType()),
    ("arrival_ts", TimestampType()),
    ("player_id", StringType()),
    ("username", StringType()),
)

THRESHOLD_RULES = _schema(
    ("seq", LongType()),
    ("effective_ts", TimestampType()),
    ("threshold", IntegerType()),
)

# The row layout of a message-queue topic (key and value are raw bytes).
QUEUE_MESSAGES = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

PERSON_WRITES = _schema(
    ("seq", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("city", StringType()),
)

TEXT_LINES = _schema(("value", StringType()))

NUMBER_FEED = _schema(("seq", LongType()), ("value", LongType()))

RANK_RECORD = _schema(
    ("rank", FloatType()),
    ("rank_raw", FloatType()),
    ("rank_max", FloatType()),
    ("rank_updated_at", LongType()),
    ("version", StringType()),
)

TABLES: dict[str, StructType] = {
    "cart_events": CART_EVENTS,
    "catalog_views": CATALOG_VIEWS,
    "player_events": PLAYER_EVENTS,
    "threshold_rules": THRESHOLD_RULES,
    "rank_messages": QUEUE_MESSAGES,
    "person_writes": PERSON_WRITES,
    "text_lines": TEXT_LINES,
    "number_feed": NUMBER_FEED,
}
