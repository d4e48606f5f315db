"""Redelivery handling.

A redelivered event repeats its row exactly, so keeping one row per event key
is exact. The aggregate behind ``dropDuplicates`` combines map-side first, so
only one copy of each key crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_events(df: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per event key (``seq`` for events, topic/partition/offset for
    queue messages). Works on batch and streaming frames alike; on a stream
    it keeps the keys seen in the state store, so bound it with a watermark
    (see :mod:`rivulet.streaming.ingest`)."""
    return df.dropDuplicates(list(keys))
