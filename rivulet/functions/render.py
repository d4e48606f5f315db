"""Report text built from native expressions (no Python on the data path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _text(col: str | Column) -> Column:
    """Java's string concatenation of a value: ``null`` for null."""
    return F.coalesce(_c(col).cast("string"), F.lit("null"))


def iso_instant(ts: str | Column) -> Column:
    """An instant as ISO-8601 UTC text, e.g. ``2026-03-02T00:03:16.789Z``.

    Like Java's ``Instant.toString``: no fraction for whole seconds, three
    digits for whole milliseconds, six otherwise. Needs a UTC session.
    """
    t = _c(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.format_string(".%03d", (micros / 1000).cast("int")))
        .otherwise(F.format_string(".%06d", micros.cast("int")))
    )
    return F.concat(base, frac, F.lit("Z"))


def window_line(start: str | Column, end: str | Column, count: str | Column) -> Column:
    """``Window A [S - E] N`` with the bounds as epoch milliseconds."""
    return F.format_string(
        "Window A [%d - %d] %d",
        F.unix_millis(_c(start)),
        F.unix_millis(_c(end)),
        _c(count),
    )


def cart_record(
    user_id: str | Column = "user_id",
    ts: str | Column = "ts",
    sku: str | Column = "sku",
    quantity: str | Column = "quantity",
) -> Column:
    """A cart event's record text, as its Java ``toString`` renders it."""
    return F.concat(
        F.lit("ShoppingCartEvent{userId='"), _text(user_id),
        F.lit("', time="), F.coalesce(iso_instant(ts), F.lit("null")),
        F.lit(", sku='"), _text(sku),
        F.lit("', quantity="), _text(quantity),
        F.lit("}"),
    )


def join_line(user_id: str | Column, view_ts: str | Column, cart_ts: str | Column) -> Column:
    """``User U browsed at V and bought at C``."""
    return F.concat(
        F.lit("User "), _text(user_id),
        F.lit(" browsed at "), iso_instant(view_ts),
        F.lit(" and bought at "), iso_instant(cart_ts),
    )


def alert_line(
    user_id: str | Column, quantity: str | Column, sku: str | Column, threshold: str | Column
) -> Column:
    """``User U attempting to purchase Q items of S when threshold is T``."""
    return F.concat(
        F.lit("User "), _text(user_id),
        F.lit(" attempting to purchase "), _text(quantity),
        F.lit(" items of "), _text(sku),
        F.lit(" when threshold is "), _text(threshold),
    )


def history_line(user_id: str | Column, records: str | Column) -> Column:
    """``User U - [R1, R2, ...]`` from an array of record texts."""
    return F.concat(
        F.lit("User "), _text(user_id),
        F.lit(" - ["), F.array_join(_c(records), ", "), F.lit("]"),
    )
