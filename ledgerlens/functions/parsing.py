"""Typing the raw text of delivered ledger files.

Text fields are kept exactly as written; only the empty string becomes NULL.
Numbers ignore surrounding white space.  ``units_sold`` is an optionally
signed integer or a decimal whose fraction is zero; money is an optionally
signed decimal, exponent form allowed, rounded half up to two places.  A
number that holds anything else (thousands commas, currency signs, letters)
or does not fit its column becomes NULL and is a *type violation*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerlens.functions.text import strip_space
from ledgerlens.schema import MONEY, PRICE, TEXT_LIMITS

INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The decimal column type of each money field of the feed.
MONEY_TYPES: dict[str, DataType] = {
    "unit_price": PRICE,
    "revenue": MONEY,
    "cost": MONEY,
    "profit": MONEY,
}


def typed_text(raw: Column) -> Column:
    """Text as written; the empty string becomes NULL."""
    return F.when(raw != "", raw)


def typed_units(raw: Column) -> Column:
    """An int from '250', '+250', ' 250 ' or '250.0'; NULL for anything else or out of range."""
    text = strip_space(raw)
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_TEXT), whole.try_cast("int"))


def typed_money(raw: Column, data_type: DataType = MONEY) -> Column:
    """A decimal of ``data_type`` rounded half up to 2 places; NULL if unusable or too large."""
    text = strip_space(raw)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))


def typed_number(field: str, raw: Column) -> Column:
    if field == "units_sold":
        return typed_units(raw)
    return typed_money(raw, MONEY_TYPES[field])


def number_violation(field: str, raw: Column) -> Column:
    """True when the field holds text (non-empty after trimming) that gives no value."""
    return F.coalesce(typed_number(field, raw).isNull() & (strip_space(raw) != ""), F.lit(False))


def text_violation(field: str, raw: Column, limits: dict[str, int] = TEXT_LIMITS) -> Column:
    """True when the text is longer than its column's limit, in characters."""
    return F.coalesce(F.length(raw) > limits[field], F.lit(False))
