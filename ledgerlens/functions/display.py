"""Display text for the report tables: counts, currency and percentages.

Numbers stay numeric in their own columns; these helpers only add the text a
report shows beside them.  ``format_number`` rounds half to even, as
spreadsheet number formats do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SYMBOL = "₹"
# How a fired rule and a passed rule are shown in the anomaly log.
FLAG_MARK = "⚠ FLAG"
PASS_MARK = "✓"


def count_text(value: Column) -> Column:
    """A count with commas between groups of three digits: 12,345."""
    return F.format_number(value, 0)


def currency_text(amount: Column) -> Column:
    """'₹' and the amount rounded to a whole number (ties to even), grouped: ₹-1,234."""
    return F.concat(F.lit(CURRENCY_SYMBOL), F.format_number(amount, 0))


def percent_text(value: Column) -> Column:
    """The value to one decimal place (ties to even) and '%', without grouping; NULL stays NULL."""
    return F.concat(F.call_function("format_number", value, F.lit("0.0")), F.lit("%"))


def readable_label(name: Column) -> Column:
    """A flag column name as words: units_zero_revenue_exists -> Units Zero Revenue Exists."""
    return F.initcap(F.translate(name, "_", " "))


def flag_mark(flag: Column) -> Column:
    return F.when(flag, F.lit(FLAG_MARK)).otherwise(F.lit(PASS_MARK))
