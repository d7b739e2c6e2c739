"""Text helpers: white-space trimming, month labels and Unicode canonical forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A valid month label: four digits, a hyphen and a month number from 01 to 12.
MONTH_LABEL_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def is_month_label(text: Column) -> Column:
    """True for a valid ``YYYY-MM`` label; false for malformed text; NULL for NULL."""
    return (F.length(text) == 7) & text.rlike(MONTH_LABEL_PATTERN)


def month_index(text: Column) -> Column:
    """Months since year 0 for a valid ``YYYY-MM`` label (NULL otherwise), for calendar arithmetic."""
    valid = is_month_label(text)
    index = F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int") - 1
    return F.when(valid, index)


@pandas_udf(StringType())
def canonical_spelling(values: pd.Series) -> pd.Series:
    """Unicode NFC form, without surrounding white space, in lower case.

    Used only on distinct dimension values, never per ledger row.
    """
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())
