"""The audit rules as Spark column expressions.

Every rule yields true or false and never NULL: a comparison with a missing
operand counts as "not fired", so a row with missing amounts scores as clean.
All comparisons are strict and run on the stored decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import CRITICAL_SCORE, HIGH_SCORE, RULE_WEIGHTS


def _never_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


# Raw conditions: NULL when an operand is NULL.  As ``WHERE`` predicates they
# keep NULL rows out and are pushed down into the Parquet scan; the flag forms
# below turn NULL into false so that a flag column is never NULL.


def negative_revenue_condition() -> Column:
    return F.col("revenue") < 0


def cost_exceeds_revenue_condition() -> Column:
    return F.col("cost") > F.col("revenue")


def units_zero_revenue_exists_condition() -> Column:
    return (F.col("units_sold") == 0) & (F.col("revenue") > 0)


def zero_revenue_condition() -> Column:
    return (F.col("revenue") == 0) & (F.col("units_sold") > 0)


def negative_revenue() -> Column:
    """Revenue below zero."""
    return _never_null(negative_revenue_condition())


def cost_exceeds_revenue() -> Column:
    """Cost strictly above revenue, also when revenue is zero or negative."""
    return _never_null(cost_exceeds_revenue_condition())


def units_zero_revenue_exists() -> Column:
    """Nothing sold, yet revenue booked."""
    return _never_null(units_zero_revenue_exists_condition())


def zero_revenue() -> Column:
    """Units sold, yet no revenue."""
    return _never_null(zero_revenue_condition())


def missing_region() -> Column:
    """Region NULL or empty; any other text, a single space included, is a region."""
    return F.col("region").isNull() | (F.col("region") == "")


def row_margin() -> Column:
    """Stored profit over signed revenue as a double; 0 when revenue is 0 or either is NULL."""
    ratio = F.try_divide(F.col("profit").cast("double"), F.col("revenue").cast("double"))
    return F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(F.coalesce(ratio, F.lit(0.0)))


def severe_loss(threshold_pct: int = 20) -> Column:
    """Row margin strictly below ``-threshold_pct`` percent, decided exactly in decimals.

    ``profit / revenue < -t`` is rewritten without division: for positive
    revenue it is ``100 * profit < -t * revenue``, for negative revenue the
    inequality turns round.  Zero or missing revenue gives a margin of 0.
    """
    # Narrow literal types keep both products within 18 digits, on Spark's fast decimal path.
    scaled_profit = F.col("profit") * F.lit(100).cast("decimal(3,0)")
    bound = F.col("revenue") * F.lit(-threshold_pct).cast("decimal(3,0)")
    return _never_null(
        F.when(F.col("revenue") > 0, scaled_profit < bound)
        .when(F.col("revenue") < 0, scaled_profit > bound)
        .otherwise(F.lit(False))
    )


def revenue_spike(mean: Column, deviation: Column, k: float = 3.0) -> Column:
    """Revenue strictly above ``mean + k * deviation``; false without a deviation."""
    return _never_null(F.col("revenue").cast("double") > mean + F.lit(k) * deviation)


def row_rule_columns() -> dict[str, Column]:
    """The rules that need only the row itself, keyed by flag column name."""
    return {
        "negative_revenue": negative_revenue(),
        "cost_exceeds_revenue": cost_exceeds_revenue(),
        "severe_loss": severe_loss(),
        "units_zero_revenue_exists": units_zero_revenue_exists(),
        "zero_revenue": zero_revenue(),
        "missing_region": missing_region(),
    }


def weighted_score(flag_names: list[str]) -> Column:
    """Sum of the weights of the named flags that are true, as an int."""
    terms = [F.when(F.col(name), F.lit(RULE_WEIGHTS[name])).otherwise(F.lit(0)) for name in flag_names]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total.cast("int")


def hit_count(flag_names: list[str]) -> Column:
    """Number of the named flags that are true, as an int."""
    terms = [F.col(name).cast("int") for name in flag_names]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total.cast("int")


def severity(score: Column, critical: int = CRITICAL_SCORE, high: int = HIGH_SCORE) -> Column:
    """CRITICAL from ``critical``, HIGH from ``high``, MEDIUM above 0, else CLEAN."""
    return (
        F.when(score >= critical, F.lit("CRITICAL"))
        .when(score >= high, F.lit("HIGH"))
        .when(score > 0, F.lit("MEDIUM"))
        .otherwise(F.lit("CLEAN"))
    )


def has_region() -> Column:
    """Region present: neither NULL nor empty."""
    return F.col("region").isNotNull() & (F.col("region") != "")


def has_positive_revenue() -> Column:
    """Revenue above zero: the row filter of the monthly and product reports."""
    return F.col("revenue") > 0


def margin_pct(profit_sum: Column, revenue_sum: Column) -> Column:
    """100 x profit / revenue from exact decimal sums, rounded half up to 2 places, as a double.

    NULL when the revenue sum is 0 or NULL.
    """
    return F.round(F.try_divide(profit_sum * 100, revenue_sum), 2).cast("double")
