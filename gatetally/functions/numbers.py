"""Sums and ratios with consistent null and zero handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# Floating-point sums depend on the order of addition, so they are rounded before comparison.
MONEY_DECIMALS = 4
RATIO_DECIMALS = 6


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching the optional condition, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def sum_columns(*names: str, **aliases: str) -> list[Column]:
    """Sum each column, keeping its name or aliasing it with `new_name="column"`."""
    source_cols = {name: name for name in names} | aliases
    return [F.sum(source).alias(name) for name, source in source_cols.items()]


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean of a column, or null if the weights sum to 0."""
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or 0 if `whole` is null or not positive."""
    return when(whole > 0, try_divide(100 * part, whole)).otherwise(0.0)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from `previous`, or null if `previous` is null or 0."""
    return try_divide(100 * (current - previous), previous)
