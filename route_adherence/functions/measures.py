"""Calculation, banding and formatting of the adherence measure.

Adherence is a ratio of sums: jobs sum ``done`` and ``planned`` and never average percentages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    try_divide,
    when,
)

from route_adherence.settings import DEFAULT_RULES, Rules

COUNT_COLUMNS = ("done", "planned")

# Icons for the three bands, lowest first, and the placeholder for null values.
LOW, MIDDLE, HIGH = "❌", "🟡", "✅"
NULL_PLACEHOLDER = "—"


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def pct(done: Column | str = "done", planned: Column | str = "planned") -> Column:
    """Return adherence as a percentage with two decimals, or null if nothing was planned.

    Published figures divide first and then scale, in double precision, so 23 of 160 is 14.37.
    """
    return (try_divide(done, planned) * 100).try_cast("decimal(10,2)")


def band(percent: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the band icon for a percentage, or null if the percentage is null."""
    return (
        when(percent < rules.low_band, LOW)
        .when(percent < rules.high_band, MIDDLE)
        .when(percent.isNotNull(), HIGH)
    )


def format_pct(percent: Column) -> Column:
    """Format a percentage with one decimal, such as '66.7%', or as a dash if it is null.

    ``format_number`` on a double rounds the exact binary value, so 0.15 is formatted as '0.1%'.
    """
    formatted = call_function("format_number", percent.cast("double"), lit("0.0"))
    return coalesce(concat(formatted, lit("%")), lit(NULL_PLACEHOLDER))


def format_pct_with_band(percent: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Append the band icon to ``format_pct`` output. The band is chosen before rounding: 69.96 is '70.0% ❌'."""
    return concat_ws(" ", format_pct(percent), band(percent, rules))
