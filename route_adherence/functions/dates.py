"""Date and time arithmetic that does not depend on the session time zone.

Visit timestamps have no time zone. Functions such as ``date_trunc`` and ``unix_micros`` would first
interpret them in the session time zone, which shifts times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    convert_timezone,
    date_sub,
    expr,
    lag,
    lit,
    pmod,
    shiftright,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_start(day: Column | str = "visit_date") -> Column:
    """Return the first day of the calendar month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def week_start(day: Column | str = "visit_date") -> Column:
    """Return the Monday on or before ``day``, aliased as ``week_start``."""
    return trunc(day, "week").alias("week_start")


def count_distinct_days(day: Column) -> Column:
    """Count a group's distinct non-null dates, which must all fall within one ``day_block`` or month.

    Uses a bitmap with one bit per day, so unlike a distinct count it is fully pre-aggregated before the shuffle.
    """
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(unix_date(day), lit(64))
    )
    return coalesce(bit_count(bit_or(day_bit)), lit(0)).cast("long")


def day_block(day: Column | str = "visit_date") -> Column:
    """Return the index of the 64-day block that contains ``day``."""
    return shiftright(unix_date(day), 6)


def has_clock_time(ts: str = "visit_ts") -> Column:
    """Return false at exactly midnight, which is how some devices record a date without a time."""
    return col(ts) != col(ts).cast("date").cast("timestamp_ntz")


def interval_since_epoch(ts: Column) -> Column:
    """Convert a local timestamp to an interval since the epoch, which unlike a timestamp can be negated for sorting."""
    return ts - expr(_EPOCH)


def seconds(interval: Column) -> Column:
    """Return the exact length of a day-time interval in seconds, as a decimal."""
    return interval.cast("decimal(18,6)")


def local_to_instant(local_ts: Column, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to an instant."""
    return timestamp_seconds(
        seconds(
            interval_since_epoch(convert_timezone(lit(time_zone), lit("UTC"), local_ts))
        )
    )


def instant_to_local(instant: Column, time_zone: str) -> Column:
    """Convert an instant to a local timestamp in ``time_zone``."""
    utc_ts = expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ts)


def previous_month_value(value_column: str, key: str) -> Column:
    """Return the key's value for the previous calendar month, or null if it has no row for that month."""
    window = Window.partitionBy(key).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(value_column).over(window))


def previous_week_value(value_column: str, key: str) -> Column:
    """Return the key's value for the previous calendar week, or null if it has no row for that week."""
    window = Window.partitionBy(key).orderBy("week_start")
    is_consecutive = lag("week_start").over(window) == date_sub("week_start", 7)
    return when(is_consecutive, lag(value_column).over(window))
