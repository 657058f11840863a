"""Column expressions for ``TIMESTAMP_NTZ`` values. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, make_dt_interval, weekday


def minutes_interval(minutes: int) -> Column:
    return expr(f"INTERVAL {minutes:d} MINUTES")


def day_of(time_col: str) -> Column:
    return col(time_col).cast("date")


def truncate_to_hour(time_col: str) -> Column:
    # date_trunc would convert through the session time zone and shift timestamps that fall in a DST gap.
    return day_of(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def time_slot(time_col: str, width_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``time_col``. Indices are consecutive."""
    return expr(
        f"({time_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {width_minutes:d} MINUTES"
    )


def is_weekend(time_col: str) -> Column:
    return (weekday(time_col) >= 5).cast("int")


def time_features(time_col: str) -> dict[str, Column]:
    """Return expressions for the hour of day, day of week (Monday = 0) and weekend flag."""
    return {
        "hour_of_day": hour(time_col),
        "day_of_week": weekday(time_col),
        "is_weekend": is_weekend(time_col),
    }
