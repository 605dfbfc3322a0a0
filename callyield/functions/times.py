"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.functions.values import as_column


def interval_seconds(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def truncate_to_date(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which is affected by the session time zone and DST."""
    return truncate_to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
