"""Date and duration helpers. Calculations use epoch time, so they are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return `now` in UTC, defaulting to the current time. Jobs call this once and reuse it for all timestamps."""
    return now.astimezone(UTC) if now else datetime.now(UTC)


def utc_date_sql(column: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column, for use in views and table layouts."""
    return f"date_from_unix_date(cast(floor(unix_seconds({column}) / 86400) AS int))"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(utc_date_sql(column))


def utc_week_start(column: str) -> Column:
    """Return the start date (Monday) of the UTC week containing a timestamp."""
    day = utc_date(column)
    return date_sub(day, weekday(day))


def period_start(column: str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned tumbling window of the given length."""
    epoch_seconds = unix_seconds(column)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in whole seconds, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def exceeds_duration(start: Column | str, end: Column | str, seconds: int) -> Column:
    """True if `end` is more than `seconds` after `start`, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) > seconds * 1_000_000


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))
