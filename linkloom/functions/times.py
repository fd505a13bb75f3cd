"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def timestamp_literal(value: str | date) -> Column:
    """Build a timestamp literal from an ISO string, date or datetime. Naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def period_number(ts: Column | str, seconds: int) -> Column:
    """Return the number of ``seconds``-long periods from the Unix epoch to ``ts``, rounded down."""
    micros = F.unix_micros(ts)
    period_micros = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(ts))
