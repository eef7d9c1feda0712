"""Instant parsing and UTC calendar fields, all as native column expressions.

Calendar fields are derived from epoch days so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, 'T' or a space between them, an optional 1-6 digit fraction,
# then 'Z', a '+hh:mm' / '-hh:mm' offset, or nothing (read as UTC).
LENIENT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
# Only 'yyyy-MM-ddTHH:mm:ss', a dot, 1-6 fraction digits and 'Z'.
STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z$"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_timestamp_lenient(text: Column) -> Column:
    """Text to a UTC instant (microseconds) in the forms above; anything else, or an impossible date, is null."""
    # A zone-less text is UTC: append 'Z' so the cast never reads the session zone.
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(LENIENT_PATTERN), zoned.try_cast("timestamp"))


def parse_timestamp_strict(text: Column) -> Column:
    """Only ISO text with a fraction and a 'Z'; '.8244' is 824400 microseconds."""
    return F.when(text.rlike(STRICT_PATTERN), parse_timestamp_lenient(text))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The integer yyyymm of an instant in UTC, the warehouse partition value."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")
