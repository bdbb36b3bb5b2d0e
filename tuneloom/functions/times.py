"""Column expressions for dates and times. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 24 * 3600
_EPOCH_SECONDS_PATTERN = r"\A\d{1,10}\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an epoch-seconds or ISO 8601 UTC string to a timestamp, or null for other input."""
    utc_text = when(text.endswith("Z"), text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp")
    ).when(
        text.rlike(_EPOCH_SECONDS_PATTERN), timestamp_seconds(text.try_cast("bigint"))
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp string to epoch seconds, rounding down."""
    return unix_seconds(parse_timestamp(text))


def period_start(epoch_seconds: Column, period_seconds: int | Column) -> Column:
    """Round epoch seconds down to the start of their epoch-aligned period."""
    return epoch_seconds - pmod(epoch_seconds, lit(period_seconds))


def format_iso_timestamp(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-ddTHH:mm:ss."""
    ts_ntz = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return replace(ts_ntz.cast("string"), lit(" "), lit("T"))


def format_date(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd."""
    return date_from_unix_date(
        floor(epoch_seconds / _SECONDS_PER_DAY).cast("int")
    ).cast("string")


def format_month(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM."""
    return substring(format_date(epoch_seconds), 1, 7)
