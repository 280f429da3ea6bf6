"""Timestamp helpers based on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
SECOND = 1_000 * MICROS_PER_MILLI
MICROS_PER_MINUTE = 60 * SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)


def to_micros(dt: datetime) -> int:
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return (dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def instant(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def add_micros(ts: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(ts: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of length `period_micros` between the Unix epoch and `ts`."""
    return floor_div(F.unix_micros(ts), period_micros)


def period_start(ts: Column | str, period_micros: int) -> Column:
    return F.timestamp_micros(period_index(ts, period_micros) * period_micros)


def truncate_to_millis(ts: Column | str) -> Column:
    return period_start(ts, MICROS_PER_MILLI)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_index(ts, MICROS_PER_DAY).cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset, truncating to microseconds. Return null for any other input."""
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def format_instant(ts: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, using the fewest fractional digits (0, 3 or 6) that keep it exact."""
    utc_ntz = F.timestamp_add(
        "SECOND", period_index(ts, SECOND), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    micros = F.pmod(F.unix_micros(ts), F.lit(SECOND))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    fraction_length = (
        F.when(micros == 0, 0).when(micros % MICROS_PER_MILLI == 0, 4).otherwise(7)
    )
    return F.concat(
        F.translate(utc_ntz.cast("string"), " ", "T"),
        F.left(fraction, fraction_length),
        F.lit("Z"),
    )
