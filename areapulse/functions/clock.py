"""Column expressions for batch timestamps, reading times and epoch hours.

All feed timestamps are local and have no time zone. Jobs operate on *epoch hours*, the number of
wall-clock hours since 1970-01-01 00:00, so results do not depend on the session time zone or daylight
saving time. Strings that are not a valid time in exactly the expected format parse to null.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.feeds import BATCH_TIMESTAMP_COLUMN
from areapulse.functions.values import evaluate_once

# Sentinel epoch hour for storing rows with invalid batch timestamps. Sorts before all valid hours.
INVALID_HOUR = -1_000_000_000

# Temporary column for ``batch_epoch_hour_or_invalid``. Feed column names never contain a dot, so it cannot collide.
HOUR = "snap.hour"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_BATCH_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}-{_HOUR_MINUTE_PATTERN}:[0-5][0-9]\z"
_READING_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}\z"
_PERIOD_PATTERN = rf"\A{_DATE_PATTERN}~{_DATE_PATTERN}\z"


def _parse_date_at(text: str, position: int) -> Column:
    return F.substring(text, position, 10).try_cast("date")


def _parse_two_digits_at(text: str, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("int")


@cache
def _parse_epoch_hour(text: str, pattern: str) -> Column:
    epoch_hour = F.unix_date(_parse_date_at(text, 1)) * 24 + _parse_two_digits_at(
        text, 12
    )
    return F.when(F.rlike(text, F.lit(pattern)), epoch_hour)


def batch_epoch_hour(timestamp_col: str = BATCH_TIMESTAMP_COLUMN) -> Column:
    """Parse a ``yyyy-MM-dd-HH:mm:ss`` batch timestamp into an epoch hour."""
    return _parse_epoch_hour(timestamp_col, _BATCH_TIMESTAMP_PATTERN)


def batch_epoch_hour_or_invalid() -> Column:
    """Return the epoch hour of the batch timestamp, or ``INVALID_HOUR`` if the timestamp is invalid."""
    return F.coalesce(batch_epoch_hour(), F.lit(INVALID_HOUR))


def reading_epoch_hour(text: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm`` reading time into an epoch hour."""
    return _parse_epoch_hour(text, _READING_TIME_PATTERN)


def is_valid_batch_timestamp(timestamp_col: str = BATCH_TIMESTAMP_COLUMN) -> Column:
    return batch_epoch_hour(timestamp_col).isNotNull()


def with_epoch_hour(df: DataFrame) -> DataFrame:
    """Add the batch epoch hour as ``hour`` and drop rows with an invalid batch timestamp."""
    return df.withColumn("hour", evaluate_once(batch_epoch_hour())).filter(
        F.col("hour").isNotNull()
    )


def batch_epoch_seconds(timestamp_col: str = BATCH_TIMESTAMP_COLUMN) -> Column:
    """Convert a batch timestamp to seconds since 1970-01-01 00:00."""
    seconds_past_hour = _parse_two_digits_at(
        timestamp_col, 15
    ) * 60 + _parse_two_digits_at(timestamp_col, 18)
    return batch_epoch_hour(timestamp_col).cast("long") * 3600 + seconds_past_hour


def reading_epoch_seconds(text: str) -> Column:
    """Convert a reading time to seconds since 1970-01-01 00:00."""
    return (
        reading_epoch_hour(text).cast("long") * 3600
        + _parse_two_digits_at(text, 15) * 60
    )


def format_batch_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a batch timestamp string. ``date_format`` would shift times that fall in a DST gap."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " ", "-")


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the start of an epoch hour as a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add(
        "HOUR", epoch_hour, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))


def hour_of_day(epoch_hour: Column) -> Column:
    return F.pmod(epoch_hour, F.lit(24))


def is_weekend(epoch_hour: Column) -> Column:
    return F.weekday(epoch_hour_to_date(epoch_hour)) >= 5


def parse_date_range(text: str) -> Column:
    """Parse ``yyyy-MM-dd~yyyy-MM-dd`` into a struct of ``start_date`` and ``end_date``; null unless both are valid."""
    start = _parse_date_at(text, 1)
    end = _parse_date_at(text, 12)
    is_valid = (
        F.rlike(text, F.lit(_PERIOD_PATTERN)) & start.isNotNull() & end.isNotNull()
    )
    return F.when(is_valid, F.struct(start.alias("start_date"), end.alias("end_date")))
