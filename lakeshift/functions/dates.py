"""Date and time expressions, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/two-digit year, like 3/9/22.
_SHORT_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (aware_timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(
        milliseconds=1
    )


def from_epoch_ms(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, returning null outside the years 1 to 9999."""
    in_range = milliseconds.between(
        to_epoch_ms(datetime.min), to_epoch_ms(datetime.max)
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when(in_range, F.timestamp_add("MILLISECOND", milliseconds, epoch))


def parse_short_date(text: Column) -> Column:
    """Parse a date string like ``3/9/22``, returning null for other formats or invalid dates."""
    return F.when(
        text.rlike(_SHORT_DATE_PATTERN),
        F.regexp_replace(text, _SHORT_DATE_PATTERN, "20$3-$1-$2").try_cast("date"),
    )


def extract_date_parts(date: Column) -> dict[str, Column]:
    """Extract the day, month and year as narrow integer types suitable for partition columns."""
    return {
        "day": F.dayofmonth(date).cast("tinyint"),
        "month": F.month(date).cast("tinyint"),
        "year": F.year(date),
    }
