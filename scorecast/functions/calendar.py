"""Calendar parts of epoch seconds.

They are computed by arithmetic, so they are in UTC whatever the time zone of the session or the machine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorecast.functions.lookups import name_at_index
from scorecast.functions.numbers import floor_to_multiple

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
EPOCH_DAY = DAY_NAMES.index("Thursday")

# A timestamp counts microseconds in 64 bits.
MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000


def safe_timestamp(seconds: Column) -> Column:
    """The timestamp, or null for a number that no timestamp can hold."""
    return F.timestamp_seconds(
        F.when(seconds.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), seconds)
    )


def hour_start(seconds: Column) -> Column:
    """The timestamp at which the hour began."""
    return safe_timestamp(floor_to_multiple(seconds, HOUR_SECONDS))


def hour_of_day(seconds: Column) -> Column:
    """0 to 23."""
    return (F.pmod(seconds, DAY_SECONDS) / HOUR_SECONDS).cast("int")


def week_day(seconds: Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return (
        (F.pmod(seconds, WEEK_SECONDS) / DAY_SECONDS).cast("int") + EPOCH_DAY
    ) % 7 + 1


def day_name(seconds: Column) -> Column:
    """The weekday's English name."""
    return name_at_index(DAY_NAMES, week_day(seconds) - 1)


def year_month(seconds: Column) -> Column:
    """The month as ``YYYY-MM``, or null for a number that no date can hold."""
    day = F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).try_cast("int"))
    return F.substring_index(day.cast("string"), "-", 2)


def calendar_columns(seconds: Column) -> dict[str, Column]:
    """The calendar features of a post, by column name."""
    return {
        "created_at": safe_timestamp(seconds),
        "day_of_week": day_name(seconds),
        "hour": hour_of_day(seconds),
        "week_day": week_day(seconds),
    }
