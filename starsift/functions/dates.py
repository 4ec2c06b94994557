"""Parse years, dates and timestamps from free-form ``date`` strings. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The calendar has no year 0000, although Spark's casts accept it.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _full_match_or_null(text: Column | str, pattern: str) -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.rlike(rf"\A{pattern}\z"), column)


def extract_year_prefix(date: Column | str) -> Column:
    """Extract the four leading ASCII digits of ``date`` without validating the rest."""
    return _full_match_or_null(F.substring(date, 1, 4), "[0-9]{4}")


def review_year(date: Column | str) -> Column:
    """Return the year prefix of ``date`` as an integer."""
    return extract_year_prefix(date).cast("int")


def in_year(date: Column | str, year: int) -> Column:
    """Check whether ``date`` starts with ``year``. Prefix filters push down to Parquet scans."""
    return F.startswith(date, F.lit(f"{year:04d}"))


def review_day(date: Column | str) -> Column:
    """Parse the first ten characters of ``date`` as a ``yyyy-MM-dd`` date; null if invalid."""
    return _full_match_or_null(F.substring(date, 1, 10), _DATE_PATTERN).try_cast("date")


def review_time(date: Column | str) -> Column:
    """Parse ``date`` as ``timestamp_ntz``; null unless valid and exactly in ``TIME_FORMAT``."""
    return _full_match_or_null(date, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )
