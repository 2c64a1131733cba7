"""Date and ``timestamp_ntz`` helpers, independent of the session time zone and locale."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order date formats used by the point-of-sale systems.
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")

# Weekday names as stored in the date dimension, in the order of Spark's ``dayofweek``.
WEEKDAY_NAMES = (
    "SUNDAY",
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
)

_FIELD_DIGITS = {"yyyy": "[1-9][0-9]{3}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def as_date(value: dt.date | str) -> dt.date:
    """Parse a ``yyyy-MM-dd`` string as a date, or return an existing date unchanged."""
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def parse_date(text: Column, formats: Sequence[str] = ORDER_DATE_FORMATS) -> Column:
    """Parse a date string using the first matching format, or return null if none matches.

    A format combines ``yyyy``, ``MM`` and ``dd`` with any separators. After trimming spaces, the
    whole string must match it, including field widths, and be a valid date in year 1000 or later.
    """
    text = F.trim(text)
    candidates_by_pattern = defaultdict(list)
    for fmt in formats:
        pattern = _date_format_to_regex(fmt)
        fields = [
            F.substring(text, fmt.index(field) + 1, len(field))
            for field in _FIELD_DIGITS
        ]
        iso_text = text if fmt == "yyyy-MM-dd" else F.concat_ws("-", *fields)
        candidates_by_pattern[pattern].append(iso_text.try_cast("date"))
    parsed = F.when(text.isNull(), None)
    for pattern, candidates in candidates_by_pattern.items():
        parsed = parsed.when(text.rlike(pattern), F.coalesce(*candidates))
    return parsed


def _date_format_to_regex(fmt: str) -> str:
    if sorted(re.findall(r"y+|M+|d+|[A-Za-z]", fmt)) != sorted(_FIELD_DIGITS):
        raise ValueError(
            f"A date format needs yyyy, MM and dd, and no other letters: {fmt!r}"
        )
    pattern = re.sub(
        "yyyy|MM|dd", lambda match: _FIELD_DIGITS[match[0]], re.escape(fmt)
    )
    return rf"\A{pattern}\z"


def sales_periods(date: Column) -> dict[str, Column]:
    """Return the reporting year, quarter and month for a date."""
    return {
        "sales_year": F.year(date),
        "sales_quarter": F.quarter(date),
        "sales_month": F.month(date),
    }


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the attribute columns of the date dimension."""
    return {
        "dates": date.cast("string"),
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.get(F.lit(list(WEEKDAY_NAMES)), F.dayofweek(date) - 1),
        "day_of_month": F.dayofmonth(date),
        "day_of_year": F.dayofyear(date),
    }


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.dayofweek(date).isin(1, 7)


def month_index(date: Column) -> Column:
    """Return an index that increases by 1 each month, including across year boundaries."""
    return F.year(date) * 12 + F.month(date) - 1


def start_of_hour(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    return _with_minute(moment, F.lit(0))


def start_of_minute(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the minute."""
    return _with_minute(moment, F.minute(moment))


def _with_minute(moment: Column, minute: Column) -> Column:
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment), minute)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two ``timestamp_ntz`` values."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("long")


def epoch_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch, with no time zone adjustment."""
    return micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), moment)
