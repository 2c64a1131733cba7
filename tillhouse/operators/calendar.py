"""Date dimension helpers: generate dates, assign surrogate keys and look up date ids.

Existing date ids are arbitrary numbers. A new date's id is its ``yyyyMMdd`` value plus a base,
which is 0 unless that could collide with existing ids. Ids therefore need no counter, and a date
gets the same id regardless of which load inserts it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes

_ID_BASE_STEP = 10**8
_MAX_ID_BASE_CANDIDATES = 10_000

# The yyyyMMdd key for 1000-01-01, the earliest supported date.
_MIN_DATE_KEY = 10_000_101


def generate_date_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Return each ``order_date`` from ``start`` to ``end`` inclusive; empty if ``start > end``."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    start_date = F.lit(start.isoformat()).cast("date")
    return offsets.select(
        F.date_add(start_date, F.col("id").cast("int")).alias("order_date")
    )


def expand_to_full_years(df: DataFrame) -> DataFrame:
    """Return an ``order_date`` for every day of each year that appears in ``df``."""
    year_start = F.col("first_day")
    years = df.select(F.trunc("order_date", "year").alias("first_day")).distinct()
    last_offset = F.datediff(
        F.make_date(F.year(year_start), F.lit(12), F.lit(31)), year_start
    )
    days = years.withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
    return days.select(F.date_add(year_start, "offset").alias("order_date"))


def with_date_attributes(calendar: DataFrame) -> DataFrame:
    """Add year, month, weekday and the other calendar attributes of ``order_date``."""
    return calendar.withColumns(calendar_attributes(F.col("order_date")))


def free_id_base(calendar: DataFrame, fact: DataFrame | None = None) -> int:
    """Find the lowest base at which new date ids can't collide with ``calendar`` or ``fact`` ids.

    The fact table is checked because it may contain orphaned date ids. Reusing such an id would
    incorrectly join those rows to the new date.
    """
    # Spark can't push this filter through the full join. Apply it to each scan to skip row groups.
    in_range = F.col("date_id").between(
        _MIN_DATE_KEY, _ID_BASE_STEP * _MAX_ID_BASE_CANDIDATES - 1
    )
    used_ids = calendar.select("date_id", "order_date").filter(in_range)
    if fact is not None:
        used_ids = used_ids.join(
            fact.select("date_id").filter(in_range).distinct(), "date_id", "full"
        )
    offset = F.col("date_id") % _ID_BASE_STEP
    matches_date_key = offset.eqNullSafe(_to_date_key(F.col("order_date")))
    conflicts = used_ids.filter((offset >= _MIN_DATE_KEY) & ~matches_date_key)
    conflicting_bases = {
        row[0]
        for row in conflicts.select(F.col("date_id") - offset).distinct().collect()
    }
    for base in range(0, _ID_BASE_STEP * _MAX_ID_BASE_CANDIDATES, _ID_BASE_STEP):
        if base not in conflicting_bases:
            return base
    raise ValueError("The stored date ids leave no free block of ids for new days.")


def build_missing_calendar_rows(
    dates: DataFrame, calendar: DataFrame, id_base: int
) -> DataFrame:
    """Build date dimension rows for the ``dates`` missing from ``calendar``."""
    missing_dates = dates.join(calendar.select("order_date"), "order_date", "left_anti")
    date_id = _to_date_key(F.col("order_date")) + id_base
    return with_date_attributes(
        missing_dates.select(date_id.alias("date_id"), "order_date")
    )


def get_date_ids(calendar: DataFrame) -> DataFrame:
    """Return one ``date_id`` per date, keeping the lowest if a date has several."""
    dates = calendar.filter(F.col("order_date").isNotNull())
    return dates.groupBy("order_date").agg(F.min("date_id").alias("date_id"))


def _to_date_key(date: Column) -> Column:
    return F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
