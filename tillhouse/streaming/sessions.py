"""Sessionize each customer's streaming order lines.

Spark's session windows need a watermark to evict state, drop lines older than that watermark, and
send all of a customer's lines to one task. Instead, this module pre-aggregates lines into fragments:
one per customer, order and time slot the length of the session gap. No session boundary can split a
slot, so sessions are derived from slots alone, at most one per customer and gap interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import epoch_micros, micros_between
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.key_ranges import (
    Ranges,
    compute_key_ranges,
    build_range_predicate,
)
from tillhouse.schemas import COUNT, ID, TIMESTAMP, build_schema
from tillhouse.sources.batch_tables import BatchTable, KeyedTable
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.streaming.runner import RateLimit, StreamJob

_MICROS_PER_DAY = 86_400_000_000

# A micro-batch reads only the stored batches that overlap its days, so compaction can be infrequent.
_CHUNKS_PER_COMPACTION = 1024

_FRAGMENTS_SCHEMA = build_schema(
    customer_id=ID,
    day=COUNT,
    slot=COUNT,
    order_id=ID,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    line_count=COUNT,
    units=COUNT,
)
_SESSION_KEY = ["customer_id", "session_start"]
_SESSIONS_SCHEMA = build_schema(
    customer_id=ID,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    line_count=COUNT,
    order_count=COUNT,
    units=COUNT,
)


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Maintain a table of sessions, each ending after more than ``gap_minutes`` of inactivity.

    A late line may extend a session or merge two. Sessions and fragments are stored by day, and a
    micro-batch reads and rewrites only the days that its lines can affect.
    """
    job = StreamJob(spark, "customer_sessions", data_dir, output_dir, pace)
    fragments_table = BatchTable(
        job.output / "session_fragments.parquet", _FRAGMENTS_SCHEMA, sorted_by="day"
    )
    sessions_table = KeyedTable(
        job.output / "customer_sessions.parquet",
        build_schema(_SESSIONS_SCHEMA, first_day=COUNT, last_day=COUNT),
        _SESSION_KEY,
        _CHUNKS_PER_COMPACTION,
        sorted_by="first_day",
    )
    gap_micros = gap_minutes * 60_000_000
    day_bounds = {
        "first_day": _to_day_number("session_start"),
        "last_day": _to_day_number("session_end"),
    }

    def upsert_sessions(batch_id: int, lines: DataFrame) -> None:
        with ScratchSpace(spark) as scratch:
            new_fragments = scratch.store(_build_session_fragments(lines, gap_micros))
            days_within_gap = F.sequence(
                _to_day_number("first_at", -gap_micros),
                _to_day_number("last_at", gap_micros),
            )
            customer_days = new_fragments.select(
                "customer_id", F.explode(days_within_gap).alias("day")
            )
            affected_days = scratch.store(customer_days.distinct())
            affected_ranges = _compute_day_ranges(affected_days)
            fragments_table.append(batch_id, new_fragments, affected_ranges)

            session_versions = sessions_table.read_batches(
                sessions_table.batches(batch_id, affected_ranges)
            )
            candidates = session_versions.filter(
                build_range_predicate(affected_ranges, "first_day", "last_day")
            )
            reopened_days = scratch.store(
                _find_reopened_session_days(candidates, affected_days)
            )
            rewrite_ranges = _compute_day_ranges(
                union_all([affected_days, reopened_days])
            )
            existing_fragments = _get_reopened_fragments(
                reopened_days, fragments_table.read(batch_id, rewrite_ranges)
            )
            # A previous session key with no remaining fragments is written with a null
            # session_end, which acts as a tombstone.
            sessionized = _with_session_start(
                existing_fragments.unionByName(new_fragments), gap_micros
            )
            updated_sessions = _aggregate_sessions(
                union_all([sessionized, reopened_days.select(*_SESSION_KEY)])
            )
            sessions_table.upsert(
                batch_id, updated_sessions.withColumns(day_bounds), rewrite_ranges
            )

    feed = job.stream("transaction_feed").filter(
        all_not_null("customer_id", "ordered_at")
    )
    messages = feed.select(
        "message_id", "customer_id", "ordered_at", "order_id", "quantity"
    )
    job.for_each_chunk(lambda: job.each_message_once(messages), upsert_sessions)
    return (
        sessions_table.read()
        .filter(all_not_null("session_end"))
        .select(*_SESSIONS_SCHEMA.names)
    )


def _to_day_number(timestamp_col: str, offset_micros: int = 0) -> Column:
    """Return the epoch day of ``timestamp_col`` shifted by ``offset_micros``."""
    micros = epoch_micros(F.col(timestamp_col)) + offset_micros
    return F.call_function("div", micros, F.lit(_MICROS_PER_DAY))


def _compute_day_ranges(df: DataFrame) -> Ranges:
    return compute_key_ranges(df, "day")["day"]


def _build_session_fragments(lines: DataFrame, gap_micros: int) -> DataFrame:
    micros = epoch_micros(F.col("ordered_at"))
    slot = micros - F.pmod(micros, F.lit(gap_micros))
    fragments = lines.groupBy("customer_id", slot.alias("slot"), "order_id").agg(
        F.min("ordered_at").alias("first_at"),
        F.max("ordered_at").alias("last_at"),
        F.count("*").alias("line_count"),
        F.zeroifnull(F.sum("quantity")).alias("units"),
    )
    return fragments.withColumn("day", _to_day_number("first_at"))


def _find_reopened_session_days(
    session_versions: DataFrame, affected_days: DataFrame
) -> DataFrame:
    """Return one row per ``day`` of each session that overlaps its customer's ``affected_days``.

    Stale ``session_versions`` are safe to include, as each is contained in a current session.
    """
    exploded_day = F.explode(F.sequence("first_day", "last_day"))
    spans = session_versions.select(
        *_SESSION_KEY, "session_end", "first_day", "last_day"
    )
    matched = lookup(
        spans.withColumn("day", exploded_day),
        affected_days,
        "customer_id",
        "semi",
        within=["day"],
    )
    return matched.drop("day").distinct().withColumn("day", exploded_day)


def _get_reopened_fragments(
    reopened_days: DataFrame, fragments: DataFrame
) -> DataFrame:
    session_bounds = reopened_days.groupBy("customer_id", "day").agg(
        F.min("session_start").alias("since"), F.max("session_end").alias("until")
    )
    joined = lookup(fragments, session_bounds, "customer_id", within=["day"])
    is_within_bounds = F.col("first_at").between(F.col("since"), F.col("until"))
    return joined.filter(is_within_bounds).select(*fragments.columns)


def _with_session_start(fragments: DataFrame, gap_micros: int) -> DataFrame:
    keys = ["customer_id", "slot"]
    slots = fragments.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    idle_micros = micros_between(
        F.lag("last_at").over(customer_window), F.col("first_at")
    )
    new_session_start = F.when(idle_micros <= gap_micros, None).otherwise(
        F.col("first_at")
    )
    session_starts = slots.withColumn("opening", new_session_start).select(
        *keys, F.max("opening").over(customer_window).alias("session_start")
    )
    return fragments.join(session_starts, keys)


def _aggregate_sessions(fragments: DataFrame) -> DataFrame:
    return fragments.groupBy(*_SESSION_KEY).agg(
        F.max("last_at").alias("session_end"),
        F.sum("line_count").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("units").alias("units"),
    )
