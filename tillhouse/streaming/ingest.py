"""Streaming ingestion of raw data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.imports import ImportedLines
from tillhouse.schemas import COUNT, TEXT, build_schema
from tillhouse.session import run_concurrently
from tillhouse.sources import exports
from tillhouse.sources.batch_tables import TotalsTable
from tillhouse.streaming.runner import RateLimit, StreamJob

_FILE_STATS_SCHEMA = build_schema(
    file_name=TEXT,
    ok_lines=COUNT,
    malformed_lines=COUNT,
    skipped_lines=COUNT,
    units=COUNT,
)


def stream_import_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Ingest transaction exports in micro-batches: store valid lines, quarantine malformed ones.

    Returns per-file statistics: line counts by status and total units across valid lines.
    """
    job = StreamJob(spark, "import_files", data_dir, output_dir, pace)
    imported_lines = ImportedLines(job.output, "sales_transactions")
    stats_table = TotalsTable(
        job.output / "file_accounts.parquet", _FILE_STATS_SCHEMA, ["file_name"]
    )
    status_col = F.col("status")
    line_counts = [
        F.count_if(status_col == status).alias(f"{status}_lines")
        for status in (exports.OK, exports.MALFORMED, exports.SKIPPED)
    ]

    def ingest_batch(batch_id: int, lines_df: DataFrame) -> None:
        parsed_df = exports.parse_lines(lines_df, "sales_transactions").persist()
        units = F.zeroifnull(F.sum("quantity")).alias("units")
        stats_df = parsed_df.groupBy("file_name").agg(*line_counts, units)
        writes = [
            partial(imported_lines.add, parsed_df, lines_df),
            partial(stats_table.upsert, batch_id, stats_df),
        ]
        try:
            run_concurrently(spark, writes)
        finally:
            parsed_df.unpersist()

    job.for_each_chunk(
        exports.filter_source_lines(job.stream("export_lines"), "sales_transactions"),
        ingest_batch,
    )
    return stats_table.read()


def stream_deduplicate_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Deduplicate an at-least-once feed of order lines, storing each message exactly once."""
    job = StreamJob(spark, "deduplicate_feed", data_dir, output_dir, pace)
    feed_df = job.stream("transaction_feed")
    return job.append_to("landed_messages", lambda: job.each_message_once(feed_df))
