"""Jobs that import CSV exports into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join, union_all
from tillhouse.operators.key_ranges import compute_key_ranges
from tillhouse.operators.ordered import number_rows
from tillhouse.schemas import TABLES, TEXT, build_schema
from tillhouse.session import run_concurrently
from tillhouse.sources import exports
from tillhouse.sources.batch_tables import BatchTable
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import ScratchSpace, resolve_output_location
from tillhouse.sources.tables import read_table


def import_transaction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_files: bool = False,
) -> DataFrame:
    """Import transaction exports into a typed table and quarantine malformed lines.

    Reads the ``export_lines`` table in ``data_dir``. With ``text_files``, reads the files in that
    directory instead and assigns ids to new lines after the current maximum ``line_id``.
    Returns each imported line with its status and values.
    """
    return _import_table(spark, data_dir, output_dir, "sales_transactions", text_files)


def import_master_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_files: bool = False,
) -> DataFrame:
    """Import price lists into a typed master table and quarantine malformed lines.

    Reads input like ``import_transaction_files``. Prices remain strings, parseable or not.
    """
    return _import_table(spark, data_dir, output_dir, "master_data", text_files)


class ImportedLines:
    """A source's typed table, usable as load input, and its quarantine table.

    Batch and streaming imports can be interleaved, since each inserts only the missing lines.
    """

    def __init__(self, output: Location, table_name: str):
        self.spark = output.spark
        metadata_schema = build_schema(
            exports.LINE_KEY_SCHEMA, exports.FILE_ORIGIN_SCHEMA
        )
        typed_schema = build_schema(metadata_schema, TABLES[table_name])
        raw_schema = build_schema(metadata_schema, line_text=TEXT)
        self.tables = {
            exports.OK: BatchTable(
                output / f"{table_name}.parquet", typed_schema, "line_id"
            ),
            exports.MALFORMED: BatchTable(
                output / f"malformed_{table_name}.parquet", raw_schema, "line_id"
            ),
        }

    def read(self) -> DataFrame:
        """Return all imported lines with their ``status``."""
        return union_all(
            table.read().withColumn("status", F.lit(status))
            for status, table in self.tables.items()
        )

    def add(self, parsed_df: DataFrame, lines_df: DataFrame) -> None:
        """Append each parsed line to the table for its status, skipping lines already stored."""
        ranges = compute_key_ranges(lines_df, "line_id")["line_id"]

        def append_new_lines(status: str) -> None:
            table = self.tables[status]
            status_df = parsed_df.filter(F.col("status") == status)
            new_lines_df = anti_join(
                status_df, table.read(ranges=ranges), exports.LINE_KEY_SCHEMA.names
            )
            table.append(table.next_batch(), new_lines_df, ranges)

        run_concurrently(
            self.spark, [partial(append_new_lines, status) for status in self.tables]
        )


def _import_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_name: str,
    text_files: bool,
) -> DataFrame:
    imported_lines = ImportedLines(
        resolve_output_location(spark, output_dir), table_name
    )
    with ScratchSpace(spark) as scratch:
        if text_files:
            lines_df = _get_new_lines(
                exports.read_text_files(spark, data_dir), imported_lines.read(), scratch
            )
        else:
            lines_df = exports.filter_source_lines(
                read_table(spark, data_dir, "export_lines"), table_name
            )
        imported_lines.add(exports.parse_lines(lines_df, table_name), lines_df)
    return imported_lines.read().select("line_id", "status", *TABLES[table_name].names)


def _get_new_lines(
    lines_df: DataFrame, existing_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the text file lines not yet imported, each with a new ``line_id``."""
    new_lines_df = scratch.store(
        anti_join(lines_df, existing_df, ["file_path", "line_digest"])
    )
    max_id = existing_df.agg(F.max("line_id")).first()[0] or 0
    return number_rows(
        new_lines_df, ["file_path", "line_no"], "line_id", after=max_id, scratch=scratch
    )
