"""Read the source system's CSV exports and parse their lines into typed records."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.delimited import (
    INTEGER_FIELD,
    TEXT_FIELD,
    split_record,
    unquote,
)
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.ordered import POSITION_COL, RANGE_COL, with_window_columns

OK = "ok"
MALFORMED = "malformed"
SKIPPED = "skipped"

# Maps each source table to its ``source_name`` value in the export lines table.
SOURCE_NAMES = {"sales_transactions": "transactions", "master_data": "master"}

LINE_KEY_SCHEMA = schemas.build_schema(file_name=schemas.TEXT, line_id=schemas.ID)

# Provenance columns for lines read from text files. Null for lines from the export lines table.
FILE_ORIGIN_SCHEMA = schemas.build_schema(
    file_path=schemas.TEXT, line_no=schemas.ID, line_digest=schemas.ID
)


def filter_source_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Filter a batch or streaming DataFrame of export lines to one source table."""
    null_origin_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in FILE_ORIGIN_SCHEMA
    }
    source_df = lines_df.filter(F.col("source_name") == SOURCE_NAMES[table])
    return source_df.drop("source_name").withColumns(null_origin_cols)


def read_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of export files as lines, with the ``FILE_ORIGIN_SCHEMA`` columns.

    ``line_digest`` is a cumulative hash of the file up to and including the line. It is stable when
    the file is appended to, but changes if a different export reuses the path. Large files are read
    as parallel splits; only two sums per split are exchanged.
    """
    lines_df = spark.read.text(str(input_dir)).select(
        "_metadata.file_name",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias(RANGE_COL),
        F.monotonically_increasing_id().alias(POSITION_COL),
        F.col("value").alias("line_text"),
    )
    running_sums = {
        "line_no": F.lit(1),
        "content": F.xxhash64("line_text").cast("decimal(28,0)"),
    }
    return (
        with_window_columns(lines_df, "file_path", sums=running_sums)
        .withColumn("line_digest", F.xxhash64("line_no", "content", "line_text"))
        .select("file_name", *FILE_ORIGIN_SCHEMA.names, "line_text")
    )


def parse_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse batch or streaming lines, adding ``status`` and the typed columns of ``table``.

    Empty lines and headers are ``skipped`` at any position. A line is ``malformed`` if it has the
    wrong field count, a stray quote or an invalid number. Only ``ok`` lines get parsed values.
    """
    schema = schemas.TABLES[table]
    line_text = F.col("line_text")
    numeric_fields = [field for field in schema if field.dataType != schemas.TEXT]
    patterns = [
        INTEGER_FIELD if field in numeric_fields else TEXT_FIELD for field in schema
    ]
    record = split_record(line_text, patterns)
    raw_cols = {
        f"_{name}": unquote(F.get("_record", i)) for i, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: F.col(f"_{field.name}").try_cast(field.dataType) for field in schema
    }

    cast_checks = [
        all_not_null(field.name) == all_not_null(f"_{field.name}")
        for field in numeric_fields
    ]
    is_header = line_text.startswith(schemas.SOURCE_SYSTEM_COLUMNS[table][0] + ",")
    status = (
        F.when(line_text.isNull() | (line_text == "") | is_header, SKIPPED)
        .when(reduce(and_, cast_checks, all_not_null("_record")), OK)
        .otherwise(MALFORMED)
    )

    split_df = lines_df.withColumn("_record", record).withColumns(raw_cols)
    parsed_df = split_df.withColumns(typed_cols).withColumn("status", status)
    output_cols = [
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in schema.names
    ]
    # The generator blocks predicate pushdown of downstream filters on ``status``. If pushed down,
    # they would split the line again for every field they reference.
    return parsed_df.select(
        *lines_df.columns, F.inline(F.array(F.struct("status", *output_cols)))
    )
