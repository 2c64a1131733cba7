"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import TABLES
from tillhouse.sources.batch_tables import BatchTable
from tillhouse.specs import load_specifications

SPECIFICATIONS = load_specifications()

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SQL_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_parquet_file(
    path: Path, table_name: str, rows: Iterable[tuple | dict]
) -> None:
    """Write one Parquet file using the table's schema. Columns missing from a dict row are null."""
    schema = TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the given tables to ``data_dir`` and create empty tables for any still missing."""
    for name in TABLES:
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            write_parquet_file(path, name, tables.get(name, []))
    return str(data_dir)


def write_landing_files(
    data_dir: Path, table_name: str, *files: Iterable[tuple | dict]
) -> None:
    """Add files to a table's landing directory with strictly increasing modification times."""
    landing_dir = data_dir / f"{table_name}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    for rows in files:
        existing_files = list(landing_dir.iterdir())
        temp_file = landing_dir / ".draft"
        write_parquet_file(temp_file, table_name, rows)
        mtime = (
            max(file.stat().st_mtime for file in [*existing_files, temp_file]) + 0.002
        )
        os.utime(temp_file, (mtime, mtime))
        temp_file.rename(landing_dir / f"part-{len(existing_files):05d}.parquet")


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL query or named specification in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
        columns = ", ".join(TABLES[path.stem].names) if path.stem in TABLES else "*"
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT {columns} FROM '{file_pattern}'"
        )
    return connection.sql(SPECIFICATIONS.get(sql, sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference query."""
    expected = run_duckdb_query(data_dir, sql)
    sql_types = [str(sql_type).lower() for sql_type in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, map(_SQL_TYPES.get, sql_types, sql_types))
    )
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"unexpected rows {list(extra)[:3]}, missing rows {list(missing)[:3]}"
        )


def _rows_match(actual: tuple, wanted: tuple) -> bool:
    return actual == wanted or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(actual, wanted)
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the block."""
    plans, original = [], DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return how many rows its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict skipped stages from the status store first. Those stages read no rows.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )


@contextmanager
def opened_batches() -> Iterator[defaultdict[str, set[int]]]:
    """Capture the IDs of the batches read within the block, keyed by table name."""
    batch_ids_by_table = defaultdict(set)
    original = BatchTable.read_batches

    def record_batches(table: BatchTable, batch_ids: list[int]) -> DataFrame:
        batch_ids_by_table[Path(table.location.path).stem].update(batch_ids)
        return original(table, batch_ids)

    with mock.patch.object(BatchTable, "read_batches", record_batches):
        yield batch_ids_by_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_before(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch ``method`` to crash if its arguments satisfy ``when``, and assert the block fails."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("planned crash")
        return original(*args, **kwargs)

    with (
        mock.patch.object(owner, method, inject_crash),
        pytest.raises(Exception, match="planned crash"),
    ):
        yield
