"""Tests for the output and idempotency of import and maintenance batch jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from tests import shop
from tests.support import (
    get_physical_plan,
    run_duckdb_query,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tillhouse.plans import dimensions, imports, layout, master_data, quality, summaries
from tillhouse.reports.publishing import publish_reports
from tillhouse.sources.tables import read_table
from tillhouse.streaming.ingest import stream_import_files

pytestmark = pytest.mark.usefixtures("few_partitions")


def read_output_rows(output_dir: str, table: str, columns: str = "*") -> list[tuple]:
    sql = f"SELECT {columns} FROM '{output_dir}/{table}.parquet/**/*.parquet' ORDER BY ALL"
    return run_duckdb_query(output_dir + "/nothing", sql).fetchall()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (imports.import_transaction_files, "sales_transactions"),
        (imports.import_master_files, "malformed_master_data"),
        (dimensions.merge_order_dimension, "order_dimension"),
        (dimensions.merge_customer_dimension, "customer_dimension"),
        (dimensions.merge_product_dimension, "product_dimension"),
        (dimensions.merge_store_supplier_dimensions, "supplier_dimension"),
        (dimensions.generate_calendar, "date_dimension"),
        (dimensions.extend_calendar, "date_dimension"),
        (layout.create_warehouse, "sales_fact"),
        (layout.partition_sales_fact, "sales_fact_by_year"),
        (master_data.upsert_master_data, "rejected_master_data"),
        (master_data.product_price_history, "product_price_history"),
        (summaries.refresh_supplier_performance, "supplier_performance"),
        (publish_reports, "top_customers"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, out, job, table):
    result = collect_sorted_rows(job(spark, awkward_dir, out))
    output_rows = read_output_rows(out, table)
    assert result and output_rows
    assert collect_sorted_rows(job(spark, awkward_dir, out)) == result
    assert read_output_rows(out, table) == output_rows


def test_text_files_are_imported_line_by_line_and_only_once(spark, tmp_path, out):
    # Synthetic CSV export with one malformed line.
    header = (
        "Order ID,Order Date,ProductID,CustomerID,CustomerName,Gender,Quantity Ordered"
    )
    valid_lines = [
        f'{order_id},2019-01-05,101,1,"Doe, J",F,1' for order_id in range(3, 60)
    ]
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "first.csv").write_text(
        "\r\n".join([header, '2,"unclosed,101,1,A,F,1', *valid_lines, ""])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result_df = imports.import_transaction_files(
            spark, export_dir, out, text_files=True
        )
    assert collect_sorted_rows(result_df, "line_id", "order_id") == [
        (2, None),
        *[(n, n) for n in range(3, 60)],
    ]

    (export_dir / "second.csv").write_text(
        f"{header}\n\n{valid_lines[0]}\n{valid_lines[0]}\n"
    )
    imports.import_transaction_files(spark, export_dir, out, text_files=True)
    assert read_table(spark, out, "sales_transactions").count() == len(valid_lines) + 2
    assert read_output_rows(
        out, "malformed_sales_transactions", "file_name, line_id, line_text"
    ) == [("first.csv", 2, '2,"unclosed,101,1,A,F,1')]


def test_calendar_avoids_id_collisions_and_preserves_existing_rows(
    spark, tmp_path, out
):
    existing_rows = [(20200229, dt.date(2020, 2, 28)), (2**63 - 1, None)]
    data_dir = write_tables(tmp_path / "in", date_dimension=existing_rows)
    calendar_df = dimensions.generate_calendar(
        spark, data_dir, out, start="2020-02-28", end="2020-02-29"
    )
    assert collect_sorted_rows(calendar_df, "dates", "date_id") == [
        ("2020-02-28", 20200229),
        ("2020-02-29", 120200229),
    ]
    assert dimensions.generate_calendar(
        spark, data_dir, out, start="2021-01-01"
    ).isEmpty()
    assert read_output_rows(out, "date_dimension", "date_id") == [
        (20200229,),
        (120200229,),
        (2**63 - 1,),
    ]


def test_catalog_tables_truncate_existing_strings_and_enforce_length_limit(
    spark, awkward_dir, out
):
    layout.create_warehouse(spark, awkward_dir, out, namespace="shop")
    assert (
        spark.sql("SELECT max(length(gender)) FROM shop.customer_dimension").first()[0]
        == 10
    )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO shop.customer_dimension VALUES (99, 'A', 'eleven long')")


def test_year_partition_is_read_and_overwritten_independently(spark, tmp_path, out):
    def write_sales(amount: int) -> str:
        facts = [
            {"transaction_id": n, "date_id": n, "sale": Decimal(amount)}
            for n in (1, 2, 3)
        ]
        date_rows = [(1, dt.date(2018, 5, 1)), (2, dt.date(2019, 5, 1))]
        return write_tables(tmp_path / "in", sales_fact=facts, date_dimension=date_rows)

    layout.partition_sales_fact(spark, write_sales(10), out)
    original_2018_files = set(Path(out).glob("*/sales_year=2018/*"))
    totals_df = layout.partition_sales_fact(spark, write_sales(20), out, year=2019)
    assert collect_sorted_rows(totals_df, "sales_year", "total_sales") == [
        (None, 10),
        (2018, 10),
        (2019, 20),
    ]
    assert set(Path(out).glob("*/sales_year=2018/*")) == original_2018_files
    sales_2019_df = layout.read_fact_by_year(spark, out).filter("sales_year = 2019")
    assert "PartitionFilters: [isnotnull(sales_year" in get_physical_plan(sales_2019_df)


def test_primary_key_violations_are_written(spark, tmp_path, shop_dir, out):
    write_tables(tmp_path / "in", master_data=[*shop.MASTER, {}])
    checks_df = quality.check_primary_keys(spark, shop_dir, out)
    failed_checks = collect_sorted_rows(checks_df.filter("NOT passed"))
    assert failed_checks == [("master_data", "product_id", 6, 1, 1, 1, False)]
    violations = read_output_rows(out, "primary_key_violations")
    assert violations == [("master_data", 101, 2), ("master_data", None, 1)]


def test_incremental_summary_refresh_does_not_read_fact_table(
    spark, tmp_path, shop_dir, out
):
    summaries.refresh_supplier_performance(spark, shop_dir, out)
    write_tables(tmp_path / "in", sales_transactions=shop.VALID_TRANSACTIONS[:1])
    (tmp_path / "in" / "sales_fact.parquet").write_text("not a table")
    summary_df = summaries.refresh_supplier_performance(spark, shop_dir, out)
    assert collect_sorted_rows(summary_df)[:2] == [
        (1, 2019, 1, 1, 100, 300),
        (1, 2019, 4, 0, 0, 700),
    ]


def test_files_with_same_name_are_imported_with_unique_line_ids(spark, tmp_path, out):
    def write_and_import(subdir: str, **orders_by_file: list[int]) -> list[int]:
        (tmp_path / subdir).mkdir(exist_ok=True)
        for name, order_ids in orders_by_file.items():
            lines = "".join(
                f"{order_id},2019-01-05,101,1,A,F,1\n" for order_id in order_ids
            )
            (tmp_path / subdir / f"{name}.csv").write_text(lines)
        result_df = imports.import_transaction_files(
            spark, tmp_path / subdir, out, text_files=True
        )
        line_ids, order_ids = zip(
            *collect_sorted_rows(result_df, "line_id", "order_id")
        )
        assert len(set(line_ids)) == len(line_ids)
        return list(order_ids)

    assert write_and_import("mon", export=[1, 2], other=[3]) == [1, 2, 3]
    assert (
        write_and_import("tue", export=[1, 4])
        == write_and_import("mon")
        == [1, 2, 3, 1, 4]
    )
    appended_orders, rewritten_orders = [3, 5], [6, 2]
    assert write_and_import("mon", other=appended_orders, export=rewritten_orders) == [
        1,
        2,
        3,
        1,
        4,
        6,
        2,
        5,
    ]


def test_batch_and_streaming_imports_preserve_each_others_rows(spark, tmp_path, out):
    def write_export_lines(subdir: str, line_ids: range) -> str:
        lines = [
            (n, "transactions", "a.csv", f"{n},2019-01-05,101,1,A,F,1")
            for n in line_ids
        ]
        return write_tables(tmp_path / subdir, export_lines=lines)

    imports.import_transaction_files(spark, write_export_lines("first", range(10)), out)
    stream_import_files(spark, write_export_lines("second", range(9, 13)), out)
    assert collect_sorted_rows(
        read_table(spark, out, "sales_transactions"), "order_id"
    ) == list(zip(range(13)))
