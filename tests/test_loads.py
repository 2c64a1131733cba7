"""Tests for batch load output, idempotency and crash recovery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from unittest import mock

import pytest

from tests import shop
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST,
    crash_before,
    sort_rows,
    opened_batches,
    get_physical_plan,
    collect_sorted_rows,
    count_rows_read,
    settings,
    write_tables,
)
from tillhouse.operators.dimensions import NON_DATE_DIMENSIONS, members
from tillhouse.operators.enrichment import get_loadable_transactions
from tillhouse.operators.master import product_catalogue
from tillhouse.plans.dimensions import generate_calendar, merge_customer_dimension
from tillhouse.plans.enrichment import read_sources
from tillhouse.plans.layout import compact_warehouse
from tillhouse.plans.loads import (
    incremental_load_warehouse,
    load_warehouse,
    reload_warehouse_period,
    retry_pending_transactions,
)
from tillhouse.plans.quality import check_foreign_keys
from tillhouse.reports.suppliers import supplier_sales_rollup
from tillhouse.reports.views import store_analysis_view, supplier_performance_view
from tillhouse.schemas import MASTER_DATA, STAR_TABLES, TRANSACTIONS
from tillhouse.session import create_small_dataframe
from tillhouse.sources.batch_tables import BatchTable
from tillhouse.sources.files import Location
from tillhouse.sources.tables import read_table
from tillhouse.warehouse import loader
from tillhouse.warehouse.ledger import Ledger
from tillhouse.warehouse.loader import IntegrityError, Warehouse

pytestmark = pytest.mark.usefixtures("few_partitions")


def read_warehouse_tables(spark, warehouse_dir: str) -> dict[str, list[tuple]]:
    """Return sorted rows for each warehouse table, reading the star schema as plain Parquet."""
    warehouse = Warehouse(spark, warehouse_dir)
    return {
        name: collect_sorted_rows(
            read_table(spark, warehouse_dir, name)
            if name in STAR_TABLES
            else warehouse.read(name)
        )
        for name in warehouse.tables
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    write_tables(
        base_dir / "in",
        sales_transactions=shop.TRANSACTIONS[::-1],
        master_data=shop.MASTER,
    )
    load_warehouse(spark, base_dir / "in", base_dir / "out")
    return read_warehouse_tables(spark, base_dir / "out")


def test_every_row_is_loaded_pending_or_rejected(loaded):
    assert sorted(row[-1] for row in loaded["sales_fact"]) == shop.SALES
    assert loaded["pending_transactions"] == [shop.PENDING_TRANSACTION]
    assert loaded["rejected_transactions"] == [
        (*row, reason) for reason, row in shop.REJECTED_TRANSACTIONS.items()
    ]


def test_dimensions_only_contain_members_from_loaded_rows(loaded):
    assert loaded["customer_dimension"] == [
        (1, "Customer A", "Male"),
        (2, "Customer B", "Female"),
    ]
    products = [(101, "Drone", 100), (102, "Gimbal", 50.5), (103, "Laptop", 0)]
    assert loaded["product_dimension"] == products
    assert loaded["order_dimension"] == [(1,), (2,), (3,), (4,), (5,)]
    assert len(loaded["date_dimension"]) == 365 + 366


def test_load_is_idempotent(spark, shop_dir, out, loaded):
    load_warehouse(spark, shop_dir, out)
    load_warehouse(spark, shop_dir, out)
    assert read_warehouse_tables(spark, out) == loaded
    count_columns = ("delivered_rows", "loaded_rows", "waiting_rows", "rejected_rows")
    assert collect_sorted_rows(Warehouse(spark, out).history(), *count_columns) == [
        (10, 6, 1, 3)
    ]


@pytest.mark.parametrize(
    ("owner", "method", "when"),
    [
        (
            BatchTable,
            "stage",
            lambda table, *_: "customer_dimension" in table.location.path,
        ),
        (Ledger, "commit", lambda *_: True),
        (
            BatchTable,
            "publish",
            lambda table, *_: "product_dimension" in table.location.path,
        ),
    ],
    ids=["among the dimensions", "after the fact", "while publishing"],
)
def test_interrupted_load_can_be_restarted(
    spark, shop_dir, out, loaded, owner, method, when
):
    with crash_before(owner, method, when):
        load_warehouse(spark, shop_dir, out)
    assert Warehouse(spark, out).read("sales_fact").isEmpty()
    load_warehouse(spark, shop_dir, out)
    assert read_warehouse_tables(spark, out) == loaded


def test_load_with_key_violation_is_not_committed(spark, shop_dir, out):
    with mock.patch.object(loader, "new_members", lambda rows, name, stored: stored):
        with pytest.raises(IntegrityError, match="missing_key"):
            load_warehouse(spark, shop_dir, out)
    assert Warehouse(spark, out).ledger.last() is None


def test_load_rejects_output_dir_with_non_batch_tables(spark, shop_dir):
    with pytest.raises(ValueError, match="not written in batches"):
        load_warehouse(spark, shop_dir, shop_dir)


def test_incremental_load_is_idempotent_and_preserves_existing_rows(
    spark, tmp_path, shop_dir, out
):
    orphan_fact = (40, 20190407, 1, 1, 101, 1, 1, Decimal(9))
    write_tables(
        tmp_path / "in",
        sales_fact=[orphan_fact],
        date_dimension=[(8, dt.date(2019, 1, 5)), (7, dt.date(2019, 1, 5))],
        customer_dimension=[(1, "Stored spelling", None)],
        product_dimension=[(101, "Old drone", Decimal(1))],
    )
    first_load_rows = collect_sorted_rows(
        incremental_load_warehouse(spark, shop_dir, out)
    )
    assert first_load_rows[0][:3] == (40, False, None)
    assert [row[:2] for row in first_load_rows[1:]] == [
        (transaction_id, True) for transaction_id in range(41, 47)
    ]
    assert sorted(row[-1] for row in first_load_rows[1:]) == shop.SALES
    assert (
        collect_sorted_rows(incremental_load_warehouse(spark, shop_dir, out))
        == first_load_rows
    )

    second_load_df = incremental_load_warehouse(
        spark, shop_dir, out, delivery="same lines, sold again"
    )
    assert collect_sorted_rows(second_load_df.groupBy("is_new").count()) == [
        (False, 7),
        (True, 6),
    ]
    tables = read_warehouse_tables(spark, out)
    assert tables["sales_fact"][:2] == [orphan_fact, (41, 7, 1, 1, 101, 1, 1, 100)]
    assert tables["customer_dimension"] == [
        (1, "Stored spelling", None),
        (2, "Customer B", "Female"),
    ]
    assert tables["pending_transactions"] == [shop.PENDING_TRANSACTION] * 2
    assert collect_sorted_rows(check_foreign_keys(spark, out)) == [
        ("date_id", 20190407, 1)
    ]


def test_retry_resolves_pending_transactions_only_once(spark, tmp_path, shop_dir, out):
    overflow_row = (*shop.PENDING_TRANSACTION[:-1], 5_000_000)
    unmatched_row = (6, "2019-03-01", 555, 3, "C", "F", 1)
    write_tables(
        tmp_path / "in",
        sales_transactions=[shop.PENDING_TRANSACTION, overflow_row, unmatched_row],
        master_updates=[
            (2, timestamp, *shop.LATE_PRODUCT) for timestamp in [shop.at(0)] * 2
        ]
        + [(1, shop.at(1), 999, "Tripod", "$25.00", 3, "Legs", 3, "Corner")],
    )
    outcomes = collect_sorted_rows(
        retry_pending_transactions(spark, shop_dir, out), "outcome", "sale"
    )
    assert outcomes == [("loaded", 40), ("pending", None), ("rejected", 100_000_000)]
    assert collect_sorted_rows(
        retry_pending_transactions(spark, shop_dir, out), "outcome"
    ) == [("pending",)]

    tables = read_warehouse_tables(spark, out)
    assert tables["sales_fact"] == [(1, 20190301, 6, 3, 999, 3, 3, 40)]
    assert tables["product_dimension"] == [(999, "Tripod", 20)]
    assert tables["pending_transactions"] == [unmatched_row]
    assert tables["rejected_transactions"] == [(*overflow_row, "overflow")]


def test_compacted_warehouse_accepts_new_loads(spark, tmp_path, shop_dir, out):
    for delivery in ("first", "second"):
        load_warehouse(spark, shop_dir, out, delivery=delivery)
    compacted_dir = str(tmp_path / "copy")
    for _ in range(2):
        assert ("sales_fact", 12, 2, 1) in collect_sorted_rows(
            compact_warehouse(spark, out, compacted_dir)
        )
    assert read_warehouse_tables(spark, compacted_dir) == read_warehouse_tables(
        spark, out
    )

    assert (
        load_warehouse(spark, shop_dir, compacted_dir, delivery="first").count() == 12
    )
    fact_df = load_warehouse(spark, shop_dir, compacted_dir, delivery="third")
    assert collect_sorted_rows(fact_df, "transaction_id") == list(zip(range(1, 19)))
    for source, target in ((out, compacted_dir), (compacted_dir, out), (out, out)):
        with pytest.raises(ValueError):
            compact_warehouse(spark, source, target)


def test_compaction_preserves_all_rows(spark, tmp_path, out):
    tables = generate_edge_case_tables()
    compact_warehouse(spark, write_tables(tmp_path / "in", **tables), out)
    for name in STAR_TABLES:
        assert collect_sorted_rows(read_table(spark, out, name)) == sort_rows(
            tables[name]
        )


def test_reports_and_views_show_only_committed_loads(spark, shop_dir, out):
    def collect_reports() -> list[list[tuple]]:
        jobs = (supplier_sales_rollup, store_analysis_view, supplier_performance_view)
        return [collect_sorted_rows(job(spark, out)) for job in jobs]

    load_warehouse(spark, shop_dir, out)
    before = collect_reports()
    with crash_before(Ledger, "commit", lambda *_: True):
        load_warehouse(spark, shop_dir, out, delivery="stopped")
    assert collect_reports() == before
    with mock.patch.object(loader, "new_members", lambda rows, name, stored: stored):
        with pytest.raises(IntegrityError):
            load_warehouse(spark, shop_dir, out, delivery="doubles its members")
    assert collect_reports() == before


def test_rerun_with_appended_source_does_not_duplicate_facts(
    spark, tmp_path, shop_dir, out
):
    load_warehouse(spark, shop_dir, out)
    write_tables(
        tmp_path / "in",
        sales_transactions=[*shop.TRANSACTIONS, shop.VALID_TRANSACTIONS[0]],
    )
    with pytest.raises(ValueError, match="another delivery"):
        load_warehouse(spark, shop_dir, out)
    assert read_table(spark, out, "sales_fact").count() == len(shop.VALID_TRANSACTIONS)


def test_dimension_jobs_and_loads_can_be_interleaved(spark, tmp_path, shop_dir, out):
    generate_calendar(spark, shop_dir, out, start="2021-01-01", end="2021-12-31")
    load_warehouse(spark, shop_dir, out)
    with crash_before(Ledger, "commit", lambda *_: True):
        load_warehouse(spark, shop_dir, out, delivery="stopped")
    write_tables(
        tmp_path / "in", sales_transactions=[(20, "2021-05-05", 101, 7, "G", "F", 1)]
    )
    merge_customer_dimension(spark, shop_dir, out)
    write_tables(
        tmp_path / "in", sales_transactions=[(21, "2021-05-05", 101, 8, "H", "F", 1)]
    )
    load_warehouse(spark, shop_dir, out, delivery="second")

    tables = read_warehouse_tables(spark, out)
    assert len(tables["date_dimension"]) == 365 + 366 + 365
    assert [row[0] for row in tables["customer_dimension"]] == [1, 2, 7, 8]
    assert len(tables["sales_fact"]) == len(shop.VALID_TRANSACTIONS) + 1


def test_load_prunes_batches_by_key_range(spark, out):
    warehouse = Warehouse(spark, out)
    catalogue_df = product_catalogue(
        create_small_dataframe(spark, shop.MASTER, MASTER_DATA)
    )

    def load_orders(*order_ids: int) -> None:
        transactions = [
            (order_id, *shop.VALID_TRANSACTIONS[0][1:]) for order_id in order_ids
        ]
        warehouse.load(
            create_small_dataframe(spark, transactions, TRANSACTIONS), catalogue_df
        )

    for start_id in (1000, 2000, 3000):
        load_orders(*range(start_id, start_id + 50), 2**62 + start_id)
    with opened_batches() as opened:
        load_orders(1007, *range(3040, 3090))
    assert opened["order_dimension"] == {0, 2} and not opened["sales_fact"]
    assert warehouse.read("order_dimension").count() == 3 * 51 + 40
    pruned_df = warehouse.tables["order_dimension"].read(ranges=[(3040, 3089)])
    assert "GreaterThanOrEqual(order_id,3040)" in get_physical_plan(pruned_df)


def test_reload_replaces_only_requested_period(spark, tmp_path, shop_dir, out):
    corrected_row = (*shop.VALID_TRANSACTIONS[2][:-1], 2)
    late_row = (30, "2019-02-01", 104, 9, "I", "F", 1)
    unmatched_row = (31, "2019-07-01", 555, 9, "I", "F", 1)
    out_of_period_row = (32, "2019-07-02", 101, 9, "I", "F", 1)
    write_tables(
        tmp_path / "in",
        sales_transactions_later=[
            corrected_row,
            late_row,
            unmatched_row,
            out_of_period_row,
        ],
    )

    def reload_period() -> list[tuple]:
        fact_df = reload_warehouse_period(
            spark, shop_dir, out, start="2019-02-01", end="2019-07-01"
        )
        return collect_sorted_rows(fact_df, "order_id", "sale")

    load_warehouse(spark, shop_dir, out)
    before = read_warehouse_tables(spark, out)
    with crash_before(
        Location, "move_to", lambda source, _: "fact.parquet/_staged" in source.path
    ):
        reload_period()
    expected = [(1, 100), (1, 100), (2, 200), (4, 151.5), (5, 0), (30, 5)]
    assert reload_period() == expected

    after = read_warehouse_tables(spark, out)
    assert after["sales_fact"][:4] == [
        row for row in before["sales_fact"] if row[2] in (1, 4, 5)
    ]
    assert after["order_dimension"] == [*before["order_dimension"], (30,)]
    assert after["pending_transactions"] == [unmatched_row]
    assert [row[-1] for row in after["rejected_transactions"]] == [
        "bad_date",
        "no_product",
    ]
    assert Warehouse(spark, out).recover().waiting_rows == 1


def test_reload_limits_input_scans(spark, tmp_path, shop_dir, out):
    transactions = [shop.VALID_TRANSACTIONS[-1]] * 20_000
    write_tables(tmp_path / "in", sales_transactions_later=transactions)
    load_warehouse(spark, shop_dir, out)
    rows_read = count_rows_read(
        spark, lambda: reload_warehouse_period(spark, shop_dir, out)
    )
    assert len(transactions) < rows_read < 14 * len(transactions)


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_dimensions_and_row_counts_handle_nulls_ties_and_duplicates(
    spark, tmp_path, out, joins
):
    # Synthetic data in which products give conflicting names for the same store and supplier.
    master_rows = [
        (1, "Without an order", "1", 7, "A", 7, "A"),
        (2, "Tied", "2", 7, "C", 7, None),
        (3, None, None, 7, "D", 7, "D"),
        (4, "Later order", "4", 7, "B", 7, "B"),
        (5, "x" * 300, "5", None, "No id", None, "No id"),
        (6, "Never loaded", "99999999", 7, "0", 8, "0"),
        (None, "No product", "7", 9, "0", 9, "0"),
    ]
    transactions = [
        (None, "2019-01-01", 1, 1, "A", "F", 1),
        (1, "2019-01-02", 1, None, "B", "F", None),
        (5, "2019-01-01", 2, 1, None, None, 1),
        (5, "01/01/2019", 3, 1, "C", None, 1),
        (6, "2019-01-01", 4, 2, "D", "M", 1),
        (-(2**63), "2021-01-01", 5, 2**63 - 1, "E", "M", 1),
        (2, "2017-01-01", 6, 3, "F", "F", 2),
        (3, "2018-01-01", 555, 3, "F", "F", 1),
        (None,) * 7,
    ]
    data_dir = write_tables(
        tmp_path / "in",
        sales_transactions=transactions * 2,
        master_data=master_rows * 2,
    )
    with settings(spark, joins):
        load_warehouse(spark, data_dir, out)

    tables = read_warehouse_tables(spark, out)
    loadable_df = get_loadable_transactions(*read_sources(spark, data_dir))
    assert (tables["store_dimension"], tables["supplier_dimension"]) == (
        [(7, "D")],
        [(7, "C")],
    )
    for name in NON_DATE_DIMENSIONS:
        assert tables[name] == collect_sorted_rows(members(loadable_df, name))
    assert {day.year for _, day in tables["date_dimension"]} == {2019, 2021}
    count_columns = ("delivered_rows", "loaded_rows", "waiting_rows", "rejected_rows")
    assert collect_sorted_rows(Warehouse(spark, out).history(), *count_columns) == [
        (18, 12, 2, 4)
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_reload_counts_remaining_pending_rows(spark, tmp_path, shop_dir, out, copies):
    in_period_row = (7, "2019-11-01", *shop.PENDING_TRANSACTION[2:])
    write_tables(
        tmp_path / "in",
        sales_transactions=[shop.PENDING_TRANSACTION, in_period_row, in_period_row]
        * copies,
        sales_transactions_later=[in_period_row] * copies,
    )
    with settings(spark, NO_BROADCAST):
        assert reload_warehouse_period(spark, shop_dir, out).isEmpty()
    pending_counts = collect_sorted_rows(
        Warehouse(spark, out).history(), "number", "waiting_rows"
    )
    assert pending_counts == [(0, 3 * copies), (1, 2 * copies)]


@pytest.mark.parametrize(("date_id", "passes"), [(7, 1), (20190105, 2)])
def test_adopt_counts_fact_rows_during_copy(spark, tmp_path, out, date_id, passes):
    facts = [(transaction_id, date_id) for transaction_id in range(5000)]
    data_dir = write_tables(tmp_path / "in", sales_fact=facts)
    existing_tables = {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
    assert count_rows_read(
        spark, lambda: Warehouse(spark, out).adopt(existing_tables)
    ) == passes * len(facts)


@pytest.mark.parametrize(
    ("facts", "highest_id", "date_id_base"),
    [
        ([], 0, 0),
        (
            [(9, None), (9, None), (None, -79_809_895), (3, 10_000_100), (4, 20190105)],
            9,
            0,
        ),
        ([(1, 10_000_101), (2, 120190105), (-5, 2**63 - 1)], 2, 2 * 10**8),
    ],
    ids=["empty", "nulls and repeats", "ids in the way"],
)
def test_adopt_derives_key_offsets_from_edge_case_ids(
    spark, tmp_path, out, facts, highest_id, date_id_base
):
    date_rows = [
        (20190105, dt.date(2019, 1, 5)),
        (None, dt.date(2019, 1, 6)),
        (1, None),
    ]
    data_dir = write_tables(tmp_path / "in", sales_fact=facts, date_dimension=date_rows)
    load = Warehouse(spark, out).adopt(
        {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
    )
    assert (load.loaded_rows, load.last_transaction_id) == (len(facts), highest_id)
    assert load.date_id_base == date_id_base
