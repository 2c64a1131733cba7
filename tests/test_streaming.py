"""Test streaming jobs across micro-batch sizes, restarts, crashes and late data."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.awkward import generate_edge_case_tables
from tests.shop import at, make_message
from tests.support import (
    NO_BROADCAST,
    assert_matches,
    crash_before,
    write_landing_files,
    opened_batches,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tillhouse.jobs import get_file_jobs
from tillhouse.operators.integrity import primary_key_violations
from tillhouse.plans.quality import check_foreign_keys
from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.batch_tables import KeyedTable
from tillhouse.sources.tables import read_table
from tillhouse.streaming.enrichment import stream_enrich, stream_late_master_data
from tillhouse.streaming.ingest import stream_deduplicate_feed
from tillhouse.streaming.loads import (
    compute_load_progress,
    stream_load_progress,
    stream_load_warehouse,
)
from tillhouse.streaming.monitors import (
    approx_frequent_products,
    stream_hourly_store_sales,
)
from tillhouse.streaming.runner import RateLimit, StreamJob
from tillhouse.streaming.sessions import stream_customer_sessions
from tillhouse.streaming.skew import KeySkewProfile
from tillhouse.streaming.summaries import stream_top_customers
from tillhouse.warehouse.ledger import Ledger
from tillhouse.warehouse.loader import Load, Warehouse

pytestmark = pytest.mark.usefixtures("few_partitions")

ONE_FILE_PER_BATCH = RateLimit(files_per_chunk=1)

STREAMED_TABLES = {
    "stream_import_files": "export_lines",
    "stream_enrich": "sales_transactions",
    "stream_load_warehouse": "sales_transactions",
    "stream_supplier_performance": "sales_transactions",
    "stream_store_analysis": "sales_transactions",
    "stream_top_customers": "sales_transactions",
    "stream_current_prices": "master_updates",
    "stream_late_master_data": "transaction_feed",
    "stream_deduplicate_feed": "transaction_feed",
    "stream_hourly_store_sales": "transaction_feed",
    "stream_outlier_alerts": "transaction_feed",
    "stream_customer_sessions": "transaction_feed",
    "stream_arrival_rates": "transaction_feed",
}


def remove_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and its commit."""
    (commits_dir,) = output_dir.glob("progress/*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def stop_replay_and_resume(spark, name: str, folder: Path) -> None:
    job = get_file_jobs()[name]
    source_table = STREAMED_TABLES[name]
    tables = generate_edge_case_tables(seed=2)
    rows = tables.pop(source_table)
    write_landing_files(folder / "in", source_table, rows[0::3], rows[1::3])
    data_dir = write_tables(folder / "in", **tables)
    job(spark, data_dir, folder / "out", pace=ONE_FILE_PER_BATCH)

    remove_last_commit(folder / "out")
    write_landing_files(folder / "in", source_table, rows[2::6], rows[5::6])
    result_df = job(spark, data_dir, folder / "out", pace=RateLimit(files_per_chunk=2))
    if name == "stream_load_warehouse":
        star_tables = {
            table: read_table(spark, folder / "out", table) for table in STAR_TABLES
        }
        assert primary_key_violations(star_tables).isEmpty()
        assert check_foreign_keys(spark, folder / "out").isEmpty()
        assert_matches(result_df.drop("transaction_id"), data_dir, "loaded_facts")
    else:
        assert_matches(result_df, data_dir, name)


@pytest.fixture(scope="module")
def restarts(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since they spend most of their time waiting."""
    tests = [item for item in request.session.items if "restarts" in item.fixturenames]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), ThreadPoolExecutor(
        5
    ) as pool:
        return {
            name: pool.submit(
                stop_replay_and_resume, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_is_exactly_once_after_batch_replay_and_restart(restarts, name):
    restarts[name].result()


def test_load_recovers_from_crash_and_picks_up_new_master_data(spark, tmp_path, out):
    write_landing_files(
        tmp_path / "in",
        "sales_transactions",
        shop.TRANSACTIONS[3:],
        shop.TRANSACTIONS[:3],
    )
    data_dir = write_tables(tmp_path / "in", master_data=shop.MASTER)
    progress_dir = str(tmp_path / "progress")

    def load_and_collect_sales() -> list:
        fact_df = stream_load_warehouse(
            spark, data_dir, out, progress_dir, pace=ONE_FILE_PER_BATCH
        )
        return [sale for (sale,) in collect_sorted_rows(fact_df, "sale")]

    with crash_before(Ledger, "commit", lambda _, record: record["number"] == 1):
        load_and_collect_sales()
    assert load_and_collect_sales() == shop.SALES
    warehouse = Warehouse(spark, out)
    assert collect_sorted_rows(warehouse.read("customer_dimension"))[0] == (
        1,
        "CUSTOMER A",
        "M",
    )
    assert collect_sorted_rows(warehouse.read("pending_transactions")) == [
        shop.PENDING_TRANSACTION
    ]

    report_df = stream_load_progress(spark, data_dir, out, progress_dir)
    metrics = ("input", "loaded", "rejected", "waiting", "backlog")
    count_columns = ("chunk_no", *[f"{metric}_rows" for metric in metrics])
    assert collect_sorted_rows(report_df, *count_columns) == [
        (1, 7, 3, 3, 1, 3),
        (2, 3, 3, 0, 1, 0),
    ]
    for row in report_df.collect():
        assert row.service_rate == pytest.approx(row.input_rows / row.seconds)
        assert (row.arrival_rate > 0) == (row.chunk_no == 1)

    write_tables(tmp_path / "in", master_data=[*shop.MASTER, shop.LATE_PRODUCT])
    assert load_and_collect_sales() == sorted([*shop.SALES, 40])
    assert warehouse.read("pending_transactions").isEmpty()


def test_load_can_start_with_empty_landing_directory(spark, tmp_path, out):
    write_landing_files(tmp_path / "in", "sales_transactions")
    data_dir = write_tables(tmp_path / "in", master_data=shop.MASTER)
    assert stream_load_warehouse(spark, data_dir, out).isEmpty()
    write_landing_files(tmp_path / "in", "sales_transactions", shop.TRANSACTIONS)
    assert collect_sorted_rows(
        stream_load_warehouse(spark, data_dir, out), "sale"
    ) == list(zip(shop.SALES))


def test_single_file_is_streamed_in_micro_batches_and_must_not_change(
    spark, tmp_path, shop_dir, out
):
    for _ in range(2):
        assert stream_enrich(spark, shop_dir, out).count() == 8
    assert len(list(Path(out).glob("progress/*/checkpoint/commits/[0-9]*"))) == 3
    write_tables(tmp_path / "in", sales_transactions=shop.VALID_TRANSACTIONS)
    with pytest.raises(ValueError, match="has changed"):
        stream_enrich(spark, shop_dir, out)


def test_master_update_releases_pending_lines_without_new_transactions(
    spark, tmp_path, out
):
    input_dir = tmp_path / "in"
    write_landing_files(
        input_dir,
        "transaction_feed",
        [make_message(1, 0), make_message(2, 1, 999), make_message(3, 2, None)],
    )
    write_landing_files(input_dir, "master_updates")
    data_dir = write_tables(input_dir, master_data=shop.MASTER)

    def run_and_collect_statuses() -> list[tuple]:
        result_df = stream_late_master_data(
            spark, data_dir, out, pace=ONE_FILE_PER_BATCH
        )
        return collect_sorted_rows(
            result_df, "message_id", "status", "matched_at", "sale"
        )

    assert run_and_collect_statuses() == [
        (1, "matched", at(0), 100),
        (2, "pending", None, None),
    ]
    repriced_product = (999, "Tripod", "$25.00", 3, "Legs", 3, "Corner")
    write_landing_files(
        input_dir,
        "master_updates",
        [(1, at(9), *repriced_product)],
        [(2, at(5), *shop.LATE_PRODUCT)],
    )
    assert run_and_collect_statuses() == [
        (1, "matched", at(0), 100),
        (2, "matched", at(5), 20),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/rejected_messages.parquet"), "message_id"
    ) == [(3,)]


def test_high_volume_redeliveries_are_deduplicated_before_the_shuffle(
    spark, tmp_path, out
):
    messages = [
        make_message(message_id, message_id / 7, None) for message_id in range(200)
    ]
    write_landing_files(
        tmp_path,
        "transaction_feed",
        messages[:1] * 30_000 + messages,
        messages[:1] * 100,
    )
    job = StreamJob(spark, "flood", str(tmp_path), out, ONE_FILE_PER_BATCH)
    deduplicated_df = job.each_message_once(job.stream("transaction_feed"))
    assert "MapInArrow" in deduplicated_df._jdf.queryExecution().analyzed().toString()
    assert collect_sorted_rows(job.append_to("landed", deduplicated_df)) == messages


def test_late_lines_extend_and_merge_sessions(spark, tmp_path, out):
    def ingest_and_collect_sessions(*messages: tuple) -> list[tuple]:
        write_landing_files(tmp_path, "transaction_feed", messages)
        result_df = stream_customer_sessions(spark, str(tmp_path), out)
        return collect_sorted_rows(
            result_df, "session_start", "session_end", "line_count", "order_count"
        )

    assert ingest_and_collect_sessions(
        make_message(1, 10), make_message(2, 70), make_message(3, 100.001, order=2)
    ) == [
        (at(10), at(10), 1, 1),
        (at(70), at(70), 1, 1),
        (at(100.001), at(100.001), 1, 1),
    ]
    assert ingest_and_collect_sessions(
        make_message(4, 40), make_message(5, -20, order=3), make_message(1, 10)
    ) == [
        (at(-20), at(70), 4, 2),
        (at(100.001), at(100.001), 1, 1),
    ]


def test_frequent_products_are_detected_among_many_rare_products(spark, tmp_path, out):
    rng = random.Random(4)
    batches = [
        [1] * 300
        + [2] * 21
        + [10 + batch_id] * 39
        + [None]
        + rng.choices(range(100, 300), k=640)
        for batch_id in range(4)
    ]
    for batch_pair in (batches[:2], batches[2:]):
        write_landing_files(
            tmp_path,
            "sales_transactions",
            *[[{"product_id": p} for p in ids] for ids in batch_pair],
        )
        result_df = approx_frequent_products(
            spark,
            str(tmp_path),
            out,
            min_share=0.02,
            error=0.01,
            pace=ONE_FILE_PER_BATCH,
        )
        remove_last_commit(Path(out))
    exact_counts = Counter(product_id for batch in batches for product_id in batch)
    assert collect_sorted_rows(result_df, "product_id", "total_lines") == [
        (1, 4000),
        (2, 4000),
    ]
    assert all(
        0 <= exact_counts[row.product_id] - row.approx_lines <= 40
        for row in result_df.collect()
    )
    assert spark.read.parquet(f"{out}/product_counters.parquet/batch=3").count() <= 101


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path, out):
    write_landing_files(tmp_path, "transaction_feed", [make_message(1, 0)])
    rate_limit = RateLimit(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_deduplicate_feed, spark, str(tmp_path), out, pace=rate_limit
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_landing_files(
                tmp_path, "transaction_feed", [make_message(1, 0), make_message(2, 1)]
            )
            while (
                len(
                    [
                        progress
                        for progress in query.recentProgress
                        if progress.numInputRows
                    ]
                )
                < 2
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "message_id") == [(1,), (2,)]


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_skew_profile_tracks_new_files_and_ignores_low_volume_keys(spark, tmp_path):
    def write_and_refresh(product_ids: list[int]) -> bool:
        write_landing_files(
            tmp_path,
            "sales_transactions",
            [{"product_id": product_id} for product_id in product_ids],
        )
        return profile.refresh()

    write_landing_files(tmp_path, "sales_transactions")
    profile = KeySkewProfile(
        lambda: read_table(spark, str(tmp_path), "sales_transactions"),
        F.col("product_id"),
    )
    assert (
        not profile.refresh()
        and not write_and_refresh([1] * 100)
        and not profile.is_crowded()
    )
    assert (
        write_and_refresh([2] * 30_000)
        and list(profile.salts) == [2]
        and profile.is_crowded()
    )
    assert not write_and_refresh([2] * 30_000)
    assert write_and_refresh([3] * 30_000) and list(profile.salts) == [3]


@pytest.mark.parametrize(
    ("job", "remedies"),
    [
        (stream_deduplicate_feed, ["MapInArrow"]),
        (stream_hourly_store_sales, ["MapInArrow", "map(keys: [101]"]),
    ],
)
@mock.patch("tillhouse.streaming.runner._SECONDS_BETWEEN_PROFILES", 0)
def test_job_started_on_empty_source_adapts_to_new_hot_key(
    spark, tmp_path, out, job, remedies
):
    def has_adapted() -> bool:
        plans = [query._jsq.explainInternal(False) for query in spark.streams.active]
        return future.done() or any(
            all(fragment in plan for fragment in remedies) for plan in plans
        )

    write_landing_files(tmp_path, "transaction_feed")
    write_landing_files(tmp_path, "master_data", shop.MASTER)
    with settings(spark, NO_BROADCAST), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, str(tmp_path), out, pace=RateLimit(interval="1 second")
        )
        try:
            wait_until(lambda: spark.streams.active)
            first_run_id = spark.streams.active[0].runId
            write_landing_files(
                tmp_path,
                "transaction_feed",
                [make_message(1, 0)] * 30_000 + [make_message(2, 1)],
            )
            wait_until(
                lambda: any(
                    query.runId != first_run_id for query in spark.streams.active
                )
            )
            write_landing_files(
                tmp_path, "transaction_feed", [make_message(1, 0), make_message(3, 2)]
            )
            wait_until(has_adapted)
            for _ in range(2):
                spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        collect_sorted_rows(future.result())
        == collect_sorted_rows(job(spark, str(tmp_path)))
        != []
    )


def test_new_master_row_releases_pending_lines_in_running_load(spark, tmp_path, out):
    write_landing_files(tmp_path, "sales_transactions", [shop.PENDING_TRANSACTION])
    write_landing_files(tmp_path, "master_data", shop.MASTER)
    ledger = Warehouse(spark, out).ledger
    rate_limit = RateLimit(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_load_warehouse, spark, str(tmp_path), out, pace=rate_limit
        )
        try:
            wait_until(lambda: ledger.next_number() == 1)
            write_landing_files(tmp_path, "master_data", [shop.LATE_PRODUCT])
            wait_until(lambda: ledger.next_number() == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "sale") == [(40,)]


def test_rates_and_backlog_use_file_modification_times(spark, tmp_path, out):
    write_landing_files(
        tmp_path,
        "sales_transactions",
        *[shop.VALID_TRANSACTIONS[:1] * num_rows for num_rows in (10, 30, 5)],
    )
    landing_dir = tmp_path / "sales_transactions.parquet"
    for file, mtime in zip(sorted(landing_dir.iterdir()), (1000, 1008, 1015)):
        os.utime(file, (mtime, mtime))
    warehouse = Warehouse(spark, out)
    for load_number, (start, end, num_rows) in enumerate(
        [(1005, 1010, 10), (1016, 1020, 35)]
    ):
        load = Load(
            load_number,
            f"stream {load_number}",
            "",
            start,
            end,
            delivered_rows=num_rows,
        )
        warehouse.ledger.commit(asdict(load))
    report_df = compute_load_progress(warehouse, str(landing_dir))
    rates = collect_sorted_rows(
        report_df, "chunk_no", "arrival_rate", "service_rate", "backlog_rows"
    )
    assert rates == [(1, 4.0, 2.0, 30), (2, 0.5, 8.75, 0)]


def test_static_source_has_no_arrival_rate(spark, shop_dir):
    report_df = stream_load_progress(spark, shop_dir, pace=RateLimit(files_per_chunk=5))
    assert collect_sorted_rows(report_df, "input_rows", "arrival_rate") == [(10, None)]


def test_customer_totals_are_rescanned_only_when_top_candidates_drop_out(
    spark, tmp_path, out
):
    def ingest_and_rank(**quantities: int) -> tuple[list[tuple], bool]:
        lines = [
            (1, "2019-01-05", 101, int(customer[1:]), "A", "F", quantity)
            for customer, quantity in quantities.items()
        ]
        write_landing_files(tmp_path / "in", "sales_transactions", lines)
        data_dir = write_tables(tmp_path / "in", master_data=shop.MASTER)
        with opened_batches() as batches_read:
            ranking_df = stream_top_customers(spark, data_dir, out, k=1, reserve=1)
        return collect_sorted_rows(ranking_df, "customer_id", "total_sales"), bool(
            batches_read["customer_totals"]
        )

    assert ingest_and_rank(c1=9, c2=8, c3=7, c4=1) == ([(1, 900)], True)
    assert ingest_and_rank(c1=-5, c4=1) == ([(2, 800)], False)
    assert ingest_and_rank(c2=-5) == ([(3, 700)], True)
    assert ingest_and_rank(c4=6) == ([(4, 800)], False)


def test_sessions_span_midnight_and_micro_batch_reads_only_affected_days(
    spark, tmp_path, out
):
    minutes_per_day = 24 * 60
    batches = [
        [
            make_message(1, minutes_per_day - 50),
            make_message(2, minutes_per_day - 25),
            make_message(3, minutes_per_day + 30),
        ],
        [make_message(4, 10 * minutes_per_day)],
        [make_message(5, 20 * minutes_per_day + 100)],
    ]
    write_landing_files(tmp_path, "transaction_feed", *batches)
    stream_customer_sessions(spark, str(tmp_path), out, pace=ONE_FILE_PER_BATCH)
    write_landing_files(
        tmp_path,
        "transaction_feed",
        [
            make_message(6, minutes_per_day + 2),
            make_message(7, 20 * minutes_per_day + 110),
        ],
    )
    with opened_batches() as batches_read, mock.patch.object(KeyedTable, "read"):
        stream_customer_sessions(spark, str(tmp_path), out)
    assert (
        batches_read["session_fragments"] == batches_read["customer_sessions"] == {0, 2}
    )
    sessions_df = stream_customer_sessions(spark, str(tmp_path), out)
    assert collect_sorted_rows(sessions_df, "session_start", "line_count") == [
        (at(minutes_per_day - 50), 4),
        (at(10 * minutes_per_day), 1),
        (at(20 * minutes_per_day + 100), 2),
    ]
