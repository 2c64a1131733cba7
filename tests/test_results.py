"""Validate every job against its reference SQL query on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    NO_COALESCE,
    NO_BROADCAST,
    SPECIFICATIONS,
    assert_matches,
    get_physical_plan,
    get_sample_data_dir,
    settings,
    write_tables,
    written_plans,
)
from tillhouse.jobs import get_file_jobs

JOBS = get_file_jobs()

# Jobs that generate surrogate keys, mapped to (reference query for the other columns, key column).
GENERATED_IDS = {
    "load_warehouse": ("loaded_star", "transaction_id"),
    "incremental_load_warehouse": ("stored_and_loaded_facts", "transaction_id"),
    "reload_warehouse_period": ("reloaded_facts", "transaction_id"),
    "stream_load_warehouse": ("loaded_facts", "transaction_id"),
    "generate_calendar": ("calendar_days", "date_id"),
    "extend_calendar": ("missing_calendar_days", "date_id"),
}

# Force the large-table code paths (salted joins, multiple range partitions) on small tables.
LARGE_SCALE_CONF = {**NO_BROADCAST, **NO_COALESCE, "spark.sql.shuffle.partitions": "3"}

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert not [
        operator
        for operator in SLOW_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    if name in GENERATED_IDS:
        query_name, id_column = GENERATED_IDS[name]
        assert_matches(result_df.drop(id_column), data_dir, query_name)
        ids = [row[0] for row in result_df.select(id_column).collect()]
        assert len(set(ids) - {None}) == len(ids)
    elif name in SPECIFICATIONS:
        assert_matches(result_df, data_dir, name)
    else:
        float_values = [
            value
            for row in result_df.collect()
            for value in row
            if isinstance(value, float)
        ]
        assert all(abs(value) < float("inf") for value in float_values)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, tmp_path_factory, awkward_dir):
    """Run the selected jobs concurrently on one dataset, since they spend most of their time waiting."""
    dataset = request.param
    data_dir, overrides = get_sample_data_dir("sf0.01"), {}
    if dataset == "awkward":
        data_dir = awkward_dir
        overrides = {
            **LARGE_SCALE_CONF,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    elif dataset == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp(dataset))
        overrides = {"spark.sql.shuffle.partitions": "1"}

    tests = [item for item in request.session.items if "checks" in item.fixturenames]
    test_params = [test.callspec.params for test in tests]
    job_names = [
        params["name"]
        for params in test_params
        if params["checks"] == dataset and "name" in params
    ]
    with settings(spark, overrides), written_plans() as plans, ThreadPoolExecutor(
        4
    ) as pool:
        return plans, {
            name: pool.submit(check, spark, name, data_dir) for name in job_names
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_result(checks, name):
    _, futures = checks
    futures[name].result()


def test_write_plans_contain_no_slow_operators(checks):
    plans, _ = checks
    assert not [
        plan for plan in plans if any(operator in plan for operator in SLOW_OPERATORS)
    ]
