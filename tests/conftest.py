from __future__ import annotations

import pytest

from tests.awkward import generate_edge_case_tables
from tests.shop import MASTER, TRANSACTIONS
from tests.support import settings, write_tables
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def few_partitions(spark):
    """Reduce shuffle partitions to avoid the overhead of empty tasks on small inputs."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def shop_dir(tmp_path):
    return write_tables(
        tmp_path / "in", sales_transactions=TRANSACTIONS, master_data=MASTER
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out put")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
