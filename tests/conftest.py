"""Shared pytest fixtures."""

import os
import shlex
from pathlib import Path

import pytest

from hazeflow.cli import build_parser
from hazeflow.operators.groups import HOT_GROUP_ROWS_SETTING
from hazeflow.session import LOCAL_DISK_SETTINGS, build_session
from hazeflow.sources.files import Folder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # An unusual UTC offset exposes code that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", LOCAL_DISK_SETTINGS | settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def eager_splitting(spark):
    """Lower the hot-group threshold so that even small skewed groups are treated as hot."""
    spark.conf.set(HOT_GROUP_ROWS_SETTING, "1")
    yield
    spark.conf.unset(HOT_GROUP_ROWS_SETTING)


@pytest.fixture
def small_tasks(spark):
    """Use one task per 2,000 rows for order-dependent operations."""
    spark.conf.set("spark.hazeflow.taskRows", "2000")
    yield
    spark.conf.unset("spark.hazeflow.taskRows")


@pytest.fixture
def small_files(spark):
    """Limit records per file so that even small appends write multiple files."""
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "250")
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


@pytest.fixture
def hazeflow(spark, folder, capsys):
    """Provide a CLI runner that expands ``~`` to the test's folder and returns captured stdout."""

    def run_cli(command: str) -> str:
        args = build_parser().parse_args(shlex.split(command.replace("~", folder.path)))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_cli
