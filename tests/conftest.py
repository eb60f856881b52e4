import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,odd,awkward,empty",
        help="what the plans are checked on: folders of TEST_DATA_DIR, and the built sets 'awkward' and 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--data-sets").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    return _write_tables(
        awkward.build_tables(), data_root, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def data_dir(request, data_root, awkward_dir, tmp_path_factory):
    if request.param == "empty":
        return _write_tables(
            dict.fromkeys(awkward.build_tables(), []),
            data_root,
            tmp_path_factory.mktemp("empty"),
        )
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="session")
def run_plan(spark):
    """Yield a function that submits a plan once per dataset and returns its future.

    Running small plans concurrently improves CPU utilization.
    """

    def execute_plan(plan, data_dir):
        return plan(spark, data_dir).checkpoint()

    with ThreadPoolExecutor(4) as pool:
        yield cache(partial(pool.submit, execute_plan))
        pool.shutdown(cancel_futures=True)


def _write_tables(tables, data_root, output_dir):
    for name, rows in tables.items():
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
