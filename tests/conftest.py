import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from snaptide.session import get_local_session
from tests.awkward import generate_edge_case_datasets
from tests.support import assert_gives_no_rows, assert_matches_sql, write_datasets


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR to run queries on",
    )
    parser.addoption(
        "--seed", default=1, type=int, help="the seed of the generated awkward datasets"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a DST time zone far from the market's to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_local_session(settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--dataset")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, request) -> Path:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_datasets(request.config.getoption("--seed")),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def query_checks(request):
    """Map each selected ``query_case`` to a future holding the result of its check.

    A single small query leaves most cores idle, so the checks run in a thread pool alongside the other tests.
    """
    cases = [
        item.callspec.params["query_case"]
        for item in request.session.items
        if "query_case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)

    def submit_check(query_name, dir_fixture):
        check = (
            assert_gives_no_rows if dir_fixture == "empty_dir" else assert_matches_sql
        )
        return pool.submit(
            check,
            request.getfixturevalue("spark"),
            request.getfixturevalue(dir_fixture),
            query_name,
        )

    yield {case: submit_check(*case) for case in cases}
    pool.shutdown(cancel_futures=True)
