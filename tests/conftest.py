import os
import time
from functools import cache
from pathlib import Path

import pytest

from exportlake.session import local_session
from exportlake.sources.export_root import ExportRoot
from tests import awkward_data
from tests.query_runs import QueryRuns
from tests.support import LARGE_INPUT_CONF, force_full_sampling, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a non-UTC time zone with daylight saving, to expose time zone dependencies."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = local_session(
        settings={
            "spark.driver.memory": "6g",
            # The tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def root(spark, tmp_path) -> ExportRoot:
    return ExportRoot(spark, str(tmp_path / "exports"))


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["example", "awkward", "empty"])
def data_dir(request, spark, data_root):
    """Provide each input directory. The edge-case data is forced through the code paths for large, skewed data."""
    if request.param == "example":
        yield data_root / "sf0.01"
    elif request.param == "empty":
        yield request.getfixturevalue("empty_dir")
    else:
        with settings(spark, LARGE_INPUT_CONF), force_full_sampling():
            yield request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="session")
def query_runs(request, spark):
    """Return a factory that caches one `QueryRuns` per input kind, covering all selected tests with a `query` parameter."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    @cache
    def get_query_runs(input_kind, input_dir):
        return QueryRuns(
            spark,
            input_dir,
            sorted({case["query"] for case in cases if case["data_dir"] == input_kind}),
        )

    return get_query_runs


@pytest.fixture
def runs(request, query_runs, data_dir) -> QueryRuns:
    return query_runs(request.node.callspec.params["data_dir"], data_dir)


@pytest.fixture
def answer(runs, query):
    """Return the result of running `query` on `data_dir`."""
    return runs.result(query)
