from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from curbcast.queries.catalog import QUERIES
from curbcast.session import build_session
from curbcast.sources.tables import Table
from curbcast.sources.warehouse import Warehouse
from tests.samples import SimulatedCrash, make_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time, to expose time-zone-dependent logic."""
    settings = {
        "spark.driver.memory": "3g",
        # The tests run thousands of tiny jobs, which finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_estimates(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, so joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the generated, edge-case and empty datasets, keyed by name."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(root / "sf0.001"),
        "medium": str(root / "sf0.01"),
        "large": str(root / "sf0.1"),
        "awkward": write_datasets(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_datasets()
        ),
        "empty": write_datasets(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a cached result lookup by query and dataset name. The module's parametrized queries run concurrently."""
    pool, futures = ThreadPoolExecutor(6), {}

    def submit_query(query: str, datasets: str):
        if (query, datasets) not in futures:
            futures[query, datasets] = pool.submit(
                lambda: QUERIES[query](spark, folders[datasets]).toArrow()
            )
        return futures[query, datasets]

    for item in request.session.items:
        callspec = getattr(item, "callspec", None)
        if (
            item.module is request.module
            and callspec
            and {"query", "datasets"} <= callspec.params.keys()
        ):
            submit_query(callspec.params["query"], callspec.params["datasets"])
    yield lambda query, datasets: submit_query(query, datasets).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def stop_after_writes(monkeypatch: pytest.MonkeyPatch) -> Callable[[float], None]:
    """Return a function that sets how many more table writes succeed before ``SimulatedCrash`` is raised."""
    original_write = Table._write
    remaining_writes = [float("inf")]

    def write_or_crash(*args, **kwargs) -> None:
        if remaining_writes[0] < 1:
            raise SimulatedCrash
        remaining_writes[0] -= 1
        original_write(*args, **kwargs)

    monkeypatch.setattr(Table, "_write", write_or_crash)
    return lambda count: remaining_writes.__setitem__(0, count)
