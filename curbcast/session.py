"""SparkSession setup and helpers. The default settings are tuned for these jobs and don't affect results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Trip data compresses well and is expensive to parse, so even a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of each column expression costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENCY = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("curbcast").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so reading it doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return total executor storage memory. A cluster also lists its driver, so the largest entry is excluded."""
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    capacities = []
    while memory_statuses.hasNext():
        capacities.append(memory_statuses.next()._1())
    return sum(sorted(capacities)[:-1] or capacities)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = _MAX_CONCURRENCY,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs can use otherwise idle task slots."""
    with ThreadPoolExecutor(max_workers=min(max_workers, _MAX_CONCURRENCY)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
