"""SparkSession setup, library configuration and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK = "spark.footfall.rowsPerTask"
POINTS_PER_CELL = "spark.footfall.pointsPerCell"
BROADCAST_ROWS = "spark.footfall.broadcastRows"

_DEFAULT_LIMITS = {
    ROWS_PER_TASK: 200_000,
    POINTS_PER_CELL: 256,
    BROADCAST_ROWS: 1_000_000,
}

_SESSION_SETTINGS = {
    # Split join partitions skewed by high-volume sensors, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts compress to about four bytes per row, so Spark's minimum split size of 4 MB would leave most cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Reuse generated code across streaming micro-batches and loop iterations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Unspecified settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, setting: str) -> int:
    """Return the threshold above which an operator switches to its large-data strategy."""
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where the local disk can serve as shared storage."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def configured(frame: DataFrame, setting: str, value: int | str) -> Iterator[DataFrame]:
    """Yield the DataFrame in an isolated session that overrides one setting without affecting other threads."""
    spark = frame.sparkSession
    view_name = f"footfall_{uuid4().hex}"
    isolated_session = spark.newSession()
    for conf_key, conf_value in {**spark.conf.getAll, setting: value}.items():
        if isolated_session.conf.isModifiable(conf_key):
            isolated_session.conf.set(conf_key, conf_value)
    frame.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that small Spark jobs do not leave the cluster idle.

    Waits for all calls to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
