"""Jobs that load fetched CSV pages into typed raw tables and audit the downloads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators import pages
from footfall.operators.joins import union_labelled
from footfall.schemas import RECORD, SENSOR
from footfall.session import run_concurrently
from footfall.sources.landed import read_landed
from footfall.sources.scratch import materialize
from footfall.sources.staging import StagingArea, reduce_output_partitions

PAGE_LOGS = ["count_pages", "sensor_pages"]


def load_pages(
    fetches: DataFrame, schema: StructType, staging: StagingArea, table: str
) -> DataFrame:
    """Overwrite ``table`` from the latest pages and return it. Malformed records go to ``<table>_rejected``."""
    parsed = materialize(pages.parse_pages(pages.latest_pages(fetches), schema))
    rejected = reduce_output_partitions(pages.rejected(parsed))
    return staging.replace_all(
        {table: pages.accepted(parsed), f"{table}_rejected": rejected}
    )[table]


def load_count_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the fetched hourly count pages into the typed table ``raw_counts``, quarantining malformed records."""
    return load_pages(
        read_landed(spark, data_dir, "count_pages"),
        RECORD,
        StagingArea(spark, target),
        "raw_counts",
    )


def load_sensor_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the fetched sensor pages into the typed table ``raw_sensors``, quarantining malformed records."""
    return load_pages(
        read_landed(spark, data_dir, "sensor_pages"),
        SENSOR,
        StagingArea(spark, target),
        "raw_sensors",
    )


def infer_page_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's schema from its pages and report type mismatches between pages."""
    return _check_each_source(
        spark,
        data_dir,
        lambda fetches: pages.infer_columns(pages.latest_pages(fetches)),
    )


def audit_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each download reached its last page without gaps, and report the resume offset if it did not."""
    return _check_each_source(spark, data_dir, pages.audit_downloads)


def _check_each_source(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    results = run_concurrently(
        spark,
        lambda log_table: check(read_landed(spark, data_dir, log_table)),
        PAGE_LOGS,
    )
    return union_labelled("source", dict(zip(PAGE_LOGS, results)))
