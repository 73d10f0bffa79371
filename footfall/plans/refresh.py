"""Full refresh pipeline: load, profile and stage both inputs, then stage the six summaries.

    load_counts  -> profile_counts  -> pedestrian_per_hour --+
                                                             +--> the six summaries
    load_sensors -> profile_sensors -> sensor ---------------+

Each staging task is named after the table it writes. Independent tasks run concurrently.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from footfall.functions.arithmetic import total
from footfall.functions.periods import LOCKDOWNS, DateRanges, Ranges
from footfall.operators.joins import union_labelled
from footfall.operators.pages import last_per_key
from footfall.operators.prepare import cleanse_sensors, enrich_counts
from footfall.plans.inputs import FACT_TABLE, SENSOR_TABLE
from footfall.plans.loading import load_pages
from footfall.plans.profiles import write_report
from footfall.plans.staged_summaries import (
    STAGED_TABLES,
    SUMMARIES,
    SUMMARY_TABLES,
    StagedSummaries,
)
from footfall.schemas import RECORD, SENSOR
from footfall.session import run_concurrently
from footfall.sources.landed import check_landed, read_landed
from footfall.sources.paged_endpoint import (
    CONNECTIONS,
    PAGE_SIZE,
    Endpoint,
    Retries,
    download,
)
from footfall.sources.staging import StagingArea


class Source(Protocol):
    """Data source for one of the two raw inputs."""

    def load(self, area: StagingArea) -> None:
        """Make the raw rows available to this process and to later ones."""

    def read(self, area: StagingArea) -> DataFrame:
        """Return the raw rows. The source must already be loaded."""

    def read_unique(self, area: StagingArea, key: str) -> DataFrame:
        """Return one raw row per non-null value of ``key``."""


@dataclass(frozen=True)
class PagedSource:
    """Paginated CSV source that is parsed into the staged raw table ``table``. ``fetch`` returns the request log."""

    fetch: Callable[[], DataFrame]
    schema: StructType
    table: str

    def load(self, area: StagingArea) -> None:
        load_pages(self.fetch(), self.schema, area, self.table)

    def read(self, area: StagingArea) -> DataFrame:
        return area.read(self.table, self.schema)

    def read_unique(self, area: StagingArea, key: str) -> DataFrame:
        return last_per_key(area.read(self.table), key).select(*self.schema.names)


@dataclass(frozen=True)
class LandedSource:
    """Source backed by a raw table that has already landed.

    Loading only validates the schema. A landed register has one row per sensor, so it needs no deduplication.
    """

    data_dir: str
    table: str

    def load(self, area: StagingArea) -> None:
        check_landed(area.spark, self.data_dir, self.table)

    def read(self, area: StagingArea) -> DataFrame:
        return read_landed(area.spark, self.data_dir, self.table)

    def read_unique(self, area: StagingArea, key: str) -> DataFrame:
        return self.read(area)


class RefreshRun:
    """A resumable refresh. Rerunning with the same ``run_id``, in any process, skips finished tasks.

    A task is finished once its marker exists in ``_refresh/<run_id>``. The marker is written after the task's tables.
    Tasks are idempotent: each replaces its tables from the raw input, so a partially written table is rebuilt and no
    text is cleansed twice. ``partition_by`` applies to the fact table.
    """

    def __init__(
        self,
        area: StagingArea,
        counts: Source,
        sensors: Source,
        ranges: Ranges = LOCKDOWNS,
        run_id: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.run_id = run_id or uuid4().hex
        self._area = area
        self._counts = counts
        self._sensors = sensors
        self._summaries = StagedSummaries(area, ranges)
        self._partition_by = partition_by
        self._markers = area.root / "_refresh" / self.run_id

    def finished_tasks(self) -> list[str]:
        """Return the names of the tasks that can be skipped on a rerun."""
        return [
            task
            for task in self._markers.names()
            if task not in STAGED_TABLES or self._area.is_complete(task)
        ]

    def run(self, summaries: Collection[str] = SUMMARY_TABLES) -> None:
        """Run the pending tasks for both inputs, then those for the given summaries."""
        finished = self.finished_tasks()
        run_concurrently(
            self._area.spark,
            lambda tasks: self._run_in_order(tasks, finished),
            self._input_tasks(),
        )
        pending = [table for table in summaries if table not in finished]
        self._summaries.stage(pending, done=self._mark, fact_rows=self._profiled_rows())

    def figures(self) -> DataFrame:
        """Return control totals (row count and sum of the main measure) for each of the eight staged tables."""
        measures = {FACT_TABLE: col("hourly_counts"), SENSOR_TABLE: lit(0)}
        measures |= {
            table: col(summary.measure) for table, summary in SUMMARIES.items()
        }

        def compute_control_totals(table: str) -> DataFrame:
            measure_total = total(measures[table].cast("double")).alias("measure_total")
            return self._area.read(table).agg(
                count("*").alias("row_count"), measure_total
            )

        return union_labelled(
            "table_name", {table: compute_control_totals(table) for table in measures}
        )

    def _input_tasks(self) -> list[dict[str, Callable[[], object]]]:
        """Return each input's tasks, keyed by name and in execution order."""
        area = self._area
        counts = self._counts
        sensors = self._sensors

        def stage_counts() -> None:
            area.write(
                FACT_TABLE,
                enrich_counts(counts.read(area)),
                "replace",
                self._partition_by,
            )

        def stage_sensors() -> None:
            area.write(
                SENSOR_TABLE,
                cleanse_sensors(sensors.read_unique(area, "sensor_id")),
                "replace",
            )

        return [
            {
                "load_counts": lambda: counts.load(area),
                "profile_counts": lambda: write_report(
                    counts.read(area), area.inner("counts_report")
                ),
                FACT_TABLE: stage_counts,
            },
            {
                "load_sensors": lambda: sensors.load(area),
                "profile_sensors": lambda: write_report(
                    sensors.read(area), area.inner("sensors_report")
                ),
                SENSOR_TABLE: stage_sensors,
            },
        ]

    def _profiled_rows(self) -> int | None:
        """Return the row count from the raw counts profile, if available. It equals the fact table's row count."""
        report = self._area.inner("counts_report")
        return (
            report.read("overview").first().row_count
            if report.is_complete("overview")
            else None
        )

    def _run_in_order(
        self, tasks: Mapping[str, Callable[[], object]], finished: Collection[str]
    ) -> None:
        for task, run_task in tasks.items():
            if task not in finished:
                run_task()
                self._mark(task)

    def _mark(self, task: str) -> None:
        if not (self._markers / task).exists():
            (self._markers / task).create()


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ranges: Ranges = LOCKDOWNS,
    run_id: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Reload and profile both paginated sources, replace all eight staged tables, and return their control totals."""
    counts = PagedSource(
        lambda: read_landed(spark, data_dir, "count_pages"), RECORD, "raw_counts"
    )
    sensors = PagedSource(
        lambda: read_landed(spark, data_dir, "sensor_pages"), SENSOR, "raw_sensors"
    )
    refresh = RefreshRun(
        StagingArea(spark, target), counts, sensors, ranges, run_id, partition_by
    )
    refresh.run()
    return refresh.figures()


def refresh_from_endpoints(
    spark: SparkSession,
    counts: Endpoint,
    sensors: Endpoint,
    target: str,
    page_size: int = PAGE_SIZE,
    connections: int = CONNECTIONS,
    retries: Retries = Retries(),
    **options,
) -> DataFrame:
    """Run a full refresh on pages downloaded from the endpoints. Accepts the same ``options`` as ``full_refresh``."""

    def make_fetcher(endpoint: Endpoint) -> Callable[[], DataFrame]:
        return lambda: download(
            spark, endpoint, page_size, connections=connections, retries=retries
        )

    refresh = RefreshRun(
        StagingArea(spark, target),
        PagedSource(make_fetcher(counts), RECORD, "raw_counts"),
        PagedSource(make_fetcher(sensors), SENSOR, "raw_sensors"),
        **options,
    )
    refresh.run()
    return refresh.figures()


def refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ranges: Ranges = LOCKDOWNS,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh from the landed raw tables with a simulated restart, and return each table's control totals.

    The first run stops once both inputs and the day-of-week ranking are staged. The second resumes using only the
    stored markers, as a restarted process would, and stages the other five summaries.
    """
    area = StagingArea(spark, target)
    sources = LandedSource(data_dir, "hourly_readings"), LandedSource(
        data_dir, "sensor_locations"
    )
    ranges = DateRanges(ranges)
    first_run = RefreshRun(area, *sources, ranges, run_id)
    first_run.run(summaries=["top_n_locations_by_day"])
    resumed_run = RefreshRun(area, *sources, ranges, first_run.run_id)
    resumed_run.run()
    return resumed_run.figures()
