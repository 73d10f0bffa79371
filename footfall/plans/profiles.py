"""Data profiling of the two raw tables before cleansing. Data quality findings never fail a job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.functions.arithmetic import total
from footfall.functions.dates import MONTH_NAMES
from footfall.functions.text import to_format_pattern
from footfall.operators import associations, binning
from footfall.operators.joins import union_labelled
from footfall.operators.profiling import (
    TableProfile,
    approximate_distinct_counts,
    compute_drift,
    findings,
    numeric_columns,
)
from footfall.plans.inputs import read_readings
from footfall.session import run_concurrently
from footfall.sources.landed import read_landed
from footfall.sources.staging import StagingArea

RAW_TABLES = ["hourly_readings", "sensor_locations"]

CATEGORY_COLUMNS = {
    "hourly_readings": ["day", "month", "sensor_name"],
    "sensor_locations": ["direction_1", "direction_2", "status"],
}

REPORT_FOLDERS = {
    "hourly_readings": "counts_report",
    "sensor_locations": "sensors_report",
}

# These columns take new values with every delivery, so only their format is expected to stay stable.
MOVING_COLUMNS = ["record_id", "date_time", "year", "mdate"]

# Control totals for a stored report: each section's table and the metric column to sum.
_ACCOUNTS = {
    "overview": ("overview", "row_count"),
    "columns": ("columns", "distinct_count"),
    "histograms": ("histograms", "row_count"),
    "common_values": ("common_values", "row_count"),
    "extreme_values": ("extreme_values", "row_count"),
    "categories": ("category_counts", "row_count"),
    "missing_patterns": ("missing_patterns", "row_count"),
    "missing_dendrogram": ("missing_dendrogram", "differing_rows"),
    "interactions": ("interactions", "row_count"),
    "pearson": ("correlations", "pearson"),
    "spearman": ("correlations", "spearman"),
}


def write_report(df: DataFrame, report_area: StagingArea) -> dict[str, DataFrame]:
    """Write a DataFrame's full profile to a report directory, one table per section, and return the stored sections.

    The input is scanned five times: for numeric columns, string columns, row statistics, interactions and correlations.
    The last two sections require at least two numeric columns.
    """
    profile = TableProfile(df)
    profile.materialize()
    bounds = binning.bounds_from_profile(profile)
    builders: dict[str, Callable[[], DataFrame]] = {}
    if len(profile.numeric) > 1:
        builders["correlations"] = lambda: associations.correlations_from_profile(
            profile, sorted(profile.numeric)
        )
        builders["interactions"] = lambda: binning.interactions(
            df, sorted(profile.numeric), bounds=bounds
        )
    builders |= {
        "overview": profile.overview,
        "columns": profile.column_summary,
        "histograms": lambda: binning.histograms_from_profile(profile),
        "common_values": profile.common_values,
        "extreme_values": profile.extreme_values,
        "category_counts": profile.category_counts,
        "special_characters": profile.special_characters,
        "missing_patterns": profile.missing_patterns,
        "missing_dendrogram": profile.missing_dendrogram,
    }
    written = run_concurrently(
        report_area.spark,
        lambda name: report_area.write(name, builders[name](), "replace"),
        builders,
    )
    sections = dict(zip(builders, written))
    sections["findings"] = report_area.write(
        "findings",
        findings(sections["columns"], sections["special_characters"]),
        "replace",
    )
    return sections


def publish_quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the full data quality report for both raw tables and return each section's entry count and total."""
    staging = StagingArea(spark, target)

    def publish(table: str) -> DataFrame:
        sections = write_report(
            read_landed(spark, data_dir, table), staging.inner(REPORT_FOLDERS[table])
        )
        summaries = {
            name: _summarize_section(sections[section], F.abs(metric))
            for name, (section, metric) in _ACCOUNTS.items()
        }
        return union_labelled("section", summaries)

    return union_labelled(
        "table_name",
        dict(zip(RAW_TABLES, run_concurrently(spark, publish, RAW_TABLES))),
    )


def profile_counts_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the data quality report for the raw hourly counts to ``counts_report`` and return its column summary."""
    return write_report(
        read_readings(spark, data_dir),
        StagingArea(spark, target).inner("counts_report"),
    )["columns"]


def profile_sensors_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the data quality report for the raw sensor table to ``sensors_report`` and return its column summary."""
    sensors = read_landed(spark, data_dir, "sensor_locations")
    return write_report(sensors, StagingArea(spark, target).inner("sensors_report"))[
        "columns"
    ]


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, missing cells and duplicate rows of each raw table."""
    return _profile_raw_tables(spark, data_dir, lambda df: TableProfile(df).overview())


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column."""
    return _profile_raw_tables(spark, data_dir, binning.histograms)


def profile_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of each numeric column to expose defaults and error codes."""
    return _profile_raw_tables(
        spark, data_dir, lambda df: TableProfile(df).common_values()
    )


def profile_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five lowest and five highest values of each numeric column, with their frequencies."""
    return _profile_raw_tables(
        spark, data_dir, lambda df: TableProfile(df).extreme_values()
    )


def profile_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each string column."""
    return _profile_raw_tables(
        spark, data_dir, lambda df: TableProfile(df).category_counts()
    )


def profile_special_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns for line breaks, other control characters, padding and non-ASCII characters."""
    return _profile_raw_tables(
        spark, data_dir, lambda df: TableProfile(df).special_characters()
    )


def profile_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data quality findings by column: missing, negative or constant values and unexpected characters."""

    def compute_findings(df: DataFrame) -> DataFrame:
        profile = TableProfile(df)
        return findings(profile.column_summary(), profile.special_characters())

    return _profile_raw_tables(spark, data_dir, compute_findings)


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of columns with missing values."""
    return _profile_raw_tables(
        spark, data_dir, lambda df: TableProfile(df).missing_patterns()
    )


def profile_missing_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchically cluster the columns of each raw table by their missing-value patterns."""
    return _profile_raw_tables(
        spark, data_dir, lambda df: TableProfile(df).missing_dendrogram()
    )


def profile_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20 by 20 joint histogram for each pair of numeric columns in the hourly counts."""
    readings = read_readings(spark, data_dir)
    return binning.interactions(readings, sorted(numeric_columns(readings)))


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of numeric columns in the hourly counts."""
    readings = read_readings(spark, data_dir)
    return associations.correlations(readings, sorted(numeric_columns(readings)))


def profile_category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramér's V between the categorical columns of each raw table."""

    def compute_associations(table: str) -> DataFrame:
        return associations.compute_categorical_associations(
            read_landed(spark, data_dir, table), CATEGORY_COLUMNS[table]
        )

    return union_labelled(
        "table_name",
        dict(
            zip(RAW_TABLES, run_concurrently(spark, compute_associations, RAW_TABLES))
        ),
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the full load and later deliveries, before they are merged.

    Ids and dates are compared by format and months by spelling: all twelve valid month names count as one value.
    """
    normalized_columns = {name: to_format_pattern(name) for name in MOVING_COLUMNS}
    normalized_columns["month"] = when(
        col("month").isin(*MONTH_NAMES), MONTH_NAMES[0]
    ).otherwise(col("month"))
    return compute_drift(
        read_readings(spark, data_dir),
        read_landed(spark, data_dir, "reading_updates"),
        normalized_columns,
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the hourly counts, for quick profiling of very large loads."""
    return approximate_distinct_counts(read_readings(spark, data_dir))


def _summarize_section(section: DataFrame, metric: Column) -> DataFrame:
    return section.agg(
        count(metric).alias("entries"), total(metric.cast("double")).alias("total")
    )


def _profile_raw_tables(
    spark: SparkSession, data_dir: str, section: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_labelled(
        "table_name",
        {table: section(read_landed(spark, data_dir, table)) for table in RAW_TABLES},
    )
