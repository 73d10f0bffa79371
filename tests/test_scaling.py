"""Verify that jobs limit shuffle volume and task memory on large tables without changing results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, nullif

from footfall.jobs import JOBS
from footfall.operators.associations import correlations, correlations_from_profile
from footfall.operators.profiling import TableProfile
from footfall.operators.sieve import split_by_bloom_filter
from footfall.operators.tallies import aggregate_high_cardinality, tally
from footfall.plans.inputs import read_readings
from footfall.schemas import RECORD, SENSOR
from footfall.session import BROADCAST_ROWS, ROWS_PER_TASK, configured
from footfall.sources.scratch import materialize
from tests.building import make_df, sensor, collect_tuples
from tests.comparing import assert_same_rows
from tests.measuring import measured

ROWS = 40_000


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, configure, broadcast_rows
):
    configure({BROADCAST_ROWS: broadcast_rows})
    df = spark.range(ROWS).selectExpr("nullif(id, 1) AS id")
    keys_df = df.filter("id % 20 = 0 OR id IS NULL")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    assert set(collect_tuples(keys_df)) <= set(collect_tuples(candidates_df))
    assert candidates_df.count() + unmatched_df.count() == ROWS
    assert broadcast_rows == 0 or candidates_df.count() < ROWS / 10


@pytest.fixture(scope="module")
def long_tables(spark, tmp_path_factory) -> str:
    """Write synthetic readings for four sensors, with 1 in 500 duplicated and 1 in 100 updated later."""
    data_dir = tmp_path_factory.mktemp("long")
    hours_df = spark.range(ROWS, numPartitions=2).withColumn(
        "hour", expr("id div 4 % 24")
    )
    readings_df = hours_df.selectExpr(
        "id AS record_id",
        "format_string('%sT%02d:00:00.000', string(date'2020-01-01' + int(id div 96 % 50)), hour) AS date_time",
        "'Monday' AS day",
        "int(hour) AS time",
        "id % 4 AS sensor_id",
        "id % 5 AS hourly_counts",
    ).to(RECORD)
    readings_df.union(readings_df.filter("record_id % 500 = 0")).write.parquet(
        str(data_dir / "hourly_readings.parquet")
    )
    corrected_df = readings_df.filter("record_id % 100 = 1").withColumn(
        "hourly_counts", col("hourly_counts") + 1
    )
    updates_df = corrected_df.selectExpr(
        "record_id AS delivery_id",
        "timestamp_ntz'2022-11-08 00:00:00' AS received_at",
        "*",
    )
    updates_df.write.parquet(str(data_dir / "reading_updates.parquet"))
    make_df(spark, map(sensor, range(4)), SENSOR).write.parquet(
        str(data_dir / "sensor_locations.parquet")
    )
    return str(data_dir)


@pytest.fixture
def long_dir(long_tables, configure) -> str:
    """Return the `long_tables` directory with automatic broadcast joins disabled to simulate large inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return long_tables


def test_dataframe_config_override_does_not_modify_original_session(spark, configure):
    configure({"spark.sql.shuffle.partitions": 3})
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with configured(spark.range(5), config_key, 7) as df:
        assert (spark.conf.get(config_key), df.sparkSession.conf.get(config_key)) == (
            "0",
            "7",
        )
        assert (
            df.count(),
            df.sparkSession.conf.get("spark.sql.shuffle.partitions"),
        ) == (5, "3")


def test_high_cardinality_aggregation_matches_standard_aggregation_across_chunks(
    spark, odd_dir, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr("footfall.operators.chunks.CHUNK_ROWS", 200)
    readings_df = read_readings(spark, odd_dir)
    group_cols = ["sensor_id", "day", "time"]
    assert_same_rows(
        collect_tuples(aggregate_high_cardinality(readings_df, *group_cols)),
        collect_tuples(tally(readings_df, *group_cols)),
    )


def test_upsert_avoids_full_shuffle(spark, long_dir):
    with measured(spark) as metrics:
        assert JOBS["upsert_readings"](spark, long_dir).toArrow().num_rows == ROWS
    assert metrics.shuffled_rows < ROWS / 2


def test_extreme_values_shuffle_only_per_chunk_extremes(spark):
    numbers_df = spark.range(ROWS, numPartitions=3).selectExpr(
        "id % 30000 AS whole", "if(id % 2 = 0, 0d, -0d) AS zero"
    )
    with measured(spark) as metrics:
        extremes = sorted(
            collect_tuples(
                TableProfile(numbers_df).extreme_values(places=2),
                "column_name",
                "value",
                "row_count",
            )
        )
    assert extremes[:4] == [
        ("whole", 0, 2),
        ("whole", 1, 2),
        ("whole", 29_998, 1),
        ("whole", 29_999, 1),
    ]
    assert extremes[4:] == [("zero", 0, ROWS)] * 2
    assert metrics.shuffled_rows < 200


def test_duplicate_detection_does_not_shuffle_rows_with_unique_ids(spark, long_dir):
    profile = TableProfile(
        read_readings(spark, long_dir).withColumn(
            "record_id", nullif("record_id", lit(500))
        )
    )
    with measured(spark) as metrics:
        profile.materialize()
    assert collect_tuples(profile.overview(), "row_count", "duplicate_rows") == [
        (ROWS + ROWS / 500, ROWS / 500)
    ]
    assert metrics.shuffled_rows < 1.5 * ROWS


# Spark allocates memory in 16 MB pages here, so identical workloads may differ by a page or two.
MEMORY_SLACK_MB = 40


@pytest.fixture
def memory_growth(spark, monkeypatch):
    """Return a function measuring task memory growth in MB as a single partition goes from 100k to 1M rows."""
    monkeypatch.setattr("footfall.operators.chunks.CHUNK_ROWS", 50_000)

    def measure_growth_mb(workload) -> float:
        with measured(spark) as small_metrics:
            workload(spark.range(100_000, numPartitions=1))
        with measured(spark) as large_metrics:
            workload(spark.range(1_000_000, numPartitions=1))
        return (large_metrics.task_memory - small_metrics.task_memory) / 1e6

    return measure_growth_mb


def test_common_values_memory_does_not_grow_with_partition_size(memory_growth):
    def check_common_values(ids_df):
        common_df = TableProfile(
            ids_df.selectExpr("if(id = 5, 99999, id) AS id")
        ).common_values(places=2)
        assert sorted(collect_tuples(common_df, "position", "value", "row_count")) == [
            (1, 99_999, 2),
            (2, 0, 1),
        ]

    assert memory_growth(check_common_values) < MEMORY_SLACK_MB


def test_extreme_values_memory_does_not_grow_with_precomputed_counts_partition_size(
    memory_growth,
):
    def check_extreme_values(ids_df):
        profile = TableProfile(ids_df)
        profile.number_counts = ids_df.selectExpr(
            "'id' column_name", "double(id) value", "id integer", "1L row_count"
        )
        assert sorted(collect_tuples(profile.extreme_values(places=1), "value")) == [
            (0,),
            (ids_df.count() - 1,),
        ]

    assert memory_growth(check_extreme_values) < MEMORY_SLACK_MB


def test_hourly_pattern_maintenance_avoids_full_shuffle(spark, long_dir):
    with measured(spark) as metrics:
        assert (
            JOBS["maintain_hourly_pattern"](spark, long_dir).toArrow().num_rows
            == 4 * 24
        )
    assert metrics.shuffled_rows < ROWS / 2


def test_join_to_partitioned_ranks_avoids_full_shuffle_when_broadcastable(
    spark, configure
):
    configure({ROWS_PER_TASK: 500})
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        "id % 1000 AS x", "-(id % 1000 div 500) AS y"
    )
    with measured(spark) as metrics:
        assert correlations(df, ["x", "y"]).first().spearman == pytest.approx(
            -(0.75**0.5), abs=1e-5
        )
    assert metrics.shuffled_rows < ROWS / 2


def test_ids_with_ties_and_nulls_are_ranked_without_join(spark, configure):
    id_expr = "if(id % 97 = 0, NULL, id - int(id % 50 = 1)) AS x"
    df = spark.range(ROWS).selectExpr(
        id_expr,
        "if(id % 7 = 0, NULL, id div 900 + id % 13) AS y",
        "id div 777 % 9 AS z",
    )
    expected = collect_tuples(correlations(df, df.columns))
    configure({ROWS_PER_TASK: 5000, BROADCAST_ROWS: 5000})
    with measured(spark) as metrics:
        assert_same_rows(collect_tuples(correlations(df, df.columns)), expected)
    assert metrics.shuffled_rows < 2.5 * ROWS


def test_incremental_load_audit_avoids_full_shuffle(spark, long_dir):
    with measured(spark) as metrics:
        assert (
            JOBS["audit_incremental_load"](spark, long_dir).toArrow().num_rows
            == ROWS / 100
        )
    assert metrics.shuffled_rows < ROWS / 2


def test_column_summary_memory_does_not_grow_with_partition_size(memory_growth):
    def check_column_summary(ids_df):
        assert collect_tuples(
            TableProfile(ids_df).column_summary(), "distinct_count", "min_value"
        ) == [(ids_df.count(), 0)]

    assert memory_growth(check_column_summary) < MEMORY_SLACK_MB


def test_column_summary_memory_does_not_grow_with_sort_based_shuffle(
    spark, monkeypatch
):
    # This gives the larger table over 200 partitions, at which point Spark buffers each task's entire shuffle output.
    monkeypatch.setattr("footfall.operators.chunks._MOST_TASK_ROWS", 14_500)

    def measure_task_memory_mb(row_count: int) -> float:
        with measured(spark) as metrics:
            summary_df = TableProfile(
                spark.range(-3, row_count - 3, numPartitions=1)
            ).column_summary()
            assert collect_tuples(
                summary_df, "distinct_count", "negative_count", "max_value"
            ) == [(row_count, 3, row_count - 4)]
        return metrics.task_memory / 1e6

    assert (
        measure_task_memory_mb(3_000_000) - measure_task_memory_mb(100_000)
        < MEMORY_SLACK_MB
    )


def test_numeric_value_counts_are_exact_across_chunks_and_shuffle_batches(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr("footfall.operators.chunks.CHUNK_ROWS", 200)
    monkeypatch.setattr("footfall.operators.chunks._PARCEL_ROWS", 7)
    column_exprs = (
        f"{2**63 - 1} - nullif(id % 301, 5) AS whole",
        "nullif(id % 43, 1) / 4 - 3 AS part",
        "int(NULL) AS blank",
    )
    df = spark.range(1500, numPartitions=3).selectExpr(*column_exprs)
    agg_exprs = count("*"), *[count_if(isnull(name)) for name in df.columns]
    counts_df = TableProfile(df).number_counts
    assert counts_df.count() == 300 + 42
    for name, unused_col in {"whole": "value", "part": "integer"}.items():
        column_counts_df = counts_df.filter(col("column_name") == name).drop(
            "column_name", unused_col
        )
        assert sorted(collect_tuples(column_counts_df)) == sorted(
            collect_tuples(df.dropna(subset=name).groupBy(name).agg(*agg_exprs))
        )


def test_imputation_deduplicates_without_full_shuffle(spark, long_tables):
    with measured(spark) as metrics:
        record_ids = collect_tuples(
            JOBS["impute_faulty_counts"](spark, long_tables), "record_id"
        )
    assert len(record_ids) == len(set(record_ids)) > 0
    assert metrics.shuffled_rows < ROWS / 2


def test_outlier_detection_deduplicates_without_full_shuffle(spark, long_tables):
    with measured(spark) as metrics:
        assert JOBS["seasonal_outliers"](spark, long_tables).collect() == []
    assert metrics.shuffled_rows < ROWS / 2


def test_refresh_reuses_aggregates_instead_of_rescanning_large_tables(
    spark, long_tables, configure
):
    configure({ROWS_PER_TASK: ROWS // 4})
    with measured(spark) as metrics:
        row_counts = dict(
            collect_tuples(
                JOBS["refresh_with_restart"](spark, long_tables),
                "table_name",
                "row_count",
            )
        )
    assert row_counts["pedestrian_per_hour"] == ROWS + ROWS / 500
    # Six scans of the readings, five of their value counts and three of the staged fact table.
    assert metrics.read_rows < 15 * ROWS


@pytest.mark.parametrize(
    "ids", ["nullif(if(id % 90 = 1, id - 1, id), 7)", f"{2**63 - 1} - id", "id div 2"]
)
def test_materialized_profile_matches_lazy_profile_for_null_duplicate_and_extreme_ids(
    spark, ids
):
    df = spark.range(400, numPartitions=2).selectExpr(
        f"{ids} AS key", "nullif(id % 7, 3) - 2.5d AS part"
    )
    lazy = TableProfile(df)
    materialized = TableProfile(df)
    materialized.materialize()
    for top_n in (10, 40):
        assert_same_rows(
            collect_tuples(materialized.common_values(top_n)),
            collect_tuples(lazy.common_values(top_n)),
        )
        assert_same_rows(
            collect_tuples(materialized.extreme_values(top_n)),
            collect_tuples(lazy.extreme_values(top_n)),
        )
    assert_same_rows(
        collect_tuples(materialized.column_summary()),
        collect_tuples(lazy.column_summary()),
    )
    assert_same_rows(
        collect_tuples(materialized.overview()), collect_tuples(lazy.overview())
    )
    assert_same_rows(
        collect_tuples(correlations_from_profile(materialized, df.columns)),
        collect_tuples(correlations_from_profile(lazy, df.columns)),
    )
