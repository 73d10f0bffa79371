import csv
import io
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from footfall.functions import dates
from footfall.functions.arithmetic import correlation
from footfall.functions.geo import distance_m
from footfall.functions.literals import lookup_by_dense_key
from footfall.functions.text import clean_location
from tests.building import collect_tuples


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    assert (
        dict(collect_tuples(input_df.select("value", column_fn(col("value"))))) == cases
    )


def test_leading_date_parses_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29T00",
        "2021-3-4T00:00",
        "2021-03-4 ",
        " 2021-03-04",
        "0000-01-01",
        "٢٠٢١-03-04",
        "",
        None,
    ]
    valid = {
        "2020-02-29T08:00:00.000": date(2020, 2, 29),
        "2021-03-045": date(2021, 3, 4),
    }
    assert_maps(spark, dates.leading_date, valid | dict.fromkeys(invalid))


def test_hour_timestamp_round_trip_preserves_hour_in_dst_gap(spark):
    def round_trip(text):
        hour = dates.parse_hour_timestamp(text)
        return dates.from_epoch_hour(dates.to_epoch_hour(to_date(hour), F.hour(hour)))

    invalid = [
        "2020-10-04T24:00:00.000",
        "2020-10-04T02:30:00.000",
        "2020-10-04T02:00:00.000\n",
        "2020-10-04 02:00",
    ]
    valid = {
        "2020-10-04T02:00:00.000": datetime(2020, 10, 4, 2),
        "1969-12-31T23:00:00.000": datetime(1969, 12, 31, 23),
    }
    assert_maps(spark, round_trip, valid | dict.fromkeys(invalid))


def test_date_keys(spark):
    keys = {
        "2021-03-04T17:00:00.000": "20210304",
        "04/03/2021 17:00": "04/03/2021",
        "1-2": "12",
        None: None,
    }
    assert_maps(spark, dates.date_key, keys)
    assert_maps(
        spark,
        dates.date_from_key,
        {"20200229": date(2020, 2, 29), "20220631": None, "202002290": None},
    )


def test_day_type_matches_full_day_names_case_sensitively(spark):
    cases = {
        "Saturday": "Weekend",
        "Sunday ": "Weekend",
        "sunday": "Weekday",
        "SUN": "Weekday",
        None: None,
    }
    assert_maps(spark, dates.day_type, cases)


def test_clean_location_drops_five_code_points(spark):
    assert_maps(
        spark,
        clean_location,
        {"\n,  \n(1, 2)": "(1, 2)", "\U0001f6b6bcdef": "f", "abc": "", None: None},
    )


def test_correlation_with_constant_is_null_regardless_of_partitioning(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "int(sqrt(id % 10000)) AS key", "255 AS x", "id AS y"
    )
    per_key_df = df.groupBy("key").agg(
        correlation("x", "y").alias("one_way"), correlation("y", "x").alias("other_way")
    )
    assert set(collect_tuples(per_key_df, "one_way", "other_way")) == {(None, None)}


def test_dense_key_lookup_returns_zero_for_unknown_keys(spark):
    cases = {4: 0.0, 5: 1.5, 6: 0.0, 7: -2.0, 8: 0.0}
    assert_maps(
        spark, lambda key: lookup_by_dense_key({5: 1.5, 7: -2.0}, key), cases, "int"
    )


def test_distance_of_one_degree_is_the_same_across_the_date_line(spark):
    meridian = distance_m(*map(lit, (10, 20, 11, 20)))
    equator = distance_m(*map(lit, (0, 179.5, 0, -179.5)))
    assert collect_tuples(spark.range(1).select(meridian, equator))[0] == pytest.approx(
        (111_194.93, 111_194.93)
    )
