"""Check ranks, running totals and quantiles against brute force, with and without range bucketing of groups."""

import random
from bisect import bisect_right

import numpy as np
import pytest

from footfall.operators import ordering
from footfall.session import ROWS_PER_TASK
from tests.building import collect_tuples

pytestmark = pytest.mark.usefixtures("rows_per_task")


@pytest.fixture(params=[10_000, 7], ids=["whole", "sliced"])
def rows_per_task(request, configure):
    configure({ROWS_PER_TASK: request.param})


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    keys = ["a", "a", "b", None]
    return [
        (rng.choice(keys), rng.choice([0, None, rng.randint(-40, 40)]))
        for _ in range(400)
    ]


def test_dense_rank(spark, rows):
    df = spark.createDataFrame(rows, "key string, value long")
    result = collect_tuples(ordering.with_dense_rank(df, ["key"], "value", len(rows)))
    assert len(result) == len(rows)
    for key, value, rank in result:
        distinct_values = {
            other for group, other in rows if group == key and other is not None
        }
        assert rank == 1 + sum(
            value is None or other > value for other in distinct_values
        )


def test_running_totals_distinguish_ids_beyond_double_precision(spark):
    rows = [(2**62 + offset, offset % 3) for offset in range(0, 5000, 50)]
    totals_df = ordering.with_running_totals(
        spark.createDataFrame(rows, "id long, n long"), [], "id", ["n"], len(rows)
    )
    weights = [weight for _, weight in rows]
    assert sorted(collect_tuples(totals_df)) == [
        (*row, sum(weights[: i + 1]), sum(weights)) for i, row in enumerate(rows)
    ]


def test_exact_quantiles(spark, rows):
    non_null_rows = [row for row in rows if row[1] is not None] + [
        ("single", 5),
        ("two", 1),
        ("two", 4),
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    counts_df = ordering.count_value_frequencies(
        spark.createDataFrame(non_null_rows, "key string, value long"), ["key"], "value"
    )
    result = collect_tuples(
        ordering.exact_quantiles(
            counts_df, ["key"], "value", probabilities, group_rows=81
        )
    )
    assert len(result) == 5
    for key, row_count, *quantiles in result:
        values = [value for group, value in non_null_rows if group == key]
        assert (row_count, quantiles) == (
            len(values),
            pytest.approx(np.quantile(values, list(probabilities.values()))),
        )


def test_range_buckets_match_boundaries(spark):
    boundaries = [1.0, 2.5, 3.0, 7.0, 8.0]
    bucketed_df = ordering.with_range_bucket(spark.range(10), "id", boundaries)
    assert collect_tuples(bucketed_df) == [
        (value, bisect_right(boundaries, value)) for value in range(10)
    ]
