import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from footfall.llm.queries import nearest_embeddings
from footfall.llm.queries_sql import NEAREST_EMBEDDINGS
from footfall.llm.vector_search import top_k_inner_products
from tests.building import collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_duckdb_query, table, with_clashing_columns


def test_nearest_embeddings_matches_reference_sql(spark, corpus_dir):
    result_df = nearest_embeddings(spark, corpus_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        collect_tuples(result_df), run_duckdb_query(NEAREST_EMBEDDINGS, corpus_dir)
    )


@pytest.mark.parametrize(
    "kind, block_values", [("long", 600), ("long", 1 << 21), ("double", 6000)]
)
def test_top_k_matches_brute_force_with_varying_norms_ties_and_duplicates(
    spark, kind, block_values
):
    rng = np.random.default_rng(6)
    vectors = np.round(
        rng.normal(size=(4500, 6))
        * [9, 5, 3, 1, 1, 1]
        * rng.lognormal(0, 0.7, (4500, 1))
    )
    vectors[::3], vectors[10], vectors[20] = [90, -40, 0, 0, 7, 7], 0, -vectors[21]
    vectors = vectors.astype(int if kind == "long" else float)
    expected = []
    for query_id in range(0, len(vectors), 10):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:4]
            if vec_id != query_id
        ][:3]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    vectors_df = table(
        spark, enumerate(vectors.tolist()), f"vec_id long, vector array<{kind}>"
    )
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 3, block_values=block_values
    )
    assert sorted(collect_tuples(result_df)) == expected


def test_duplicate_vectors_match_lowest_ids_excluding_self(spark):
    duplicates_df = table(
        spark,
        [(vec_id, [3, 4]) for vec_id in range(2000, -1, -1)],
        "vec_id long, vector array<int>",
    )
    result_df = top_k_inner_products(
        duplicates_df.filter("vec_id IN (0, 1, 2000)"), duplicates_df, 2
    )
    assert sorted(collect_tuples(result_df, "query_id", "vec_id")) == [
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 2),
        (2000, 0),
        (2000, 1),
    ]


def test_handles_invalid_duplicate_and_ragged_embeddings(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, math.nan],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [-1.0]),
        (2, []),
        (3, [0.5, 1.0, 9.0]),
        (3, [0.5, 1.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    embeddings_df = with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 3, 256 * 128 - 256), (0, 2, 2, 0), (0, 3, 1, -256 * 256)]
    assert sorted(collect_tuples(nearest_embeddings(spark, str(tmp_path)))) == expected


def test_large_norm_vectors_raise_only_when_top_k_scores_overflow(spark):
    rows = [(0, [3, 1]), (1, [2**40 + 1, 0]), (2, [-(2**40), 0]), (3, [1, 2**40])]
    vectors_df = table(spark, rows, "vec_id long, vector array<long>")
    expected = [
        (0, 1, 1, 3 * 2**40 + 3),
        (0, 2, 3, 2**40 + 3),
        (1, 1, 0, 3 * 2**40 + 3),
        (1, 2, 3, 2**40 + 1),
    ]
    assert (
        sorted(
            collect_tuples(
                top_k_inner_products(vectors_df.filter("vec_id < 2"), vectors_df, 2)
            )
        )
        == expected
    )
    with pytest.raises(PySparkException, match="query 1 and vector 2 does not fit"):
        top_k_inner_products(vectors_df.filter("vec_id < 2"), vectors_df, 3).collect()


def test_raises_on_quantization_overflow(spark, tmp_path):
    embeddings_df = table(
        spark,
        [(0, [1.0, 1.0]), (1, [1e30, 1.0])],
        "vec_id long, embedding array<float>",
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    with pytest.raises(PySparkException, match="vector 1 does not fit"):
        nearest_embeddings(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows_and_self_matches_can_be_included(spark):
    single_df, empty_df = (
        table(spark, rows, "vec_id long, vector array<int>")
        for rows in ([(1, [2])], [])
    )
    assert (
        top_k_inner_products(single_df, empty_df, 2).isEmpty()
        and top_k_inner_products(empty_df, single_df, 2).isEmpty()
    )
    assert collect_tuples(
        top_k_inner_products(single_df, single_df, 2, exclude_own=False)
    ) == [(1, 1, 1, 4)]
