import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col

from footfall.llm.columns import word_count
from footfall.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from footfall.llm.queries import source_mix
from footfall.session import ROWS_PER_TASK
from tests.building import collect_tuples
from tests.llm.corpus import (
    preserves_clashing_columns,
    read_sample_table,
    table,
    with_clashing_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, max_repeats: float = 3
) -> dict:
    """Compute per-source targets by iteratively redistributing the excess from capped sources."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_systematic_sample(plan: pd.DataFrame) -> None:
    for _, rows in plan.groupby("source"):
        rate = rows.target.iloc[0] / rows.source_size.iloc[0]
        assert ((rows.copies - rate).abs() < 1).all() and abs(
            rows.copies.sum() - rate * len(rows)
        ) < 1
        assert (
            abs((rows.copies * rows["size"]).sum() - rows.target.iloc[0])
            < rows["size"].max()
        )


def test_sample_corpus_mix_meets_source_targets(spark, corpus_dir):
    plan = (
        source_mix(spark, corpus_dir)
        .toPandas()
        .merge(read_sample_table(corpus_dir, "documents"), how="outer")
    )
    assert list(plan["size"]) == [len(text.encode().split()) for text in plan.text]
    sizes = plan.groupby("source")["size"].sum().to_dict()
    targets = compute_expected_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    )
    assert list(plan.target) == pytest.approx(list(plan.source.map(targets)))
    assert (plan.source_size == plan.source.map(sizes)).all() and (
        plan.taken == plan.copies * plan["size"]
    ).all()
    assert_systematic_sample(plan)


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_weights_and_capped_targets_for_any_number_of_sources(
    spark, configure, rows_per_task
):
    configure({ROWS_PER_TASK: rows_per_task})
    rng = random.Random(9)
    names = sorted(["", "Z", "é", "￮", "\U0001f6b6", *(f"s{n}" for n in range(40))])
    sizes = {
        source: rng.choice([0, 1, 30, 900, 900, 20_000]) for source in [*names, None]
    }
    expected_weights = {source: 1 + i % 3 for i, source in enumerate(sizes)}
    sources = table(spark, sizes.items(), "source string, source_size long")
    weights = assign_cyclic_weights(sources)
    assert dict(collect_tuples(weights)) == expected_weights
    targets = compute_source_targets(sources, weights, share=1.0, max_repeats=3.0)
    assert dict(collect_tuples(targets, "source", "target")) == pytest.approx(
        compute_expected_targets(sizes, expected_weights)
    )


def test_sampling_with_many_equal_sizes_is_exact_and_independent_of_partitioning(spark):
    weights = table(spark, [("hot", 1.0), ("cold", 1.0)], WEIGHTS_SCHEMA)

    def build_plan(partitions: int, seed: int) -> pd.DataFrame:
        columns = (
            "id AS doc_id",
            "if(id % 4 > 0, 'hot', 'cold') AS source",
            "if(id % 2 = 1, 50, id % 97) AS words",
        )
        documents = spark.range(9000, numPartitions=partitions).selectExpr(*columns)
        return (
            plan_mix(documents, weights, col("words"), seed=seed)
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )

    plan = build_plan(partitions=1, seed=0)
    assert_systematic_sample(plan)
    assert plan.equals(build_plan(partitions=7, seed=0)) and not plan.equals(
        build_plan(partitions=1, seed=1)
    )


def test_handles_edge_case_rows(spark):
    schema = "doc_id long, source string, text string"
    rows = [
        (1, "long", "w " * 500_000),
        (None, None, "a b"),
        (2, None, "a"),
        (2, None, "a"),
        (3, None, None),
    ]
    rows += [(4, "wordless", ""), (5, "unweighted", "a")]
    weights = table(
        spark,
        [("long", 0.0), (None, 1.0), ("wordless", 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed = mix_sources(
        with_clashing_columns(table(spark, rows, schema)), weights, word_count("text")
    ).collect()
    assert Counter(row.doc_id for row in mixed) == {
        None: 3,
        2: 6,
        3: 3,
    } and preserves_clashing_columns(mixed)
    assert Counter(row["copy"] for row in mixed) == {1: 4, 2: 4, 3: 4}
    empty_df = table(spark, [], schema)
    assert plan_mix(
        empty_df, assign_cyclic_weights(empty_df), word_count("text")
    ).isEmpty()
