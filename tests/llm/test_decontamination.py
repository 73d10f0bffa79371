import random

from pyspark.sql.functions import udf

from footfall.llm.decontamination import (
    ContainmentSearchConfig,
    drop_contaminated,
    find_contamination,
)
from footfall.llm.queries import benchmark_leaks
from footfall.llm.queries_sql import BENCHMARK_LEAKS
from tests.building import collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    run_duckdb_query,
    preserves_clashing_columns,
    make_text,
    table,
    with_clashing_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(BENCHMARK_LEAKS, corpus_dir)
    assert expected
    assert_same_rows(collect_tuples(benchmark_leaks(spark, corpus_dir)), expected)


def test_detects_items_of_any_size_at_threshold_but_not_below(spark):
    rng = random.Random(5)
    items = []
    documents = []
    expected = []
    for i in range(150):
        shingle_count = 5 * rng.choice([1, 2, 3, 8, 40])
        padding = rng.choice([0, 30, 500, 4000])
        item_words = words(shingle_count + 4, i)
        shared_count = shingle_count * 4 // 5
        items.append((i, " ".join(item_words)))
        documents.append(
            (i, " ".join([*words(padding, -i - 1000), *item_words[: shared_count + 4]]))
        )
        documents.append((-1, " ".join(item_words[: shared_count + 3])))
        expected.append((i, i, shared_count, shingle_count, 0.8))
    assert (
        sorted(
            collect_tuples(
                find_contamination(
                    table(spark, documents), table(spark, items, ITEMS_SCHEMA)
                )
            )
        )
        == expected
    )


def test_splitting_benchmark_into_blocks_preserves_results(spark):
    items = [(i, make_text(20, i)) for i in range(9)]
    documents = table(spark, [*items[::2], (99, make_text(50, 99))])
    config = ContainmentSearchConfig(block_bytes=700)
    matches = find_contamination(documents, table(spark, items, ITEMS_SCHEMA), config)
    assert sorted(collect_tuples(matches, "doc_id", "item_id")) == [
        (i, i) for i in range(0, 9, 2)
    ]
    assert collect_tuples(
        drop_contaminated(documents, table(spark, items, ITEMS_SCHEMA), config),
        "doc_id",
    ) == [(99,)]


def test_scans_corpus_once_with_large_benchmark_and_many_duplicates(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    items = [(i, f"{make_text(8, 99)} {make_text(20, i)}") for i in range(9)]
    rows = [*items, *[(i, items[0][1]) for i in range(9, 600)]]
    documents = table(spark, rows).withColumn("text", count_reads_udf("text"))
    matches = find_contamination(
        documents,
        table(spark, items, ITEMS_SCHEMA),
        ContainmentSearchConfig(block_bytes=700),
    )
    assert sorted(collect_tuples(matches)) == [
        (i, i if i < 9 else 0, 24, 24, 1.0) for i in range(600)
    ]
    assert rows_read.value == len(rows)


def test_handles_edge_case_rows(spark):
    # The benchmark questions are synthetic.
    question = "What is the capital of the île, then?"
    items = [(1, question), (1, question), (2, None), (3, "?!"), (None, "Two words")]
    benchmark = with_clashing_columns(table(spark, items, ITEMS_SCHEMA))
    long_text = f"{make_text(200_000, 1)} WHAT IS THE\n“capital” of the ÎLE then"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "just two, words"),
        (4, question),
        (4, question),
        (5, "words two"),
    ]
    documents = with_clashing_columns(table(spark, rows))
    matches = collect_tuples(
        find_contamination(documents, benchmark), "doc_id", "item_id", "containment"
    )
    assert_same_rows(
        matches, [(3, 1, 1.0), (None, None, 1.0), (4, 1, 1.0), (4, 1, 1.0)]
    )
    clean_rows = drop_contaminated(documents, benchmark).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        1,
        2,
        5,
    ] and preserves_clashing_columns(clean_rows)
    assert find_contamination(table(spark, []), benchmark).isEmpty()
    assert drop_contaminated(documents, table(spark, [], ITEMS_SCHEMA)).count() == len(
        rows
    )
