import random
import re

import pytest

from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.queries import deduplicated_lines
from footfall.llm.queries_sql import DEDUPLICATED_LINES
from footfall.session import BROADCAST_ROWS
from tests.building import collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    run_duckdb_query,
    preserves_clashing_columns,
    table,
    with_clashing_columns,
)


def deduplicate_brute_force(texts: list[str], window_size: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def test_sample_corpus_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, capsys
):
    result = deduplicated_lines(spark, corpus_dir)
    rows = collect_tuples(result, "doc_id", "text", "removed_lines")
    assert_same_rows(rows, run_duckdb_query(DEDUPLICATED_LINES, corpus_dir))
    assert any(removed for *_, removed in rows)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("width, broadcast_rows", [(3, 0), (1, 1000)])
def test_random_overlaps_match_brute_force_with_shuffle_or_broadcast_join(
    spark, configure, width, broadcast_rows
):
    configure({BROADCAST_ROWS: broadcast_rows})
    rng = random.Random(1)
    lines = ["a", "b", " b\r", "ab", "c", "d", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(80)]
    result = remove_repeated_lines(table(spark, enumerate(texts)), width)
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(
        enumerate(deduplicate_brute_force(texts, width))
    )


def test_overlapping_windows_merge_into_spans(spark):
    documents = table(
        spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"), (3, "ab\nc\nd")]
    )
    assert sorted(collect_tuples(remove_repeated_lines(documents))) == [
        (1, "a\nb\nc\nd", [], 0),
        (2, "x\ny", [(1, 6), (7, 10)], 8),
        (3, "ab\nc\nd", [], 0),
    ]


def test_handles_edge_case_rows(spark):
    passage = "a\nb\nc"
    long_text = "\n".join(map(str, range(40_000)))
    rows = [
        (None, passage),
        (5, passage),
        (5, passage),
        (6, None),
        (7, ""),
        (8, "z\n" * 40_000),
        (9, long_text),
    ]
    documents = with_clashing_columns(table(spark, [*rows, (10, f"own\n{long_text}")]))
    result = remove_repeated_lines(
        documents.selectExpr("*", "'old' AS removed_lines")
    ).collect()
    expected = [
        (None, "", 3),
        (5, passage, 0),
        (5, passage, 0),
        (6, None, 0),
        (7, "", 0),
        (8, "z\n", 39_999),
    ]
    expected += [(9, long_text, 0), (10, "own", 40_000)]
    assert_same_rows(
        [(row.doc_id, row.text, row.removed_lines) for row in result], expected
    )
    assert preserves_clashing_columns(result)
    assert remove_repeated_lines(table(spark, [])).isEmpty()
