import random

import pytest

from footfall.llm.quality import CoTrainingConfig, score_quality
from footfall.llm.queries import quality_scores
from tests.building import collect_tuples
from tests.llm.corpus import (
    roc_auc,
    make_text,
    read_sample_table,
    table,
    with_clashing_columns,
    words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_scores_are_accurate_and_calibrated(spark, corpus_dir):
    scored = quality_scores(spark, corpus_dir).toPandas()
    assert len(scored) == 1000 and scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(read_sample_table(corpus_dir, "labels"))
    assert all(
        roc_auc(held_out[name], held_out.quality) > 0.9
        for name in ("content_score", "metadata_score")
    )
    assert (held_out.keep == held_out.quality).mean() >= 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.04


def test_content_view_learns_unlabelled_vocabulary_from_metadata_pseudo_labels(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(900):
        is_high_quality = doc_id % 2
        is_labelled = doc_id < 400
        text = " ".join(rng.sample(words(60, 2 * is_labelled + is_high_quality), 30))
        rows.append((doc_id, text, "library" if is_high_quality else "spam farm", "en"))
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    labels = table(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA)

    def compute_confident_correct_rate(exchanges: int) -> float:
        scored = (
            score_quality(documents, labels, CoTrainingConfig(exchanges=exchanges))
            .where("doc_id >= 400")
            .toPandas()
        )
        return ((scored.content_score - scored.doc_id % 2).abs() < 0.1).mean()

    assert (
        compute_confident_correct_rate(exchanges=0) < 0.3
        and compute_confident_correct_rate(exchanges=2) > 0.95
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, make_text(40, doc_id) if doc_id % 2 else "buy $$$ " * 20, "a", "en")
        for doc_id in range(60)
    ]
    edge_cases = [
        (100, None, None, None),
        (101, "", None, None),
        (None, "x", "a", "en"),
        (102, make_text(200_000, 1), "b", "en"),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (100, None),
        (None, 1),
        (1, 1),
        (2, 1),
        (999, 0),
    ]
    documents = with_clashing_columns(
        table(spark, rows + edge_cases + rows[:1], DOCUMENTS_SCHEMA)
    )
    scores = collect_tuples(
        score_quality(
            documents,
            table(spark, labels, LABELS_SCHEMA),
            CoTrainingConfig(exchanges=1),
        ),
        "doc_id",
        "score",
    )
    assert (
        len(scores) == 65
        and len(set(scores)) == 64
        and all(0 <= score <= 1 for _, score in scores)
    )
    assert (
        dict(scores)[100] == dict(scores)[101]
        and dict(scores)[0] < 0.5 < dict(scores)[1]
    )


@pytest.mark.parametrize("rows", [[], [(1, "text", "a", "en")]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    scored = score_quality(
        table(spark, rows, DOCUMENTS_SCHEMA),
        table(spark, [], LABELS_SCHEMA),
        CoTrainingConfig(exchanges=1),
    )
    assert collect_tuples(scored, "score", "keep") == [(0.5, True)] * len(rows)
