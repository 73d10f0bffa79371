import pickle
import zlib

import numpy as np
import pytest

from footfall.llm.block_max import BlockMaxIndex
from footfall.llm.queries import toxicity_scores
from footfall.llm.sparse import SparseRows
from footfall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.building import collect_tuples
from tests.llm.corpus import (
    roc_auc,
    preserves_clashing_columns,
    make_text,
    read_sample_table,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_block_max_index(dense: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(dense)
    return BlockMaxIndex(
        SparseRows(len(dense), rows, terms, dense[rows, terms]), dense.shape[1]
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_index_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(8)
    dense = rng.integers(1, 5, (2050, 40)) * (rng.random((2050, 40)) < 0.08) / 4
    index = make_block_max_index(dense[50:])
    for query in dense[:50]:
        scores = dense[50:] @ query
        expected_rows = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        rows, actual_scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (
            rows.tolist() == expected_rows.tolist()
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )


def test_index_prunes_blocks_when_similar_rows_are_clustered(monkeypatch):
    dense = np.column_stack([np.repeat(np.eye(100), 64, axis=0), np.full(6400, 0.3)])
    index, scanned = make_block_max_index(dense), []
    original_open = index._open
    monkeypatch.setattr(
        index,
        "_open",
        lambda blocks, *query: scanned.extend(blocks) or original_open(blocks, *query),
    )
    rows, _ = index.nearest(np.array([70, 100]), np.array([1.0, 0.3]), 3)
    assert rows.tolist() == [4480, 4481, 4482] and len(scanned) <= 4


def test_index_size_scales_with_postings_not_terms_times_blocks():
    ids = np.arange(20_000)
    index = BlockMaxIndex(SparseRows(len(ids), ids, ids, np.ones(len(ids))), len(ids))
    assert index.nearest(np.array([19_999]), np.array([1.0]), 3)[0].tolist() == [19_999]
    assert len(pickle.dumps(index)) < 100 * len(ids)


def test_classifies_held_out_documents_using_only_training_examples(spark, corpus_dir):
    scored = toxicity_scores(spark, corpus_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert len(scored) == 1000 and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    labelled = scored.merge(read_sample_table(corpus_dir, "labels"))
    held_out = labelled[labelled.held_out]
    training = labelled[~labelled.held_out]
    assert roc_auc(held_out.score, held_out.toxic) > 0.85
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.6
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03
    cited = {
        (example["example_id"], example["label"])
        for evidence in scored.evidence
        for example in evidence
    }
    assert cited <= set(zip(training.doc_id, training.toxic))


def test_handles_unseen_suffixes_and_edge_case_rows_and_returns_evidence(spark):
    # "grumbl" is a placeholder toxic stem.
    examples = [
        (
            n,
            make_text(30, n)
            + (f" grumbl{'ers'[: n % 4]} grumbling" if n % 3 == 0 else ""),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(90)] + [
        (None, 1),
        (90, None),
        (91, 1),
        (92, 0),
        (0, 1),
        (999, 1),
    ]
    train_df = with_clashing_columns(
        table(spark, [*examples, examples[0], (90, "a"), (91, None), (92, "")])
    )
    model = fit_toxicity(train_df, table(spark, labels, LABELS_SCHEMA))

    toxic_text = f"GRUMBLISH, {make_text(40, 100)} grumblesome"
    texts = [
        None,
        "",
        "?!",
        make_text(40, 101),
        make_text(200_000, 102),
        toxic_text,
        toxic_text,
    ]
    documents_df = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    scored = score_toxicity(
        documents_df.selectExpr("*", "'old' AS score"), model
    ).collect()
    assert [row.score >= 0.7 for row in scored] == [False] * 5 + [True] * 2 and scored[
        -1
    ] == scored[-2]
    assert [row.evidence for row in scored[:3]] == [
        []
    ] * 3 and preserves_clashing_columns(scored)
    nearest = scored[-1].evidence[0]
    assert (
        nearest.example_id % 3 == 0 and nearest.label == 1 and 0.9 < nearest.cosine <= 1
    )
    assert drop_toxic(documents_df, model, 0.7).count() == 5
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_duplicates_of_long_toxic_document_do_not_mask_toxic_terms(spark):
    # "grumbling" and "snarkle" are placeholder toxic terms.
    examples = [(n, make_text(30, n) + " grumbling" * 2 * (n < 20)) for n in range(90)]
    examples += [(n, make_text(2500, 100) + " grumbling") for n in range(100, 300)]
    examples += [(n, make_text(30, n) + " snarkle" * 2) for n in range(300, 320)]
    labels = [(n, int(n < 20 or n >= 100)) for n, _ in examples]
    model = fit_toxicity(table(spark, examples), table(spark, labels, LABELS_SCHEMA))
    documents_df = table(
        spark, [(1, make_text(30, 400) + " snarkle snarkle"), (2, make_text(100, 100))]
    )
    assert collect_tuples(drop_toxic(documents_df, model, 0.7), "doc_id") == [(2,)]


def test_indexes_all_discriminative_terms_without_vocabulary_limit(spark):
    # Each of the 150 synthetic passages represents 20 toxic words.
    passages = [make_text(20, seed) for seed in range(150)]
    examples = [
        (n, f"{passages[n % 150]} {n}" if n < 900 else f"no {n}") for n in range(5000)
    ]
    model = fit_toxicity(
        table(spark, examples),
        table(spark, [(n, int(n < 900)) for n in range(5000)], LABELS_SCHEMA),
    )
    terms = {
        word[:prefix_len]
        for passage in passages
        for word in passage.split()
        for prefix_len in (4, 5, 6, 7)
    }
    # Each toxic example's trailing number is also a term, with a low weight because it occurs only once.
    terms |= {str(n) for n in range(900)}
    assert model.vocabulary.width == len(terms) + 1
    assert drop_toxic(table(spark, enumerate(passages)), model, 0.7).isEmpty()


def test_rare_toxic_term_below_significance_threshold_still_affects_score(spark):
    # "grumbling" and "snarkle" are placeholder toxic terms.
    insults = [" grumbling grumbling"] * 16 + [" snarkle snarkle"] * 4 + [""] * 70
    train_df = table(
        spark, [(n, make_text(30, n) + insult) for n, insult in enumerate(insults)]
    )
    model = fit_toxicity(
        train_df, table(spark, [(n, int(n < 20)) for n in range(90)], LABELS_SCHEMA)
    )
    documents_df = table(
        spark, [(1, make_text(30, 100) + " snarkle snarkle"), (2, make_text(30, 100))]
    )
    toxic, benign = score_toxicity(documents_df, model).collect()
    assert toxic.score >= 0.7 > benign.score and toxic.evidence[0].example_id in range(
        16, 20
    )


def test_ranks_toxic_above_benign_with_small_training_set(spark):
    # "grumbling" is a placeholder toxic term.
    train_df = table(
        spark, [(n, make_text(10, n) + " grumbling" * (n < 3)) for n in range(8)]
    )
    model = fit_toxicity(
        train_df, table(spark, [(n, int(n < 3)) for n in range(8)], LABELS_SCHEMA)
    )
    toxic, benign = score_toxicity(
        table(spark, [(1, "you grumbling fool"), (2, "good morning")]), model
    ).collect()
    assert toxic.score > 0.5 > benign.score


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_tuples(
        score_toxicity(table(spark, [(1, "some text")]), model), "score", "evidence"
    ) == [(0.5, [])]
