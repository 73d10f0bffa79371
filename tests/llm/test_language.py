import zlib

import numpy as np

from footfall.llm.language import fit_languages, identify_languages
from footfall.llm.queries import document_languages
from tests.building import collect_tuples
from tests.llm.corpus import (
    preserves_clashing_columns,
    read_sample_table,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "the weather is nice and the children are playing in the garden"),
    ("en", "there is nothing in the house that they would rather have"),
    ("de", "das Wetter ist schön und die Kinder spielen im Garten"),
    ("de", "es gibt nichts in dem Haus, das sie lieber hätten"),
    ("sr", "vreme je lepo i deca se igraju u bašti"),
    ("sr", "време је лепо и деца се играју у башти"),
    ("xx", "12 34"),
    ("xx", None),
    (None, "zzz"),
]


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    result = (
        document_languages(spark, corpus_dir)
        .toPandas()
        .merge(read_sample_table(corpus_dir, "documents"), how="outer")
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert held_out.rejected.mean() < 0.05 and result.score.between(0, 1).all()


def test_fits_one_centroid_per_script_regardless_of_partitioning(spark):
    documents = table(spark, TRAINING_ROWS * 3, LABELLED_SCHEMA)
    model, refitted = (
        fit_languages(df, centroids_per_language=2)
        for df in (documents, documents.repartition(5))
    )
    assert model.languages == ["de", "de", "en", "en", "sr", "sr"] and np.array_equal(
        model.centroids, refitted.centroids
    )
    predictions = identify_languages(
        table(spark, TRAINING_ROWS[4:6], LABELLED_SCHEMA), model
    ).collect()
    assert [(row.language, round(row.similarity, 4)) for row in predictions] == [
        ("sr", 1.0)
    ] * 2


def test_handles_edge_case_rows_and_unknown_language(spark):
    model = fit_languages(
        with_clashing_columns(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    )
    texts = [
        None,
        "",
        "42 ?! ́",
        "καλημέρα κόσμε the",
        "DIE KINDER SPIELEN IM GARTEN " * 50_000,
    ]
    documents = with_clashing_columns(
        table(spark, [(None, text) for text in texts * 2])
    )
    predictions = identify_languages(
        documents.selectExpr("*", "7 AS language"), model
    ).collect()
    expected = [("und", "und", True)] * 3 + [("und", "en", True), ("de", "de", False)]
    assert [
        (row.language, row.nearest_language, row.rejected) for row in predictions
    ] == expected * 2
    assert [row.similarity for row in predictions[:3]] == [
        0,
        0,
        0,
    ] and preserves_clashing_columns(predictions)
    assert identify_languages(table(spark, []), model).isEmpty()


def test_model_without_training_rows_predicts_undetermined(spark):
    predictions = identify_languages(
        table(spark, [(1, "some text")]),
        fit_languages(table(spark, [], LABELLED_SCHEMA)),
    )
    assert collect_tuples(
        predictions, "language", "nearest_language", "similarity"
    ) == [("und", "und", 0.0)]
