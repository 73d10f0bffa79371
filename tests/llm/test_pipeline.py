from collections import Counter

import corpus_pipeline
from footfall.llm.queries import read_table
from footfall.sources.scratch import materialize
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_text,
    read_sample_table,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_filter_stage_drops_only_expected_rows(spark, tmp_path):
    # "grumbling" is a placeholder for a toxic term, and the benchmark item is synthetic.
    passage = "\n".join(make_text(20, seed) for seed in (201, 202, 203))
    item = make_text(25, 204)
    texts = {
        doc_id: make_text(30, doc_id) + " grumbling" * 2 * (doc_id < 20)
        for doc_id in range(60)
    }
    texts |= {
        100: passage,
        101: f"{make_text(30, 101)}\n{passage}",
        102: passage,
        103: texts[30].upper(),
    }
    texts |= {
        104: f"{make_text(50_000, 104)} {item}",
        105: None,
        106: "",
        None: make_text(30, 107),
    }
    rows = [
        (doc_id, text, None, text and f"s{len(text) % 2}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": with_clashing_columns(
            table(spark, rows + rows[40:41], DOCUMENTS_SCHEMA)
        ),
        "labels": table(
            spark,
            [(doc_id, int(doc_id < 20)) for doc_id in range(2, 58)],
            "doc_id long, toxic int",
        ),
        "benchmark": table(spark, [(1, item)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs = read_table(spark, str(tmp_path), "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [range(20), [102], [40, 103, 106], [104]], strict=True
    ):
        filtered = materialize(stage(spark, docs, str(tmp_path)))
        before, after = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (docs, filtered)
        )
        assert (before - after, after - before, filtered.dtypes) == (
            Counter(dropped_ids),
            Counter(),
            docs.dtypes,
        ), name
        docs = filtered
    deduplicated_doc = docs.where("doc_id = 101").first()
    assert (deduplicated_doc.text, deduplicated_doc.n_chars) == (
        make_text(30, 101),
        len(make_text(30, 101)),
    )

    mixed = mix_stage(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in mixed} <= set(after) and preserves_clashing_columns(
        mixed
    )


def test_each_stage_handles_empty_input(spark, sample_dir):
    empty_df = materialize(table(spark, [], DOCUMENTS_SCHEMA))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, empty_df, sample_dir)
        assert result.collect() == [] and result.dtypes[:5] == empty_df.dtypes, name


def test_pipeline_deduplicates_and_decontaminates_sample_corpus(spark, sample_dir):
    mixed = corpus_pipeline.run(spark, sample_dir).toPandas()
    first_copies = mixed[mixed["copy"] == 1]
    assert (
        len(first_copies) > 80
        and first_copies.text.is_unique
        and mixed["copy"].max() <= 3
    )
    assert not any(
        item in text
        for item in read_sample_table(sample_dir, "benchmark").text
        for text in first_copies.text
    )
