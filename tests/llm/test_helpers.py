"""Tests for tokenization, batching, calibration, label sampling and salted joins."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from footfall.llm.batches import as_strings, chunks, make_text_udf
from footfall.llm.fitting import Calibration, sample_labels, sigmoid
from footfall.llm.skew import salted_join
from footfall.llm.tokens import CharacterBatch
from tests.building import collect_tuples
from tests.llm.corpus import table


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abBéÉя7 .\n🚶", max_size=30), min_size=1, max_size=5)
)
def test_word_hashes_are_position_independent_and_collision_free(texts):
    def hash_words(batch_texts: list) -> list[tuple[int, int]]:
        batch = CharacterBatch(pa.array(batch_texts, pa.string()))
        spans = batch.words()
        return list(
            zip(spans.texts.tolist(), batch.hashes(spans.starts, spans.ends).tolist())
        )

    tokenized = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    expected = [(i, word) for i, tokens in enumerate(tokenized) for word in tokens]
    assert hash_words(texts) == [(i, hash_words([word])[0][1]) for i, word in expected]
    assert len({word_hash for _, word_hash in hash_words(texts)}) == len(
        {word for _, word in expected}
    )


def test_chunks_cover_every_row_once_and_invalid_utf8_is_replaced():
    texts = pa.array(["x" * 100_000] * 5 + [None, "y" * 900_000, ""])
    slices = list(chunks(texts))
    assert len(slices) > 2 and [
        row for chunk in slices for row in range(8)[chunk]
    ] == list(range(8))
    # Deliberately corrupt input: the middle byte is invalid UTF-8.
    assert as_strings(pa.array([b"a\xffb"]).view(pa.string())) == ["a�b"]


def test_arrow_batches_are_small_unless_overridden_by_session_config(spark, configure):
    def get_max_batch_bytes() -> int:
        batch_bytes_udf = make_text_udf(
            lambda texts: [texts.get_total_buffer_size()] * len(texts), "long"
        )
        df = spark.range(300, numPartitions=1).selectExpr(
            "lpad(id, 100000, 'x') AS text"
        )
        return (
            df.select(batch_bytes_udf("text").alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: "16m"})
    assert get_max_batch_bytes() > 15 << 20
    spark.conf.unset(config_key)
    assert get_max_batch_bytes() < 5 << 20


def test_calibration_recovers_known_curve_and_is_regularized_on_small_samples():
    rng = np.random.default_rng(0)
    scores = rng.normal(5, 2, 20_000)
    labels = (rng.random(len(scores)) < sigmoid(1.5 * scores - 9)).astype(int)
    assert Calibration.fit(scores, labels) == pytest.approx((1.5, -9), rel=0.05)
    assert Calibration.fit(-scores, labels).probability(0.0) == pytest.approx(
        labels.mean(), abs=1e-3
    )
    small_sample = np.array([0, 1])
    assert Calibration.fit(small_sample, small_sample).probability(
        small_sample
    ) == pytest.approx([1 / 3, 2 / 3])
    assert Calibration.fit(small_sample[:0], small_sample[:0]).probability(7.0) == 0.5


def test_label_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    dirty_labels = table(
        spark,
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 2), (4, 1), (4, 1)],
        "doc_id long, toxic int",
    )
    assert collect_tuples(sample_labels(dirty_labels, "toxic", 10)) == [(4, 1)]
    label_dfs = [
        spark.range(5000, numPartitions=n).selectExpr("id AS doc_id", "id % 2 AS toxic")
        for n in (1, 5)
    ]
    first_sample, second_sample = (
        sorted(collect_tuples(sample_labels(df, "toxic", 100))) for df in label_dfs
    )
    assert first_sample == second_sample and len(first_sample) == 100


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark, configure):
    shuffle_join_config = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    configure(shuffle_join_config | {"spark.sql.shuffle.partitions": 24})
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    groups = skewed_df.groupBy("key").agg(
        count("*").alias("members"), F.min("id").alias("first")
    )
    joined = salted_join(skewed_df, groups, ["key"], ["id"])
    counts = collect_tuples(
        joined.groupBy(spark_partition_id()).agg(
            count("*"), count_if(col("first") == 0)
        )
    )
    assert (
        sum(num_rows for _, num_rows, _ in counts) == 60_000
        and sum(hot_rows for *_, hot_rows in counts) == 20_000
    )
    assert max(num_rows for _, num_rows, _ in counts) < 2 * 60_000 / 24
