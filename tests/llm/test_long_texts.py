"""Tests that processing long texts in chunks preserves results and bounds memory usage."""

import tracemalloc
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import batches, language, quality, simhash, toxicity
from footfall.llm.tokens import hashed_words
from tests.llm.corpus import make_text

VOCABULARY = toxicity.Vocabulary(hashed_words(pa.array(["a ab é"]))[1])
TEXT_PROCESSORS = {
    "words": hashed_words,
    "character n-grams": language._count_ngrams,
    "vocabulary counts": VOCABULARY.counts,
    "quality features": lambda texts: quality._count_view_features(
        texts, pa.array([[1]] * len(texts))
    ),
    "fingerprints of words": partial(simhash._compute_fingerprints, 1),
    "fingerprints of shingles": partial(simhash._compute_fingerprints, 3),
}


@pytest.mark.parametrize("name", TEXT_PROCESSORS)
@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("abBéя7 .\n\t🚶", max_size=40), min_size=1, max_size=4
    ),
    st.integers(1, 12),
)
def test_chunking_preserves_results(name, texts, chunk_bytes):
    texts = pa.array(texts, pa.string())
    expected = list(TEXT_PROCESSORS[name](texts))
    with patch.object(batches, "_CHUNK_BYTES", chunk_bytes):
        np.testing.assert_equal(list(TEXT_PROCESSORS[name](texts)), expected)


@pytest.mark.parametrize("name", TEXT_PROCESSORS)
def test_peak_memory_is_bounded_for_long_text(name):
    texts = pa.array([f"{make_text(5000, 1)}\n" * 100])
    tracemalloc.start()
    try:
        list(TEXT_PROCESSORS[name](texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < (20 if name == "quality features" else 8) * texts.nbytes
