"""Sparse term vectors for a chunk of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from footfall.llm.batches import iter_subchunks

VECTOR_SCHEMA = "struct<terms: array<int>, weights: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row and then by term."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def counted(
        cls, num_rows: int, rows: np.ndarray, terms: np.ndarray, num_terms: int
    ) -> "SparseRows":
        """Count the occurrences of each term in each row. Term ids must be less than ``num_terms``."""
        term_bits = max(num_terms - 1, 1).bit_length()
        dtype = np.uint32 if num_rows << term_bits <= 2**32 else np.uint64
        keys, counts = np.unique(
            rows.astype(dtype) << term_bits | terms.astype(dtype), return_counts=True
        )
        return cls(
            num_rows,
            (keys >> term_bits).astype(np.intp),
            (keys & (1 << term_bits) - 1).astype(np.intp),
            counts,
        )

    @classmethod
    def counted_in_pieces(
        cls, count_terms: Callable[[pa.Array], "SparseRows"], texts: pa.Array
    ) -> "SparseRows":
        """Sum ``count_terms`` per text, splitting long texts with ``iter_subchunks``. Terms must not span words."""
        parts = [
            (row_indices, count_terms(subchunk))
            for row_indices, subchunk in iter_subchunks(texts)
        ]
        if len(parts) == 1 and parts[0][1].count == len(texts):
            return parts[0][1]
        keys = np.concatenate(
            [row_indices[part.rows] << 32 | part.terms for row_indices, part in parts]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            inverse, np.concatenate([part.weights for _, part in parts])
        )
        return cls(len(texts), *np.divmod(unique_keys, 1 << 32), counts.astype(np.intp))

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> "SparseRows":
        """Read an Arrow column of type ``VECTOR_SCHEMA``."""
        terms, weights = vectors.flatten()
        rows = np.repeat(np.arange(len(vectors)), terms.value_lengths().to_numpy())
        return cls(
            len(vectors), rows, terms.flatten().to_numpy(), weights.flatten().to_numpy()
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row's terms and weights as a ``VECTOR_SCHEMA`` value."""
        terms = self.terms.astype(np.int32)
        weights = self.weights.astype(np.float32)
        for start, end in pairwise(
            np.searchsorted(self.rows, np.arange(self.count + 1)).tolist()
        ):
            yield terms[start:end], weights[start:end]

    def unit(self, weights: np.ndarray) -> "SparseRows":
        """Return the same entries with the given positive ``weights``, L2-normalizing each non-empty row."""
        norms = np.sqrt(np.bincount(self.rows, weights * weights, self.count))
        return SparseRows(self.count, self.rows, self.terms, weights / norms[self.rows])

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to L2-normalized TF-IDF vectors, using the sublinear term frequency 1 + ln(count)."""
        return self.unit((1 + np.log(self.weights, dtype=np.float32)) * idf[self.terms])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.bincount(self.rows, self.weights * dense[self.terms], self.count)


def compute_idf(document_frequencies: np.ndarray, num_documents: float) -> np.ndarray:
    """Compute smoothed inverse document frequency: 1 for a term in every document, and finite for an unseen term."""
    return 1 + np.log((1 + num_documents) / (1 + document_frequencies))
