"""Exact nearest neighbours of sparse non-negative vectors using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from footfall.llm.batches import ranges
from footfall.llm.sparse import SparseRows

_BLOCK_ROWS = 64
_INITIAL_BLOCKS = 4
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of consecutive rows and stores each block's maximum weight.

    The maxima give an upper bound on the score of any row in a block, so most blocks can be pruned. Bounds are tightest
    when similar rows are adjacent. Only non-empty *cells*, or (term, block) pairs, are stored, so the index size scales
    with the number of postings rather than the vocabulary size.
    """

    def __init__(self, vectors: SparseRows, num_terms: int):
        self._block_count = max(-(-vectors.count // _BLOCK_ROWS), 1)
        cells = (
            vectors.terms.astype(np.int64) * self._block_count
            + vectors.rows // _BLOCK_ROWS
        )
        order = np.argsort(cells, kind="stable")
        self._slots = (vectors.rows[order] % _BLOCK_ROWS).astype(np.uint8)
        self._weights = vectors.weights[order].astype(np.float32)
        self._cells, starts = np.unique(cells[order], return_index=True)
        self._starts = np.append(starts, len(cells))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._blocks = (self._cells % self._block_count).astype(np.int32)
        self._first_cells = np.searchsorted(
            self._cells, np.arange(num_terms + 1) * self._block_count
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows with the highest positive inner product, and their scores.

        Ties are broken by lowest row index. Blocks are scored in descending order of upper bound, doubling the batch
        size each iteration, until no remaining block can reach the k-th best score.
        """
        terms = terms.astype(np.int64)
        weights = weights.astype(np.float64)
        starts = self._first_cells[terms]
        lengths = self._first_cells[terms + 1] - starts
        cells = ranges(starts, lengths)
        upper_bounds = np.bincount(
            self._blocks[cells], weights.repeat(lengths) * self._maxima[cells]
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.intp)
        scores = np.empty(0)
        min_score = 0.0
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            batch_rows, batch_scores = self._open(
                pending_blocks[:batch_size], terms, weights, min_score
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            min_score = scores[-1] if len(top_k) == k else 0.0
            pending_blocks = pending_blocks[
                upper_bounds[pending_blocks] + _SCORE_TOLERANCE >= min_score
            ]
        return rows, scores

    def _open(
        self,
        blocks: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``blocks`` that match any term and reach ``min_score``, and their exact scores."""
        cells = (terms[:, None] * self._block_count + blocks).ravel()
        starts = self._starts[self._cells.searchsorted(cells)]
        lengths = self._starts[self._cells.searchsorted(cells, "right")] - starts
        postings = ranges(starts, lengths)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(cells)), lengths), len(blocks)
        )
        scores = np.bincount(
            block_idx * _BLOCK_ROWS + self._slots[postings],
            weights[term_idx] * self._weights[postings],
        )
        hits = np.flatnonzero(scores >= min_score if min_score else scores)
        return (
            blocks[hits // _BLOCK_ROWS] * _BLOCK_ROWS + hits % _BLOCK_ROWS,
            scores[hits],
        )
