"""Exact top-k inner product search using norm ordering, an SVD rotation and Cauchy-Schwarz bounds (Li et al., 2017).

1. Compute the right singular vectors of the candidates in one pass. Rotating into that basis preserves inner products
   and concentrates most of the norm in the leading coordinates, the *head*.
2. Score the largest-norm candidates to give each query an initial threshold (``floor``): a lower bound on its k-th best
   score.
3. Partition the candidates into blocks of bounded size, numbered by descending norm. A score is at most the product of
   the two norms, so each query is routed only to the leading blocks that could still reach its threshold.
4. In each task, scan one candidate block by descending norm for one query block. Prune pairs whose head inner product
   plus the product of the tail norms is below the query's threshold. Score the rest exactly and raise the threshold.
   Duplicate vectors tie, so only those with the lowest ids are scanned.
5. Merge each query's per-block results, applying the top-k limit before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    greatest,
    isnotnull,
    lit,
    log2,
    pmod,
    raise_error,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from footfall.llm.batches import sum_over_batches
from footfall.operators.ordering import limit_per_group
from footfall.sources.scratch import materialize

_HEAD_ENERGY = 0.8
_SEED_ROWS = 512
_BANDS_PER_DOUBLING = 8
_TILE_QUERIES, _TILE_CANDIDATES = 256, 1024
_MAX_BATCH_VALUES = 1 << 20
# Floating-point bounds are widened by this fraction of the maximum possible score, which far exceeds rounding error.
_SCORE_TOLERANCE = 1e-9
# Integer scores of this magnitude or greater saturate to this value, keeping their sign.
_OVERFLOW_SENTINEL = 2**63 - 1
# The bounds require every squared norm to fit in a double. Integer vectors never approach this limit.
_MAX_NORM = 1e150


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` columns. The score is an exact long if both hold integers, and a double
    otherwise. Ties go to the lower ``vec_id``, and ``exclude_own`` excludes candidates with the query's id. Each task
    holds about ``block_values`` vector components from each input.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated on id and vector, so different vectors with the same id are separate queries or candidates.
    Other columns are ignored. The result is empty if either input is empty.

    Raises an error if a top-k score reaches the limits of a long, or if a vector's norm exceeds 1e150.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, score_type), _prepare_vectors(
        candidates, score_type
    ).withColumn("band", _norm_band())
    summary = [
        F.count("*").alias("rows"),
        F.max("length").alias("longest"),
        F.max(size("vector")).alias("width"),
    ]
    query_count, max_query_norm, query_dim = queries.agg(*summary).first()
    bands = sorted(candidates.groupBy("band").agg(*summary).collect(), reverse=True)
    if max([max_query_norm or 0.0, *[band.longest for band in bands]]) > _MAX_NORM:
        raise OverflowError(
            f"a vector is longer than {_MAX_NORM}; scale the vectors down"
        )
    dim = max(1, query_dim or 0, *[band.width for band in bands])
    rows_per_block = max(block_values // dim, 1)
    num_query_blocks = max(math.ceil(query_count / rows_per_block), 1)

    layout = _BlockLayout(bands, rows_per_block)
    search = _Search(k, exclude_own, *_compute_svd_rotation(candidates, dim))
    routed_queries = layout.routed(
        queries, search, _longest(candidates, _SEED_ROWS + k)
    ).withColumn("key", _row_hash())
    routed_queries = routed_queries.withColumn(
        "query_block", pmod("key", lit(num_query_blocks))
    )
    replicated_candidates = layout.dealt(candidates).withColumn(
        "query_block", _explode_range(lit(num_query_blocks))
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search.cell(query_block, candidate_block)

    cogrouped = routed_queries.groupBy("query_block", "block").cogroup(
        replicated_candidates.groupBy("query_block", "block")
    )
    block_results = cogrouped.applyInArrow(
        search_block_pair, f"query_id long, key long, vec_id long, score {score_type}"
    )
    top_k = limit_per_group(
        block_results, ["query_id", "key"], [desc("score"), "vec_id"], k
    )
    if score_type == "long":
        is_valid = (col("position") > k) | (F.abs("score") < _OVERFLOW_SENTINEL)
        message = format_string(
            "the score of query %d and vector %d does not fit a long",
            "query_id",
            "vec_id",
        )
        top_k = top_k.filter(when(is_valid, True).otherwise(raise_error(message)))
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def is_finite(vector_col: str) -> Column:
    """Return a predicate that is true if the vector is non-null and all its components are non-null and finite."""
    return forall(vector_col, lambda value: F.abs(value.cast("double")) < math.inf)


class _BlockLayout:
    """Candidate block layout. Each norm band, in descending order, is allocated enough blocks to hold its rows."""

    def __init__(self, bands: list[Row], rows_per_block: int):
        self._bands = [band.band for band in bands]
        self._longest = np.array([band.longest for band in bands])
        self._firsts = np.cumsum(
            [0, *[math.ceil(band.rows / rows_per_block) for band in bands]]
        )

    def dealt(self, candidates: DataFrame) -> DataFrame:
        """Hash each candidate to a ``block`` within its band, which also spreads duplicate vectors across blocks."""
        rows = list(
            zip(self._bands, self._firsts.tolist(), np.diff(self._firsts).tolist())
        )
        bands = candidates.sparkSession.createDataFrame(
            rows, "band long, first long, blocks long"
        )
        block = col("first") + pmod(_row_hash(), "blocks")
        return candidates.join(broadcast(bands), "band").select(
            "vec_id", "vector", block.alias("block")
        )

    def routed(
        self, queries: DataFrame, search: "_Search", seeds: pa.Table
    ) -> DataFrame:
        """Compute each query's ``floor`` from the seeds and replicate it to every ``block`` that could reach it."""

        def add_search_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seed_vectors = search.prepared(seeds)
            for batch in batches:
                query_vectors = search.prepared(batch)
                thresholds = search.floors(query_vectors, seed_vectors)
                band_mask = (
                    np.outer(query_vectors.lengths, self._longest)
                    * (1 + _SCORE_TOLERANCE)
                    >= thresholds[:, None]
                )
                yield batch.append_column("floor", thresholds).append_column(
                    "reach", self._firsts[band_mask.sum(axis=1)]
                )

        with_bounds = queries.mapInArrow(
            add_search_bounds, f"{queries.schema.toDDL()}, floor double, reach long"
        )
        return with_bounds.filter("reach > 0").withColumn(
            "block", _explode_range(col("reach"))
        )


def _prepare_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Cast the vectors, drop invalid and duplicate rows, and add the L2 norm as ``length``."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    norm = sqrt(
        aggregate(
            "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )
    valid = typed.filter(isnotnull("vec_id") & is_finite("vector"))
    return materialize(valid.withColumn("length", norm).distinct())


def _longest(candidates: DataFrame, count: int) -> pa.Table:
    """Collect the ``count`` largest-norm candidates. Tie-breaking does not affect the search results."""
    min_norm = (
        candidates.select("length")
        .orderBy(desc("length"))
        .limit(count)
        .agg(F.min("length"))
        .first()[0]
    )
    return candidates.filter(col("length") >= (min_norm or 0.0)).limit(count).toArrow()


def _norm_band() -> Column:
    """Bucket norms into log-scale bands under 10% wide. The range of a double spans a few thousand bands at most."""
    return floor(log2(greatest("length", lit(1e-300))) * _BANDS_PER_DOUBLING)


def _row_hash() -> Column:
    return xxhash64("vec_id", "vector")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _compute_svd_rotation(candidates: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, by descending singular value, and the number of head dimensions."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        matrix = _to_matrix(batch["vector"], dim).astype(np.float64)
        yield matrix.T @ matrix

    basis, energies, _ = np.linalg.svd(
        sum_over_batches(candidates.select("vector"), compute_gram_matrix, (dim, dim))
    )
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), _HEAD_ENERGY * energies.sum())) + 1,
    )


class _Vectors(NamedTuple):
    """A batch of vectors: ids, original values, norms (``lengths``), rotated heads and tail norms (``rests``)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    rests: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(field[rows] for field in self))


class _ScoredPairs(NamedTuple):
    """Scored query-candidate pairs as parallel arrays of query row indices, candidate ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class _Search:
    k: int
    exclude_own: bool
    basis: np.ndarray
    head: int

    def prepared(self, table: pa.Table | pa.RecordBatch) -> _Vectors:
        values = _to_matrix(table["vector"], len(self.basis))
        rotated = values.astype(np.float64) @ self.basis
        norms = np.linalg.norm(rotated, axis=1)
        tail_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        return _Vectors(
            table["vec_id"].to_numpy(),
            values,
            norms,
            rotated[:, : self.head],
            tail_norms,
        )

    def floors(self, queries: _Vectors, candidates: _Vectors) -> np.ndarray:
        """Return each query's k-th best score, or negative infinity if there are too few candidates."""
        thresholds = np.full(len(queries.ids), -np.inf)
        self._best(queries, candidates, thresholds)
        return thresholds

    def cell(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """For each query in a block, return the top-k matches from one candidate block that reach its threshold."""
        eligible = self._contenders(self.prepared(candidates))
        hits = self._best(
            self.prepared(queries), eligible, queries["floor"].to_numpy().copy()
        )
        query_columns = {
            "query_id": queries["vec_id"].take(hits.rows),
            "key": queries["key"].take(hits.rows),
        }
        return pa.table({**query_columns, "vec_id": hits.ids, "score": hits.scores})

    def _contenders(self, candidates: _Vectors) -> _Vectors:
        """Keep the k + 1 lowest ids per distinct vector. Even after excluding a self-match, k outrank the rest."""
        row_bytes = candidates.values.view(
            f"V{candidates.values.itemsize * len(self.basis)}"
        ).ravel()
        _, group_ids = np.unique(row_bytes, return_inverse=True)
        order = np.lexsort((candidates.ids, group_ids))
        return candidates.take(
            order[_positions_within_groups(group_ids[order]) <= self.k]
        )

    def _best(
        self, queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
    ) -> _ScoredPairs:
        """Find each query's top k by scanning candidate tiles by descending norm, raising ``thresholds`` in place."""
        norm_order = np.argsort(-candidates.lengths)
        results = [
            _ScoredPairs(
                np.empty(0, np.intp),
                candidates.ids[:0],
                np.empty(0, candidates.values.dtype),
            )
        ]
        for query_start in range(0, len(thresholds), _TILE_QUERIES):
            rows = np.arange(
                query_start, min(query_start + _TILE_QUERIES, len(thresholds))
            )
            top_k = results[0]
            for candidate_start in range(0, len(norm_order), _TILE_CANDIDATES):
                tile = candidates.take(
                    norm_order[candidate_start : candidate_start + _TILE_CANDIDATES]
                )
                rows = rows[
                    queries.lengths[rows] * tile.lengths[0] * (1 + _SCORE_TOLERANCE)
                    >= thresholds[rows]
                ]
                if not len(rows):
                    break
                top_k = self._merged(
                    top_k, self._scored(queries, rows, tile, thresholds), thresholds
                )
            results.append(top_k)
        return _ScoredPairs(*map(np.concatenate, zip(*results)))

    def _scored(
        self,
        queries: _Vectors,
        rows: np.ndarray,
        tile: _Vectors,
        thresholds: np.ndarray,
    ) -> _ScoredPairs:
        """Return the pairs in a tile that reach the query's threshold, pruning by upper bound before exact scoring."""
        upper_bounds = queries.heads[rows] @ tile.heads.T + np.outer(
            queries.rests[rows], tile.rests
        )
        relaxed_thresholds = (
            thresholds[rows]
            - _SCORE_TOLERANCE * queries.lengths[rows] * tile.lengths[0]
        )
        query_rows, tile_rows = np.nonzero(upper_bounds >= relaxed_thresholds[:, None])
        query_rows = rows[query_rows]
        pairs = np.stack([query_rows, tile_rows])
        pair_batches = np.array_split(
            pairs, len(query_rows) * len(self.basis) // _MAX_BATCH_VALUES + 1, axis=1
        )
        scores = np.concatenate(
            [
                np.vecdot(queries.values[left], tile.values[right])
                for left, right in pair_batches
            ]
        )
        if scores.dtype.kind == "i":
            # Only pairs with a large enough norm product can overflow. Rescore them with arbitrary-precision integers.
            for pair in np.flatnonzero(
                queries.lengths[query_rows]
                * tile.lengths[tile_rows]
                * (1 + _SCORE_TOLERANCE)
                >= _OVERFLOW_SENTINEL
            ):
                exact = queries.values[query_rows[pair]].astype(object) @ tile.values[
                    tile_rows[pair]
                ].astype(object)
                scores[pair] = max(-_OVERFLOW_SENTINEL, min(exact, _OVERFLOW_SENTINEL))
        keep_mask = scores >= thresholds[query_rows]
        if self.exclude_own:
            keep_mask &= queries.ids[query_rows] != tile.ids[tile_rows]
        return _ScoredPairs(
            query_rows[keep_mask], tile.ids[tile_rows[keep_mask]], scores[keep_mask]
        )

    def _merged(
        self, top_k: _ScoredPairs, new_pairs: _ScoredPairs, thresholds: np.ndarray
    ) -> _ScoredPairs:
        """Merge new pairs into each query's top k. Once a query has k results, its k-th score becomes its threshold."""
        rows, ids, scores = map(np.concatenate, zip(top_k, new_pairs))
        order = np.lexsort((ids, -scores, rows))
        ranks = _positions_within_groups(rows[order])
        kth_indices = order[ranks == self.k - 1]
        top_k_indices = order[ranks < self.k]
        if scores.dtype.kind == "i":
            kth_indices = kth_indices[
                scores[kth_indices] > -_OVERFLOW_SENTINEL
            ]  # The true score may be below the sentinel.
        thresholds[rows[kth_indices]] = scores[kth_indices]
        return _ScoredPairs(
            rows[top_k_indices], ids[top_k_indices], scores[top_k_indices]
        )
