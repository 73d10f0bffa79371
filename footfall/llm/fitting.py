"""Shared classifier utilities: deterministic, size-bounded sampling and probability calibration."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from footfall.sources.scratch import materialize

_NEWTON_STEPS = 60
_RIDGE_PENALTY = 1e-6


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def compute_sampling_rate(limit: int, row_count: int) -> float:
    """Return a sampling rate that yields at least ``limit`` rows with high probability and little oversampling."""
    return min(1.0, (limit + 6 * math.sqrt(limit) + 20) / max(row_count, 1))


def sample_labels(labels: DataFrame, label_column: str, limit: int) -> DataFrame:
    """Sample the ``doc_id`` and ``label`` of at most ``limit`` documents. The limit makes the result safe to broadcast.

    Drops rows with a null id or a label other than 0 or 1, and documents with conflicting labels.
    """
    valid = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent = materialize(label_ranges.filter("label = highest").drop("highest"))
    sampled = consistent.filter(
        uniform("doc_id") < compute_sampling_rate(limit, consistent.count())
    )
    return broadcast(sampled.orderBy(uniform("doc_id"), "doc_id").limit(limit))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Calibration(NamedTuple):
    """Platt scaling: models the log-odds of label 1 as a non-decreasing linear function of the raw score."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the calibration on held-out scores and labels.

        Labels are smoothed by class count to avoid extreme probabilities on small or perfectly separable samples.
        Uninformative or negatively correlated scores fall back to the base rate; empty input gives probability 0.5.
        """
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        baseline = cls(0.0, math.log((positives + 1) / (negatives + 1)))
        if not positives or not negatives or np.ptp(scores) == 0:
            return baseline
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack(
            [(scores - scores.mean()) / scores.std(), np.ones(len(scores))]
        )

        def loss(coefs: np.ndarray) -> float:
            return np.sum(np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

        coefs = np.array([0.0, baseline.intercept])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ coefs)
            hessian = (
                design.T * probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (targets - probs))
            while loss(coefs + step) > loss(coefs) and np.abs(step).max() > 1e-9:
                step /= 2
            coefs += step
            if np.abs(step).max() <= 1e-9:
                break
        slope = coefs[0] / scores.std()
        return cls(slope, coefs[1] - slope * scores.mean()) if slope > 0 else baseline

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        return self.slope * scores + self.intercept

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(scores))
