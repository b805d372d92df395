"""Gradient-boosted trees over candidates, fitted on a bounded sample and run as an expression.

The trees are oblivious: all nodes of a level ask the same question, so a tree is a list of
questions and a table of leaves, and scoring is a fold over a constant array.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.calibration import Calibration, calibrate, sigmoid
from postmart.llm.columns import bind
from postmart.llm.frames import text_or_empty
from postmart.llm.pii.candidates import find_loose_matches
from postmart.llm.pii.features import extract_features

_NUM_TREES = 50
_TREE_DEPTH = 4
_SHRINKAGE = 0.4
_L2_PENALTY = 1.0
_HELD_OUT_EVERY = 4

# A candidate is right if it shares this much of the stretch that it and a labelled span cover.
_MIN_OVERLAP = 0.8

_ENSEMBLE_SCHEMA = "array<struct<splits: array<struct<feature: int, above: int>>, leaves: array<double>>>"


@dataclass(frozen=True)
class PiiModel:
    """Trees, the scaling of their sum to a probability, and the least probability to redact."""

    trees: list[dict]
    calibration: Calibration
    threshold: float

    def probability(self, candidate: Column) -> Column:
        forest = F.from_json(F.lit(json.dumps(self.trees)), _ENSEMBLE_SCHEMA)

        def margin(features: Column) -> Column:
            def descend(leaf: Column, split: Column) -> Column:
                return 2 * leaf + (features[split["feature"]] > split["above"]).cast(
                    "int"
                )

            def add_tree(total: Column, tree: Column) -> Column:
                return (
                    total
                    + tree["leaves"][F.aggregate(tree["splits"], F.lit(0), descend)]
                )

            return F.aggregate(forest, F.lit(0.0), add_tree)

        slope, intercept = self.calibration
        return 1 / (
            1 + F.exp(-(slope * bind(extract_features(candidate), margin) + intercept))
        )


def train_pii_model(
    examples: DataFrame, max_rows: int = 100_000, min_precision: float = 0.98
) -> PiiModel:
    """Fit on texts with their true spans: ``text`` and ``spans`` of (kind, start, end).

    At most ``max_rows`` candidates are collected, chosen by hash. Every fourth is held out for
    the calibration and the threshold, which is the lowest from 0.5 on at which ``min_precision``
    of the held-out redactions are right. Null spans are none. Without both right and wrong
    candidates the model adds nothing to the base spans.
    """
    candidate = F.col("candidate")

    def agrees(span: Column) -> Column:
        starts, ends = ((span[edge], candidate[edge]) for edge in ("start", "end"))
        shared = F.least(*ends) - F.greatest(*starts)
        covered = F.greatest(*ends) - F.least(*starts)
        return (span["kind"] == candidate["kind"]) & (shared >= _MIN_OVERLAP * covered)

    texts = examples.select("spans", text_or_empty().alias("text"))
    proposed = texts.select(
        "spans", F.explode(find_loose_matches(F.col("text"))).alias("candidate")
    )
    labelled = proposed.select(
        F.xxhash64("candidate").alias("rank"),
        extract_features(candidate).alias("features"),
        F.coalesce(F.exists("spans", agrees), F.lit(False)).alias("right"),
    )
    sample = labelled.orderBy("rank").limit(max_rows).toArrow()
    right = sample["right"].to_numpy()
    if right.all() or not right.any():
        return PiiModel([], Calibration(), np.inf)

    features = np.stack(sample["features"].to_numpy())
    held_out = np.arange(len(right)) % _HELD_OUT_EVERY == 0
    trees, margins = _fit_boosted_trees(features, right, ~held_out)
    calibration = calibrate(margins[held_out], right[held_out])
    probabilities = calibration.probability(margins[held_out])
    return PiiModel(
        trees,
        calibration,
        _select_threshold(probabilities, right[held_out], min_precision),
    )


def _fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, training: np.ndarray
) -> tuple[list[dict], np.ndarray]:
    """Newton boosting of the logistic loss on the ``training`` rows: trees, and all margins."""
    binned = [np.unique(column, return_inverse=True) for column in features.T]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(_NUM_TREES):
        predicted = sigmoid(margins)
        slopes, curves = training * (labels - predicted), training * predicted * (
            1 - predicted
        )
        leaf, splits = np.zeros(len(labels), np.int64), []
        for level in range(_TREE_DEPTH):
            gains = [
                _compute_split_gains(leaf, 2**level, bins, len(cuts), slopes, curves)
                for cuts, bins in binned
            ]
            feature = int(np.argmax([gain.max() for gain in gains]))
            above = int(binned[feature][0][gains[feature].argmax()])
            splits.append({"feature": feature, "above": above})
            leaf = 2 * leaf + (features[:, feature] > above)
        slope, curve = (
            np.bincount(leaf, each, 2**_TREE_DEPTH) for each in (slopes, curves)
        )
        leaves = _SHRINKAGE * slope / (curve + _L2_PENALTY)
        margins += leaves[leaf]
        trees.append({"splits": splits, "leaves": leaves.tolist()})
    return trees, margins


def _compute_split_gains(
    leaf: np.ndarray,
    n_leaves: int,
    bins: np.ndarray,
    n_bins: int,
    *derivatives: np.ndarray,
) -> np.ndarray:
    """How far the loss falls if every leaf is split after each bin of one feature."""
    cells = leaf * n_bins + bins
    slope, curve = (
        np.bincount(cells, each, n_leaves * n_bins).reshape(-1, n_bins).cumsum(axis=1)
        for each in derivatives
    )
    other_slope = slope[:, -1:] - slope
    other_curve = curve[:, -1:] - curve
    return (
        slope**2 / (curve + _L2_PENALTY) + other_slope**2 / (other_curve + _L2_PENALTY)
    ).sum(axis=0)


def _select_threshold(
    probabilities: np.ndarray, right: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        redacted = right[probabilities >= threshold]
        if redacted.sum() >= min_precision * len(redacted):
            return float(threshold)
    return 1.0
