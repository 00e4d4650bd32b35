"""Gradient-boosted trees over small whole-numbered features, scored by a column expression."""

import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.llm.learning import sigmoid

SHRINKAGE = 0.4
RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees, one in each row. Node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    A sample goes to the second child if its value of the node's feature is above the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @property
    def depth(self) -> int:
        return self.features.shape[1].bit_length()

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss, with splits found level by level in histograms."""
        features, thresholds = np.zeros((2, trees, 2**depth - 1), np.int64)
        leaves = np.zeros((trees, 2**depth))
        margins = np.zeros(len(labels))
        width = samples.shape[1]
        values = samples.max(initial=0) + 1
        cells = np.arange(width) * values + samples
        for tree in range(trees):
            predicted = sigmoid(margins)
            slopes, curvatures = labels - predicted, predicted * (1 - predicted)
            node = np.zeros(len(labels), np.int64)
            for count in 2 ** np.arange(depth):
                places = (node[:, None] * (width * values) + cells).ravel()
                pull, mass = (
                    np.bincount(
                        places, np.repeat(weight, width), count * width * values
                    )
                    .reshape(count, width, values)
                    .cumsum(axis=2)
                    for weight in (slopes, curvatures)
                )
                gains = pull**2 / (mass + RIDGE) + (pull[..., -1:] - pull) ** 2 / (
                    mass[..., -1:] - mass + RIDGE
                )
                feature, threshold = np.divmod(
                    gains.reshape(count, -1).argmax(axis=1), values
                )
                level = slice(count - 1, 2 * count - 1)
                features[tree, level], thresholds[tree, level] = feature, threshold
                node = 2 * node + (
                    samples[np.arange(len(node)), feature[node]] > threshold[node]
                )
            pull, mass = (
                np.bincount(node, weight, 2**depth) for weight in (slopes, curvatures)
            )
            leaves[tree] = SHRINKAGE * pull / (mass + RIDGE)
            margins += leaves[tree, node]
        return cls(features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(self.depth):
            node = (
                2 * node
                + 1
                + (
                    samples[rows, self.features[trees, node]]
                    > self.thresholds[trees, node]
                )
            )
        return self.leaves[trees, node - self.features.shape[1]].sum(axis=1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit the slope and intercept to held-out samples, by Platt's method."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([self.margins(samples), np.ones(len(labels))])
        line = np.zeros(2)
        for _ in range(25):
            predicted = sigmoid(design @ line)
            curvature = design.T * (
                predicted * (1 - predicted)
            ) @ design + 1e-3 * np.eye(2)
            line += np.linalg.solve(curvature, design.T @ (targets - predicted))
        return replace(self, slope=float(line[0]), intercept=float(line[1]))

    def probability(self, sample: Column) -> Column:
        """``probabilities`` for an array column. It is read many times, so it should be cheap."""
        rows = zip(
            self.features.tolist(), self.thresholds.tolist(), self.leaves.tolist()
        )
        trees = F.from_json(
            F.lit(
                json.dumps(
                    [
                        dict(zip(("features", "thresholds", "leaves"), row))
                        for row in rows
                    ]
                )
            ),
            "array<struct<features: array<int>, thresholds: array<int>, leaves: array<double>>>",
        )

        def add_leaf(margin: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (sample[tree["features"][node]] > tree["thresholds"][node]).cast(
                        "int"
                    )
                )

            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            return margin + tree["leaves"][leaf - self.features.shape[1]]

        return 1 / (
            1
            + F.exp(
                -self.slope * F.aggregate(trees, F.lit(0.0), add_leaf) - self.intercept
            )
        )


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest threshold from one half up at which that share of the selected samples is right.

    If none reaches it, the threshold selects nothing.
    """
    for threshold in np.linspace(0.5, 0.99, 50):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return float("inf")
