"""Brute-force reference implementations of classification metrics and Shapley values."""

import re
from itertools import permutations

import numpy as np


def roc_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return float(
        np.mean(
            [
                np.mean(negatives < score) + np.mean(negatives == score) / 2
                for score in scores[labels == 1]
            ]
        )
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def log_loss(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(-np.mean(np.log(np.where(labels == 1, scores, 1 - scores))))


def parse_tree(debug_string: str):
    """Parse an MLlib tree debug string into nested (feature, threshold, left, right) tuples with float leaves."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def parse_subtree():
        feature, threshold, prediction = next(nodes).groups()
        return (
            float(prediction)
            if prediction
            else (int(feature), float(threshold), parse_subtree(), parse_subtree())
        )

    return parse_subtree()


def expected_output(
    tree, known_features: dict[int, float], inputs: np.ndarray, weights: np.ndarray
) -> float:
    """Return the expected output given ``known_features``, averaging other splits over the weighted training ``inputs``."""
    if isinstance(tree, float):
        return tree
    feature, threshold, *children = tree
    masks = inputs[:, feature] <= threshold, inputs[:, feature] > threshold
    outputs = [
        expected_output(child, known_features, inputs[mask], weights[mask])
        for child, mask in zip(children, masks)
    ]
    if feature in known_features:
        return outputs[int(known_features[feature] > threshold)]
    return np.average(outputs, weights=[weights[mask].sum() for mask in masks])


def shapley_values(value_fn, values) -> list[float]:
    """Return each feature's marginal contribution to ``value_fn``, averaged over all feature permutations."""
    contributions = [[] for _ in values]
    for order in permutations(range(len(values))):
        coalition_values = [
            value_fn({i: values[i] for i in order[:size]})
            for size in range(len(values) + 1)
        ]
        for feature, contribution in zip(order, np.diff(coalition_values), strict=True):
            contributions[feature].append(contribution)
    return np.mean(contributions, axis=1).tolist()
