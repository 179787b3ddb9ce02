"""Plain-Python reference implementations for tests on small inputs."""

from __future__ import annotations

import math
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from clickcast.layouts import Layout
from clickcast.sources.tables import LINE_TABLES


def number(text: str) -> float | None:
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def example(line: str, layout: Layout) -> tuple[float, list[float]] | None:
    """Parse a line into its label and features, or return None if it is invalid."""
    fields = line.split(",")
    if len(fields) != len(layout.fields):
        return None
    feature_fields = fields[layout.first_feature_field : layout.label_field]
    features = [
        0.0 if field in ("?", *layout.also_missing) else number(field)
        for field in feature_fields
    ]
    label = number(fields[layout.label_field])
    return (label, features) if label in (0, 1) and None not in features else None


class Examples(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    features: np.ndarray

    def only(self, ids) -> Examples:
        mask = np.isin(self.ids, list(ids))
        return Examples(*(values[mask] for values in self))


def examples(data_dir: str, table: str) -> Examples:
    """Load a table's valid lines as examples, sorted by ``line_id``."""
    rows = (
        pq.read_table(Path(data_dir, f"{table}.parquet")).sort_by("line_id").to_pylist()
    )
    records = [
        (row["line_id"], *parsed)
        for row in rows
        if (parsed := example(row["line_text"], LINE_TABLES[table]))
    ]
    return Examples(*map(np.array, zip(*records, strict=True)))


def standardize(features: np.ndarray, by: np.ndarray) -> np.ndarray:
    has_variance = by.min(axis=0) < by.max(axis=0)
    return np.where(
        has_variance,
        (features - by.mean(axis=0))
        / np.where(has_variance, by.std(axis=0, ddof=1), 1),
        0,
    )


def run_gradient_descent(
    x, y, num_iterations, step_size, select_batch=lambda iteration: slice(None)
) -> np.ndarray:
    """Run gradient descent with L2 penalty 0.01 and tolerance 0.001. ``select_batch`` selects each mini-batch."""
    weights = np.zeros(x.shape[1])
    for iteration in range(1, num_iterations + 1):
        xs = x[select_batch(iteration)]
        ys = y[select_batch(iteration)]
        gradient = (
            1 / (1 + np.exp(np.clip(-xs @ weights, None, 700))) - ys
        ) @ xs / len(ys) + 0.01 * weights
        update = step_size / math.sqrt(iteration) * gradient
        weights = weights - update
        if iteration > 1 and np.linalg.norm(update) < 0.001 * max(
            1, np.linalg.norm(weights)
        ):
            break
    return weights


def path(nodes: dict, features) -> list[int]:
    """Return the node numbers on a feature vector's decision path, given node rows keyed by ``node_no``."""
    visited = [1]
    while 2 * visited[-1] in nodes:
        node = nodes[visited[-1]]
        visited.append(
            2 * visited[-1] + int(features[node.feature_no] > node.threshold)
        )
    return visited


def balanced_accuracy(labels, predictions) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    return (predictions[labels == 1].mean() + 1 - predictions[labels == 0].mean()) / 2


def pairwise_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)
