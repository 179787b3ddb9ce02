"""Executor-side steps of gradient descent: packing examples into matrix blocks and aggregating gradients.

Examples are packed once and cached, so each iteration passes a few large buffers to Python instead of converting
every row again, and all models in a pass share one matrix product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BLOCK_SCHEMA = "group_no int, pivot binary, features binary, labels binary, keys binary"

_PIVOT_STRIDE = 16
_DIVISORS = (1, 10, 100, 1000, 10_000)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each run of consecutive rows with the same ``group_no`` into a block.

    Each block stores a pivot (an approximate median) to center its features on, so large offsets lose no precision
    when a model's scaler is folded into its weights. Each feature is encoded separately, since transferring a block
    from the cache to Python takes longer than computing on it.
    """
    for batch in batches:
        groups, labels, keys = (
            batch[name].to_numpy() for name in ("group_no", "label", "key")
        )
        features = batch["features"].flatten().to_numpy().reshape(len(groups), -1)
        boundaries = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
        for rows in map(slice, boundaries, boundaries[1:]):
            pivot = np.quantile(
                features[rows][::_PIVOT_STRIDE], 0.5, axis=0, method="lower"
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "group_no": groups[rows][:1],
                    "pivot": [pivot.tobytes()],
                    "features": [encode(features[rows].T)],
                    "labels": [labels[rows].astype(np.int8).tobytes()],
                    "keys": [keys[rows].astype(np.uint32).tobytes()],
                }
            )


def encode(features: np.ndarray) -> bytes:
    """Losslessly encode one row of doubles per feature, with a header of each feature's divisor and byte length."""
    divisors, chunks = zip(
        *map(_encode_feature, np.ascontiguousarray(features)), strict=True
    )
    return np.array([divisors, list(map(len, chunks))], np.int64).tobytes() + b"".join(
        chunks
    )


def _encode_feature(values: np.ndarray) -> tuple[int, bytes]:
    """Encode as narrow fixed-point integers if exact, as they decode much faster. Otherwise use LZ4 with divisor 0."""
    max_abs = np.abs(values).max()
    for divisor in _DIVISORS:
        if max_abs < 2**30 / divisor:
            scaled = np.rint(values * divisor)
            if np.array_equal(scaled / divisor, values):
                return (
                    divisor,
                    scaled.astype(
                        np.min_scalar_type(-1 - int(np.abs(scaled).max()))
                    ).tobytes(),
                )
    return 0, pa.compress(values.tobytes(), "lz4", asbytes=True)


def decode(encoded: pa.Buffer | bytes, num_features: int, num_rows: int) -> np.ndarray:
    """Decode the output of ``encode`` into the original feature matrix."""
    features = np.empty((num_features, num_rows))
    encoded = memoryview(encoded)
    header = np.frombuffer(encoded, np.int64, 2 * num_features).reshape(2, num_features)
    offset = header.nbytes
    for values, divisor, length in zip(features, *header.tolist(), strict=True):
        chunk = encoded[offset : offset + length]
        offset = offset + length
        if divisor:
            values[:] = np.frombuffer(chunk, f"i{length // num_rows}")
        else:
            values[:] = np.frombuffer(pa.decompress(chunk, values.nbytes, "lz4"))
        if divisor > 1:
            values /= divisor
    return features


def _unpack_block(pivot, features, labels, keys) -> tuple[np.ndarray, ...]:
    """Deserialize a block into arrays. The feature matrix has one row per feature and is centered on the pivot."""
    pivot = np.frombuffer(pivot.as_buffer())
    labels = np.frombuffer(labels.as_buffer(), np.int8)
    features = decode(features.as_buffer(), len(pivot), len(labels))
    features -= pivot[:, None]
    return pivot, features, labels, np.frombuffer(keys.as_buffer(), np.uint32)


def hash_to_uniform(keys: np.ndarray, iteration: int) -> np.ndarray:
    """Hash each row key to a uniform value in [0, 1), seeded by the iteration. Uses the SplitMix64 constants."""
    bits = keys.astype(np.uint64) + np.uint64(iteration * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits >> 11) * 2.0**-53


def sum_gradients(
    batches: Iterator[pa.RecordBatch],
    *,
    centers: np.ndarray,
    coefficients: np.ndarray,
    group_ranges: np.ndarray,
    fractions: np.ndarray,
    iterations: np.ndarray,
    with_loss: bool,
) -> Iterator[pa.RecordBatch]:
    """Aggregate each model's mini-batch row count, loss and gradient (the sum of residual times centered features).

    The array arguments have one row per model. Each coefficient is a weight divided by its feature's scale.
    """
    sums = np.zeros((len(centers), 2 + centers.shape[1]))
    for batch in batches:
        for group, *buffers in zip(*batch.columns, strict=True):
            model_indices = np.flatnonzero(
                (group_ranges[:, 0] <= group.as_py())
                & (group.as_py() < group_ranges[:, 1])
            )
            if not model_indices.size:
                continue
            pivot, features, labels, keys = _unpack_block(*buffers)
            offsets = pivot - centers[model_indices]
            margins = coefficients[model_indices] @ features
            margins += (coefficients[model_indices] * offsets).sum(
                axis=1, keepdims=True
            )

            in_batch = np.ones(margins.shape, dtype=bool)
            for iteration in np.unique(
                iterations[model_indices][fractions[model_indices] < 1]
            ):
                model_mask = iterations[model_indices] == iteration
                in_batch[model_mask] = (
                    hash_to_uniform(keys, int(iteration))
                    < fractions[model_indices][model_mask, None]
                )
            sums[model_indices, 0] += np.count_nonzero(in_batch, axis=1)
            if with_loss:
                losses = np.maximum(margins * (1 - 2 * labels), 0) + np.log1p(
                    np.exp(-np.abs(margins))
                )
                sums[model_indices, 1] += losses.sum(axis=1, where=in_batch)

            # Compute sigmoid(m) - y as (tanh(m/2) + 1 - 2y) / 2 to avoid overflow.
            residuals = np.tanh(np.multiply(margins, 0.5, out=margins), out=margins)
            residuals += 1 - 2 * labels
            residuals *= in_batch
            sums[model_indices, 2:] += (
                residuals @ features.T + offsets * residuals.sum(axis=1, keepdims=True)
            ) / 2
    models_with_rows = np.flatnonzero(sums[:, 0]).astype(np.int32)
    totals = pa.array(list(sums[models_with_rows]), pa.list_(pa.float64()))
    yield pa.RecordBatch.from_pydict({"model_no": models_with_rows, "sums": totals})


def pack_and_sum(
    batches: Iterator[pa.RecordBatch], **models
) -> Iterator[pa.RecordBatch]:
    """Pack examples and sum their gradients in a single task."""
    return sum_gradients(pack(batches), **models)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
