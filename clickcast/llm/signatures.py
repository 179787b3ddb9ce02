"""Prefix filtering with k-wise token signatures, based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa.

All sets use one global token order, rarest first. A set's *slack* is the number of its tokens that can be missing from
a similar set, so similar sets must share a token among their first ``slack + 1``. This filter has poor selectivity
when those tokens are frequent, so frequent tokens are grouped into classes whose signatures are pairs or triples. A
class with ``k``-token signatures and ``n`` tokens in the prefix needs ``n - k + 1`` mismatches to eliminate all shared
signatures. This is its *coverage*, and the prefix is extended until the total coverage exceeds the slack.

To limit the number of combinations, each class is hash-partitioned, with more partitions for larger sets. Two sets are
compared at the smaller set's partition level, so each set emits signatures at every level a smaller similar set may use.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from clickcast.llm.arrays import mix64, parent_indices, concat_ranges, find_runs


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set of each size must share with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def prefix_signatures(
    tokens: np.ndarray,
    arities: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    max_arity: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix signatures and their count per set. Sets with Jaccard similarity >= ``threshold`` share one.

    ``tokens`` holds, rarest first, the ``counts`` tokens of each set that also occur in another set. ``arities`` gives
    the combination size of each token's class, and ``sizes`` the full size of each set. Tokens unique to a set come
    first in its prefix but need no signature.
    """
    min_levels = _partition_level(min_overlap(sizes, threshold), threshold, max_arity)
    level_counts = _partition_level(sizes, threshold, max_arity) - min_levels + 1
    set_ids = parent_indices(level_counts)
    levels = concat_ranges(min_levels, level_counts)
    token_idx = concat_ranges((np.cumsum(counts) - counts)[set_ids], counts[set_ids])
    set_level_ids = parent_indices(counts[set_ids]).astype(np.int64)
    tokens = tokens[token_idx]
    arities = np.where(levels[set_level_ids] < 0, 1, arities[token_idx])
    partitions = np.where(
        arities > 1,
        tokens.view(np.int64) & ((1 << np.maximum(levels[set_level_ids], 0)) - 1),
        0,
    )

    order = np.lexsort((partitions * max_arity + arities, set_level_ids))
    starts, lengths = find_runs(set_level_ids[order], partitions[order], arities[order])
    adds_coverage = np.empty(len(tokens), bool)
    adds_coverage[order] = concat_ranges(0, lengths) >= arities[order] - 1
    coverage = np.cumsum(adds_coverage) - adds_coverage
    coverage -= coverage[np.searchsorted(set_level_ids, set_level_ids)]
    in_prefix = (
        coverage <= (counts - min_overlap(sizes, threshold))[set_ids][set_level_ids]
    )[order]

    prefix_idx = order[in_prefix]
    partition_ids = parent_indices(lengths)[in_prefix]
    last_idx, signatures = _hash_combinations(
        tokens[prefix_idx], arities[prefix_idx], partition_ids
    )
    signature_set_ids = set_ids[set_level_ids[prefix_idx[last_idx]]]
    return signatures[np.argsort(signature_set_ids, kind="stable")], np.bincount(
        signature_set_ids, minlength=len(sizes)
    )


def _partition_level(
    sizes: np.ndarray, threshold: Fraction, max_arity: int
) -> np.ndarray:
    """Return log2 of the partition count per class, or -1 for sets too small for multi-token signatures.

    Uses roughly one partition per token of slack. The first ``k - 1`` tokens of each partition add no coverage, so the
    partition count is capped to keep their total below the minimum overlap.
    """
    overlap = min_overlap(sizes, threshold)
    uncounted_per_partition = max(max_arity * (max_arity - 1) // 2, 1)
    num_partitions = np.minimum(
        np.maximum(sizes - overlap, 1),
        np.maximum(overlap - 1, 0) // uncounted_per_partition,
    )
    return np.frexp(num_partitions)[1].astype(np.int64) - 1


def _hash_combinations(
    tokens: np.ndarray, arities: np.ndarray, partition_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last token's index and the hash of every combination of ``arity`` tokens within a partition."""
    partition_ends = np.searchsorted(partition_ids, partition_ids, "right")
    last_idx = np.arange(len(tokens))
    hashes = tokens
    results = []
    for arity in range(1, arities.max(initial=1) + 1):
        is_complete = arities[last_idx] == arity
        results.append((last_idx[is_complete], hashes[is_complete]))
        last_idx = last_idx[~is_complete]
        hashes = hashes[~is_complete]
        extension_counts = partition_ends[last_idx] - last_idx - 1
        last_idx = concat_ranges(last_idx + 1, extension_counts)
        hashes = np.repeat(mix64(hashes), extension_counts) + tokens[last_idx]
    last_idx, hashes = map(np.concatenate, zip(*results, strict=True))
    return last_idx, hashes
