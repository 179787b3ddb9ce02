"""Deterministic sampling and split assignment based on a hash of the row key and a seed.

Unlike ``rand()`` and ``randomSplit``, the results do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
SPLIT_WEIGHTS = {"train": 8, "validation": 1, "test": 1}


def random_bits(key_col: str, namespace: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key to 64 pseudorandom bits. Different namespaces give independent values."""
    return xxhash64(lit(f"{namespace}:{seed}"), key_col)


def assign_split(
    key_col: str = "line_id",
    seed: int = DEFAULT_SEED,
    weights: Mapping[str, int] = SPLIT_WEIGHTS,
) -> Column:
    """Assign each row a split name from ``weights``, with probability proportional to its integer weight."""
    split_by_bucket = [name for name, weight in weights.items() for _ in range(weight)]
    return get(
        lit(split_by_bucket),
        pmod(random_bits(key_col, "split", seed), len(split_by_bucket)).cast("int"),
    )


def assign_fold(
    num_folds: int, key_col: str = "line_id", seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row a fold from 0 to ``num_folds - 1`` with equal probability."""
    return pmod(random_bits(key_col, "fold", seed), num_folds).cast("int")


def is_sampled(
    fraction: float, namespace: str, key_col: str = "line_id", seed: int = DEFAULT_SEED
) -> Column:
    """Return true with probability ``fraction``. Within a namespace, larger samples contain all smaller ones."""
    return shiftrightunsigned(random_bits(key_col, namespace, seed), 11) < round(
        fraction * 2**53
    )
