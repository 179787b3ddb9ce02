"""Test projection-based nearest neighbour search against brute-force distances."""

from collections import defaultdict

import numpy as np
import pytest

from clickcast.llm.kdtree import KdTree
from clickcast.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.llm.made_up import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows, ids, vectors, k=10):
    """Return recall@k, asserting that each query's results are ranked by exact distance."""
    neighbours_by_query = defaultdict(list)
    vectors_by_id = dict(zip(ids, vectors, strict=True))
    for row in sorted(rows):
        assert row.score == pytest.approx(
            np.linalg.norm(vectors_by_id[row.query_id] - vectors_by_id[row.vec_id]),
            rel=1e-12,
        )
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        nearest_ids = ids[
            np.lexsort((ids, np.linalg.norm(vectors - vectors_by_id[query_id], axis=1)))
        ]
        hits += len(
            set(nearest_ids[nearest_ids != query_id][:k])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.99, 8))
    ] == pytest.approx([3.8415, 1.3863, 20.0902], abs=1e-4)


def test_kdtree_prunes_only_leaves_outside_radius_and_balances_duplicates():
    points = np.random.default_rng(0).normal(size=(3000, 3))
    points[:1000] = points[0]
    tree = KdTree(points, 6)
    leaf_ids = tree.leaf_of(points, np.arange(3000, dtype=np.uint64))
    assert np.bincount(leaf_ids).max() < 80
    candidate_leaves, distances, (n_candidates,) = tree.leaves_near(
        points[-1:], np.array([0.25])
    )
    assert set(leaf_ids[((points - points[-1]) ** 2).sum(axis=1) <= 0.25]) <= set(
        candidate_leaves
    )
    assert n_candidates < 32 and distances.tolist() == sorted(distances)


@pytest.mark.parametrize(
    ("spread", "rows_per_task"),
    [(0, 1 << 16), (10, 60)],
    ids=["noise", "clusters in small tiles"],
)
def test_recall_with_one_third_duplicate_vectors(spark, spread, rows_per_task):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(1500, 24))
        + spread * rng.normal(size=(15, 24))[rng.integers(15, size=1500)]
    )
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), rows_per_task=rows_per_task
    ).collect()
    assert len(rows) == 2150 and compute_recall(rows, np.arange(1500), vectors) >= 0.95
    assert [row.vec_id for row in sorted(rows) if row.query_id == 21] == [
        0,
        3,
        6,
        9,
        12,
        15,
        18,
        24,
        27,
        30,
    ]


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [1, 2]),
        (1, [1, -2]),
        (3, [4, 4]),
        (3, [4, 4]),
        (None, [1, 0]),
        (4, None),
        (5, []),
    ]
    rows += [
        (6, [0, -0.0]),
        (7, [1, None]),
        (8, [1, float("nan")]),
        (9, [1, float("inf")]),
        (10, [1, 0, 0]),
    ]
    vectors_df = make_df(
        spark,
        [(*row, "x", 1) for row in rows],
        f"{VECTORS_SCHEMA}, score string, cell int",
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3) OR vec_id IS NULL")
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 5.0),
        (0, 4, 3, 5.0),
    ]


def test_handles_empty_inputs(spark):
    vectors_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
