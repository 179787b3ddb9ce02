"""A toy training set: two features and a label for each point."""

from clickcast.distributed.frames import create_local_df

POINTS = [
    (-2, 1, 0),
    (-1, -1, 0),
    (-0.5, 0.5, 1),
    (0, -2, 0),
    (0.5, 1.5, 1),
    (1, -0.5, 0),
    (1.5, 0, 1),
    (2, 1, 1),
]


def make_examples_df(spark, points):
    rows = [
        (line_id, point[-1], list(point[:-1])) for line_id, point in enumerate(points)
    ]
    return create_local_df(
        spark, rows, "line_id bigint, label double, features array<double>"
    )
