"""Small tables of edge-case rows. All data, including the corrupted lines, is synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickcast.layouts import CLICK_FEATURES, Layout
from clickcast.sources.tables import LINE_TABLES, SCHEMAS

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2023, 12, 30, 23, 59, 59, 999999)

INVALID_NUMBERS = [
    "",
    " ",
    "NULL",
    "NaN",
    "inf",
    "1d",
    "1e999",
    "-1e999",
    "１２",
    "1e",
    "--1",
    "1 2",
    " ?",
    "? ",
    "??",
    ".",
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_CHANNELS = [
    "app",
    "App",
    " app",
    "",
    "?",
    "café",
    "cafe\u0301",
    '"',
    "a\u2028b",
    "\U0001f3e8",
    "\uff5e",
    "x" * 3000,
]
_TIMES = [
    "2024-03-09 17:05:00",
    "2024-02-29 23:59:59",
    "2024-02-30 10:00:00",
    "2024-3-9 17:05:00",
    "?",
    "",
]

Tables = dict[str, list[dict]]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def write(tables: Tables, data_dir: Path, part: str = "0") -> str:
    """Write one Parquet part file to each table's directory."""
    for name, rows in tables.items():
        Path(data_dir, f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            Path(data_dir, f"{name}.parquet", f"part-{part}.parquet"),
        )
    return str(data_dir)


def _generate_line(rng: random.Random, layout: Layout) -> str:
    values = [rng.choice([-2, 0, 1, 2.5, 3, 7]) for _ in layout.features]
    values[1], values[2], values[3] = (
        round(rng.uniform(20, 400), 2),
        1e6 + rng.randrange(5),
        values[0],
    )
    label = int(rng.random() < (0.75 if values[0] > 1 and values[1] < 250 else 0.15))
    formats = ["{}"] * 8 + [" {} ", "{:+}", "{:.10E}", "?"]
    features = [rng.choice(formats).format(value) for value in values]
    features[2], features[3], features[15] = str(values[2]), features[0], "0.1"
    features[5] = rng.choice(["0", "-0", "-0.0", "1.", ".1e1"])
    leading = [
        "x?",
        rng.choice(_TIMES),
        rng.choice(["417", "417", "0417", "?"]),
        str(rng.randrange(150)),
    ]
    fields = [*(leading + [rng.choice(_CHANNELS)])[: len(layout.leading)], *features]
    fields += [
        rng.choice(["{}", "{}", "{}.0", " +{}e0"]).format(label),
        *["n/a"] * len(layout.trailing),
    ]
    corruption_type = rng.randrange(40)
    if corruption_type < 4:
        fields[rng.randrange(layout.first_feature_field, layout.label_field + 1)] = (
            rng.choice(INVALID_NUMBERS)
        )
    elif corruption_type == 4:
        fields[layout.label_field] = rng.choice(["?", "2", "0.5", "-1"])
    elif corruption_type == 5:
        fields = rng.choice([[""], fields[:-1], fields + ["0"], fields + fields])
    return ",".join(fields)


def _lines(rng: random.Random, layout: Layout) -> list[dict]:
    header = ",".join(layout.fields)

    def generate_body(count: int) -> list[str]:
        lines = [_generate_line(rng, layout) for _ in range(count)]
        return (
            lines
            + lines[:3]
            + [header, header.upper(), "\ufeff" + header, header + " "]
        )

    # File name -> (first line number, lines). The last two names sort differently in UTF-8 and UTF-16.
    files = {
        "big.csv": (1, [header, *generate_body(200)]),
        "Upper.csv": (1, [header.upper(), *generate_body(30)]),
        "header only.csv": (1, [header]),
        "headless.csv": (1, generate_body(30)),
        "blank first line.csv": (1, ["", *generate_body(10), ""]),
        "\uff5e starts late.csv": (4090, [header, *generate_body(30)]),
        "\U0001f3e8.csv": (1, [header, *generate_body(30)]),
    }
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "landed_at": START_TIME + timedelta(hours=20 * file_index),
            "line_text": text,
        }
        for file_index, (name, (first_line_no, lines)) in enumerate(files.items())
        for line_no, text in enumerate(lines, first_line_no)
    ]
    rng.shuffle(rows)
    return [{"line_id": 7 * i - 100, **row} for i, row in enumerate(rows)]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        days=rng.choice([0, 1, 2, 7, 8, 9, 33, 95]), microseconds=rng.randrange(2)
    )


def _generate_label(rng: random.Random) -> int | None:
    return rng.choice([0, 0, 0, 0, 1, 1, 1, None, -1, 2])


def _generate_impression(rng: random.Random, impression_id: int) -> dict:
    row = {name: rng.choice([None, 0, 1, 2, 3, 7]) for name in CLICK_FEATURES}
    site = rng.choice(["main"] * 6 + ["Main", "Main", "", "", None, "unbooked"])
    return row | {
        "impression_id": impression_id,
        "search_id": 1 if impression_id % 3 == 0 else rng.randrange(90),
        "searched_at": None if rng.random() < 0.05 else _generate_timestamp(rng),
        "logged_at": _generate_timestamp(rng),
        "site": site,
        "destination_id": rng.choice([417, 417, 5, 6, None]),
        "property_id": rng.choice([9, None, rng.randrange(25), rng.randrange(25)]),
        "channel": None if site is None else rng.choice(_CHANNELS),
        "price": round(rng.uniform(20, 400), 2),
        "usual_price": 1e6 + rng.randrange(5),
        "affinity": rng.choice([NAN, INF, -INF, -0.0, -3.5, 2.5]),
        "tax_included": 1,
        "clicked": _generate_label(rng),
        "booked": 0 if site == "unbooked" else _generate_label(rng),
    }


def _update(rng: random.Random, update_id: int) -> dict:
    impression_id = rng.choice([3, rng.randrange(60), rng.randrange(480, 520)])
    labels = {"clicked": _generate_label(rng), "booked": _generate_label(rng)}
    return {
        "update_id": update_id,
        "impression_id": impression_id,
        "updated_at": _generate_timestamp(rng),
        **labels,
    }


def _score(rng: random.Random, score_id: int) -> dict:
    model_name = rng.choice(
        [
            "live",
            "live",
            "Live",
            "\uff5e",
            "\U0001f3e8",
            "no positives",
            "no negatives",
            "unusable",
        ]
    )
    outcome = {"no positives": 0, "no negatives": 1, "unusable": None}.get(
        model_name, _generate_label(rng)
    )
    edge_cases = [0.0, -0.0, 0.1, 0.3, 0.5, 0.7, 1.0, None, NAN, -1.0, INF]
    score = rng.choice(
        [
            rng.choice(edge_cases),
            rng.random(),
            0.5 + 1e-13 * rng.randrange(9),
            0.8 * (outcome == 1),
        ]
    )
    return {
        "score_id": score_id,
        "model_name": model_name,
        "impression_id": rng.choice([3, rng.randrange(60), rng.randrange(60)]),
        "search_id": rng.choice([1, rng.randrange(40), rng.randrange(40)]),
        "destination_id": rng.choice([417, 5, None]),
        "scored_at": _generate_timestamp(rng),
        "score": score,
        "outcome": outcome,
    }


def _generate_attempt(rng: random.Random, attempt_id: int) -> dict:
    return {
        "attempt_id": attempt_id,
        "run_id": rng.choice([1, 1, 2, 3]),
        "trial_no": rng.choice([-1, 0, 1, 2, 3, 35, 36, 71, 72]),
        "learner": rng.choice(["tree", "logistic", "Tree"]),
        "impurity": rng.choice(["gini", "Gini", None]),
        "max_depth": rng.choice([3, None]),
        "step_size": rng.choice([10.0, None]),
        "auc": rng.choice([0.0, 0.61, 0.67, 0.67, 1.0, None, NAN, 1.5, -0.1]),
        "duration_s": rng.choice([1.5, 30.0, None, NAN, INF]),
        "finished_at": _generate_timestamp(rng),
    }


def _tree(
    rng: random.Random, model_id: int, full_depth: int, spine_depth: int
) -> list[dict]:
    """Generate a tree that is complete down to ``full_depth``; below that only the rightmost node splits."""
    nodes, stack = [], [1]
    while stack:
        node_no = stack.pop()
        depth = node_no.bit_length() - 1
        is_internal = depth < full_depth or (
            depth < spine_depth and node_no == 2 ** (depth + 1) - 1
        )
        feature_no = rng.choice([0, 4, 6, 7, 14])
        threshold = rng.choice([0.0, 1.0, 2.5, 3.0])
        if depth >= full_depth:
            feature_no, threshold = 1, 10.0 * depth
        stack += [2 * node_no, 2 * node_no + 1] if is_internal else []
        split = {
            "feature_no": feature_no if is_internal else -1,
            "threshold": threshold,
        }
        outputs = {
            "node_class": rng.randrange(2),
            "click_prob": rng.choice([0.0, 0.25, 0.5, 1.0]),
        }
        nodes.append({"model_id": model_id, "node_no": node_no, **split, **outputs})
    return nodes


def _generate_model_tables(rng: random.Random) -> Tables:
    weights = [
        {
            "model_id": model_id,
            "feature_no": feature_no,
            "center": {1: 200.0, 2: 1e6}.get(feature_no, 1.5),
            "spread": {1: 100.0, 7: 0.0}.get(feature_no, 2.0),
            "weight": weight_scale * rng.uniform(-1, 1),
        }
        for model_id, weight_scale in ((-4, 0.0), (2**40, 0.5), (3, 1e4))
        for feature_no in range(17)
    ]
    trees = _tree(rng, -1, 0, 0) + _tree(rng, 2**40, 4, 9) + _tree(rng, 5, 1, 30)
    return {"tree_nodes": trees, "linear_weights": weights}


def odd(seed: int = 1) -> Tables:
    """Generate tables with nulls, NaN, ties, exact duplicates, hot keys, boundary timestamps and malformed lines."""
    rng = random.Random(seed)
    logs = {
        "impressions": [_generate_impression(rng, i) for i in range(500)],
        "label_updates": [_update(rng, i) for i in range(150)],
        "score_log": [_score(rng, i) for i in range(900)],
        "trial_log": [_generate_attempt(rng, i) for i in range(300)],
    }
    return {
        **{name: _lines(rng, layout) for name, layout in LINE_TABLES.items()},
        **{name: _add_duplicates(rng, rows) for name, rows in logs.items()},
        **_generate_model_tables(rng),
    }


def barren() -> Tables:
    """Generate saved models, empty logs, and input tables with no valid lines."""
    lines = [
        {
            "line_id": line_no,
            "file_name": "a.csv",
            "line_no": line_no,
            "landed_at": START_TIME,
            "line_text": text,
        }
        for line_no, text in enumerate(["header", "cut,off"], start=1)
    ]
    return {
        **dict.fromkeys(SCHEMAS, []),
        **dict.fromkeys(LINE_TABLES, lines),
        **_generate_model_tables(random.Random(1)),
    }
