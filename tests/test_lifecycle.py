"""Tests for the model lifecycle jobs, checked against NumPy references and Spark's built-in readers."""

import json
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrameWriter

from clickcast import cli
from clickcast.functions.draws import is_sampled
from clickcast.jobs.common import JobOptions
from clickcast.jobs.prepare import prepare
from clickcast.jobs.release import TreeRelease
from clickcast.layouts import BOOKING, CLICK
from clickcast.models import category_model, isotonic
from clickcast.models.descent import DescentSettings
from clickcast.plans import lifecycle
from clickcast.plans.inputs import read_examples
from clickcast.sources.csv_lines import read_lines
from clickcast.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.test_trees import predict_with_reference_tree


def test_exported_extracts_are_valid_input_and_overwritten_on_rerun(
    spark, small_dir, odd_dir, tmp_path
):
    lifecycle.log_extract_export_job(spark, small_dir, str(tmp_path))
    profile_df = lifecycle.log_extract_export_job(spark, odd_dir, str(tmp_path))
    expected = sum(
        row.line_count
        for row in profile_df.filter("layout = 'click' AND feature_no = 0").collect()
    )

    files = [
        path.read_text().split("\n")[:-1]
        for path in (tmp_path / "click").glob("search_month=*/part-*.csv")
    ]
    assert {lines[0] for lines in files} == {",".join(CLICK.fields)}
    assert {line.split(",")[4] for lines in files for line in lines[1:]} >= {
        "",
        " app",
        '"',
        "?",
        "a b",
    }
    strict_options = JobOptions(max_malformed=0)
    report = prepare(
        read_lines(spark, f"{tmp_path}/click"),
        CLICK,
        f"{tmp_path}/prepared",
        options=strict_options,
    ).report
    assert (
        report["lines"]["valid_lines"]
        == sum(len(lines) - 1 for lines in files)
        == expected
    )


def test_log_is_formatted_once_for_both_layouts(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    def explain_and_get_writer(df):
        df.explain(mode="formatted")
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    lifecycle.log_extract_export_job(spark, odd_dir, str(tmp_path))
    assert capsys.readouterr().out.count("date_format") == 1


def test_edge_case_impressions_are_exported_without_quoting(spark, tmp_path):
    # Synthetic data: an exact duplicate, an id with two different rows, a null id, and channels CSV writers would quote.
    march_row = {"searched_at": datetime(2024, 3, 9, 17, 5, 0, 999), "clicked": 1}
    first_row = march_row | {
        "impression_id": 1,
        "search_id": 7,
        "channel": ' "a,\v\n\\ ',
        "list_slot": 2,
        "price": 1e21,
    }
    impressions = [
        first_row,
        first_row,
        first_row | {"channel": "", "price": float("nan")},
        march_row | {"impression_id": None, "clicked": 2, "booked": 1},
        march_row | {"impression_id": 2, "searched_at": None},
        march_row
        | {
            "impression_id": 3,
            "searched_at": datetime(2024, 4, 1),
            "price": float("-inf"),
        },
        march_row
        | {"impression_id": 4, "searched_at": datetime(2024, 5, 1), "clicked": None},
    ]
    updates = [
        {
            "update_id": 1,
            "impression_id": 1,
            "updated_at": datetime(2024, 6, 1),
            "booked": 0,
        }
    ]
    data_dir = odd_tables.write(
        {"impressions": impressions, "label_updates": updates}, tmp_path / "data"
    )
    lifecycle.log_extract_export_job(spark, data_dir, str(tmp_path))

    lines_by_partition = defaultdict(list)
    for layout in (CLICK, BOOKING):
        for path in (tmp_path / layout.name).glob("search_month=*/part-*.csv"):
            header, *lines = path.read_text().splitlines()
            assert header == ",".join(layout.fields)
            lines_by_partition[layout.name, path.parent.name[-10:]] += lines
    timestamp = "2024-03-09 17:05:00"
    missing = ",".join("?" * 14)
    assert {
        partition: sorted(lines) for partition, lines in lines_by_partition.items()
    } == {
        ("click", "2024-03-01"): [
            f'7,{timestamp},?,?, "a   \\ ,2,1.0E21,{missing},1',
            f"7,{timestamp},?,?,,2,?,{missing},1",
        ],
        ("click", "2024-04-01"): [f"?,2024-04-01 00:00:00,?,?,?,?,?,{missing},1"],
        ("booking", "2024-03-01"): [
            f"7,{timestamp},?,?,2,1.0E21,{missing},1,0,?",
            f"7,{timestamp},?,?,2,?,{missing},1,0,?",
            f"?,{timestamp},?,?,?,?,{missing},?,1,?",
        ],
    }


def test_loads_files_with_different_field_counts(spark, tmp_path):
    # Synthetic data: a concatenated export with a second byte-order mark, a truncated line and a file without features.
    files = {
        "narrow.csv": "\ufeffa,b,c,d,e,x,y\n,,,,,2.5,1\n\ufeffa,b,c,d,e,x,y\n,,,,,?,0\n,,,,2",
        "wide.csv": ",,,,,1,2,3,0\n,,,,,4,1\n",
        "none.csv": "a,b\n1,0",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    cli.main(
        [
            "load-any-width",
            "click",
            "--folder",
            f"{tmp_path}/in",
            "--output",
            str(tmp_path),
        ]
    )

    def read_partition(partition, *columns):
        return sorted(
            spark.read.parquet(f"{tmp_path}/click/{partition}")
            .select("line_no", *columns)
            .collect()
        )

    assert read_partition("status=example/feature_count=1", "label", "features") == [
        (2, 1, [2.5]),
        (4, 0, [0]),
    ]
    assert read_partition("status=example/feature_count=3", "label", "features") == [
        (1, 0, [1, 2, 3])
    ]
    assert read_partition("status=rejected", "line_text") == [
        (2, ",,,,,4,1"),
        (2, "1,0"),
        (5, ",,,,2"),
    ]


def test_release_promotes_only_better_tree_and_preserves_state_on_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    rows = sorted(
        lifecycle.click_tree_release_job(spark, odd_dir, str(tmp_path)).collect()
    )
    train, holdout = (
        brute_force.examples(odd_dir, f"click_{role}_lines")
        for role in ("train", "score")
    )
    expected = predict_with_reference_tree(spark, train, holdout.features)
    spark_model = DecisionTreeClassificationModel.load(f"{tmp_path}/release/candidate")
    assert [
        spark_model.predict(Vectors.dense(features))
        for features in holdout.features[:20]
    ] == expected[:20]
    assert [row[3:] for row in rows] == [
        (prediction, True, prediction) for prediction in expected
    ]
    first_decision = json.loads(Path(tmp_path, "release/decision.json").read_text())
    assert first_decision["candidate_auc"] == pytest.approx(
        brute_force.balanced_accuracy(holdout.labels, expected)
    )

    command = [
        "release",
        "--output",
        str(tmp_path),
        "--model",
        f"{tmp_path}/release/serving",
    ]
    command += [
        "--train",
        f"{odd_dir}/click_train_lines.parquet",
        "--score",
        f"{odd_dir}/click_score_lines.parquet",
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TreeRelease, "_decide", lambda *args: 1 / 0)
        cli.main(command)
    assert TreeRelease(spark, str(tmp_path)).decision() == first_decision

    cli.main(command)
    second_decision = TreeRelease(spark, str(tmp_path)).decision()
    assert (second_decision["promoted"], second_decision["model_id"]) == (
        False,
        first_decision["model_id"],
    )
    assert spark.read.csv(
        f"{tmp_path}/release/predictions", header=True
    ).count() == len(rows)


def test_learning_curve_fits_and_times_nested_samples(spark, odd_dir, tmp_path):
    rows = lifecycle.learning_curve_job(spark, odd_dir, str(tmp_path)).collect()
    train, holdout = (
        brute_force.examples(odd_dir, f"click_{role}_lines")
        for role in ("train", "score")
    )
    previous_ids = set()
    for row in sorted(row for row in rows if row.learner == "tree"):
        sample_df = read_examples(spark, odd_dir, "click_train_lines").filter(
            is_sampled(row.share, "curve")
        )
        sample_ids = {line.line_id for line in sample_df.select("line_id").collect()}
        expected = predict_with_reference_tree(
            spark, train.only(sample_ids), holdout.features
        )
        assert previous_ids < sample_ids and row.train_count == len(sample_ids)
        assert row.auc == pytest.approx(
            brute_force.balanced_accuracy(holdout.labels, expected)
        )
        previous_ids = sample_ids
    for row in rows:
        stddev = (row.examples * row.share * (1 - row.share)) ** 0.5
        assert abs(row.train_count - row.examples * row.share) <= 5 * stddev
        assert row.tp + row.fn + row.fp + row.tn == row.scored
    curves_df = spark.read.csv(
        [f"{tmp_path}/{learner}/curve" for learner in ("tree", "logistic")], header=True
    )
    assert len({row.seconds for row in curves_df.collect()}) == len(rows) == 8


def compute_one_hot_probabilities(data_dir, iterations):
    """Compute reference probabilities by running gradient descent with one-hot encoded categories."""
    datasets = []
    for role in ("train", "score"):
        table = pq.read_table(f"{data_dir}/click_{role}_lines.parquet").to_pydict()
        texts = dict(zip(table["line_id"], table["line_text"], strict=True))
        examples = brute_force.examples(data_dir, f"click_{role}_lines")
        datasets.append(
            (
                examples,
                [
                    set(enumerate(texts[line_id].split(",")[2:5]))
                    for line_id in examples.ids
                ],
            )
        )
    vocabulary = sorted(set().union(*datasets[0][1]))
    x_train, x_holdout = (
        np.column_stack(
            [
                brute_force.standardize(examples.features, by=datasets[0][0].features),
                [
                    [category in row_categories for category in vocabulary]
                    for row_categories in categories
                ],
            ]
        )
        for examples, categories in datasets
    )
    return 1 / (
        1
        + np.exp(
            -x_holdout
            @ brute_force.run_gradient_descent(
                x_train, datasets[0][0].labels, iterations, 10
            )
        )
    )


def test_category_model_matches_one_hot_reference(spark, odd_dir):
    rows = sorted(lifecycle.click_category_model_job(spark, odd_dir).collect())
    assert [row.probability for row in rows] == pytest.approx(
        compute_one_hot_probabilities(odd_dir, 100)
    )


def test_category_model_matches_reference_when_weights_exceed_memory_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(category_model, "MAX_WEIGHTS_IN_MEMORY", 0)
    train_df, holdout_df = (
        read_examples(spark, odd_dir, f"click_{role}_lines")
        for role in ("train", "score")
    )
    model = category_model.fit_category_model(
        train_df, CLICK.width, [2, 3, 4], DescentSettings(num_iterations=2)
    )
    rows = sorted(model.score(holdout_df).collect())
    assert [row.probability for row in rows] == pytest.approx(
        compute_one_hot_probabilities(odd_dir, 2)
    )


def test_high_cardinality_weights_are_not_collected_to_driver(spark, monkeypatch):
    examples_df = spark.range(90_000).selectExpr(
        "id AS line_id",
        "double(id % 7 < 3) AS label",
        "array(double(id % 7), double(id % 5)) AS features",
        "concat_ws(',', id % 3, if(id < 60000, id, 0)) AS line_text",
    )

    def fit_weights():
        model = category_model.fit_category_model(
            examples_df, 2, [0, 1], DescentSettings(6, 1.0, tolerance=0.2)
        )
        return [
            *model.linear.weights,
            *(row.weight for row in sorted(model.categories.collect())),
        ]

    with monkeypatch.context() as patch:
        patch.setattr(category_model, "MAX_WEIGHTS_IN_MEMORY", 100_000)
        expected = fit_weights()
    monkeypatch.setattr(category_model, "ROWS_PER_PART", 20_000)
    monkeypatch.setattr(
        type(examples_df), "toArrow", lambda df: pytest.fail("gradients were fetched")
    )
    np.testing.assert_allclose(fit_weights(), expected, rtol=1e-9, atol=1e-12)


def test_calibration_matches_reference_isotonic_regression(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(isotonic, "SLICES_POOLED_AT_ONCE", 3)
    rows_by_id = {
        row.score_id: row
        for row in read_table(spark, odd_dir, "score_log")
        .filter("score BETWEEN 0 AND 1")
        .collect()
    }
    outcomes = defaultdict(lambda: defaultdict(list))
    for row in rows_by_id.values():
        if row.outcome in (0, 1):
            outcomes[row.model_name][row.score].append(row.outcome)
    curves = {}
    for model, by_score in outcomes.items():
        scores = sorted(by_score)
        counts, positives = (
            np.cumsum([0, *(agg_fn(by_score[score]) for score in scores)])
            for agg_fn in (len, sum)
        )
        # Max-min formula: the rate at i is the max over starts <= i of the min over ends >= i of the interval mean.
        rates = [
            (
                (positives[i + 1 :] - positives[: i + 1, None])
                / (counts[i + 1 :] - counts[: i + 1, None])
            )
            .min(1)
            .max()
            for i in range(len(scores))
        ]
        curves[model] = scores, rates

    calibrated = lifecycle.score_recalibration_job(spark, odd_dir).collect()

    assert sorted(row.score_id for row in calibrated) == sorted(rows_by_id)
    for row in calibrated:
        expected = (
            np.interp(row.score, *curves[row.model_name])
            if row.model_name in curves
            else None
        )
        assert row.calibrated_rate == pytest.approx(expected)


def test_calibration_pools_across_arrow_batches_without_materializing_groups(
    spark, configure, capsys
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    # Each block of ten scores starts with its positives and has one more positive than the previous block.
    scored_df = spark.range(100).selectExpr(
        "explode(array('a', 'b', 'c')) AS model_name",
        "id / 100 AS score",
        "int(id % 10 < id div 10) AS label",
    )
    blocks_df = isotonic.fit_isotonic(scored_df)
    assert sorted(
        blocks_df.select("model_name", "lowest", "row_count", "positives").collect()
    ) == [(model, block / 10, 10, block) for model in "abc" for block in range(10)]
    blocks_df.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        lifecycle.click_tree_release_job,
        lifecycle.click_category_model_job,
        lifecycle.score_recalibration_job,
    ],
)
def test_input_with_no_valid_rows_returns_empty_result(spark, barren_dir, query):
    assert query(spark, barren_dir).collect() == []
