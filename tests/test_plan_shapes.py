"""Tests for the physical plan properties that determine how queries scale to large inputs."""

import re

import pytest

from clickcast.plans import extracts, features, saved_models, served_models


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query, mode="formatted"):
        result_df = query(spark, small_dir)
        capsys.readouterr()
        result_df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_scoring_plan_parses_once_without_shuffles_or_python_udfs(plan_of):
    plan = plan_of(saved_models.score_label_align)
    assert not re.search("Exchange|Python|InArrow|InPandas", plan)
    assert plan.count("regexp_extract") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<line_text:string>" in plan_of(features.feature_moments)
    plan = plan_of(served_models.confusion_metrics)
    assert "ReadSchema: struct<model_name:string,score:double,outcome:int>" in plan
    assert re.search(r"PushedFilters: .*In\(outcome", plan)


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(saved_models.two_stage_search_ranking)
    )


@pytest.mark.parametrize(
    "query", [served_models.paired_model_comparison, extracts.extract_file_audit]
)
def test_model_pairing_and_header_detection_avoid_joins(plan_of, query):
    assert not re.search("Join|Cartesian", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        saved_models.booking_unscaled_scoring_audit,
        saved_models.missing_feature_impact,
        saved_models.predicted_rates_by_destination,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, configure, query):
    configure("spark.sql.adaptive.enabled", False)
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(query, "codegen"))
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < 8000
