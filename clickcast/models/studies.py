"""Experiments that train multiple booking models on the impression log.

Models in an experiment share passes over one cached copy of the examples. Each model's examples stay distributed
across all tasks, so a large site or long history costs time in proportion to its size and does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    first,
    lit,
    sort_array,
    struct,
    when,
)

from clickcast.distributed.frames import create_local_df, pages, union_all
from clickcast.distributed.joins import lookup_join
from clickcast.distributed.workspace import materialize
from clickcast.functions import metrics
from clickcast.layouts import BOOKING, BOOKING_FEATURES
from clickcast.models import linear
from clickcast.models.descent import DescentState, DescentSettings, TrainingSet
from clickcast.models.linear import Scaler, score_by_id, score_with_models
from clickcast.operators.evaluation import compute_confusion_matrix
from clickcast.operators.feature_stats import compute_moments_by_group
from clickcast.operators.impressions import (
    deduplicate_impressions,
    feature_vector,
    search_date,
    with_click_history,
)

_MONTH_INDEX_EXPR = "year(search_date) * 12 + month(search_date) - 1 AS month_no"


def _build_booking_examples(
    impressions: DataFrame, extra_col: Column | str
) -> DataFrame:
    """Deduplicate impressions with a known booking label and add ``label`` and ``features`` columns."""
    labelled = impressions.filter(metrics.is_known_label("booked"))
    deduped = deduplicate_impressions(labelled, extra_col, "booked", *BOOKING_FEATURES)
    return deduped.withColumns(
        {"label": col("booked"), "features": feature_vector(BOOKING_FEATURES)}
    )


def _collect_moments_by_group(feature_moments: DataFrame, group_col: str) -> DataFrame:
    return feature_moments.groupBy(group_col).agg(
        F.max("line_count").alias("example_count"),
        sort_array(collect_list(struct("feature_no", "mean", "deviation"))).alias(
            "moments"
        ),
    )


def fit_per_site(
    impressions: DataFrame, settings: DescentSettings = DescentSettings()
) -> DataFrame:
    """Fit a model and scaler for each site that has both classes, and return the weights.

    Sites are trained in fixed-size batches to support any number of sites.
    """
    spark = impressions.sparkSession
    width = BOOKING.width
    examples = _build_booking_examples(impressions.filter("site IS NOT NULL"), "site")
    examples = materialize(
        examples.select("impression_id", "site", "label", "features")
    )
    # Append the label as an extra feature: its standard deviation is positive exactly when a site has both classes.
    with_label = examples.withColumn(
        "features", array_append("features", col("label").cast("double"))
    )
    sites = _collect_moments_by_group(
        compute_moments_by_group(with_label, "site"), "site"
    ).filter(f"moments[{width}].deviation > 0")

    schema = "site string, feature_no int, weight double, example_count bigint, iterations int"
    results = [create_local_df(spark, [], schema)]
    for batch in pages(sites, "site", linear.MAX_MODELS_PER_PASS):
        site_lookup = create_local_df(
            spark,
            [(row.site, i) for i, row in enumerate(batch)],
            "site string, site_no int",
        )
        batch_examples = lookup_join(examples, site_lookup, ["site"]).filter(
            "site_no IS NOT NULL"
        )
        initial_states = [
            DescentState.start(
                Scaler.from_moments(row.moments[:width], width),
                settings,
                range(site_no, site_no + 1),
            )
            for site_no, row in enumerate(batch)
        ]
        with TrainingSet(batch_examples, "impression_id", "site_no") as training_set:
            rows = [
                (row.site, feature_no, weight, row.example_count, state.iteration)
                for row, state in zip(
                    batch, training_set.finish(initial_states), strict=True
                )
                for feature_no, weight in enumerate(state.model.weights)
            ]
        results.append(materialize(create_local_df(spark, rows, schema)))
    return union_all(results)


def _compute_prior_month_moments(examples: DataFrame) -> DataFrame:
    """For each month after the first, merge the monthly feature moments of all preceding months."""
    prior_months = (
        Window.partitionBy("feature_no")
        .orderBy("month_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Center on the first month's mean so that a large offset does not cause catastrophic cancellation in the variance.
    monthly_moments = compute_moments_by_group(examples, "month_no").withColumn(
        "origin",
        first("mean").over(Window.partitionBy("feature_no").orderBy("month_no")),
    )
    sum_squares_sql = (
        "(line_count - 1) * pow(deviation, 2) + line_count * pow(mean - origin, 2)"
    )
    return (
        monthly_moments.select(
            "month_no",
            "feature_no",
            "origin",
            F.sum("line_count").over(prior_months).alias("line_count"),
            expr("sum(line_count * (mean - origin))").over(prior_months).alias("total"),
            expr(f"sum({sum_squares_sql})").over(prior_months).alias("squares"),
        )
        .filter("line_count > 0")
        .selectExpr(
            "month_no",
            "feature_no",
            "line_count",
            "origin + total / line_count AS mean",
            "sqrt(greatest(squares - total * total / line_count, 0) / greatest(line_count - 1, 1)) AS deviation",
        )
    )


def backtest_by_month(
    impressions: DataFrame, settings: DescentSettings = DescentSettings()
) -> DataFrame:
    """Compute each month's confusion matrix using a model and scaler fitted on all preceding months."""
    examples = _build_booking_examples(
        impressions.filter("searched_at IS NOT NULL"), search_date()
    )
    examples = materialize(
        examples.selectExpr("impression_id", _MONTH_INDEX_EXPR, "label", "features")
    )
    prior_moments = _collect_moments_by_group(
        _compute_prior_month_moments(examples), "month_no"
    )

    month_no = col("month_no")
    results = [
        create_local_df(
            examples.sparkSession,
            [],
            f"model_id int, {metrics.CONFUSION_SCHEMA}, train_count bigint",
        )
    ]
    for batch in pages(prior_moments, "month_no", linear.MAX_MODELS_PER_PASS):
        initial_states = [
            DescentState.start(
                Scaler.from_moments(row.moments, BOOKING.width),
                settings,
                range(row.month_no),
            )
            for row in batch
        ]
        with TrainingSet(
            examples.filter(month_no < batch[-1].month_no), "impression_id", "month_no"
        ) as training_set:
            models = {
                row.month_no: state.model
                for row, state in zip(
                    batch, training_set.finish(initial_states), strict=True
                )
            }
        test_examples = examples.filter(
            month_no.between(min(models), max(models))
        ).withColumn("model_id", month_no)
        train_counts = create_map(
            *[
                lit(value)
                for row in batch
                for value in (row.month_no, row.example_count)
            ]
        )
        matrices = compute_confusion_matrix(
            score_by_id(test_examples, models), ["model_id"]
        )
        results.append(
            matrices.withColumn(
                "train_count", train_counts[col("model_id")].cast("bigint")
            )
        )
    test_month = expr(
        "make_date(int(model_id div 12), model_id % 12 + 1, 1) AS test_month"
    )
    return union_all(results).select(
        test_month, "train_count", *metrics.CONFUSION_CELLS, metrics.auc()
    )


def evaluate_click_feature_uplift(
    impressions: DataFrame, settings: DescentSettings = DescentSettings()
) -> DataFrame:
    """Compare latest-month log loss and AUC using no click feature, the click flag, or the historical click rate."""
    feature_cols = [*BOOKING_FEATURES, "property_click_rate"]
    clicked_idx = feature_cols.index("clicked")
    click_rate_idx = feature_cols.index("property_click_rate")
    masked_features = {
        "base": (clicked_idx, click_rate_idx),
        "clicked": (click_rate_idx,),
        "click_rate": (clicked_idx,),
    }

    dated = impressions.filter("searched_at IS NOT NULL")
    deduped = materialize(
        deduplicate_impressions(
            dated, search_date(), "property_id", "booked", *BOOKING_FEATURES
        )
    )
    examples = (
        with_click_history(deduped, ["property"])
        .filter(metrics.is_known_label("booked"))
        .withColumn("features", feature_vector(feature_cols))
        .selectExpr("impression_id", _MONTH_INDEX_EXPR, "booked AS label", "features")
    )
    return _compare_on_latest_month(
        materialize(examples), len(feature_cols), masked_features, settings
    )


def _compare_on_latest_month(
    examples: DataFrame,
    width: int,
    masked_features: dict[str, Sequence[int]],
    settings: DescentSettings,
) -> DataFrame:
    """Fit one model per ablation variant in ``masked_features`` and evaluate it on the held-out latest month.

    Log loss and AUC are null if there is no earlier month to train on.
    """
    is_test = col("month_no") == examples.agg(F.max("month_no")).first()[0]
    train = examples.filter(~is_test)
    scaler = Scaler.fit(train, width)
    with TrainingSet(train, "impression_id") as training_set:
        final_states = training_set.finish(
            [
                DescentState.start(scaler.without(*indices), settings)
                for indices in masked_features.values()
            ]
        )
    test_metrics = (
        score_with_models(
            examples.filter(is_test),
            {i: state.model for i, state in enumerate(final_states)},
        )
        .groupBy("model_id")
        .agg(
            count("*").alias("test_count"),
            avg(metrics.log_loss()).alias("log_loss"),
            *metrics.confusion_counts(),
        )
    )
    variants = create_local_df(
        examples.sparkSession,
        enumerate(masked_features),
        "model_id bigint, variant string",
    )
    was_trained = lit(final_states[0].iteration > 0)
    return variants.join(test_metrics, "model_id", "left").select(
        "variant",
        coalesce("test_count", lit(0)).alias("test_count"),
        when(was_trained, col("log_loss")).alias("log_loss"),
        when(was_trained, metrics.auc()).alias("auc"),
    )
