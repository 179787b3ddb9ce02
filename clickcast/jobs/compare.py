"""Model comparison jobs: k-fold cross-validation, and tree vs. logistic regression on the same examples."""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame

from clickcast.distributed.frames import run_concurrently
from clickcast.distributed.workspace import materialize
from clickcast.jobs.common import write_report
from clickcast.models.descent import fit_logistic
from clickcast.models.forest import Forest
from clickcast.models.tree_fit import TreeSettings, fit_tree, score_out_of_fold
from clickcast.models.tuning import LOGISTIC_SPACE, TREE_SPACE
from clickcast.operators.evaluation import evaluate
from clickcast.sources.store import publish_snapshot


def cross_validate(
    examples: DataFrame,
    output: str,
    settings: TreeSettings = TREE_SPACE.default,
    folds: int = 5,
) -> DataFrame:
    """Write out-of-fold predictions and report per-fold AUC with its mean and standard deviation."""
    scored_df = score_out_of_fold(examples, settings, folds)
    stored_df = publish_snapshot(
        scored_df.select("line_id", "fold", "label", "prediction"), f"{output}/scores"
    )
    fold_auc = {
        row.fold: row.auc for row in sorted(evaluate(stored_df, ["fold"]).collect())
    }
    valid_aucs = [auc for auc in fold_auc.values() if auc is not None]
    report = {
        "fold_auc": fold_auc,
        "mean_auc": statistics.mean(valid_aucs) if valid_aucs else None,
        "auc_deviation": statistics.stdev(valid_aucs) if len(valid_aucs) > 1 else None,
    }
    write_report(examples.sparkSession, output, report)
    return stored_df


def compare_learners(
    train_df: DataFrame, holdout_df: DataFrame, num_features: int, output: str
) -> DataFrame:
    """Fit both default models, write their holdout predictions, and report their metrics and which AUC is higher."""
    spark = train_df.sparkSession
    train_df = materialize(train_df.select("line_id", "label", "features"))
    tree, logistic = run_concurrently(
        spark,
        [
            lambda: Forest(fit_tree(train_df, TREE_SPACE.default)),
            lambda: fit_logistic(train_df, num_features, LOGISTIC_SPACE.default).model,
        ],
    )
    scored_df = holdout_df.select("line_id", "label", "features")
    for name, model in (("tree", tree), ("logistic", logistic)):
        scored_df = model.score(scored_df).selectExpr(
            *scored_df.columns, f"prediction AS {name}_prediction"
        )
    stored_df = publish_snapshot(scored_df.drop("features"), f"{output}/scores")

    unpivot_sql = "stack(2, 'tree', tree_prediction, 'logistic', logistic_prediction) AS (learner, prediction)"
    metrics = evaluate(
        stored_df.selectExpr("label", unpivot_sql), ["learner"]
    ).collect()
    best_learner = (
        max(metrics, key=lambda row: row.auc).learner
        if len({row.auc for row in metrics}) > 1
        else None
    )
    write_report(
        spark,
        output,
        {**{row.learner: row.asDict() for row in metrics}, "higher_auc": best_learner},
    )
    return stored_df
