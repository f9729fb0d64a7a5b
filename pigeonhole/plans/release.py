"""Jobs for model promotion and confidence calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import is_labelled, label, ticket_fold
from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.blocks import assign_blocks
from pigeonhole.operators.calibration import (
    evaluate_curve,
    fit_isotonic_curve,
    predict_with_margins,
)
from pigeonhole.operators.naive_bayes import fit_for_evaluation_and_serving
from pigeonhole.operators.staging import materialize
from pigeonhole.operators.tickets import get_new_labelled_tickets, build_ticket_history
from pigeonhole.operators.validation import (
    OUT_OF_FOLD_FAMILY,
    build_out_of_fold_bags,
    evaluate_model,
)
from pigeonhole.plans.training import (
    MODEL_DATASET,
    model_size_columns,
    get_or_train_baseline_version,
)
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.sources.model_store import (
    is_active_model,
    activate_model,
    read_model,
    refresh_model,
)
from pigeonhole.sources.tables import read_issues, read_table, read_untriaged_issues
from pigeonhole.sources.workspace import get_dataset, resolve_workspace_folder


def promote_retrained_model(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Retrain on the updated tickets and promote the new model only if it is at least as accurate.

    The ``current`` model is the baseline trained on the issues table. Both models are evaluated on
    one fold of the tickets found only in the update feed, held out from ``candidate`` training. If the
    holdout is empty, the baseline is kept. Returns one row per model; ``in_use`` marks the active one.
    """
    workspace = resolve_workspace_folder(spark, workspace)
    issues = read_issues(spark, data_dir)
    updates = read_table(spark, data_dir, "issue_updates")
    holdout = materialize(
        get_new_labelled_tickets(issues, updates).filter(ticket_fold() == 0)
    )
    history = (
        build_ticket_history(issues, updates).filter(is_labelled()).select("*", label())
    )
    training = history.filter("is_current").join(holdout, list(TICKET_KEY), "left_anti")
    baseline_version = get_or_train_baseline_version(spark, data_dir, workspace)
    candidate_dataset = get_dataset(spark, workspace, "candidate_model")
    refresh_model(candidate_dataset, training, history, base=baseline_version)

    versions = {"current": baseline_version, "candidate": candidate_dataset.latest()}
    results = []
    for name, version in versions.items():
        model = read_model(version)
        size_cols = [
            size.alias(col_name) for col_name, size in model_size_columns(model).items()
        ]
        metrics = evaluate_model(holdout, model)
        results.append(metrics.select(F.lit(name).alias("model"), *size_cols, "*"))
    report = materialize(results[0].union(results[1]))
    candidate, baseline = sorted(report.collect())
    should_promote = candidate.total > 0 and candidate.correct >= baseline.correct

    model_dataset = get_dataset(spark, workspace, MODEL_DATASET)
    activate_model(
        model_dataset, versions["candidate" if should_promote else "current"]
    )
    active_names = [
        name
        for name, version in versions.items()
        if is_active_model(model_dataset, version)
    ]
    return report.withColumn("in_use", F.col("model").isin(active_names))


def calibrate_confidence(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate the calibrated probability that each untriaged ticket's prediction is correct.

    Naive Bayes is overconfident, so an isotonic curve is fitted to out-of-fold accuracy as a function
    of the margin over the runner-up, and saved with the model. Returns one row per untriaged
    record; ``calibrated_confidence`` is null if there were no examples to fit the curve on.
    """
    bags = build_out_of_fold_bags(read_issues(spark, data_dir), "record_id")
    with get_dataset(spark, workspace, "calibrated_model").new_version() as version:
        fold_models, model = fit_for_evaluation_and_serving(
            bags, OUT_OF_FOLD_FAMILY, keep=version.write
        )
        out_of_fold_predictions = predict_with_margins(
            bags, fold_models, "record_id", "label"
        )
        examples = out_of_fold_predictions.dropna().selectExpr(
            "margin", "predicted = label AS is_correct"
        )
        curve = version.write(fit_isotonic_curve(examples), "curve")
    untriaged_bags = assign_blocks(
        build_token_bags(read_untriaged_issues(spark, data_dir), "record_id")
    )
    predictions = predict_with_margins(untriaged_bags, model, "record_id")
    return predictions.withColumn(
        "calibrated_confidence", evaluate_curve(curve, "margin")
    ).drop("margin")
