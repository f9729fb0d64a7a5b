"""Evaluate and cross-validate the classifier on token bags with a ``fold`` column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pigeonhole.functions.records import (
    FOLD_COUNT,
    filled,
    is_labelled,
    label,
    fill_null,
    ticket_fold,
)
from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.blocks import assign_blocks
from pigeonhole.operators.naive_bayes import Model, fit_for_evaluation
from pigeonhole.operators.scoring import predict, predict_issues
from pigeonhole.operators.variants import DEFAULT_VARIANT, ModelFamily, ModelVariant

# Holdout split for comparing hyperparameters: test on fold 0 and train on the other folds.
HOLD_OUT = ModelVariant(trains="fold != 0", tests="fold = 0")


def build_cv_bags(
    issues: DataFrame,
    *keep_cols: Column | str,
    fold: Column | None = None,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Build bags of the labelled issues in blocks, with ``label``, ``subsystem_id`` and ``fold``.

    Bags that are aggregated together during training are adjacent. The ``by`` columns, which define
    groups with separate models, are also retained.
    """
    fold = ticket_fold() if fold is None else fold.alias("fold")
    columns = [
        *keep_cols,
        *by,
        label(),
        filled("subsystem.id").alias("subsystem_id"),
        fold,
    ]
    sort_cols = [*by, label(), fold]
    return assign_blocks(
        build_token_bags(issues.filter(is_labelled()), *columns, order=sort_cols)
    )


def build_fold_variants(
    train_on: str = "fold", base_variant: ModelVariant = DEFAULT_VARIANT
) -> list[ModelVariant]:
    """Build one variant per fold: train on that ``fold`` and test on the ``rest``, or vice versa.

    The train and test predicates of ``base_variant`` further filter the respective sets.
    """
    if train_on not in ("fold", "rest"):
        raise ValueError(f"train_on must be 'fold' or 'rest', not {train_on!r}")
    train_op, test_op = ("=", "!=") if train_on == "fold" else ("!=", "=")
    return [
        replace(
            base_variant,
            trains=f"fold {train_op} {k} AND ({base_variant.trains})",
            tests=f"fold {test_op} {k} AND ({base_variant.tests})",
        )
        for k in range(FOLD_COUNT)
    ]


# Each fold is predicted by a model trained on the other ten.
OUT_OF_FOLD_FAMILY = ModelFamily(
    build_fold_variants(train_on="rest"), scored_apart=True
)


def build_out_of_fold_bags(issues: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Build labelled bags for ``OUT_OF_FOLD_FAMILY``, in blocks that mostly hold a single fold."""
    labelled = issues.filter(is_labelled())
    sort_cols = [ticket_fold(), label()]
    return assign_blocks(
        build_token_bags(labelled, *keep_cols, label(), ticket_fold(), order=sort_cols)
    )


def fit_and_predict(bags: DataFrame, family: ModelFamily) -> DataFrame:
    """Fit each variant on its training set and predict on its test set."""
    return predict(bags, fit_for_evaluation(bags, family))


def aggregate_by_index(
    df: DataFrame, index_col: str, count: int, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``index_col``, with a row for every index from 0 to ``count - 1``.

    Padding rows fill in empty groups, so ``aggregates`` must ignore rows that are null in every
    other column.
    """
    all_indices = df.sparkSession.range(0, count, 1, 1).select(
        F.col("id").cast("int").alias(index_col)
    )
    return (
        df.unionByName(all_indices, allowMissingColumns=True)
        .groupBy(index_col)
        .agg(*aggregates)
    )


def count_correct(truth_col: str = "label") -> Column:
    """Return an aggregate that counts the predictions equal to ``truth_col``."""
    return F.count_if(F.col("predicted") == F.col(truth_col)).alias("correct")


def accuracy() -> Column:
    """Return ``correct / total``, or null if the test set is empty."""
    return F.try_divide("correct", "total").alias("accuracy")


def evaluate_model(issues: DataFrame, model: Model) -> DataFrame:
    """Return one row of ``correct``, ``total`` and ``accuracy``, measured against subsystem ids."""
    predictions = predict_issues(issues, model, filled("subsystem.id").alias("truth"))
    counts = predictions.agg(count_correct("truth"), F.count("*").alias("total"))
    return counts.select("*", accuracy())


def compare_variants(bags: DataFrame, variants: Sequence[ModelVariant]) -> DataFrame:
    """Return one row per ``variant`` with its model size and test accuracy."""
    model = fit_for_evaluation(bags, ModelFamily(variants))
    size_cols = ("train_issues", "vocabulary_size")
    combined = predict(bags, model).unionByName(
        model.labels.select("variant", *size_cols), allowMissingColumns=True
    )
    aggregates = [
        *[fill_null(F.max(name), 0).alias(name) for name in size_cols],
        count_correct(),
        F.count("label").alias("total"),
    ]
    return aggregate_by_index(combined, "variant", len(variants), *aggregates).select(
        "*", accuracy()
    )


def build_accuracy_report(
    bags: DataFrame,
    truth_col: str = "subsystem_id",
    train_on: str = "fold",
    base_variant: ModelVariant = DEFAULT_VARIANT,
) -> DataFrame:
    """Compute counts and accuracy per fold, with the min, max and mean accuracy on every row.

    Args:
        bags: See :func:`build_cv_bags`.
        truth_col: The ground truth column: ``subsystem_id``, or the more lenient ``label``.
        train_on: See :func:`build_fold_variants`.
        base_variant: The smoothing and weighting settings for the models.
    """
    family = ModelFamily(
        build_fold_variants(train_on, base_variant), scored_apart=train_on == "rest"
    )
    predictions = fit_and_predict(bags, family)
    aggregates = [count_correct(truth_col), F.count("predicted").alias("total")]
    per_fold = aggregate_by_index(
        predictions, "variant", FOLD_COUNT, *aggregates
    ).select(
        F.col("variant").alias("fold"),
        "correct",
        (F.col("total") - F.col("correct")).alias("wrong"),
        "total",
        accuracy(),
    )
    global_window = Window.partitionBy()
    return per_fold.select(
        "*",
        F.min("accuracy").over(global_window).alias("min_accuracy"),
        F.max("accuracy").over(global_window).alias("max_accuracy"),
        F.avg("accuracy").over(global_window).alias("avg_accuracy"),
    ).sortWithinPartitions("fold")


def format_accuracy_report(report: DataFrame) -> DataFrame:
    """Format the output of :func:`build_accuracy_report` as one row of human-readable text."""
    line = F.format_string(
        "Fold %2d: %d correct, %d wrong, %d in total, accuracy %.6f",
        *["fold", "correct", "wrong", "total", "accuracy"],
    )
    summary = F.format_string(
        "Minimum accuracy: %.6f\nMaximum accuracy: %.6f\nAverage accuracy: %.6f",
        *[F.first(f"{name}_accuracy") for name in ("min", "max", "avg")],
    )
    return report.agg(
        F.concat_ws("\n", F.sort_array(F.collect_list(line)), summary).alias("text")
    )
