"""Out-of-fold jobs: each labelled ticket is scored by a model trained on the other ten folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import DEFAULTS, FOLD_COUNT, display_id
from pigeonhole.operators.groups import sum_by_group
from pigeonhole.operators.naive_bayes import fit_for_evaluation
from pigeonhole.operators.scoring import rank_labels
from pigeonhole.operators.validation import (
    OUT_OF_FOLD_FAMILY,
    accuracy,
    build_out_of_fold_bags,
    count_correct,
    fit_and_predict,
    aggregate_by_index,
)
from pigeonhole.sources.tables import read_issues
from pigeonhole.sources.workspace import get_dataset

CONFIDENCE_THRESHOLDS = (0.0, 0.5, 0.9, 0.99, 0.999, 0.9999)


def _predict_out_of_fold(
    spark: SparkSession, data_dir: str, *keep_cols: Column
) -> DataFrame:
    bags = build_out_of_fold_bags(read_issues(spark, data_dir), "record_id", *keep_cols)
    return fit_and_predict(bags, OUT_OF_FOLD_FAMILY)


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Predict every labelled ticket once, and store the predictions with each fold's accuracy.

    A prediction is correct if it equals the subsystem name. It is null only if the other folds
    are empty.
    """
    predictions = _predict_out_of_fold(spark, data_dir).selectExpr(
        "record_id",
        "fold",
        "label",
        "predicted",
        "confidence",
        "predicted <=> label AS is_correct",
    )
    with get_dataset(
        spark, workspace, "out_of_fold_predictions"
    ).new_version() as version:
        stored_predictions = version.write(predictions)
        aggregates = [count_correct(), F.count("record_id").alias("total")]
        per_fold = aggregate_by_index(
            stored_predictions, "fold", FOLD_COUNT, *aggregates
        )
        version.write(per_fold.select("*", accuracy()), "fold_accuracy")
        return stored_predictions


def subsystem_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 for each subsystem.

    Returns one row per label, where ``support`` is its ticket count. Precision is null for a label
    that is never predicted.
    """
    # Unpivot each prediction into two rows: one for the true label and one for the predicted label.
    unpivoted = _predict_out_of_fold(spark, data_dir).selectExpr("""stack(2,
               label, 1, 0, if(label = predicted, 1, 0),
               predicted, 0, 1, 0
           ) AS (label, support, predicted_count, hits)""")
    per_label = sum_by_group(unpivoted, "label").filter("support > 0")
    return per_label.selectExpr(
        "*",
        "try_divide(hits, predicted_count) AS precision_score",
        "hits / support AS recall_score",
        "2 * hits / (support + predicted_count) AS f1_score",
    )


def misfiled_issues(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.99
) -> DataFrame:
    """List tickets confidently predicted to belong to another subsystem, for manual review.

    ``score_gap`` is the predicted label's score minus the current label's, or null if the model
    lacks the current label. The placeholder for a missing subsystem is never suggested.
    """
    predictions = _predict_out_of_fold(spark, data_dir, display_id()).select(
        "record_id",
        "display_id",
        "label",
        "predicted",
        "confidence",
        (F.col("score") - F.col("label_score")).alias("score_gap"),
    )
    is_reassignment = ~F.col("predicted").isin(
        F.col("label"), F.lit(DEFAULTS["subsystem.name"])
    )
    return predictions.filter(is_reassignment & (F.col("confidence") >= min_confidence))


def _metrics_at_threshold(threshold: float) -> Column:
    is_assigned = F.col("confidence") >= threshold
    return F.struct(
        F.lit(threshold).cast("decimal(5,4)").alias("threshold"),
        F.count_if(is_assigned).alias("assigned"),
        F.count_if(is_assigned & F.col("is_correct")).alias("correct"),
    )


def auto_assign_coverage(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = CONFIDENCE_THRESHOLDS,
) -> DataFrame:
    """Report the coverage and accuracy of automatic assignment at each confidence threshold.

    Returns one row per threshold. ``coverage`` is the fraction of labelled tickets whose confidence
    meets the threshold, and ``accuracy`` is the fraction of those that are predicted correctly.
    """
    return (
        _predict_out_of_fold(spark, data_dir)
        .selectExpr(
            "round(confidence, 9) AS confidence", "predicted = label AS is_correct"
        )
        .agg(
            F.count("*").alias("total"),
            F.array(*map(_metrics_at_threshold, thresholds)).alias("outcomes"),
        )
        .select("total", F.inline_outer("outcomes"))
        .selectExpr(
            "* EXCEPT (total)",
            "try_divide(assigned, total) AS coverage",
            "try_divide(correct, assigned) AS accuracy",
        )
    )


def suggestion_hit_rates(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Report the top-k accuracy of subsystem suggestions for each k from 1 to ``count``.

    Use this to decide how many suggestions to show on a triage screen.
    """
    bags = build_out_of_fold_bags(read_issues(spark, data_dir))
    ranked = rank_labels(bags, fit_for_evaluation(bags, OUT_OF_FOLD_FAMILY), count)
    hit_counts_sql = ", ".join(
        f"count_if(rank <= {k} AND predicted = label)" for k in range(1, count + 1)
    )
    return (
        ranked.selectExpr(
            "count_if(rank = 1) AS total", f"array({hit_counts_sql}) AS per_length"
        )
        .selectExpr("total", "posexplode_outer(per_length) AS (index, hits)")
        .selectExpr("index + 1 AS suggestion_count", "hits", "total")
        .withColumn("hit_rate", F.try_divide("hits", "total"))
    )
