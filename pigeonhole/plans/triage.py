"""Inference jobs that apply the classifier to untriaged tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import (
    DEFAULTS,
    UNLABELLED,
    assignee_logins,
    display_id,
    filled,
    is_labelled,
    label,
    fill_null,
)
from pigeonhole.functions.tokens import COMMENTS, ISSUE_FIELDS
from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.blocks import assign_blocks
from pigeonhole.operators.explanations import top_contributing_terms
from pigeonhole.operators.groups import most_frequent
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.naive_bayes import fit
from pigeonhole.operators.scoring import (
    PREDICTION_COLUMNS,
    predict,
    predict_issues,
    rank_labels,
)
from pigeonhole.operators.self_training import assign_pseudo_labels
from pigeonhole.operators.staging import materialize
from pigeonhole.operators.tickets import build_ticket_history
from pigeonhole.operators.validation import fit_and_predict
from pigeonhole.operators.variants import ModelFamily, ModelVariant
from pigeonhole.plans.ingest import parse_fetched_issues
from pigeonhole.plans.training import get_or_train_model
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.sources.tables import (
    read_issue_table,
    read_labelled_issues,
    read_issues,
    read_table,
    read_untriaged_issues,
)
from pigeonhole.sources.workspace import get_dataset

# Suggestion probabilities below this threshold are reported as 0.
MIN_PROBABILITY = 1e-12


def _build_untriaged_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_blocks(
        build_token_bags(read_untriaged_issues(spark, data_dir), "record_id")
    )


def _predict_untriaged(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    *passthrough_cols: Column | str,
) -> DataFrame:
    model = get_or_train_model(spark, data_dir, workspace)
    return predict_issues(
        read_untriaged_issues(spark, data_dir), model, "record_id", *passthrough_cols
    )


def predict_unlabelled_issues(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    project: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Predict the subsystem of each unlabelled ticket with the saved model and publish the results.

    Returns one row per untriaged record. ``score`` is the top label's log score and ``confidence`` is
    its probability across all labels. Tickets with no known terms fall back to the priors.

    Args:
        project: Predict only this project's tickets, using that project's model.
        stored: Workspace dataset to read tickets from, such as ``crawled_issues``.
    """
    model = get_or_train_model(spark, data_dir, workspace, project, stored)
    untriaged = read_issue_table(spark, data_dir, workspace, project, stored).filter(
        ~is_labelled()
    )
    predictions = predict_issues(untriaged, model, "record_id", display_id())
    return get_dataset(spark, workspace, "predictions", project).publish(predictions)


def triage_fetched_issues(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Predict the subsystem of newly fetched tickets. Invalid responses are quarantined.

    Returns one row per valid response, even if the ticket already has a ``current_subsystem``. That
    value does not affect the prediction.
    """
    issues = parse_fetched_issues(spark, data_dir, workspace).filter("status = 'ok'")
    model = get_or_train_model(spark, data_dir, workspace)
    current_subsystem = F.col("subsystem.name").alias("current_subsystem")
    return predict_issues(issues, model, "fetch_id", "display_id", current_subsystem)


def top_subsystem_suggestions(
    spark: SparkSession, data_dir: str, workspace: str | None = None, count: int = 3
) -> DataFrame:
    """Suggest the most likely subsystems for each untriaged ticket.

    Returns one row per record and ``suggestion_rank``. The top-ranked suggestion is the prediction.
    """
    model = get_or_train_model(spark, data_dir, workspace)
    ranked = rank_labels(_build_untriaged_bags(spark, data_dir), model, count)
    return ranked.filter(F.isnotnull("predicted")).selectExpr(
        "record_id",
        "rank AS suggestion_rank",
        "predicted AS label",
        "score",
        f"if(confidence >= {MIN_PROBABILITY}, confidence, 0) AS probability",
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, workspace: str | None = None, count: int = 5
) -> DataFrame:
    """List the terms that contribute most to each prediction's margin over the runner-up.

    A term's ``contribution`` is the total that its occurrences add to the margin. Only positive
    contributions are returned, ranked in descending order.
    """
    model = get_or_train_model(spark, data_dir, workspace)
    terms = top_contributing_terms(_build_untriaged_bags(spark, data_dir), model, count)
    return terms.select(
        "record_id", "term_rank", "predicted", "runner_up", "term", "contribution"
    )


def comment_aware_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and predict using each non-deleted comment as an additional text input for its ticket.

    Comments are tokenized like descriptions. Returns one row per untriaged record.
    """
    fields = (*ISSUE_FIELDS, COMMENTS)
    model = fit(
        build_token_bags(read_labelled_issues(spark, data_dir), "label", fields=fields)
    )
    comments_used = fill_null(F.array_size(F.array_compact(COMMENTS.texts())), 0).alias(
        "comments_used"
    )
    bags = build_token_bags(
        read_untriaged_issues(spark, data_dir),
        "record_id",
        comments_used,
        fields=fields,
    )
    predictions = predict(assign_blocks(bags), model)
    return predictions.select(
        "record_id", "comments_used", "bag_length", *PREDICTION_COLUMNS
    )


def predict_issue_type(
    spark: SparkSession, data_dir: str, field: str = "issue_type.name"
) -> DataFrame:
    """Predict missing issue types with the same classifier used for subsystems.

    ``field`` can be any other string field of the record, such as ``priority.name``. The model is
    trained on issues where the field is set and predicts it for the rest.
    """
    issues = read_issues(spark, data_dir)
    is_set = filled(field) != DEFAULTS[field]
    model = fit(build_token_bags(issues.filter(is_set), F.col(field).alias("label")))
    predictions = predict_issues(issues.filter(~is_set), model, "record_id")
    return predictions.withColumnRenamed("predicted", "predicted_type")


def _select_most_experienced(
    assignment_counts: DataFrame, basis: str, *group_cols: str
) -> DataFrame:
    totals = assignment_counts.groupBy(*group_cols, "assignee").agg(
        F.sum("count").alias("handled")
    )
    top_assignee = F.struct(
        most_frequent("assignee", "handled").alias("assignee"),
        F.max("handled").alias("handled"),
        F.lit(basis).alias("basis"),
    )
    return totals.groupBy(*group_cols).agg(top_assignee.alias(f"{basis}_choice"))


def route_to_assignee(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Route each untriaged ticket to the most frequent assignee of its predicted subsystem.

    Uses assignment history from the ticket's project, falling back to the whole tracker. ``basis``
    records which scope was used, or ``none`` if there is no history. ``handled`` is the number of
    labelled tickets supporting the selection.
    """
    project_col = filled("project").alias("project")
    assignments = read_labelled_issues(spark, data_dir).select(
        F.col("label").alias("predicted"),
        project_col,
        F.explode(assignee_logins()).alias("assignee"),
    )
    assignment_counts = materialize(
        assignments.groupBy("predicted", "project", "assignee").count()
    )

    routed = _predict_untriaged(spark, data_dir, workspace, project_col)
    for basis, join_keys in (
        ("project", ["predicted", "project"]),
        ("tracker", ["predicted"]),
    ):
        routed = lookup_join(
            routed,
            _select_most_experienced(assignment_counts, basis, *join_keys),
            join_keys,
            "left",
        )
    top_assignee = F.coalesce("project_choice", "tracker_choice")
    return routed.select(
        "record_id",
        "predicted",
        top_assignee["assignee"].alias("assignee"),
        fill_null(top_assignee["handled"], 0).alias("handled"),
        fill_null(top_assignee["basis"], "none").alias("basis"),
    )


def triaged_backlog(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count tickets and votes by project, subsystem and state, using predictions where unlabelled.

    Each record counts towards either ``labelled_count`` or ``predicted_count``. Null and negative
    votes are treated as 0.
    """
    report_cols = [
        filled("project").alias("project"),
        filled("issue_state.name").alias("state_name"),
        F.greatest("votes", F.lit(0)).alias("votes"),
    ]
    labelled = read_labelled_issues(spark, data_dir).select(*report_cols, "label")
    predictions = _predict_untriaged(spark, data_dir, workspace, *report_cols)
    subsystem = F.coalesce("label", "predicted", F.lit(UNLABELLED)).alias(
        "subsystem_name"
    )
    return (
        labelled.unionByName(predictions, allowMissingColumns=True)
        .groupBy("project", subsystem, "state_name")
        .agg(
            F.count("label").alias("labelled_count"),
            F.count_if(F.isnull("label")).alias("predicted_count"),
            F.sum("votes").alias("vote_total"),
        )
    )


def retrain_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List untriaged tickets whose prediction would change after a model refresh from the feed.

    The old and new models share most of their training data, so they are fitted together. Both
    score the current version of each ticket, and nothing is saved.
    """
    updates = read_table(spark, data_dir, "issue_updates")
    split_flags = {
        "trains_old": is_labelled() & F.col("is_stored"),
        "trains_new": is_labelled() & F.col("is_current"),
        "is_waiting": ~is_labelled() & F.col("is_current"),
    }
    history = build_ticket_history(read_issues(spark, data_dir), updates).withColumns(
        split_flags
    )
    bags = assign_blocks(
        build_token_bags(
            history.filter(" OR ".join(split_flags)), *TICKET_KEY, label(), *split_flags
        )
    )

    model_names = ("old", "new")
    family = ModelFamily(
        [
            ModelVariant(trains=f"trains_{name}", tests="is_waiting")
            for name in model_names
        ]
    )
    pivot_cols = [
        F.max(F.when(F.col("variant") == variant, F.col(col_name))).alias(
            f"{model_name}_{col_name}"
        )
        for col_name in ("predicted", "confidence")
        for variant, model_name in enumerate(model_names)
    ]
    comparison = fit_and_predict(bags, family).groupBy(*TICKET_KEY).agg(*pivot_cols)
    return comparison.filter("old_predicted IS DISTINCT FROM new_predicted")


def self_training_triage(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.99,
    max_rounds: int = 5,
) -> DataFrame:
    """Iteratively pseudo-label untriaged tickets, retraining on the confident predictions so far.

    Returns one row per untriaged record. Accepted pseudo-labels are final. Stops when no prediction
    reaches ``min_confidence`` or after ``max_rounds``; tickets still unlabelled have null results.
    """
    model = fit(build_token_bags(read_labelled_issues(spark, data_dir), "label"))
    bags = _build_untriaged_bags(spark, data_dir)
    return assign_pseudo_labels(model, bags, min_confidence, max_rounds)
