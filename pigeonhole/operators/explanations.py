"""Explanations for a single naive Bayes model: its weights and per-term contributions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pigeonhole.operators.groups import top_n_per_group
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.naive_bayes import Model
from pigeonhole.operators.scoring import explain_predictions


def _descending_term_order(value_col: str) -> list[Column]:
    """Order by value descending, then term. Round so floating-point noise cannot break ties."""
    return [F.round(value_col, 6).desc(), F.col("term")]


def _weight_sum(model: Model, mass: Column, train_issues: Column | int) -> Column:
    (variant,) = model.family.variants
    return mass * variant.rarity(train_issues, F.col("ctf_0"))


def _lift(model: Model, weight_sum: Column) -> Column:
    """Return the gain in log likelihood over a term that never occurs with the label."""
    (variant,) = model.family.variants
    return F.log1p(weight_sum / variant.smoothing)


def compute_likelihoods(model: Model) -> DataFrame:
    """Compute ``weight_sum`` and ``log_likelihood`` for each observed (term, label) pair."""
    pairs = lookup_join(
        model.terms.select("*", F.inline("entries")), model.labels, ["label"]
    )
    weight_sum = _weight_sum(model, F.col("mass_0"), F.col("train_issues"))
    log_likelihood = F.col("unseen_log_likelihood") + _lift(model, weight_sum)
    return pairs.withColumns(
        {"weight_sum": weight_sum, "log_likelihood": log_likelihood}
    )


def top_contributing_terms(bags: DataFrame, model: Model, count: int) -> DataFrame:
    """Return the top ``count`` terms per ``record_id`` by contribution to the prediction margin."""
    contributions = explain_predictions(bags, model).filter(
        F.round("contribution", 6) > 0
    )
    return top_n_per_group(
        contributions,
        ["record_id"],
        _descending_term_order("contribution"),
        count,
        "term_rank",
    )


def top_distinctive_terms(model: Model, count: int) -> DataFrame:
    """Return each label's top ``count`` terms by log likelihood minus the other labels' mean."""
    train_issues = model.labels.agg(F.sum("issue_count")).first()[0] or 0
    lift_total = F.aggregate(
        "entries.mass_0",
        F.lit(0.0),
        lambda acc, mass: acc + _lift(model, _weight_sum(model, mass, train_issues)),
    )
    unseen_total = F.sum("unseen_log_likelihood").over(Window.partitionBy("variant"))
    with_totals = replace(
        model,
        terms=model.terms.withColumn("lift_total", lift_total),
        labels=model.labels.filter("label_count > 1").withColumn(
            "unseen_total", unseen_total
        ),
    )
    others_mean = "(lift_total + unseen_total - log_likelihood) / (label_count - 1)"
    margins = compute_likelihoods(with_totals).selectExpr(
        "label", "term", f"log_likelihood - {others_mean} AS margin", "ctf_0 AS ctf"
    )
    return top_n_per_group(
        margins, ["label"], _descending_term_order("margin"), count, "term_rank"
    )
