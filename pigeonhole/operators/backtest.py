"""Expanding-window backtesting: one naive Bayes model per period, trained on all earlier periods.

The bags of words are aggregated once by term, label and period. All models are derived from running
totals of these aggregates, regardless of the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pigeonhole.operators.bags import explode_bags
from pigeonhole.operators.groups import sum_by_group
from pigeonhole.operators.naive_bayes import Model, build_label_table
from pigeonhole.operators.staging import materialize, term_tasks
from pigeonhole.operators.term_sums import compute_partial_sums
from pigeonhole.operators.variants import DEFAULT_VARIANT, ModelFamily


def _running_totals(
    sums: DataFrame, period_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Sum each metric per ``label`` over earlier periods; ``*_after`` includes the current period.

    Totals are forward-filled to every period of the group, starting at the label's first period.
    A window partition therefore has at most one row per label and period.
    """
    metric_cols = [
        name for name in sums.columns if name not in (*group_cols, "label", period_col)
    ]
    group_window = Window.partitionBy(*group_cols)
    label_window = Window.partitionBy(*group_cols, "label").orderBy(period_col)
    preceding_window = label_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = sums.withColumn(
        "periods", F.collect_set(period_col).over(group_window)
    ).select(
        *group_cols,
        "label",
        "periods",
        F.col(period_col).alias("own"),
        F.lead(period_col).over(label_window).alias("next"),
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in metric_cols
        ],
        *[
            F.sum(name).over(label_window).alias(f"{name}_after")
            for name in metric_cols
        ],
    )
    periods_expr = f"explode(filter(periods, p -> p >= own AND (next IS NULL OR p < next))) AS {period_col}"
    forward_filled = {
        name: F.expr(f"if({period_col} = own, {name}, {name}_after)")
        for name in metric_cols
    }
    return (
        cumulative.selectExpr("*", periods_expr)
        .withColumns(forward_filled)
        .drop("periods", "own", "next")
    )


def fit_expanding_window(bags: DataFrame, period_col: str) -> Model:
    """Fit a default-variant model per value of ``period_col``, using bags from earlier periods.

    Each model includes only terms that occur in its own period, since it scores only those bags.
    """
    mass = DEFAULT_VARIANT.mass(F.col("occurrences"), F.col("bag_length")).alias("mass")
    term_counts = explode_bags(bags).select(
        "term", "label", period_col, F.col("occurrences").alias("uses"), mass
    )
    keys = ["term", "label", period_col]
    sums = sum_by_group(
        compute_partial_sums(term_counts, keys).repartition(term_tasks(bags), "term"),
        *keys,
    )
    label_state = F.expr(
        "struct(label, mass AS mass_0, mass_after, uses > 0 AS is_known)"
    )
    term_states = materialize(
        _running_totals(sums, period_col, ["term"])
        .groupBy("term", period_col)
        .agg(
            F.sum("uses").alias("ctf_0"),
            F.sum("uses_after").alias("ctf_after"),
            F.collect_list(label_state).alias("states"),
        )
    )
    entries_expr = "filter(states, state -> state.is_known) AS entries"
    terms = term_states.filter("ctf_0 > 0").selectExpr(
        period_col, "term", "ctf_0", entries_expr
    )

    exploded = term_states.selectExpr("*", "posexplode(states) AS (place, state)")
    deltas = exploded.select("*", "state.*").selectExpr(
        "label",
        period_col,
        "int(NOT is_known) AS term_count",
        "int(ctf_0 = 0 AND place = 0) AS first_terms",
        "mass_after - mass_0 AS mass",
        "mass_after / ctf_after - mass_0 / greatest(ctf_0, 1) AS mass_per_ctf",
    )
    issue_counts = bags.selectExpr("label", period_col, "1 AS issue_count")
    label_deltas = sum_by_group(
        deltas.unionByName(issue_counts, allowMissingColumns=True).fillna(0),
        "label",
        period_col,
    )
    totals = _running_totals(label_deltas, period_col, []).selectExpr(
        *label_deltas.columns, "0 AS variant"
    )
    family = ModelFamily(by=[period_col])
    return Model(terms, materialize(build_label_table(totals, family)), family)
