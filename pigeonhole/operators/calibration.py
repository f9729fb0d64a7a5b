"""Isotonic calibration: prediction accuracy as a function of the score margin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.naive_bayes import Model
from pigeonhole.operators.scoring import rank_labels
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STEP_SCHEMA = "margin double, correct bigint, total bigint"


def predict_with_margins(bags: DataFrame, model: Model, *key_cols: str) -> DataFrame:
    """Return each bag's ``predicted`` label, ``confidence`` and ``margin`` over the runner-up.

    ``key_cols`` must uniquely identify a bag. With a single label, the margin is 0.
    """
    top_prediction = [
        F.min_by(name, "rank").alias(name) for name in ("predicted", "confidence")
    ]
    margin = F.round(F.max("score") - F.min("score"), 6).alias("margin")
    return rank_labels(bags, model, 2).groupBy(*key_cols).agg(*top_prediction, margin)


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent steps until accuracy strictly increases. Input must be sorted by margin."""
    steps = []
    for batch in batches:
        for margin, correct, total in zip(*batch.to_pydict().values()):
            while steps and steps[-1][1] * total >= correct * steps[-1][2]:
                margin, prev_correct, prev_total = steps.pop()
                correct = correct + prev_correct
                total = total + prev_total
            steps.append((margin, correct, total))
    if steps:
        yield pa.record_batch([*map(list, zip(*steps))], ["margin", "correct", "total"])


def fit_isotonic_curve(examples: DataFrame) -> DataFrame:
    """Fit an isotonic regression of ``is_correct`` on ``margin``; return step starts and values.

    Merge order does not matter, so each range partition is pooled independently first. For n
    examples, the step values are distinct fractions whose denominators sum to n. This leaves
    at most about n^(2/3) steps, and only these are shuffled to a single task.
    """
    totals = [F.count_if("is_correct").alias("correct"), F.count("*").alias("total")]
    partitioned = examples.groupBy("margin").agg(*totals).repartitionByRange("margin")
    pooled = partitioned.sortWithinPartitions("margin").mapInArrow(
        _pool_adjacent_violators, _STEP_SCHEMA
    )
    steps = (
        pooled.repartition(1)
        .sortWithinPartitions("margin")
        .mapInArrow(_pool_adjacent_violators, _STEP_SCHEMA)
    )
    return steps.selectExpr("margin", "correct / total AS value")


def evaluate_curve(curve: DataFrame, margin_col: str) -> Column:
    """Return the step value for each margin, clamped to the first step; null for an empty curve."""
    steps = curve.toArrow().sort_by("margin")
    if not len(steps):
        return F.lit(None).cast("double")
    boundaries = steps["margin"].to_numpy()[1:]
    values = steps["value"].to_numpy()

    def calibrate(margins: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(boundaries, margins.to_numpy(), side="right")]
        )

    return F.arrow_udf(calibrate, "double")(margin_col)
