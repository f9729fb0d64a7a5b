"""Self-training: iteratively update a model with its own high-confidence predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.records import fill_null
from pigeonhole.operators.naive_bayes import Model, update
from pigeonhole.operators.scoring import predict
from pigeonhole.operators.staging import materialize


def assign_pseudo_labels(
    model: Model, bags: DataFrame, min_confidence: float, max_rounds: int
) -> DataFrame:
    """Return each bag's ``adopted_round``, ``label`` and ``confidence``; null if never labeled.

    In each round, all predictions with at least ``min_confidence`` become pseudo-labels and are
    added to the model's counts before the remaining bags are rescored. The original training
    issues are never reread.
    """
    if max_rounds < 1:
        raise ValueError(f"max_rounds must be at least 1, not {max_rounds}")
    is_confident = fill_null(F.col("confidence") >= min_confidence, False)
    round_results = []
    for round_number in range(1, max_rounds + 1):
        predictions = predict(bags, model, keep_bags=True).drop("variant")
        scored_bags = materialize(predictions.withColumnRenamed("predicted", "label"))
        pseudo_labeled = scored_bags.filter(is_confident)
        bags = scored_bags.filter(~is_confident).select(*bags.columns)
        round_results.append(
            pseudo_labeled.select(
                "record_id",
                F.lit(round_number).alias("adopted_round"),
                "label",
                "confidence",
            )
        )
        if round_number == max_rounds or pseudo_labeled.isEmpty():
            break
        model = update(model, pseudo_labeled.withColumn("copies", F.lit(1)))
    unlabeled_ids = bags.select("record_id")
    return reduce(DataFrame.unionByName, round_results).unionByName(
        unlabeled_ids, allowMissingColumns=True
    )
