"""Tests for Naive Bayes training, incremental updates and prediction."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pigeonhole.functions.tokens import TextField
from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.blocks import (
    BLOCK_BUDGET_SETTING,
    BLOCK_SIZE_SETTING,
    assign_blocks,
)
from pigeonhole.operators.explanations import top_distinctive_terms, compute_likelihoods
from pigeonhole.operators.joins import BROADCAST_BUDGET_SETTING
from pigeonhole.operators.naive_bayes import fit, update
from pigeonhole.operators.scoring import (
    prepare_scoring_inputs,
    predict,
    rank_labels,
    explain_predictions,
)
from pigeonhole.operators.staging import estimate_total_bytes
from pigeonhole.operators.variants import ModelFamily, ModelVariant
from pigeonhole.plans.training import training_vectors
from pigeonhole.plans.triage import predict_unlabelled_issues
from pigeonhole.sources.workspace import get_dataset
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows

EXAMPLES = [("x", "a a b"), ("y", "a"), ("y", "b c c"), ("z", "d"), ("x", "")]


def _make_bags(spark, examples):
    rows = [(row_id, *example) for row_id, example in enumerate(examples)]
    df = spark.createDataFrame(rows, "id int, label string, text string")
    fields = [TextField("text", stem=False, longest=1)]
    return assign_blocks(build_token_bags(df, "id", "label", fields=fields))


def test_weights_match_hand_computed_values(spark):
    rows = compute_likelihoods(fit(_make_bags(spark, EXAMPLES[:2]))).collect()
    weights = {(row.label, row.term): row.weight_sum for row in rows}
    assert weights == pytest.approx(
        {("x", "a"): 8 / 9, ("x", "b"): 2 / 3, ("y", "a"): 2 / 3}
    )
    (row,) = [row for row in rows if row.label == "y"]
    assert (row.log_prior, row.log_likelihood) == pytest.approx(
        (math.log(1 / 2), math.log(5 / 8))
    )


def test_scores_match_mllib_on_exported_vectors(spark, sample, sample_dir, workspace):
    vectors = training_vectors(spark, sample_dir, workspace).collect()
    terms = get_dataset(spark, workspace, "training_vectors").latest().read("terms")
    term_ids = dict(terms.select("term", "term_id").collect())
    training_rows = [
        (v.label_id, Vectors.sparse(v.vector_size, v.term_ids, v.weights))
        for v in vectors
    ]
    model = NaiveBayes().fit(
        spark.createDataFrame(training_rows, ["label", "features"])
    )
    log_priors = model.pi.toArray()
    log_likelihoods = model.theta.toArray()

    def compute_best_score(record):
        term_counts = [
            (term_ids[term], count)
            for term, count in brute_force.bag(record).items()
            if term in term_ids
        ]
        return max(
            log_priors
            + sum(count * log_likelihoods[:, term_id] for term_id, count in term_counts)
        )

    unlabelled = [
        record for record in sample["issues"] if not brute_force.is_labelled(record)
    ]
    assert_same_rows(
        predict_unlabelled_issues(spark, sample_dir).select("record_id", "score"),
        [
            {"record_id": record["record_id"], "score": compute_best_score(record)}
            for record in unlabelled
        ],
    )


def test_unknown_terms_fall_back_to_priors_and_ties_break_by_code_point(spark):
    model = fit(
        _make_bags(
            spark, [("é", "a"), ("b", "a"), ("Z", "a"), ("most", "b"), ("most", "b")]
        )
    )
    ranked = rank_labels(_make_bags(spark, [("other", "new"), ("b", "")]), model, 9)
    rows = ranked.orderBy("id", "rank").collect()
    assert [row.predicted for row in rows] == ["most", "Z", "b", "é"] * 2
    assert [row.confidence for row in rows] == pytest.approx(
        [3 / 9, 2 / 9, 2 / 9, 2 / 9] * 2
    )
    assert (rows[0].label_score, rows[4].label_score) == (
        None,
        pytest.approx(math.log(2 / 9)),
    )


def test_confidence_does_not_underflow_for_long_documents(spark):
    row = predict(
        _make_bags(spark, [("z", "d " * 50_000)]), fit(_make_bags(spark, EXAMPLES))
    ).first()
    assert (row.predicted, row.confidence) == ("z", 1.0)
    assert math.exp(row.score) == 0


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], (None, None)), ([("x", "")], ("x", 1)), ([("x", "a")], ("x", 1))],
)
def test_models_with_fewer_than_two_labels(spark, examples, expected):
    model = fit(_make_bags(spark, examples))
    bags = _make_bags(spark, [("x", "a b")])
    assert predict(bags, model).select("predicted", "confidence").collect() == [
        expected
    ]
    assert explain_predictions(bags, model).isEmpty()
    assert top_distinctive_terms(model, 5).isEmpty()


def test_block_size_does_not_change_predictions(spark, configure):
    model = fit(_make_bags(spark, EXAMPLES))
    expected = collect_rows(
        predict(_make_bags(spark, EXAMPLES * 6), model).drop("block")
    )
    configure(BLOCK_SIZE_SETTING, 3)
    bags = _make_bags(spark, EXAMPLES * 6)
    assert bags.groupBy("block").count().agg(F.max("count")).first()[0] == 3
    assert_same_rows(predict(bags, model).drop("block"), expected)


def test_long_document_blocks_and_model_rows_stay_within_memory_budget(
    spark, configure
):
    words = [f"word{n}" for n in range(3000)]
    long_documents = [
        (f"l{n % 5}", " ".join(words[n :: 20 + n % 40])) for n in range(90)
    ]
    bags = _make_bags(spark, long_documents)
    model = fit(
        bags, ModelFamily([ModelVariant(trains=f"id % 3 != {k}") for k in range(3)])
    )
    expected = collect_rows(predict(bags, model).drop("block"))

    configure(BLOCK_BUDGET_SETTING, 100_000)
    blocks, model_rows = prepare_scoring_inputs(bags, model)
    model_sizes = [
        size
        for _, size in model_rows.groupBy("block")
        .agg(estimate_total_bytes(model_rows))
        .collect()
    ]
    block_sizes = blocks.apply(
        lambda block_bags, _: pa.table({"size": [block_bags.nbytes]}),
        model_rows,
        "size long",
    )
    assert 10 * 100_000 < sum(model_sizes)
    assert max(model_sizes + [row.size for row in block_sizes.collect()]) <= 100_000
    assert_same_rows(predict(bags, model).drop("block"), expected)


@pytest.mark.parametrize("apart", [False, True])
def test_family_variants_match_independently_fitted_models(spark, apart):
    bags = _make_bags(spark, EXAMPLES)
    variants = [
        ModelVariant(trains="id < 2", tests="id > 0 OR NULL", smoothing=0.1),
        ModelVariant(trains="id > 0", weighting="document", weighted_scoring=True),
    ]
    actual = collect_rows(
        predict(bags, fit(bags, ModelFamily(variants, scored_apart=apart)))
    )
    expected = [
        row | {"variant": index}
        for index, variant in enumerate(variants)
        for row in collect_rows(predict(bags, fit(bags, ModelFamily([variant]))))
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("budget", [0, 10**6])
def test_incremental_update_with_additions_and_removals_matches_full_refit(
    spark, configure, budget
):
    configure(BROADCAST_BUDGET_SETTING, budget)
    removed = [("x", "a a b"), ("z", "d")]
    added = [("w", "a e")]
    changes = _make_bags(spark, removed + added).withColumn(
        "copies", F.expr("if(id < 2, -1, 2)")
    )
    updated = update(fit(_make_bags(spark, EXAMPLES)), changes)
    refitted = fit(
        _make_bags(spark, [e for e in EXAMPLES if e not in removed] + added * 2)
    )
    assert_same_rows(updated.labels, collect_rows(refitted.labels))
    assert_same_rows(
        *[
            collect_rows(compute_likelihoods(model).drop("entries"))
            for model in (updated, refitted)
        ]
    )


@pytest.mark.parametrize("settings", [{"smoothing": 0}, {"weighting": "other"}])
def test_variant_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        ModelVariant(**settings)
