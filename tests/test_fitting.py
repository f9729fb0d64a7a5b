"""Check that fitting multiple models shuffles counts once and outputs only the required terms."""

from __future__ import annotations

from pigeonhole.operators import naive_bayes
from pigeonhole.operators.naive_bayes import fit, fit_for_evaluation
from pigeonhole.operators.scoring import predict
from pigeonhole.operators.staging import materialize
from pigeonhole.operators.variants import ModelFamily
from tests.comparing import assert_same_rows, collect_rows
from tests.test_scaling import THREE_FOLD_VARIANTS, make_word_bags


def test_counts_are_shuffled_once(spark, capsys):
    plans = {}

    def materialize_spy(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return materialize(df)

    fit(
        make_word_bags(spark, ["a b", "b c", "c"]),
        ModelFamily(THREE_FOLD_VARIANTS),
        materialize_spy,
    )
    assert plans["terms"].count("Exchange") == 1


def test_evaluation_model_counts_all_terms_but_prunes_unused_ones(spark):
    bags = make_word_bags(
        spark, [f"all own{n} third{n % 3} half{n % 2}" for n in range(30)], 4
    )
    full_model = fit(bags, ModelFamily(THREE_FOLD_VARIANTS))
    pruned_model = fit_for_evaluation(bags, ModelFamily(THREE_FOLD_VARIANTS))
    assert sorted(row.term for row in pruned_model.terms.collect()) == [
        "all",
        "half0",
        "half1",
    ]
    assert_same_rows(pruned_model.labels, collect_rows(full_model.labels))
    assert_same_rows(
        predict(bags, pruned_model), collect_rows(predict(bags, full_model))
    )


def test_single_pass_evaluation_and_serving_models_match_separate_fits(spark):
    bags = make_word_bags(spark, [f"all all own{n} half{n % 2}" for n in range(30)], 4)
    evaluation_model, serving_model = naive_bayes.fit_for_evaluation_and_serving(
        bags, ModelFamily(THREE_FOLD_VARIANTS), lambda df, _: df
    )
    assert serving_model.terms.dtypes == fit(bags).terms.dtypes
    for model, reference_model in (
        (serving_model, fit(bags)),
        (evaluation_model, fit(bags, ModelFamily(THREE_FOLD_VARIANTS))),
    ):
        assert_same_rows(
            predict(bags, model), collect_rows(predict(bags, reference_model))
        )
