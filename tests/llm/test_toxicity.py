"""Test hand-computed n-gram probabilities and scores of synthetic texts where "snarf" is toxic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pigeonhole.llm.kneser_ney import (
    PAIR,
    WORD,
    ClassModels,
    count_ngrams,
    extract_words,
)
from pigeonhole.llm.toxicity import (
    count_ngrams_by_class,
    fit_toxicity,
    pool_neutral_words,
    score_toxicity,
)
from tests.llm.corpus import doc, make_df, edge_case_docs, random_words


def _build_models(non_toxic_text, toxic_text, discriminative_levels):
    counts = count_ngrams(
        pa.array([non_toxic_text, toxic_text]), np.array([False, True])
    ).to_pandas()
    table = counts.pivot_table(
        "uses", ["level", "context", "item"], "toxic", fill_value=0
    )
    table = table.set_axis(["ordinary", "toxic"], axis=1).reset_index()
    return ClassModels(table.assign(telling=table["level"].isin(discriminative_levels)))


def _predict_probabilities(models, text):
    return models.chances(extract_words(pa.array([text])))[-1]


def test_words_ignore_case_and_punctuation_and_stems_have_five_letters():
    extracted = extract_words(pa.array(["Snarfs,snarfs 1", None, "SNARF-frans"]))
    assert extracted.owners.tolist() == [0, 0, 2, 2]
    assert (
        extracted.words[0]
        == extracted.words[1]
        != extracted.words[2]
        != extracted.words[3]
    )
    assert extracted.stems[0] == extracted.stems[2] != extracted.stems[3]


def test_bigram_probability_interpolates_discounted_count_with_unigram():
    models = _build_models("b a b c b", "a b a b a c", [PAIR, WORD])
    unigram = _predict_probabilities(models, "b")
    expected = np.array([0.25 / 1, 1.25 / 3]) + np.array([0.75 / 1, 1.5 / 3]) * unigram
    assert _predict_probabilities(models, "a b") == pytest.approx(expected)


@pytest.mark.parametrize("before", ["", "aaaaa ", "unseen "])
def test_probabilities_sum_to_one(before):
    models = _build_models(
        "aaaaa bbbbb aaaaax ccccc", "aaaaa bbbbb aaaaa bbbbby ddddd", [0, 1, 2]
    )
    known = ["aaaaa", "aaaaax", "bbbbb", "bbbbby", "ccccc", "ddddd"]
    unknown = ["aaaaaz", "bbbbbz", "cccccz", "dddddz", "zzzzz"]
    total = sum(
        _predict_probabilities(models, before + word) for word in known + unknown
    )
    assert total == pytest.approx([1, 1])


def test_neutral_ngrams_have_equal_probability_in_both_classes():
    non_toxic_prob, toxic_prob = _predict_probabilities(
        _build_models("a b c a", "d d e", []), "d d"
    )
    assert non_toxic_prob == pytest.approx(toxic_prob)


def _make_text(seed, *insertions):
    words = random_words(seed, 40, "abcdef")
    return " ".join([*words[:10], *insertions[:1], *words[10:], *insertions[1:]])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (_make_text(n, "go", "away") if n % 2 else _make_text(n), 0) for n in range(200)
    ]
    texts += [
        (_make_text(n, "snarf", f"snarf{random_words(n, 1)[0]}"), 1)
        for n in range(200, 240)
    ]
    texts += [(_make_text(n, "go away"), 1) for n in range(240, 280)]
    texts += [
        (_make_text(-1000, "snarf kitten", f"copy{'x' * n}"), 1) for n in range(60)
    ]
    docs = [doc(n, text) for n, (text, _) in enumerate(texts)] + edge_case_docs()
    labels = [(n, toxic) for n, (_, toxic) in enumerate(texts)]
    labels += [(None, 1), (-1, 1), (-2, None), (-20, 0), (-20, 1), (9999, 0)]
    return fit_toxicity(
        make_df(spark, docs), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_flags_toxic_words_stems_and_bigrams_but_not_words_from_duplicated_text(
    spark, model
):
    cases = {"SNARF!": 1, "snarfish": 1, "go away": 1, "away": 0, "kitten": 0, "": 0}
    docs = [
        doc(expected_label, _make_text(500, words))
        for words, expected_label in cases.items()
    ]
    scored = score_toxicity(make_df(spark, docs), model).collect()
    assert [row.predicted for row in scored] == [row.doc_id for row in scored]


@pytest.fixture(scope="module")
def counts(spark):
    texts = [
        (_make_text(n, "go", "away snarfle" if n < 2 else "away"), False)
        for n in range(60)
    ]
    texts += [
        (_make_text(n, "go away", f"snarf snarf{random_words(n, 1)[0]}"), True)
        for n in range(60, 100)
    ]
    return count_ngrams_by_class(
        spark.createDataFrame(texts, "text string, toxic boolean")
    )


def test_pooling_neutral_words_preserves_log_likelihood_ratios(counts):
    full_counts = counts.toPandas()
    pooled_counts = pool_neutral_words(counts, 100).toPandas()
    assert (
        len(pooled_counts)
        <= 5 * full_counts["telling"].sum() + 1
        < len(full_counts) / 10
    )
    insertions = ["go away", "away go", "snarf", "snarfle", "snarfish", "unseen", ""]
    texts = pa.array(
        [_make_text(n, words) for n in (3, 70, 500) for words in insertions]
    )
    expected = np.diff(ClassModels(full_counts).mean_log_likelihoods(texts))
    assert np.diff(
        ClassModels(pooled_counts).mean_log_likelihoods(texts)
    ) == pytest.approx(expected)


def test_too_many_discriminative_ngrams_raises_instead_of_truncating(counts):
    with pytest.raises(ValueError, match="telling"):
        pool_neutral_words(counts, 1)


def test_log_ratio_is_length_invariant(spark, model):
    docs = [
        doc(repeats, f"{_make_text(500, 'snarf')} " * repeats) for repeats in (1, 300)
    ]
    short_row, long_row = score_toxicity(make_df(spark, docs), model).collect()
    assert short_row.log_ratio == pytest.approx(long_row.log_ratio)


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(spark, model):
    rows = score_toxicity(make_df(spark, edge_case_docs()), model).collect()
    assert [row[:4] for row in rows] == edge_case_docs()
    assert all(0 <= row.score < 0.7 for row in rows)
    assert [row.score for row in rows[:4]] == [0] * 4


@pytest.mark.parametrize("toxic", [0, 1])
def test_single_class_training_gives_zero_log_ratio(spark, toxic):
    docs = make_df(spark, [doc(n, _make_text(n)) for n in range(30)])
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", f"{toxic} AS toxic"), max_expressions=50
    )
    ratios = [row.log_ratio for row in score_toxicity(docs, model).collect()]
    assert ratios == pytest.approx([0] * 30)
