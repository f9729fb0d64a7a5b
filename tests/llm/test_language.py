"""Tests for n-gram profiles and for language identification on synthetic languages."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pigeonhole.llm import language
from pigeonhole.llm.language import (
    bundle_profiles,
    fit_prototypes,
    identify_languages,
    letter_vector,
)
from pigeonhole.llm.letters import extract_letters
from tests.llm.corpus import doc, make_df, edge_case_docs, random_words

ALPHABETS = {"la": "abcdef", "mi": "defghi", "gr": "αβγδεζ"}


def _profile(normalized: str) -> np.ndarray:
    profile = np.zeros(64)
    for trigram, count in Counter(
        zip(normalized, normalized[1:], normalized[2:])
    ).items():
        first, second, third = (letter_vector(ord(letter), 64, 3) for letter in trigram)
        profile += (
            math.ceil(math.sqrt(count)) * np.roll(first, 2) * np.roll(second, 1) * third
        )
    return profile


def test_profiles_match_reference_implementation():
    long_text = " ".join(random_words(0, 900, "abcdefghijklmnop"))
    texts = {
        "Banana, BANANA! 4 Éa": " banana banana éa ",
        None: " ",
        "x": " x ",
        long_text: f" {long_text} ",
    }
    profiles = bundle_profiles(
        extract_letters(pa.array(list(texts))), np.arange(4), 64, 3
    )
    assert profiles.tolist() == [
        _profile(normalized).tolist() for normalized in texts.values()
    ]


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        doc(n, " ".join(random_words(n, 200, ALPHABETS[lang])), lang)
        for lang in ALPHABETS
        for n in range(5)
    ]
    return fit_prototypes(
        make_df(spark, [*rows, doc(1, None, "none"), doc(2, "abc", None)])
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, prototypes):
    rows = [
        doc(n, " ".join(random_words(n, 8, ALPHABETS[lang])), lang)
        for lang in ALPHABETS
        for n in range(9, 19)
    ]
    mixed_language_doc = doc(
        0,
        " ".join(random_words(1, 1000, "abcdef") + random_words(1, 20_000, "αβγδεζ")),
        "gr",
    )
    predictions = identify_languages(
        make_df(spark, [*rows, mixed_language_doc]), prototypes
    ).collect()
    assert prototypes.languages == ["gr", "la", "mi"]
    assert all(
        row.lang_pred == row.lang and 0.1 < row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    rows = identify_languages(
        make_df(spark, [*edge_case_docs(), doc(1, "\u0301")]), prototypes
    ).collect()
    assert len(rows) == len(edge_case_docs()) + 1
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_breaks_ties_alphabetically(spark):
    docs = make_df(spark, [doc(1, "same text", "b"), doc(2, "same text", "a")])
    predictions = identify_languages(docs, fit_prototypes(docs))
    assert predictions.select("lang_pred", "score").collect() == [("a", 1)] * 2


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_prototypes(make_df(spark, [doc(1, "text", lang) for lang in "abc"]))
