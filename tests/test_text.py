"""Tests for tokenization, stemming, stack frame extraction and token bags."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pigeonhole.functions.stemming import stem_word, stem_words
from pigeonhole.functions.text import ngrams, stack_frames, words
from pigeonhole.functions.tokens import (
    DESCRIPTION,
    REPORTER,
    SUMMARY,
    TRACE_FLAG,
    TextField,
)
from pigeonhole.operators.bags import build_token_bags
from tests import brute_force
from tests.building import OWN_PACKAGE, issue, person, make_table, stack_trace

STEMMING_CASES = """
    caresses>caress ponies>poni ties>ti cats>cat s>s as>as ies>ie sses>sse eed>e
    kilo> kilos> kilogram>gram microsoft>soft million>on intranet>net
    agreed>agre feed>feed plastered>plaster bled>bled motoring>motor sing>sing seeing>se
    conflated>conflat troubled>troubl sized>size hopping>hop falling>fall fizzed>fizz filing>file
    happy>happi sky>sky yes>ye yoked>yok typing>type
    relational>relat conditional>condition rational>ration digitizer>digit digitiser>digit
    hopefulness>hope triplicate>triplic formalise>formal replacement>replac
    adoption>adop exception>excep completion>completion
    probate>probat rate>rate cease>ceas controll>control roll>roll étudiés>étudié 𝐚bc>bc
"""


def _evaluate(spark, column_fn, text):
    return spark.range(1).select(column_fn(F.lit(text).cast("string"))).first()[0]


def _collect_bags(spark, issues, **options):
    bags = build_token_bags(make_table(spark, "issues", issues), "record_id", **options)
    rows = sorted(bags.collect())
    assert all(
        row.bag_length == sum(item.occurrences for item in row.bag) for row in rows
    )
    return [Counter(dict(row.bag)) for row in rows]


@pytest.mark.parametrize("case", STEMMING_CASES.split())
def test_stem_word(case):
    word, stem = case.split(">")
    assert stem_word(word) == stem


def test_stemming_preserves_nested_array_structure(spark):
    rows = [([["cats", None], [], None],), (None,), ([["ties"]],)]
    df = spark.createDataFrame(rows, "lists array<array<string>>").coalesce(1)
    stems = [row[0] for row in df.select(stem_words("lists", depth=2)).collect()]
    assert stems == [[["cat", None], [], None], None, [["ti"]]]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, []),
        (" \n-- ", []),
        ("Foo-bar\tbaz x86_64\r\nend", ["foobarbaz", "x8664", "end"]),
        ("no\xa0break e\u0301 ok👍 ²٣", ["nobreak", "e", "ok", "٣"]),
        ("ΟΔΟΣ İz", ["οδος", "i̇z"]),
    ],
)
def test_words(spark, text, expected):
    assert _evaluate(spark, words, text) == expected


@pytest.mark.parametrize(
    ("n", "expected"),
    [(1, ["a", "b", "c"]), (2, ["a b", "b c"]), (3, ["a b c"]), (5, [])],
)
def test_ngrams(spark, n, expected):
    assert _evaluate(spark, lambda text: ngrams(words(text), n), "a b\nc") == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, []),
        (f"\tat {OWN_PACKAGE}.A.b(A.java:1)", [f"\tat {OWN_PACKAGE}.A.b"]),
        (f"  at {OWN_PACKAGE}.f(x).g(y)", [f" {OWN_PACKAGE}.fx).g"]),
        (f" \r at {OWN_PACKAGE}.f(x)", [f"{OWN_PACKAGE}.f"]),
        (f" at ({OWN_PACKAGE})", [""]),
        (f"attached ({OWN_PACKAGE})", ["attached "]),
        (f"attached){OWN_PACKAGE})", []),
        (
            f"at {OWN_PACKAGE}.f(x)\r\nat {OWN_PACKAGE}.f(x) \nat {OWN_PACKAGE}\u2028.f(x)",
            [],
        ),
        (
            f"at {OWN_PACKAGE.upper()}.f(x)\nat org.other.f(x)\nsee at {OWN_PACKAGE}.f(x)",
            [],
        ),
        (
            stack_trace(*"aabcdef"),
            [f"\tat {OWN_PACKAGE}.{method}" for method in "aabcd"],
        ),
    ],
)
def test_stack_frames(spark, text, expected):
    assert _evaluate(spark, stack_frames, text) == expected


@pytest.mark.parametrize(
    ("field", "content", "expected"),
    [
        (SUMMARY, {"summary": "a b"}, {"a": 2, "b": 2, "a a": 1, "a b": 1, "b b": 1}),
        (DESCRIPTION, {"description": "kilo Bytes"}, {"": 1, "byte": 1, " byte": 1}),
        (DESCRIPTION, {}, {}),
        (REPORTER, {"reporter": person("Ann Examples")}, {"annexamples": 5}),
        (REPORTER, {}, {"noname": 5}),
        (
            TextField("summary", 3, longest=3),
            {"summary": "a"},
            {"a": 3, "a a": 2, "a a a": 1},
        ),
        (TextField("array('a', NULL, 'b')", is_list=True), {}, {"a": 1, "b": 1}),
    ],
)
def test_single_field_token_bag(spark, field, content, expected):
    assert _collect_bags(spark, [issue(1, **content)], fields=[field]) == [expected]


def test_stack_frames_have_weight_five_regardless_of_field_weight(spark):
    (bag,) = _collect_bags(
        spark, [issue(1, summary=stack_trace("f"), description=stack_trace("f", "f"))]
    )
    assert (bag[f"\tat {OWN_PACKAGE}.f"], bag[TRACE_FLAG]) == (15, 10)


@pytest.mark.parametrize("options", [{"weight": 0}, {"longest": 0}])
def test_text_field_rejects_zero_weight_or_ngram_length(options):
    with pytest.raises(ValueError, match="at least 1"):
        TextField("summary", **options)


_FRAGMENT_STRATEGY = st.sampled_from(
    [*" \n\t\r().-Σİé7", "at", " at ", OWN_PACKAGE, "kilos", "Typing", stack_trace("f")]
)
_TEXT_STRATEGY = st.lists(_FRAGMENT_STRATEGY, max_size=25).map("".join)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY), min_size=30, max_size=30))
def test_token_bags_match_brute_force(spark, texts):
    issues = [issue(n, summary=a, description=b) for n, (a, b) in enumerate(texts)]
    assert _collect_bags(spark, issues) == [
        brute_force.bag(record) for record in issues
    ]
