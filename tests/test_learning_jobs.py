"""Tests for ML jobs with no SQL equivalent, using brute-force results or held-out accuracy."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest

from pigeonhole.functions.records import UNLABELLED
from pigeonhole.plans import training, triage
from pigeonhole.sources.filesystem import escape_glob
from pigeonhole.sources.workspace import get_dataset
from tests import brute_force
from tests.brute_force import bag, fold, is_labelled, label, train_classifier
from tests.building import issue, person, write_tables
from tests.comparing import assert_same_rows

OUTCOME_COLUMNS = ("fold", "correct", "total")
TOPICS = ("caret", "breakpoint", "commit")


@pytest.fixture(scope="module")
def labelled(sample):
    return [record for record in sample["issues"] if is_labelled(record)]


@pytest.fixture(scope="module")
def larger_dir():
    """Return the directory of sample tables with over 100 issues per fold."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def _accuracy(rows):
    assert len(rows) >= 100
    return sum(row.predicted == row.label for row in rows) / len(rows)


@pytest.fixture(scope="module")
def themed_dir(spark, tmp_path_factory):
    """Write synthetic issues in which half the words indicate the topic (``record_id % 3``)."""
    rng = random.Random(0)

    def make_issue(record_id):
        topic = TOPICS[record_id % 3]
        text = " ".join(
            f"{prefix}{rng.randrange(6)}" for prefix in [topic, "common"] * 6
        )
        return issue(
            record_id, topic if record_id < 2400 else UNLABELLED, description=text
        )

    issues_without_terms = [
        issue(-n, "caret", reporter=person("-")) for n in range(1, 30)
    ]
    issues = [*map(make_issue, range(2700)), *issues_without_terms]
    return write_tables(tmp_path_factory.mktemp("themed"), issues=issues)


def test_term_dictionary_assigns_contiguous_ids(spark, sample_dir, labelled):
    rows = training.term_dictionary(spark, sample_dir).collect()
    assert sorted(row.term_id for row in rows) == [*range(len(rows))]
    assert {row.term: row.ctf for row in rows} == train_classifier(labelled).ctf
    document_frequencies = Counter(term for record in labelled for term in bag(record))
    assert {row.term: row.issue_count for row in rows} == document_frequencies


def test_training_vectors_decode_with_stored_dictionaries(
    spark, sample_dir, workspace, labelled
):
    rows = training.training_vectors(spark, sample_dir, workspace).collect()
    vectors = {row.record_id: row for row in rows}
    latest_version = get_dataset(spark, workspace, "training_vectors").latest()
    terms = dict(latest_version.read("terms").select("term_id", "term").collect())
    labels = dict(latest_version.read("labels").select("label_id", "label").collect())
    model = train_classifier(labelled)
    assert (len(rows), sorted(labels)) == (len(labelled), [*range(len(model.sizes))])
    for record in labelled:
        vector = vectors[record["record_id"]]
        weights = model.weights(bag(record))
        assert (labels[vector.label_id], vector.vector_size) == (
            label(record),
            len(model.ctf),
        )
        assert vector.term_ids == sorted(set(vector.term_ids))
        assert dict(
            zip(map(terms.get, vector.term_ids), vector.weights)
        ) == pytest.approx(weights)
        assert vector.weight_total == pytest.approx(sum(weights.values()))


def test_fetched_issues_are_scored_directly_from_xml(
    spark, sample, sample_dir, labelled
):
    model, expected = train_classifier(labelled), []
    for fetch in sample["issue_fetches"]:
        root = brute_force.parse_xml_root(fetch["body"])
        if (
            root
            and root.tagName == "issue"
            and not any(brute_force.iter_validation_errors(root))
        ):
            record = brute_force.parse_issue(root)
            ids = {
                "fetch_id": fetch["fetch_id"],
                "display_id": brute_force.display_id(record),
            }
            expected.append(
                ids | {"current_subsystem": label(record)} | model.predict(bag(record))
            )
    assert_same_rows(triage.triage_fetched_issues(spark, sample_dir), expected)


def test_self_training_matches_retraining_from_scratch(
    spark, sample, sample_dir, labelled
):
    examples = [(label(record), bag(record)) for record in labelled]
    unlabelled = {
        r["record_id"]: bag(r) for r in sample["issues"] if not is_labelled(r)
    }
    outcomes = dict.fromkeys(unlabelled, (None, None, None))
    for iteration in range(1, 6):
        model = brute_force.NaiveBayesClassifier(examples)
        for record_id in list(unlabelled):
            prediction = model.predict(unlabelled[record_id])
            if prediction["confidence"] >= 0.99:
                outcomes[record_id] = (
                    iteration,
                    prediction["predicted"],
                    prediction["confidence"],
                )
                examples.append((prediction["predicted"], unlabelled.pop(record_id)))
    result = triage.self_training_triage(spark, sample_dir)
    expected = [
        dict(zip(result.columns, (key, *outcome))) for key, outcome in outcomes.items()
    ]
    assert_same_rows(result, expected)
