"""Tests for per-project models, retraining, promotion and calibration in a reused workspace."""

from __future__ import annotations

import random
from itertools import count, islice
from statistics import mean

import pytest

from pigeonhole.functions.records import UNLABELLED
from pigeonhole.operators.calibration import evaluate_curve, fit_isotonic_curve
from pigeonhole.plans import projects, release, training
from pigeonhole.sources.model_store import load_model
from pigeonhole.sources.workspace import get_dataset
from tests import brute_force
from tests.brute_force import bag, fold, is_labelled, label, train_classifier, value
from tests.building import (
    END_OF_CRAWL,
    issue,
    issue_xml,
    page_xml,
    response,
    snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows


def _new_ticket_numbers(held_out, limit):
    return [
        *islice((n for n in count(100) if (fold(issue(n)) == 0) == held_out), limit)
    ]


def _write_tables_with_feed(output_dir, train_label, test_label):
    """Write one "caret" issue labelled Editor and a feed of "caret" issues with the given labels."""
    feed = [(n, train_label) for n in _new_ticket_numbers(False, 9)]
    feed += [(n, test_label) for n in _new_ticket_numbers(True, 2)]
    updates = [snapshot(n, n, 0, subsystem, summary="caret") for n, subsystem in feed]
    return write_tables(
        output_dir, issues=[issue(1, "Editor", summary="caret")], issue_updates=updates
    )


@pytest.mark.parametrize(
    ("tested_label", "expected"),
    [
        (
            "Moved",
            [("candidate", 10, 3, 2, 2, 1, True), ("current", 1, 3, 0, 2, 0, False)],
        ),
        (
            "Editor",
            [("candidate", 10, 3, 0, 2, 0, False), ("current", 1, 3, 2, 2, 1, True)],
        ),
        (
            UNLABELLED,
            [
                ("candidate", 10, 3, 0, 0, None, False),
                ("current", 1, 3, 0, 0, None, True),
            ],
        ),
    ],
)
def test_candidate_is_promoted_only_if_no_worse(
    spark, tmp_path, workspace, tested_label, expected
):
    input_dir = _write_tables_with_feed(tmp_path, "Moved", tested_label)
    models = get_dataset(spark, workspace, training.MODEL_DATASET)
    is_promoted = expected[0][-1]
    for _ in range(1 + is_promoted):
        report = release.promote_retrained_model(spark, input_dir, workspace)
        assert sorted(report.collect()) == expected
        assert (
            len(models.versions())
            == load_model(models).labels.count()
            == 1 + is_promoted
        )


def _write_crawl(output_dir):
    def make_issue_xml(project, issue_number, subsystem, summary):
        field = f'<field name="Subsystem"><value>{subsystem}</value><valueId>{subsystem}</valueId></field>'
        return issue_xml(
            field,
            projectShortName=project,
            numberInProject=issue_number,
            summary=summary,
        )

    pages = []
    for crawl_id, (project, subsystem) in enumerate(
        {"A": "Editor", "b/c": "Other"}.items()
    ):
        majority_issues = [
            make_issue_xml(project, n, subsystem, "caret") for n in range(3)
        ]
        other_issues = [
            make_issue_xml(project, 3, "Git", "push"),
            make_issue_xml(project, 4, UNLABELLED, "caret"),
        ]
        bodies = [
            page_xml(*majority_issues, majority_issues[0], *other_issues),
            END_OF_CRAWL,
        ]
        responses = [
            response(2 * crawl_id + n, crawl_id, 1000 * n, body)
            for n, body in enumerate(bodies)
        ]
        pages += [page | {"project": project} for page in responses]
    return write_tables(output_dir, issue_pages=pages)


def test_crawled_issues_are_deduplicated_before_training(spark, tmp_path, workspace):
    def collect_predictions(project):
        predictions = projects.triage_crawled_issues(
            spark, input_dir, workspace, project
        )
        return sorted(
            predictions.select(
                "project", "page_id", "predicted", "train_issues"
            ).collect()
        )

    input_dir = _write_crawl(tmp_path)
    assert collect_predictions(None) == [("A", 0, "Editor", 8), ("b/c", 2, "Editor", 8)]
    assert collect_predictions("b/c") == [("b/c", 2, "Other", 4)]


def test_project_models_are_trained_and_rerun_independently(
    spark, sample, sample_dir, tmp_path, workspace
):
    expected = []
    for project in {value(record, "project") for record in sample["issues"]}:
        project_issues = [
            record for record in sample["issues"] if value(record, "project") == project
        ]
        model = train_classifier(project_issues)
        model_stats = {
            "train_issues": model.sizes.total(),
            "label_count": len(model.sizes),
        }
        model_stats |= {"vocabulary_size": len(model.ctf), "project": project}
        for record in project_issues:
            if not is_labelled(record):
                null_prediction = dict.fromkeys(["predicted", "score", "confidence"])
                prediction = (
                    model.predict(bag(record)) if model.sizes else null_prediction
                )
                expected.append(
                    {"record_id": record["record_id"], **model_stats, **prediction}
                )
    assert_same_rows(
        projects.per_project_triage(spark, sample_dir, workspace), expected
    )

    updated_dir = write_tables(
        tmp_path, issues=[issue(1, UNLABELLED, project="CORE"), issue(2, "A")]
    )
    rerun_rows = collect_rows(
        projects.per_project_triage(spark, updated_dir, workspace, project="CORE")
    )
    assert [tuple(row.values()) for row in rerun_rows] == [
        (1, "CORE", None, None, None, 0, 0, 0)
    ]
    dataset = get_dataset(spark, workspace, projects.PROJECT_MODELS_DATASET)
    stored_predictions = projects.read_latest_project_table(dataset, "data")
    assert_same_rows(
        stored_predictions,
        [row for row in expected if row["project"] != "CORE"] + rerun_rows,
    )


def _reference_isotonic_value(examples, margin):
    """Evaluate isotonic regression with the min-max formula, without pooling adjacent violators."""
    thresholds = sorted({x for x, _ in examples})
    threshold = max((x for x in thresholds if x <= margin), default=thresholds[0])

    def iter_interval_accuracies(low):
        outcomes = [is_correct for x, is_correct in examples if low <= x < threshold]
        for high in thresholds[thresholds.index(threshold) :]:
            outcomes += [is_correct for x, is_correct in examples if x == high]
            yield sum(outcomes) / len(outcomes)

    return max(
        min(iter_interval_accuracies(low)) for low in thresholds if low <= threshold
    )


def test_isotonic_curve_matches_reference_when_pooled_per_partition(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    examples = [(float(n % 30), rng.random() < 0.3 + n % 30 / 60) for n in range(150)]
    curve = fit_isotonic_curve(
        spark.createDataFrame(examples, "margin double, is_correct boolean")
    )
    margins = spark.range(-2, 64).selectExpr("id / 2 AS margin")
    calibrated = dict(
        margins.select("margin", evaluate_curve(curve, "margin")).collect()
    )
    assert calibrated == pytest.approx(
        {margin: _reference_isotonic_value(examples, margin) for margin in calibrated}
    )
    assert mean(calibrated[margin] for margin, _ in examples) == pytest.approx(
        mean(is_correct for _, is_correct in examples)
    )


def test_calibration_matches_brute_force(spark, sample, sample_dir):
    def compute_margin(model, record):
        best, second, *_ = sorted(
            (model.score(name, bag(record)) for name in model.sizes), reverse=True
        )
        return round(best - second, 6)

    labelled = [r for r in sample["issues"] if is_labelled(r)]
    examples = []
    for k in range(11):
        model = train_classifier([r for r in labelled if fold(r) != k])
        for record in [r for r in labelled if fold(r) == k]:
            is_correct = model.predict(bag(record))["predicted"] == label(record)
            examples.append((compute_margin(model, record), is_correct))
    model, expected = brute_force.train_classifier(labelled), []
    for record in [r for r in sample["issues"] if not is_labelled(r)]:
        prediction = {
            name: model.predict(bag(record))[name]
            for name in ("predicted", "confidence")
        }
        probability = _reference_isotonic_value(examples, compute_margin(model, record))
        expected.append(
            prediction
            | {"record_id": record["record_id"], "calibrated_confidence": probability}
        )
    assert_same_rows(release.calibrate_confidence(spark, sample_dir), expected)
