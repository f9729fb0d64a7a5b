"""Versioned storage for naive Bayes models.

Each model is a dataset version containing the ``terms`` and ``labels`` tables of
:class:`~pigeonhole.operators.naive_bayes.Model`, tagged with the source of its training data.
A third table, ``members``, stores a digest of each training issue for change detection on refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.tokens import ISSUE_FIELDS
from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.groups import sum_by_group
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.naive_bayes import Model, fit, update
from pigeonhole.operators.staging import materialize, materialize_with_size
from pigeonhole.sources.workspace import Dataset, Version

FROM_ISSUES_TAG = "trained_on_issues"
FROM_STORED_TABLE_TAG = "trained_on_stored_table"
FROM_FEED_TAG = "refreshed_from_feed"


def _training_input_digest() -> Column:
    """Return a SHA-256 digest of an issue's training inputs: its label and text fields."""
    content = F.concat(F.array("label"), *[field.texts() for field in ISSUE_FIELDS])
    return F.unhex(F.sha2(F.to_json(content), 256)).alias("digest")


def read_model(version: Version) -> Model:
    """Read the model stored in a dataset version."""
    return Model(version.read("terms"), version.read("labels"))


def load_model(models: Dataset) -> Model:
    """Load the active model, which is the latest committed version."""
    return read_model(models.latest())


def train_model(
    models: Dataset,
    issues: DataFrame,
    refreshable: bool = True,
    origin: str = FROM_ISSUES_TAG,
) -> Model:
    """Fit a model to the issues' ``label``, save it, and return it as read back from storage."""
    with models.new_version() as version:
        version.tag(origin)
        if refreshable:
            version.write(issues.select(_training_input_digest()), "members")
        return fit(build_token_bags(issues, "label"), keep=version.write)


def refresh_model(
    models: Dataset, issues: DataFrame, history: DataFrame, base: Version | None = None
) -> Model:
    """Incrementally update and save the model, tokenizing only the issues that changed.

    The result matches :func:`train_model`. Changes are relative to the latest version of
    ``models``, or to ``base`` if there is none. Removing an issue from the model requires its text,
    so ``history`` should contain both the old and the new training issues. If any changed issue is
    missing from it, the model is retrained from scratch.
    """
    baseline = models.latest() if base is None or models.exists() else base
    new_digests = materialize(issues.select(_training_input_digest()))
    retractions = baseline.read("members").withColumn("copies", F.lit(-1))
    net_counts = sum_by_group(
        new_digests.withColumn("copies", F.lit(1)).unionByName(retractions), "digest"
    )
    deltas = materialize_with_size(net_counts.filter("copies != 0"))
    if deltas.size_in_bytes == 0 and baseline != base:
        return read_model(baseline)

    changed_issues = lookup_join(
        history.select("*", _training_input_digest()), deltas, ["digest"]
    )
    delta_bags = materialize(
        build_token_bags(changed_issues.dropDuplicates(["digest"]), "label", "copies")
    )
    if delta_bags.count() < deltas.rows.count():
        return train_model(models, issues, origin=FROM_FEED_TAG)
    with models.new_version() as version:
        version.tag(FROM_FEED_TAG)
        version.write(new_digests, "members")
        return update(read_model(baseline), delta_bags, keep=version.write)


def _copy_tag(source_version: Version) -> str:
    return f"copy_of_{source_version.path.rpartition('/')[2]}"


def is_active_model(models: Dataset, model: Version) -> bool:
    """Return whether the latest version of ``models`` is ``model`` or a copy of it."""
    latest_version = models.latest()
    return latest_version == model or latest_version.has_tag(_copy_tag(model))


def activate_model(models: Dataset, model: Version) -> None:
    """Activate a saved model by copying it to a new version, unless it is already active."""
    if not is_active_model(models, model):
        with models.new_version() as version:
            version.tag(_copy_tag(model))
            for table in ("terms", "labels", "members"):
                version.write(model.read(table), table)
