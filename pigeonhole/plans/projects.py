"""End-to-end jobs from issues to persisted predictions, for all projects or a single project."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import filled, is_labelled, label
from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.naive_bayes import fit
from pigeonhole.operators.scoring import PREDICTION_COLUMNS, predict_issues
from pigeonhole.operators.tickets import range_partition_by_project
from pigeonhole.operators.variants import ModelFamily
from pigeonhole.plans.ingest import CRAWLED_ISSUES_DATASET, merge_crawled_issues
from pigeonhole.plans.training import model_size_columns, train_on_issues
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.sources.tables import read_issue_table
from pigeonhole.sources.workspace import Dataset, get_dataset, resolve_workspace_folder

PROJECT_MODELS_DATASET = "project_models"
_SINGLE_PROJECT_TAG = "one_project"
_MODEL_SIZE_COLUMNS = ("train_issues", "label_count", "vocabulary_size")


def triage_crawled_issues(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    project: str | None = None,
) -> DataFrame:
    """Load and merge crawled pages, train a model, and publish its predictions.

    Persists the latest version of each ticket and trains on the labelled rows of that table.
    Returns one row per untriaged ticket, including the model size columns.
    """
    workspace = resolve_workspace_folder(spark, workspace)
    merge_crawled_issues(spark, data_dir, workspace, project)
    model = train_on_issues(spark, data_dir, workspace, project, CRAWLED_ISSUES_DATASET)
    tickets = read_issue_table(
        spark, data_dir, workspace, project, CRAWLED_ISSUES_DATASET
    )
    predictions = predict_issues(
        tickets.filter(~is_labelled()), model, *TICKET_KEY, "page_id"
    )
    dataset = get_dataset(spark, workspace, "crawl_predictions", project)
    return dataset.publish(predictions.withColumns(model_size_columns(model)))


def per_project_triage(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    project: str | None = None,
) -> DataFrame:
    """Train and save one model per project, along with its predictions for that project's tickets.

    Returns one row per untriaged record, including the size of its project's model. Projects with
    no labelled tickets get no predictions. A single-``project`` run writes only that project's
    rows, which :func:`read_latest_project_table` merges with earlier runs.
    """
    issues = read_issue_table(spark, data_dir, workspace, project)
    project_col = filled("project").alias("project")
    with get_dataset(spark, workspace, PROJECT_MODELS_DATASET).new_version() as version:
        if project is not None:
            version.tag(_SINGLE_PROJECT_TAG)
            version.write(
                spark.createDataFrame([(project,)], "project string"),
                _SINGLE_PROJECT_TAG,
            )
        bags = build_token_bags(
            issues.filter(is_labelled()),
            project_col,
            label(),
            order=[project_col, label()],
        )
        model = fit(bags, ModelFamily(by=["project"]), keep=version.write)
        untriaged = range_partition_by_project(issues.filter(~is_labelled()))
        predictions = predict_issues(untriaged, model, "record_id", project_col)
        model_sizes = model.labels.select("project", *_MODEL_SIZE_COLUMNS).distinct()
        enriched = lookup_join(predictions, model_sizes, ["project"], "left").fillna(
            0, _MODEL_SIZE_COLUMNS
        )
        return version.write(
            enriched.select(
                "record_id", "project", *PREDICTION_COLUMNS, *_MODEL_SIZE_COLUMNS
            )
        )


def read_latest_project_table(dataset: Dataset, table: str) -> DataFrame:
    """Read a :func:`per_project_triage` table, taking each project's rows from its latest run."""
    version_dfs, seen_projects = [], []
    for version in reversed(dataset.versions()):
        version_dfs.append(
            version.read(table).filter(~F.col("project").isin(seen_projects))
        )
        if not version.has_tag(_SINGLE_PROJECT_TAG):
            break
        seen_projects.append(version.read(_SINGLE_PROJECT_TAG).first().project)
    return reduce(DataFrame.unionByName, version_dfs)
