"""Registry of the library's jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pigeonhole.plans import (
    activity,
    alternatives,
    crashes,
    estimates,
    experiments,
    ingest,
    out_of_fold,
    projects,
    quality,
    release,
    storage,
    text,
    training,
    triage,
    validation,
)
from pigeonhole.streaming.activity import stream_crash_bursts, stream_subsystem_inflow
from pigeonhole.streaming.ingest import stream_page_ingest
from pigeonhole.streaming.predictions import stream_accuracy_monitor, stream_triage
from pigeonhole.streaming.term_counts import stream_term_counts
from pigeonhole.streaming.tickets import stream_latest_issue_state, stream_triage_delay

_ALL_JOBS = (
    ingest.land_issue_pages,
    ingest.resume_page_landing,
    ingest.load_issue_pages,
    ingest.quarantine_bad_issues,
    ingest.merge_crawled_issues,
    ingest.parse_fetched_issues,
    ingest.xml_field_census,
    ingest.xml_issue_assignees,
    ingest.xml_issue_comments,
    ingest.export_issue_pages,
    storage.materialize_issues_once,
    storage.upsert_issue_updates,
    storage.lookup_issues,
    quality.missing_field_profile,
    quality.label_filter_audit,
    quality.label_spellings,
    quality.reporter_tokens,
    quality.vocabulary_coverage,
    text.word_vocabulary,
    text.stem_dictionary,
    text.stem_families,
    text.ngram_counts,
    text.stack_frame_tokens,
    text.custom_token_bags,
    text.issue_token_bags,
    text.vocabulary_growth,
    training.train_subsystem_model,
    training.refresh_subsystem_model,
    training.label_priors,
    training.top_terms_per_subsystem,
    training.term_dictionary,
    training.training_weights,
    training.training_vectors,
    triage.predict_unlabelled_issues,
    triage.triage_fetched_issues,
    triage.top_subsystem_suggestions,
    triage.explain_predictions,
    triage.comment_aware_triage,
    triage.predict_issue_type,
    triage.route_to_assignee,
    triage.triaged_backlog,
    triage.retrain_prediction_changes,
    triage.self_training_triage,
    projects.triage_crawled_issues,
    projects.per_project_triage,
    release.promote_retrained_model,
    release.calibrate_confidence,
    validation.cross_validation_report,
    validation.accuracy_report_from_pages,
    validation.accuracy_report_from_folder,
    validation.assign_folds,
    validation.random_fold_split,
    validation.random_split_report,
    validation.fold_model_sizes,
    validation.confusion_matrix,
    validation.per_project_validation,
    validation.sampled_accuracy_estimate,
    validation.evaluate_saved_model,
    validation.yearly_backtest,
    out_of_fold.out_of_fold_predictions,
    out_of_fold.subsystem_precision_recall,
    out_of_fold.misfiled_issues,
    out_of_fold.auto_assign_coverage,
    out_of_fold.suggestion_hit_rates,
    experiments.learning_curve,
    experiments.smoothing_sweep,
    experiments.weighting_comparison,
    experiments.baseline_accuracy,
    experiments.feature_ablation,
    experiments.tune_field_weights,
    alternatives.logistic_subsystem_model,
    alternatives.hashed_subsystem_model,
    alternatives.discover_subsystem_topics,
    crashes.crash_groups,
    crashes.frame_ownership,
    crashes.crash_families,
    activity.assignee_workload,
    activity.first_response_times,
    activity.subsystem_reassignments,
    estimates.approx_vocabulary_size,
    estimates.approx_frequent_terms,
    estimates.approx_bag_length_quantiles,
    stream_page_ingest,
    stream_triage,
    stream_accuracy_monitor,
    stream_latest_issue_state,
    stream_triage_delay,
    stream_subsystem_inflow,
    stream_crash_bursts,
    stream_term_counts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
