"""Registry of the jobs exposed by the CLI, grouped by topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewright.plans import (
    backfill,
    baselines,
    evaluation,
    feature_tables,
    fitting,
    live_runs,
    loads,
    optimizers,
    profiles,
    revisions,
    run_reports,
    score_requests,
    scoring,
    search_reports,
    star_schema,
    teardown,
    training_sets,
    tuning,
    versions,
    workflow,
)
from pricewright.streaming.features import stream_house_features
from pricewright.streaming.runs import stream_run_progress
from pricewright.streaming.sales import (
    stream_daily_error,
    stream_ingest_sales,
    stream_score_sales,
)
from pricewright.streaming.training import stream_continued_training

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "End to end": (workflow.source_to_predictions,),
    "Loading and the star schema": (
        loads.load_source_records,
        star_schema.prep_star_schema,
        star_schema.star_check,
        star_schema.star_integrity_report,
        star_schema.calendar_dimension,
        loads.append_new_houses,
        loads.store_sales_by_month,
    ),
    "Feature tables": (
        feature_tables.build_feature_store,
        feature_tables.house_features,
        feature_tables.date_features,
        feature_tables.feature_key_violations,
        feature_tables.upsert_house_features,
    ),
    "Training sets": (
        training_sets.preview_sales_window,
        training_sets.training_set,
        training_sets.lookup_all_features,
        training_sets.lookup_coverage,
        training_sets.screen_training_sales,
        training_sets.split_train_test,
        training_sets.split_stable_under_growth,
        training_sets.validation_holdout,
        training_sets.scaler_fit,
        training_sets.scaler_apply,
    ),
    "Data profiles": (
        profiles.input_drift,
        profiles.approx_source_profile,
        profiles.approx_houses_per_window,
    ),
    "Training": (
        fitting.train_price_model,
        fitting.train_source_model,
        fitting.cross_validate_network,
        fitting.fit_history,
        fitting.checkpoint_to_predictions,
        live_runs.train_with_live_runs,
        fitting.warm_start_fit,
        fitting.monthly_retrain_backtest,
        optimizers.resume_stopped_fit,
        optimizers.optimizer_comparison,
        baselines.linear_baseline,
        baselines.tree_baseline,
    ),
    "Tuning": (
        tuning.tune_register_predict,
        tuning.hyperparameter_search,
        tuning.adaptive_search,
        tuning.resume_search,
        tuning.refit_best_logged_trial,
    ),
    "Logged searches and runs": (
        search_reports.trial_table,
        search_reports.best_trial_per_search,
        search_reports.search_progress,
        search_reports.hyperparameter_effects,
        run_reports.run_overview,
        run_reports.experiment_leaderboard,
        run_reports.loss_history,
        run_reports.early_stop_points,
        run_reports.best_checkpoints,
        run_reports.warm_start_lineage,
        run_reports.orphaned_run_rows,
        live_runs.close_abandoned_runs,
    ),
    "Model versions": (
        versions.register_model_versions,
        versions.latest_version_by_stage,
        versions.audit_registered_models,
        versions.promote_staging_model,
    ),
    "Scoring": (
        scoring.score_sales,
        scoring.score_source_by_version,
        scoring.score_all_stages,
        scoring.value_all_houses,
        score_requests.serve_score_requests,
        backfill.backfill_predictions,
        revisions.merge_late_predictions,
        revisions.rescore_changed_houses,
    ),
    "Evaluation": (
        evaluation.evaluate_model,
        evaluation.evaluate_model_versions,
        evaluation.error_by_segment,
        evaluation.observed_vs_predicted,
        evaluation.largest_errors,
        evaluation.approx_error_quantiles,
        evaluation.unscaled_scoring_gap,
        evaluation.input_importance,
    ),
    "Streams": (
        stream_ingest_sales,
        stream_score_sales,
        stream_daily_error,
        stream_house_features,
        stream_run_progress,
        stream_continued_training,
    ),
}

# These jobs operate on the workspace only; all others read the input tables.
HOUSEKEEPING_JOBS: tuple[Job, ...] = (versions.stage_model, teardown.clean_up)

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
