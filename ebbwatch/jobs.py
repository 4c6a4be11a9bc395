"""Run a job by name: ``python -m ebbwatch.jobs JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ebbwatch.plans import (
    churn_job,
    evaluation,
    features,
    ingest,
    monitoring,
    profiles,
    quality,
    retention,
    scoring,
    training,
    updates,
)
from ebbwatch.session import configure_logging, get_or_create_session
from ebbwatch.sources.tables import write_table
from ebbwatch.streaming import changes, exports, months, scores

type Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    ingest.read_export_csv,
    ingest.quarantine_export_lines,
    ingest.infer_export_types,
    ingest.monthly_panel_from_orders,
    quality.validate_panel,
    quality.repeated_keys,
    quality.panel_gaps,
    quality.label_reach,
    quality.lookalike_customer_ids,
    quality.suspect_amounts,
    quality.fill_accuracy,
    quality.column_cardinality,
    quality.approx_heavy_customers,
    features.preprocess_panel,
    features.temporal_split,
    features.stratified_folds,
    features.leak_free_features,
    features.calendar_month_features,
    features.lead_labels,
    features.rolling_means,
    features.fill_missing_values,
    features.customer_plan_usage,
    features.plan_history_features,
    profiles.ordinal_encode_profiles,
    profiles.one_hot_encode_profiles,
    profiles.wide_feature_table,
    profiles.train_with_profiles,
    scoring.score_stored_trees,
    scoring.stored_trees_loss_curve,
    scoring.explain_stored_scores,
    scoring.partial_dependence,
    scoring.final_predictions,
    scoring.top_k_at_risk,
    scoring.expected_leavers,
    scoring.revenue_at_risk,
    scoring.publish_predictions,
    evaluation.precision_recall,
    evaluation.classification_report,
    evaluation.threshold_sweep,
    evaluation.metrics_by_month_and_plan,
    evaluation.early_warning_metrics,
    evaluation.ranking_quality,
    evaluation.lift_by_decile,
    evaluation.warning_lead_time,
    evaluation.warning_stability,
    evaluation.campaign_effect,
    evaluation.calibrate_scores,
    retention.monthly_churn_rates,
    retention.cohort_survival,
    retention.spend_before_churn,
    retention.forecast_customer_states,
    monitoring.feature_drift,
    monitoring.approx_feature_bins,
    monitoring.approx_active_customers,
    monitoring.approx_risk_cutoffs,
    updates.merge_month_updates,
    updates.refresh_features,
    updates.score_new_months,
    updates.retrain_after_updates,
    updates.monthly_cycle,
    exports.stream_export_files,
    months.stream_rolling_means,
    months.stream_mature_labels,
    changes.stream_merge_updates,
    changes.stream_score_customers,
    changes.stream_feed_health,
    scores.stream_customer_verdicts,
    scores.stream_precision_recall,
    churn_job.churn_job_2m,
    churn_job.churn_job_1m,
    churn_job.churn_job_both_horizons,
    churn_job.churn_job_many_plans,
    churn_job.churn_job_restart,
    training.train_and_evaluate,
    training.validation_loss_curve,
    training.feature_importance,
    training.permutation_importance,
    training.explain_trained_scores,
    training.learn_missing_directions,
    training.feature_correlations,
    training.logistic_baseline,
    training.backtest_by_month,
    training.early_warning_model,
    training.grid_search_recall,
)


def get_numeric_options(job: Job) -> dict[str, int | float]:
    """Return the job's numeric parameters, mapped to their default values."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, int | float)
    }


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="ebbwatch-job",
        description="Run one job and store its result as OUTPUT/result.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with NAME.parquet per table"
        )
        subparser.add_argument("--output", required=True, help="folder for all results")
        for name, default in get_numeric_options(job).items():
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run the named job, write its result and show the first rows."""
    args = build_parser(jobs).parse_args(argv)
    options = {name: getattr(args, name) for name in get_numeric_options(args.job)}
    if "output_dir" in inspect.signature(args.job).parameters:
        options["output_dir"] = args.output
    configure_logging()
    result_df = args.job(get_or_create_session(), args.data, **options)
    write_table(result_df, f"{args.output}/result").show()


if __name__ == "__main__":
    main()
