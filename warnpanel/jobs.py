"""Job registry: re-exports all jobs and maps their names to functions for the CLI."""

from warnpanel.plans.analysis.distributions import (
    approx_indicator_bins,
    train_test_drift,
)
from warnpanel.plans.analysis.factors import extract_common_factors
from warnpanel.plans.analysis.signals import (
    indicator_correlation_matrix,
    indicator_lead_correlation,
    indicator_recession_contrast,
    indicator_roc_areas,
)
from warnpanel.plans.end_to_end import raw_to_dashboard
from warnpanel.plans.evaluation.calibration import (
    calibrate_probabilities,
    calibration_table,
)
from warnpanel.plans.evaluation.episodes import (
    alarm_spells,
    recession_episodes,
    warning_lead_times,
)
from warnpanel.plans.evaluation.scorecards import (
    baseline_comparison,
    confusion_counts,
    model_scorecard,
    regrade_forecasts,
    rolling_model_accuracy,
)
from warnpanel.plans.evaluation.thresholds import (
    approx_roc_area,
    best_alarm_threshold,
    roc_area_by_economy,
    roc_curve,
)
from warnpanel.plans.evaluation.validity import (
    forecasts_outdated_by_revisions,
    model_disagreement,
    validate_forecasts,
)
from warnpanel.plans.preparation.cleaning import (
    clean_indicator_panel,
    type_recession_flags,
)
from warnpanel.plans.preparation.deliveries import (
    prepare_csv_deliveries,
    read_indicator_files,
    revisions_from_deliveries,
)
from warnpanel.plans.preparation.filling import (
    fill_with_economy_means,
    fill_with_training_means,
)
from warnpanel.plans.preparation.labels import (
    label_ahead_horizons,
    label_ahead_single_series,
)
from warnpanel.plans.preparation.refresh import refresh_labelled_months
from warnpanel.plans.preparation.revisions import merge_indicator_revisions
from warnpanel.plans.preparation.stationary import detrend_indicators
from warnpanel.plans.preparation.training_set import (
    prepare_from_csv_files,
    prepare_training_set,
    publish_training_set,
)
from warnpanel.plans.preparation.vintages import point_in_time_training_set
from warnpanel.plans.quality.cells import (
    approx_reporting_areas,
    indicator_coverage_by_area,
    indicator_quality_profile,
    quarantine_indicator_rows,
)
from warnpanel.plans.quality.dates import (
    calendar_gaps,
    horizon_audit,
    join_coverage_audit,
)
from warnpanel.plans.quality.headers import header_drift
from warnpanel.plans.quality.restatements import (
    flag_restatements,
    indicator_revision_sizes,
)
from warnpanel.plans.reporting.charts import (
    actual_vs_predicted_series,
    confusion_matrix,
    forecast_kpi_rollup,
    forecast_report_table,
    probability_series,
    top_risk_areas,
)
from warnpanel.plans.reporting.exports import (
    build_dashboard,
    dashboard_from_folder,
    export_forecasts_for_bi,
    load_forecast_exports,
)
from warnpanel.plans.scoring.latest_month import forecast_latest_month
from warnpanel.plans.scoring.saved_models import (
    explain_logistic_alarms,
    score_saved_forest,
    score_saved_logistic,
)
from warnpanel.plans.training.features import assemble_feature_vectors, scale_features
from warnpanel.plans.training.fitting import (
    balanced_logistic_forecasts,
    logistic_forecasts,
    reload_models_and_score,
    train_and_compare_models,
    train_and_export_forecasts,
    train_from_folder,
)
from warnpanel.plans.training.forest_studies import (
    forest_indicator_importance,
    tune_forest_depth,
)
from warnpanel.plans.training.logistic_studies import (
    compare_forecast_horizons,
    logistic_coefficients,
    models_by_economy,
    walk_forward_backtest,
)
from warnpanel.plans.training.publishing import publish_model_tables
from warnpanel.plans.training.splits import (
    approx_split_date,
    chronological_split,
    chronological_split_by_economy,
    preview_training_rows,
    split_summary,
)
from warnpanel.streaming.alerts import stream_recession_alerts
from warnpanel.streaming.ingest import stream_ingest_indicators, stream_latest_revisions
from warnpanel.streaming.labels import stream_label_maturity
from warnpanel.streaming.monitoring import stream_feed_health, stream_forecast_kpis
from warnpanel.streaming.retraining import stream_retrain_and_promote

# The three pipeline steps from downloaded files to a dashboard. Each reads the previous output.
FILE_JOBS = {
    job.__name__: job
    for job in (prepare_from_csv_files, train_from_folder, dashboard_from_folder)
}

# Jobs that read a directory of input tables.
JOBS = {
    job.__name__: job
    for job in (
        raw_to_dashboard,
        clean_indicator_panel,
        type_recession_flags,
        read_indicator_files,
        prepare_csv_deliveries,
        revisions_from_deliveries,
        fill_with_training_means,
        fill_with_economy_means,
        detrend_indicators,
        label_ahead_horizons,
        label_ahead_single_series,
        refresh_labelled_months,
        merge_indicator_revisions,
        prepare_training_set,
        publish_training_set,
        point_in_time_training_set,
        quarantine_indicator_rows,
        indicator_quality_profile,
        indicator_coverage_by_area,
        approx_reporting_areas,
        join_coverage_audit,
        calendar_gaps,
        horizon_audit,
        header_drift,
        indicator_revision_sizes,
        flag_restatements,
        assemble_feature_vectors,
        scale_features,
        train_and_export_forecasts,
        logistic_forecasts,
        balanced_logistic_forecasts,
        train_and_compare_models,
        reload_models_and_score,
        publish_model_tables,
        tune_forest_depth,
        forest_indicator_importance,
        logistic_coefficients,
        walk_forward_backtest,
        compare_forecast_horizons,
        models_by_economy,
        chronological_split,
        chronological_split_by_economy,
        split_summary,
        preview_training_rows,
        approx_split_date,
        forecast_latest_month,
        score_saved_logistic,
        score_saved_forest,
        explain_logistic_alarms,
        calibration_table,
        calibrate_probabilities,
        recession_episodes,
        alarm_spells,
        warning_lead_times,
        model_scorecard,
        confusion_counts,
        baseline_comparison,
        regrade_forecasts,
        rolling_model_accuracy,
        roc_curve,
        roc_area_by_economy,
        best_alarm_threshold,
        approx_roc_area,
        validate_forecasts,
        model_disagreement,
        forecasts_outdated_by_revisions,
        forecast_kpi_rollup,
        confusion_matrix,
        probability_series,
        actual_vs_predicted_series,
        forecast_report_table,
        top_risk_areas,
        export_forecasts_for_bi,
        load_forecast_exports,
        build_dashboard,
        train_test_drift,
        approx_indicator_bins,
        indicator_recession_contrast,
        indicator_roc_areas,
        indicator_lead_correlation,
        indicator_correlation_matrix,
        extract_common_factors,
        stream_recession_alerts,
        stream_ingest_indicators,
        stream_latest_revisions,
        stream_label_maturity,
        stream_forecast_kpis,
        stream_feed_health,
        stream_retrain_and_promote,
    )
}
