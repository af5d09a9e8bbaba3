"""All jobs of the library by name, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (
    audit, events, explain, features, funnel, groups, modeling, profiling, refresh, sales, snapshots, spine, stage_score, touches, tuning,
)
from .streaming import events as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f.__name__: f for f in (
        snapshots.account_snapshot, snapshots.contact_snapshot, snapshots.opportunity_snapshot,
        snapshots.eligible_opportunities, refresh.refresh_study, audit.source_audit, groups.account_groups,
        spine.build_spine, spine.spine_profile, spine.lump_rare_levels, spine.revenue_bucket_to_max,
        spine.bucket_audit, spine.grouped_split, spine.grouped_folds,
        sales.load_sales_activities, sales.load_event_visits, sales.sales_activity_summary,
        sales.mean_call_duration, sales.attendance_counts,
        events.load_marketing_events, events.pivot_activity_attributes, events.marketing_event_channel,
        events.marketing_event_topic, events.marketing_event_content, events.enrich_events,
        features.sales_features, features.lead_recency_features, features.new_cohort_features,
        features.modelling_table_counts, features.modelling_table_binary, features.modelling_table_any_activity,
        features.modelling_table_long, features.modelling_table_by_characteristic,
        features.last_event_recency_features, features.feature_distributions, features.feature_drift,
        funnel.profile_at_funnel_entry, funnel.monthly_funnel, funnel.time_to_conversion, funnel.channel_attribution,
        funnel.activity_density_by_source, touches.marketing_reach, touches.opportunity_journey,
        profiling.distinct_entity_counts, profiling.class_ratio, profiling.opportunity_conversion_rate,
        profiling.median_employees, profiling.missing_rates, profiling.conversion_rate_by_dimension,
        profiling.outcome_breakdown, profiling.activity_time_span, profiling.activity_timeline,
        profiling.rate_by_inactivity, profiling.mean_activity_by_segment, profiling.mean_activity_by_business_size,
        profiling.recency_profile, profiling.event_pairs_by_dimension,
        profiling.employee_histogram, profiling.revenue_density, profiling.lead_contact_overlap,
        profiling.account_contact_overlap, profiling.activity_type_frequency,
        profiling.opportunity_states_by_filter, profiling.funnel_date_density,
        profiling.conversion_by_employee_count, profiling.conversion_by_source_and_activity,
        profiling.sal_rate_by_inactivity, profiling.opportunity_sequence,
        profiling.sample_accounts, profiling.account_day_series, profiling.welch_recency_t_test,
        profiling.train_test_label_tests, profiling.rate_trend, profiling.approx_employee_quantiles,
        profiling.approx_distinct_leads_by_type,
        stage_score.class_metrics, stage_score.roc_auc, stage_score.confusion_matrix, stage_score.roc_curve,
        stage_score.lift_curve, stage_score.score_quartiles, stage_score.cv_summary, stage_score.select_within_loss,
        modeling.logistic_summary, modeling.train_conversion_model, modeling.feature_importance,
        modeling.partial_dependence_numeric, modeling.partial_dependence_categorical, modeling.score_new_cohort,
        modeling.compare_model_iterations, modeling.compare_model_curves, tuning.tune_conversion_model,
        explain.shap_values, explain.shap_summary, explain.routine_shap_values, explain.routine_shap_summary,
        modeling.train_routine_model, modeling.routine_feature_importance, modeling.routine_dependence_numeric,
        modeling.routine_dependence_categorical, modeling.score_new_cohort_routinely,
        modeling.calibrated_scores, modeling.calibrated_new_cohort, modeling.routine_calibrated_scores, modeling.routine_calibrated_cohort,
        modeling.backtest_new_cohort, modeling.routine_backtest, modeling.train_with_early_stopping,
        modeling.routine_early_stopping, modeling.routine_model_comparison, modeling.routine_model_curves, tuning.tune_conversion_model_small,
        streams.stream_marketing_events, streams.stream_lead_daily_counts,
    )
}
