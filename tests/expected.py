"""Map each job to the reference SQL that defines its expected result."""

from cardsift.plans import (
    agreement,
    agreement_sql,
    casework,
    casework_sql,
    classification,
    classification_sql,
    evaluation,
    evaluation_sql,
    experiment,
    experiment_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    input_audit,
    input_audit_sql,
    labels,
    labels_sql,
    metrics,
    metrics_sql,
    model_service,
    model_service_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    releases,
    releases_sql,
    rules,
    rules_sql,
    scoring,
    scoring_sql,
)
from cardsift.streaming import (
    authorizations,
    authorizations_sql,
    predictions,
    predictions_sql,
    transactions,
    transactions_sql,
)

REFERENCE_SQL_BY_JOB = {
    ingestion.ingest_transaction_files: ingestion_sql.DELIVERED_TRANSACTIONS,
    ingestion.upsert_transaction_corrections: ingestion_sql.CORRECTED_TRANSACTIONS,
    ingestion.validate_transactions: ingestion_sql.TRANSACTION_PROBLEMS,
    ingestion.assign_customer_ids: ingestion_sql.ASSIGNED_CUSTOMERS,
    input_audit.audit_inputs: input_audit_sql.COLUMN_AUDIT,
    labels.label_ground_truth: labels_sql.BASELINE_LABELS,
    labels.apply_label_reviews: labels_sql.REVIEWED_TRUTH,
    labels.restate_outcomes: labels_sql.OUTCOME_TRANSITIONS,
    labels.label_delay_report: labels_sql.LABEL_DELAYS,
    labels.derive_fraud_history: labels_sql.FRAUD_HISTORY,
    releases.republish_results: releases_sql.RELEASE_CHANGES,
    features.derive_velocity: features_sql.VELOCITIES,
    features.flag_velocity_spikes: features_sql.VELOCITY_SPIKES,
    features.build_activity_features: features_sql.RECENT_ACTIVITY,
    features.derive_device_change: features_sql.DEVICE_CHANGES,
    features.derive_account_age: features_sql.ACCOUNT_AGES,
    features.score_raw_authorizations: features_sql.AUTHORIZATION_SCORES,
    profiles.build_customer_profiles: profiles_sql.LEARNED_PROFILES,
    profiles.merge_profile_updates: profiles_sql.MERGED_PROFILES,
    profiles.refresh_profiles_from_history: profiles_sql.REFRESHED_PROFILES,
    profiles.backtest_history_profiles: profiles_sql.PROFILE_BACKTEST,
    profiles.placebo_profile_backtest: profiles_sql.PLACEBO_BACKTEST,
    profiles.stale_profile_report: profiles_sql.STALE_PROFILES,
    profiles.audit_profile_lookups: profiles_sql.AMBIGUOUS_LOOKUPS,
    scoring.score_operational: scoring_sql.OPERATIONAL_SCORES,
    scoring.score_behavioral: scoring_sql.BEHAVIORAL_SCORES,
    scoring.score_rule_sets: scoring_sql.RULE_SET_SCORES,
    scoring.score_with_profiles_as_of: scoring_sql.SCORES_AS_OF,
    scoring.score_against_trailing_history: scoring_sql.TRAILING_SCORES,
    scoring.score_new_arrivals: scoring_sql.SCORES_BY_PAYMENT_DATE,
    classification.classify_model_only: classification_sql.MODEL_ONLY_PREDICTIONS,
    classification.classify_with_rules: classification_sql.RULE_GUIDED_PREDICTIONS,
    classification.classify_with_profiles: classification_sql.PROFILE_GUIDED_PREDICTIONS,
    classification.resume_classification: classification_sql.RESUMED_CLASSIFICATIONS,
    classification.infer_with_retries: classification_sql.RETRIED_REQUESTS,
    classification.classify_under_throttling: classification_sql.DISTINCT_RULE_GUIDED_PREDICTIONS,
    classification.classify_within_budget: classification_sql.BUDGETED_DECISIONS,
    classification.render_prompts: classification_sql.PROMPTS,
    classification.forecast_token_budget: classification_sql.TOKEN_BUDGET,
    experiment.run_experiment: experiment_sql.EXPERIMENT_TOTALS,
    experiment.profile_rules_against_baseline: experiment_sql.PROFILE_RULE_TOTALS,
    evaluation.evaluate_predictions: evaluation_sql.OUTCOMES,
    evaluation.compare_versions: evaluation_sql.COMPARISON,
    evaluation.publish_comparison: evaluation_sql.PUBLISHED_COMPARISON,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_CELLS,
    evaluation.outcome_counts_by_policy: evaluation_sql.OUTCOMES_BY_POLICY,
    evaluation.prediction_coverage: evaluation_sql.COVERAGE,
    metrics.classifier_metrics: metrics_sql.SCORECARD,
    metrics.three_class_matrix: metrics_sql.MULTICLASS_CONFUSION_MATRIX,
    metrics.segment_performance: metrics_sql.OUTCOMES_BY_SEGMENT,
    metrics.daily_performance_trend: metrics_sql.OUTCOMES_BY_DAY,
    metrics.threshold_sweep: metrics_sql.OUTCOMES_BY_THRESHOLD,
    metrics.score_ranking_quality: metrics_sql.RANKING_METRICS,
    metrics.calibrate_scores: metrics_sql.CALIBRATED_SCORES,
    metrics.cost_optimal_threshold: metrics_sql.MIN_COST_THRESHOLDS,
    metrics.cascade_savings: metrics_sql.CASCADE_SAVINGS,
    agreement.model_band_overrides: agreement_sql.BAND_OVERRIDES,
    agreement.rerun_stability: agreement_sql.RERUN_STABILITY,
    agreement.majority_vote_labels: agreement_sql.MAJORITY_VOTES,
    agreement.version_pair_tests: agreement_sql.VERSION_PAIRS,
    model_service.parse_model_replies: model_service_sql.PARSED_REPLIES,
    model_service.token_usage_report: model_service_sql.TOKEN_USAGE,
    model_service.reply_quality_audit: model_service_sql.REPLY_VERDICTS,
    model_service.call_reliability_report: model_service_sql.CALL_RELIABILITY,
    model_service.throttling_by_load_report: model_service_sql.THROTTLING_BY_LOAD,
    rules.rule_effectiveness: rules_sql.RULE_EFFECTIVENESS,
    rules.rule_ablation: rules_sql.RULE_ABLATION,
    rules.label_leakage_audit: rules_sql.BANDS_AGAINST_TRUTH,
    rules.challenger_rule_sets: rules_sql.CHALLENGER_OVERLAP,
    rules.frequent_reason_sets: rules_sql.FREQUENT_REASON_SETS,
    rules.merchant_tier_review: rules_sql.MERCHANT_TIERS,
    casework.daily_review_queue: casework_sql.REVIEW_QUEUE,
    casework.group_alerts_into_cases: casework_sql.CASES,
    casework.customer_risk_summary: casework_sql.CUSTOMER_SUMMARIES,
    casework.stratified_evaluation_sample: casework_sql.STRATIFIED_SAMPLE,
    casework.device_sharing_rings: casework_sql.DEVICE_RINGS,
    casework.spread_fraud_risk: casework_sql.NETWORK_RISK,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    transactions.stream_score_transactions: transactions_sql.OPERATIONAL_AND_BEHAVIORAL_SCORES,
    transactions.stream_classify_transactions: transactions_sql.CLASSIFIED_ARRIVALS,
    transactions.stream_hourly_risk_counts: transactions_sql.HOURLY_RISK,
    transactions.stream_profile_memory: transactions_sql.PROFILE_MEMORY,
    authorizations.stream_live_features: authorizations_sql.LIVE_FEATURES,
    predictions.stream_outcomes: predictions_sql.TIMELY_OUTCOMES,
    predictions.stream_token_rate: predictions_sql.TOKEN_RATE,
}
