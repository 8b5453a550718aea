"""Reference SQL queries used to verify each plan's output."""

from riskframe.plans import (
    calibration_sql,
    codes_sql,
    deployed_sql,
    drift_sql,
    evaluation_sql,
    features_sql,
    ingest_sql,
    quality_sql,
    rates_sql,
    requests_sql,
    streams_sql,
)

STATEMENTS = {
    "ingest_encounter_files": ingest_sql.LOADED_STAYS,
    "ingest_code_dictionary": ingest_sql.LOADED_DICTIONARY,
    "file_schema_check": ingest_sql.FILE_SCHEMA_CHECK,
    "encounter_upsert_job": ingest_sql.CURRENT_STAYS,
    "incremental_prior_counts": ingest_sql.CHANGED_PRIOR_COUNTS,
    "validation_job": quality_sql.VALIDATION_REPORT,
    "schema_rule_report": quality_sql.RULE_VIOLATIONS,
    "failing_values": quality_sql.FAILING_VALUES,
    "repeated_key_summary": quality_sql.KEY_SUMMARY,
    "repeat_patients": quality_sql.REPEAT_PATIENTS,
    "first_repeated_key": quality_sql.FIRST_REPEAT_PATIENT,
    "patient_history": quality_sql.PATIENT_HISTORY,
    "expired_outcome_check": quality_sql.EXPIRED_OUTCOMES,
    "stays_after_death": quality_sql.STAYS_AFTER_DEATH,
    "weight_by_age_audit": quality_sql.WEIGHT_AUDIT,
    "drift_baseline_job": drift_sql.BASELINE,
    "drift_baseline_merge": drift_sql.MERGED_BASELINE,
    "drift_gate": drift_sql.EXPORT_DRIFT,
    "drift_gate_by_batch": drift_sql.DELIVERY_DRIFT,
    "psi_detail": drift_sql.PSI_DETAIL,
    "column_drift_report": drift_sql.COLUMN_DRIFT,
    "feature_job": features_sql.FEATURE_TABLE,
    "select_mini_features": features_sql.MINI_FEATURE_TABLE,
    "cohort_split": features_sql.COHORTS,
    "weight_features": features_sql.WEIGHT_FEATURES,
    "filter_known": features_sql.STAYS_WITH_WEIGHT,
    "medication_flags": features_sql.MEDICATION_FLAGS,
    "prior_stay_count": features_sql.PRIOR_STAY_COUNTS,
    "unknown_code_mapping": features_sql.KNOWN_CODES_ONLY,
    "encode_categories": features_sql.CATEGORY_ENCODING,
    "feature_vectors": features_sql.FEATURE_VECTORS,
    "code_universe": codes_sql.CODE_UNIVERSE,
    "code_frequencies": codes_sql.CODE_FREQUENCIES,
    "top_codes": codes_sql.TOP_CODES,
    "ranked_code_descriptions": codes_sql.RANKED_CODE_DESCRIPTIONS,
    "padded_code_matches": codes_sql.PADDED_CODE_MATCHES,
    "code_group_descriptions": codes_sql.GROUP_DESCRIPTIONS,
    "code_group_top_terms": codes_sql.GROUP_TOP_TERMS,
    "annotated_code_dictionary": codes_sql.ANNOTATED_DICTIONARY,
    "encounter_code_groups": codes_sql.STAY_CODE_GROUPS,
    "distinct_values": codes_sql.DEMOGRAPHIC_VALUES,
    "vocabulary_export_job": codes_sql.VOCABULARIES,
    "overall_outcome_rate": rates_sql.OVERALL_RATE,
    "rate_by_prior_stays": rates_sql.RATE_BY_PRIOR_STAYS,
    "rate_by_gender_and_weight": rates_sql.RATE_BY_GENDER_AND_WEIGHT,
    "rate_by_code_group": rates_sql.RATE_BY_CODE_GROUP,
    "exploration_report_job": rates_sql.RATE_BY_DIMENSION,
    "classification_metrics": evaluation_sql.CLASSIFICATION_METRICS,
    "roc_auc": evaluation_sql.ROC_AUC,
    "threshold_sweep": evaluation_sql.THRESHOLD_SWEEP,
    "brier_score": evaluation_sql.BRIER_SCORES,
    "metrics_by_subgroup": evaluation_sql.SUBGROUP_METRICS,
    "champion_decisions": evaluation_sql.CHAMPION_DECISIONS,
    "champion_registry_job": evaluation_sql.CURRENT_CHAMPIONS,
    "paired_run_comparison": evaluation_sql.PAIRED_RUNS,
    "top_label_ece": calibration_sql.TOP_LABEL_ECE,
    "debiased_calibration_error": calibration_sql.DEBIASED_CALIBRATION_ERROR,
    "decile_calibration": calibration_sql.DECILE_CALIBRATION,
    "reliability_curve": calibration_sql.RELIABILITY_CURVE,
    "score_encounters": deployed_sql.STAY_RISKS,
    "saved_model_calibration_report": deployed_sql.SAVED_MODEL_AUDIT,
    "boosting_auc_curve": deployed_sql.LEARNING_CURVE,
    "batch_scoring_job": requests_sql.PREDICTIONS,
    "conform_requests": requests_sql.CONFORMED_REQUESTS,
    "request_errors": requests_sql.ERRORS_BY_CALLER,
    "unseen_request_categories": requests_sql.UNSEEN_CATEGORIES,
    "request_drift": requests_sql.DAILY_DRIFT,
    "stream_scoring_job": streams_sql.RESPONSES,
    "stream_request_monitor": streams_sql.HOURLY_TRAFFIC,
    "stream_validation": streams_sql.BATCH_VALIDATION_COUNTS,
    "stream_drift_monitor": streams_sql.WINDOW_DRIFT,
    "stream_outcome_rates": streams_sql.CURRENT_RATES,
    "stream_model_metrics": streams_sql.RUNNING_METRICS,
}
