"""Each job against its DuckDB reference SQL on the sf0.01 tables."""

import pytest

from chairtime.plans import feature_store as fs
from chairtime.plans import ingest as ig
from chairtime.plans import monitoring as mo
from tests.compare import assert_same, duckdb_frame

CASES = {
    "merge_exports": (ig.merge_exports, ig.MERGE_EXPORTS_SQL),
    "dedup_exports_keep_last": (ig.dedup_exports_keep_last, ig.DEDUP_EXPORTS_KEEP_LAST_SQL),
    "export_revisions": (ig.export_revisions, ig.EXPORT_REVISIONS_SQL),
    "export_precheck": (ig.export_precheck, ig.EXPORT_PRECHECK_SQL),
    "generalize_times": (ig.generalize_times, ig.GENERALIZE_TIMES_SQL),
    "minute_offsets": (ig.minute_offsets, ig.MINUTE_OFFSETS_SQL),
    "k_anonymity_filter": (ig.k_anonymity_filter, ig.K_ANONYMITY_FILTER_SQL),
    "k_anonymity_report": (ig.k_anonymity_report, ig.K_ANONYMITY_REPORT_SQL),
    "duration_range_filter": (ig.duration_range_filter, ig.DURATION_RANGE_FILTER_SQL),
    "duration_class_v1": (ig.duration_class_v1, ig.DURATION_CLASS_V1_SQL),
    "fill_defaults": (ig.fill_defaults, ig.FILL_DEFAULTS_SQL),
    "chrono_split": (ig.chrono_split, ig.CHRONO_SPLIT_SQL),
    "complex_keyword_flag": (ig.complex_keyword_flag, ig.COMPLEX_KEYWORD_FLAG_SQL),
    "notes_keyword_flags": (ig.notes_keyword_flags, ig.NOTES_KEYWORD_FLAGS_SQL),
    "time_of_day_v1": (ig.time_of_day_v1, ig.TIME_OF_DAY_V1_SQL),
    "branch_median_feature": (ig.branch_median_feature, ig.BRANCH_MEDIAN_FEATURE_SQL),
    "first_case_flag": (ig.first_case_flag, ig.FIRST_CASE_FLAG_SQL),
    "month_split": (fs.month_split, fs.MONTH_SPLIT_SQL),
    "alias_lookup": (fs.alias_lookup, fs.ALIAS_LOOKUP_SQL),
    "class_encoding": (fs.class_encoding, fs.CLASS_ENCODING_SQL),
    "duration_class": (fs.duration_class, fs.DURATION_CLASS_SQL),
    "doctor_profile": (fs.doctor_profile, fs.DOCTOR_PROFILE_SQL),
    "clinic_profile": (fs.clinic_profile, fs.CLINIC_PROFILE_SQL),
    "profile_lookup": (fs.profile_lookup, fs.PROFILE_LOOKUP_SQL),
    "profile_coverage": (fs.profile_coverage, fs.PROFILE_COVERAGE_SQL),
    "clinic_slot_outlook": (fs.clinic_slot_outlook, fs.CLINIC_SLOT_OUTLOOK_SQL),
    "top_values": (fs.top_values, fs.TOP_VALUES_SQL),
    "class_distribution": (fs.class_distribution, fs.CLASS_DISTRIBUTION_SQL),
    "column_summary": (fs.column_summary, fs.COLUMN_SUMMARY_SQL),
    "balanced_weights": (fs.balanced_weights, fs.BALANCED_WEIGHTS_SQL),
    "label_codec": (fs.label_codec, fs.LABEL_CODEC_SQL),
    "target_encoding": (fs.target_encoding, fs.TARGET_ENCODING_SQL),
    "batch_expectations": (fs.batch_expectations, fs.BATCH_EXPECTATIONS_SQL),
    "tooth_features": (fs.tooth_features, fs.TOOTH_FEATURES_SQL),
    "surface_count": (fs.surface_count, fs.SURFACE_COUNT_SQL),
    "sentinel_fill": (fs.sentinel_fill, fs.SENTINEL_FILL_SQL),
    "entity_catalog": (fs.entity_catalog, fs.ENTITY_CATALOG_SQL),
    "record_outcomes": (mo.record_outcomes, mo.RECORD_OUTCOMES_SQL),
    "orphan_outcomes": (mo.orphan_outcomes, mo.ORPHAN_OUTCOMES_SQL),
    "log_counts": (mo.log_counts, mo.LOG_COUNTS_SQL),
    "class_report": (mo.class_report, mo.CLASS_REPORT_SQL),
    "output_drift": (mo.output_drift, mo.OUTPUT_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    root = f"{data_dir}/sf0.01"
    ours = job(spark, root)
    cols = ours.columns
    got = ours.toPandas()
    want = duckdb_frame(root, sql)
    assert_same(got, want, cols)
