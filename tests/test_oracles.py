"""Each deterministic job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from martkit.plans import changes, clustering, dump, loading, mart, raw
from martkit.streaming import feed
from tests.oracle import assert_same_rows

CASES = {
    "build_mart": (mart.build_mart_job, mart.BUILD_MART_SQL),
    "mart_loss_report": (mart.mart_loss_report_job, mart.MART_LOSS_REPORT_SQL),
    "packaging_score_summary": (mart.packaging_score_summary_job, mart.PACKAGING_SCORE_SUMMARY_SQL),
    "packaging_frequency_codes": (mart.packaging_frequency_codes_job, mart.PACKAGING_FREQUENCY_CODES_SQL),
    "mart_feature_statistics": (mart.mart_feature_statistics_job, mart.MART_FEATURE_STATISTICS_SQL),
    "assemble_mart_features": (mart.assemble_mart_features_job, mart.ASSEMBLE_MART_FEATURES_SQL),
    "center_mart_features": (mart.center_mart_features_job, mart.CENTER_MART_FEATURES_SQL),
    "standardize_mart_features": (mart.standardize_mart_features_job, mart.STANDARDIZE_MART_FEATURES_SQL),
    "packaging_code_drift": (mart.packaging_code_drift_job, mart.PACKAGING_CODE_DRIFT_SQL),
    "location_cell_counts": (raw.location_cell_counts_job, raw.LOCATION_CELL_COUNTS_SQL),
    "impute_modes": (raw.impute_modes_job, raw.IMPUTE_MODES_SQL),
    "drop_incomplete_rows": (raw.drop_incomplete_rows_job, raw.DROP_INCOMPLETE_ROWS_SQL),
    "column_modes": (raw.column_modes_job, raw.COLUMN_MODES_SQL),
    "fill_value_counts": (raw.fill_value_counts_job, raw.FILL_VALUE_COUNTS_SQL),
    "second_frequent_values": (raw.second_frequent_values_job, raw.SECOND_FREQUENT_VALUES_SQL),
    "preview_first_rows": (raw.preview_first_rows_job, raw.PREVIEW_FIRST_ROWS_SQL),
    "parse_packager_coordinates": (raw.parse_packager_coordinates_job, raw.PARSE_PACKAGER_COORDINATES_SQL),
    "notebook_coordinates": (raw.notebook_coordinates_job, raw.NOTEBOOK_COORDINATES_SQL),
    "coordinate_quality_report": (raw.coordinate_quality_report_job, raw.COORDINATE_QUALITY_REPORT_SQL),
    "quarantine_invalid_products": (raw.quarantine_invalid_products_job, raw.QUARANTINE_INVALID_PRODUCTS_SQL),
    "csv_stage_roundtrip": (raw.csv_stage_roundtrip_job, raw.CSV_STAGE_ROUNDTRIP_SQL),
    "dump_latest_versions": (dump.dump_latest_versions_job, dump.DUMP_LATEST_VERSIONS_SQL),
    "category_nutrient_profile": (dump.category_nutrient_profile_job, dump.CATEGORY_NUTRIENT_PROFILE_SQL),
    "category_quality_report": (dump.category_quality_report_job, dump.CATEGORY_QUALITY_REPORT_SQL),
    "packager_location_counts": (dump.packager_location_counts_job, dump.PACKAGER_LOCATION_COUNTS_SQL),
    "packaging_material_counts": (dump.packaging_material_counts_job, dump.PACKAGING_MATERIAL_COUNTS_SQL),
    "duplicate_codes_report": (dump.duplicate_codes_report_job, dump.DUPLICATE_CODES_REPORT_SQL),
    "dump_null_profile": (dump.dump_null_profile_job, dump.DUMP_NULL_PROFILE_SQL),
    "dense_row_index": (dump.dense_row_index_job, dump.DENSE_ROW_INDEX_SQL),
    "packaging_alphabetical_codes": (dump.packaging_alphabetical_codes_job, dump.PACKAGING_ALPHABETICAL_CODES_SQL),
    "clean_dump": (dump.clean_dump_job, dump.CLEAN_DUMP_SQL),
    "tsv_dump_scan": (dump.tsv_dump_scan_job, dump.TSV_DUMP_SCAN_SQL),
    "assign_to_published_clusters": (
        clustering.assign_to_published_clusters_job,
        clustering.ASSIGN_TO_PUBLISHED_CLUSTERS_SQL,
    ),
    "published_cluster_cost": (clustering.published_cluster_cost_job, clustering.PUBLISHED_CLUSTER_COST_SQL),
    "cluster_profile": (clustering.cluster_profile_job, clustering.CLUSTER_PROFILE_SQL),
    "conform_to_raw_schema": (loading.conform_to_raw_schema_job, loading.CONFORM_TO_RAW_SCHEMA_SQL),
    "ingest_products": (loading.ingest_products_job, loading.INGEST_PRODUCTS_SQL),
    "keyed_upsert": (changes.keyed_upsert_job, changes.KEYED_UPSERT_SQL),
    "state_as_of": (changes.state_as_of_job, changes.STATE_AS_OF_SQL),
    "change_history_per_product": (changes.change_history_per_product_job, changes.CHANGE_HISTORY_PER_PRODUCT_SQL),
    "hot_products": (changes.hot_products_job, changes.HOT_PRODUCTS_SQL),
    "late_overwrite_conflicts": (changes.late_overwrite_conflicts_job, changes.LATE_OVERWRITE_CONFLICTS_SQL),
    "stale_predictions": (changes.stale_predictions_job, changes.STALE_PREDICTIONS_SQL),
    "stream_ingest_updates": (feed.stream_ingest_updates_job, feed.STREAM_INGEST_UPDATES_SQL),
    "stream_dedupe_changes": (feed.stream_dedupe_changes_job, feed.STREAM_DEDUPE_CHANGES_SQL),
    "stream_late_change_quarantine": (
        feed.stream_late_change_quarantine_job,
        feed.STREAM_LATE_CHANGE_QUARANTINE_SQL,
    ),
    "stream_hourly_change_counts": (feed.stream_hourly_change_counts_job, feed.STREAM_HOURLY_CHANGE_COUNTS_SQL),
    "stream_live_packaging_counts": (feed.stream_live_packaging_counts_job, feed.STREAM_LIVE_PACKAGING_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, odd_tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)


@pytest.mark.parametrize("name", ["build_mart", "clean_dump", "dense_row_index", "stream_ingest_updates"])
def test_job_matches_reference_sql_at_scale(spark, tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), sql, tables)
