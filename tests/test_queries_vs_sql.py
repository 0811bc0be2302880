"""Every batch query against its DuckDB statement, on the given tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_rows, spark_rows
from conftest import data_folder

from blotter.plans import batch, batch_sql, reports_sql, results

CASES = {
    "code_table_scan": (batch.code_table_scan, batch_sql.CODE_TABLE_SCAN_SQL),
    "code_dimension": (batch.code_dimension, batch_sql.CODE_DIMENSION_SQL),
    "code_dimension_compat": (batch.code_dimension_compat, batch_sql.CODE_DIMENSION_COMPAT_SQL),
    "code_table_quality": (batch.code_table_quality, batch_sql.CODE_TABLE_QUALITY_SQL),
    "admitted_lines": (batch.admitted_lines, batch_sql.ADMITTED_LINES_SQL),
    "ingest_files_to_topic": (batch.ingest_files_to_topic, batch_sql.TOPIC_RECORDS_FROM_FILES_SQL),
    "positional_fields": (batch.positional_fields_of_topic, batch_sql.POSITIONAL_FIELDS_SQL),
    "parsed_incidents": (batch.parsed_incidents, batch_sql.PARSED_INCIDENTS_SQL),
    "parsed_incidents_compat": (batch.parsed_incidents_compat, batch_sql.PARSED_INCIDENTS_COMPAT_SQL),
    "enriched_incidents": (batch.enriched_incidents, batch_sql.ENRICHED_INCIDENTS_SQL),
    "enriched_incidents_compat": (batch.enriched_incidents_compat, batch_sql.ENRICHED_INCIDENTS_COMPAT_SQL),
    "line_validation": (results.line_validation, batch_sql.LINE_VALIDATION_SQL),
    "daily_stats": (batch.daily_stats, batch_sql.DAILY_STATS_SQL),
    "daily_stats_compat": (batch.daily_stats_compat, batch_sql.DAILY_STATS_COMPAT_SQL),
    "monthly_stats": (batch.monthly_stats, batch_sql.MONTHLY_STATS_SQL),
    "monthly_stats_compat": (batch.monthly_stats_compat, batch_sql.MONTHLY_STATS_COMPAT_SQL),
    "monthly_district_totals": (batch.monthly_district_totals, batch_sql.MONTHLY_DISTRICT_TOTALS_SQL),
    "monthly_index_share": (batch.monthly_index_share, batch_sql.MONTHLY_INDEX_SHARE_SQL),
    "arrest_rate_by_category": (batch.arrest_rate_by_category, batch_sql.ARREST_RATE_BY_CATEGORY_SQL),
    "sliding_district_counts": (batch.sliding_district_counts, batch_sql.SLIDING_DISTRICT_COUNTS_SQL),
    "share_anomalies": (batch.share_anomalies, batch_sql.SHARE_ANOMALIES_SQL),
    "share_anomalies_compat": (batch.share_anomalies_compat, batch_sql.SHARE_ANOMALIES_COMPAT_SQL),
    "district_anomaly_days": (batch.district_anomaly_days, batch_sql.DISTRICT_ANOMALY_DAYS_SQL),
    "anomaly_episodes": (batch.anomaly_episodes, batch_sql.ANOMALY_EPISODES_SQL),
    "result_constraints_monthly": (results.result_constraints_monthly, batch_sql.RESULT_CONSTRAINTS_MONTHLY_SQL),
    "result_constraints_anomalies": (results.result_constraints_anomalies,
                                     batch_sql.RESULT_CONSTRAINTS_ANOMALIES_SQL),
    "unknown_code_report": (batch.unknown_code_report, batch_sql.UNKNOWN_CODE_REPORT_SQL),
    "duplicate_id_report": (batch.duplicate_id_report, batch_sql.DUPLICATE_ID_REPORT_SQL),
    "incident_register": (batch.incident_register, batch_sql.INCIDENT_REGISTER_SQL),
    "district_reconciled_monthly": (batch.district_reconciled_monthly, batch_sql.DISTRICT_RECONCILED_MONTHLY_SQL),
    "district_spelling_report": (batch.district_spelling_report, batch_sql.DISTRICT_SPELLING_REPORT_SQL),
    "arrival_lag_by_day": (batch.arrival_lag_by_day, batch_sql.ARRIVAL_LAG_BY_DAY_SQL),
    "topic_partition_summary": (batch.topic_partition_summary, batch_sql.TOPIC_PARTITION_SUMMARY_SQL),
    "monthly_report": (batch.monthly_report, batch_sql.MONTHLY_REPORT_SQL),
    "anomaly_report": (batch.anomaly_report, batch_sql.ANOMALY_REPORT_SQL),
    "monthly_upsert": (results.monthly_upsert, batch_sql.MONTHLY_UPSERT_SQL),
    "monthly_upsert_compat": (results.monthly_upsert_compat, batch_sql.MONTHLY_UPSERT_COMPAT_SQL),
    "anomaly_insert_if_absent": (results.anomaly_insert_if_absent, batch_sql.ANOMALY_INSERT_IF_ABSENT_SQL),
    "history_monthly_stats": (results.history_monthly_stats, batch_sql.HISTORY_MONTHLY_STATS_SQL),
    "alert_parameter_sweep": (batch.alert_parameter_sweep, reports_sql.ALERT_PARAMETER_SWEEP_SQL),
    "anomaly_offence_breakdown": (batch.anomaly_offence_breakdown, reports_sql.ANOMALY_OFFENCE_BREAKDOWN_SQL),
    "code_drift_report": (batch.code_drift_report, reports_sql.CODE_DRIFT_REPORT_SQL),
    "year_over_year_report": (batch.year_over_year_report, reports_sql.YEAR_OVER_YEAR_REPORT_SQL),
    "baseline_anomalies": (batch.baseline_anomalies, reports_sql.BASELINE_ANOMALIES_SQL),
    "near_repeat_incidents": (batch.near_repeat_incidents, reports_sql.NEAR_REPEAT_INCIDENTS_SQL),
    "quarantine_repair": (results.quarantine_repair, reports_sql.QUARANTINE_REPAIR_SQL),
    "history_anomalies": (results.history_anomalies, batch_sql.HISTORY_ANOMALIES_SQL),
}

ORDERED = {"monthly_report", "anomaly_report", "ingest_files_to_topic"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_statement(spark, name, scale):
    folder = data_folder(scale)
    query, sql = CASES[name]
    problem = diff(spark_rows(query(spark, folder)), duckdb_rows(folder, sql), ordered=name in ORDERED)
    assert problem == ""
