"""Batch queries over a folder of the deployment's tables.

Every function takes ``(spark, folder)``, pins the session to UTC and
returns a DataFrame; nothing is collected. The folder holds the tables
listed in ``blotter.sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import codes, constraints, ingest, near_repeats, quality, reports, stats, windows
from blotter.operators.enrich import enrich
from blotter.operators.incidents import (
    MESSAGE_KEYS,
    decode_messages,
    incidents_from_messages,
    parse_incidents,
    positional_fields,
)
from blotter.session import use_utc
from blotter.sources import tables
from blotter.sources.code_table import scan_code_lines


# --- inputs -----------------------------------------------------------------

def code_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The offence-code CSV read into four text columns, exactly as written."""
    return scan_code_lines(tables.code_lines(spark, folder))


def code_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The code table keyed by the normalized four-character code."""
    return codes.code_dimension(code_table_scan(spark, folder))


def code_dimension_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The code table keyed by the code read as an integer (lettered codes lose their key)."""
    return codes.code_dimension(code_table_scan(spark, folder), compat=True)


def code_table_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Code rows that are unsafe to join: repeated keys, bad index codes, blanks, lettered codes."""
    return codes.code_table_quality(code_table_scan(spark, folder))


def admitted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines of the export files after the header skip and digit admission."""
    return ingest.admit_lines(tables.report_lines(spark, folder))


def ingest_files_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The keyless messages that replaying the export files publishes, in publishing order."""
    return ingest.ordered_topic_records(admitted_lines(spark, folder))


def positional_fields_of_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic message's first six comma-separated fields, unquoted and untrimmed."""
    return positional_fields(decode_messages(tables.raw_messages(spark, folder)))


def parsed_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed incidents from the topic, keyed by (partition, offset)."""
    use_utc(spark)
    return incidents_from_messages(tables.raw_messages(spark, folder))


def parsed_incidents_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Compat mode: typed incidents with the offence code read as an integer."""
    use_utc(spark)
    return incidents_from_messages(tables.raw_messages(spark, folder), compat=True)


def _enriched(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    use_utc(spark)
    incidents = incidents_from_messages(tables.raw_messages(spark, folder), compat=compat)
    dimension = codes.code_dimension(code_table_scan(spark, folder), compat=compat)
    return enrich(incidents, dimension)


def enriched_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with their offence class; unknown and missing codes keep NULLs."""
    return _enriched(spark, folder)


def enriched_incidents_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents matched on integer codes, so lettered codes never find their class."""
    return _enriched(spark, folder, compat=True)


# --- statistics -------------------------------------------------------------

def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per UTC day, district and code over the whole topic."""
    return stats.daily_stats(_enriched(spark, folder))


def daily_stats_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts keyed by integer codes."""
    return stats.daily_stats(_enriched(spark, folder, compat=True))


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per UTC calendar month, district and code over the whole topic."""
    return stats.monthly_stats(_enriched(spark, folder))


def monthly_stats_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Compat mode: monthly rows where later days add only to total."""
    return stats.monthly_first_day(daily_stats_compat(spark, folder))


def monthly_district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts per district over all codes."""
    return stats.monthly_district_totals(_enriched(spark, folder))


def district_reconciled_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics with the spellings of one district brought together."""
    return stats.district_reconciled_monthly(monthly_stats(spark, folder))


def monthly_index_share(spark: SparkSession, folder: str) -> DataFrame:
    """Index-offence and arrest shares per district and month."""
    return stats.monthly_index_share(monthly_district_totals(spark, folder))


def arrest_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest and domestic shares per code over the whole history, with its class."""
    return stats.arrest_rate_by_category(_enriched(spark, folder), code_dimension(spark, folder))


# --- windows ----------------------------------------------------------------

def sliding_district_counts(spark: SparkSession, folder: str,
                            days: int = windows.WINDOW_DAYS) -> DataFrame:
    """Incidents and index offences per district and D-day window starting at each midnight."""
    return windows.sliding_district_counts(_enriched(spark, folder), days)


def share_anomalies(spark: SparkSession, folder: str, days: int = windows.WINDOW_DAYS,
                    percent: int = windows.THRESHOLD_PERCENT) -> DataFrame:
    """District windows where index offences exceed ``percent`` of incidents."""
    return windows.share_anomalies(sliding_district_counts(spark, folder, days), percent)


def share_anomalies_compat(spark: SparkSession, folder: str, days: int = windows.WINDOW_DAYS,
                           percent: int = windows.THRESHOLD_PERCENT) -> DataFrame:
    """Compat mode: anomalies over integer code keys, judged on a single-precision share."""
    counts = windows.sliding_district_counts(_enriched(spark, folder, compat=True), days)
    return windows.share_anomalies_single_precision(counts, percent)


def district_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalous windows per district and month, with the highest share."""
    return windows.district_anomaly_days(share_anomalies(spark, folder))


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per burst: overlapping or adjacent anomalous windows of a district merged."""
    return windows.anomaly_episodes(share_anomalies(spark, folder))


# --- choosing and explaining alerts -------------------------------------------

def alert_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many alerts each window length and threshold would raise."""
    return reports.alert_parameter_sweep(windows.daily_district_counts(_enriched(spark, folder)))


def baseline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """District weeks whose index share is far above the district's own eight weeks before."""
    counted = _enriched(spark, folder).where(F.col("id").isNotNull())
    return reports.baseline_anomalies(windows.daily_district_counts(counted))


def anomaly_offence_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The index offences inside each anomaly, and those of the week before."""
    return reports.anomaly_offence_breakdown(_enriched(spark, folder), share_anomalies(spark, folder))


def code_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose class or description differs between two loads of the code table."""
    old, new = (scan_code_lines(lines(spark, folder), keep=["line_no"]) for lines in (tables.code_lines, tables.later_code_lines))
    return reports.code_drift_report(old, new, parsed_incidents(spark, folder))


def year_over_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each month and year to date compared with a year earlier, per district and code."""
    return reports.year_over_year_report(monthly_stats(spark, folder))


# --- constraints ------------------------------------------------------------

def result_constraints_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics marked accepted or rejected by the result table's constraints."""
    return constraints.mark_monthly(monthly_stats(spark, folder))


def result_constraints_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rows marked accepted or rejected by the result table's constraints."""
    return constraints.mark_anomalies(share_anomalies(spark, folder))


# --- topic quality ----------------------------------------------------------

def _incidents_with_text(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    fields = positional_fields(decode_messages(tables.raw_messages(spark, folder)),
                               keep=[*MESSAGE_KEYS, "timestamp", "value"])
    keep = [*MESSAGE_KEYS, "timestamp", "value", "code_text"]
    return parse_incidents(fields, keep=keep)


def line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose fields break the incident format, with the faults found."""
    use_utc(spark)
    fields = positional_fields(decode_messages(tables.raw_messages(spark, folder)),
                               keep=[*MESSAGE_KEYS, "value"])
    return quality.line_validation(fields, code_dimension(spark, folder))


def unknown_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes seen in incidents but missing from the code table."""
    return quality.unknown_code_report(_incidents_with_text(spark, folder), code_dimension(spark, folder))


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids carried by several messages, telling resends from conflicting versions."""
    return quality.duplicate_id_report(_incidents_with_text(spark, folder))


def incident_register(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every incident, so that resends and corrections count once."""
    return quality.incident_register(enrich(_incidents_with_text(spark, folder), code_dimension(spark, folder)))


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that follow others with the same code within 14 days and about 400 metres."""
    located = near_repeats.with_coordinates(_incidents_with_text(spark, folder))
    register = quality.incident_register(enrich(located, code_dimension(spark, folder)), keep=["latitude", "longitude"])
    return near_repeats.near_repeat_incidents(register)


def district_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw district spellings with incident counts, to reconcile variants."""
    return quality.district_spelling_report(parsed_incidents(spark, folder))


def arrival_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, messages by delay between event time and produce time."""
    return quality.arrival_lag_by_day(_incidents_with_text(spark, folder))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets, counts and produce times per topic partition."""
    return quality.topic_partition_summary(tables.raw_messages(spark, folder))


# --- reports on the result tables ---------------------------------------------

def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly table ordered by year and month (ties by district, category)."""
    return tables.stored_monthly(spark, folder).orderBy("year", "month", "district", "category")


def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole anomaly table ordered by window start (ties by end, district)."""
    return tables.stored_anomalies(spark, folder).orderBy("day_start", "day_end", "district")
