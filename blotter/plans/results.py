"""Jobs that maintain the result tables, and the registered runs of them.

The ``*_into`` functions are the jobs: they take input DataFrames and a
table folder and write. The ``(spark, folder)`` functions run a job over a
deployment folder into a fresh table under the shared checkpoint folder,
deliver the batch a second time as a retry would, and return the table as
read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import codes, ingest, stats, windows
from blotter.operators.enrich import enrich
from blotter.operators.incidents import incidents_from_lines
from blotter.operators.repair import repair_messages
from blotter.plans import batch
from blotter.session import use_utc, work_dir
from blotter.sinks.jdbc import Database, DatabaseTable
from blotter.sinks.quarantine import Quarantine
from blotter.sinks.result_tables import REBUILD_BATCH, AnomalyTable, CheckedTable, MonthlyTable
from blotter.sources import tables
from blotter.sources.code_table import scan_code_lines

RESULT_COLUMNS = ("year int, month int, category string, day_start date, day_end date, district string, total int, "
                  "domestic int, arrested int, fbi int, percent float")
BATCH_ID = 0


def upsert_monthly_into(table: MonthlyTable, daily: DataFrame, batch_id: int = BATCH_ID) -> bool:
    """Merge one batch of daily statistics into the monthly table, once per batch id."""
    return table.deliver_daily(daily, batch_id)


def insert_anomalies_into(table: AnomalyTable, anomalies: DataFrame, batch_id: int = BATCH_ID) -> bool:
    """Insert one batch of anomaly windows whose keys are absent, once per batch id."""
    return table.deliver_anomalies(anomalies, batch_id)


def _monthly_table(spark: SparkSession, folder: str, name: str, total_only: bool) -> MonthlyTable:
    table = MonthlyTable(spark, work_dir(spark, name), total_only=total_only)
    table.start_generation(tables.stored_monthly(spark, folder))
    return table


def monthly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly table after merging the topic's daily statistics (all counts add)."""
    table = _monthly_table(spark, folder, "monthly_upsert", total_only=False)
    daily = batch.daily_stats(spark, folder)
    upsert_monthly_into(table, daily)
    upsert_monthly_into(table, daily)
    return table.read()


def monthly_upsert_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly table after a total-only merge of integer-keyed daily statistics."""
    table = _monthly_table(spark, folder, "monthly_upsert_compat", total_only=True)
    daily = batch.daily_stats_compat(spark, folder)
    upsert_monthly_into(table, daily)
    upsert_monthly_into(table, daily)
    return table.read()


def anomaly_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The stored anomaly table plus the topic's new anomaly windows whose keys are absent."""
    table = AnomalyTable(spark, work_dir(spark, "anomaly_insert_if_absent"))
    table.start_generation(tables.stored_anomalies(spark, folder))
    anomalies = batch.share_anomalies(spark, folder)
    insert_anomalies_into(table, anomalies)
    insert_anomalies_into(table, anomalies)
    return table.read()


def export_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched incidents of all export files."""
    use_utc(spark)
    lines = ingest.admit_lines(tables.report_lines(spark, folder))
    dimension = codes.code_dimension(scan_code_lines(tables.code_lines(spark, folder)))
    return enrich(incidents_from_lines(lines), dimension)


def rebuild_monthly_into(table: MonthlyTable, enriched: DataFrame) -> None:
    """Replace the monthly table's contents with statistics of ``enriched`` incidents."""
    table.replace_with(stats.daily_stats(enriched))


def add_history(table: MonthlyTable, enriched: DataFrame, until: dt.date) -> bool:
    """Add the statistics of all days before ``until`` to the monthly table, once however often it is run.

    A stream may write later days to the same table meanwhile (``jobs.monthly_sink`` with ``since``).
    """
    return table.deliver_daily(stats.daily_stats(enriched.where(F.col("ts") < F.lit(until).cast("timestamp"))), REBUILD_BATCH)


def rebuild_anomalies_into(table: AnomalyTable, enriched: DataFrame,
                           days: int = windows.WINDOW_DAYS, percent: int = windows.THRESHOLD_PERCENT) -> None:
    """Replace the anomaly table's contents with the anomalies of ``enriched`` incidents."""
    found = windows.share_anomalies(windows.sliding_district_counts(enriched, days), percent)
    table.replace_with(found)


def history_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics rebuilt in one batch from all export files."""
    table = MonthlyTable(spark, work_dir(spark, "history_monthly_stats"))
    rebuild_monthly_into(table, export_incidents(spark, folder))
    return table.read()


def history_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The anomaly table rebuilt in one batch from all export files."""
    table = AnomalyTable(spark, work_dir(spark, "history_anomalies"))
    rebuild_anomalies_into(table, export_incidents(spark, folder))
    return table.read()


def _checked(marked: DataFrame, name: str) -> DataFrame:
    """Marked rows as the result table and its table of rejects hold them."""
    table = CheckedTable(marked.sparkSession, work_dir(marked.sparkSession, name), marked.schema)
    table.deliver(marked, BATCH_ID)
    return table.read()


def result_constraints_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics written to a result table or its rejects, by the table's constraints."""
    return _checked(batch.result_constraints_monthly(spark, folder), "result_constraints_monthly")


def result_constraints_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies written to a result table or its rejects, by the table's constraints."""
    return _checked(batch.result_constraints_anomalies(spark, folder), "result_constraints_anomalies")


def _quarantine(spark: SparkSession, folder: str, name: str) -> Quarantine:
    quarantine = Quarantine(spark, work_dir(spark, name))
    quarantine.add(batch.line_validation(spark, folder), BATCH_ID)
    return quarantine


def line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine after every faulty message of the topic went there, with the faults found."""
    return _quarantine(spark, folder, "line_validation").waiting()


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's faulty messages after a repair: the incidents it made, and what it could read of those still waiting."""
    quarantine, dimension = _quarantine(spark, folder, "quarantine_repair"), batch.code_dimension(spark, folder)
    quarantine.repair(dimension)
    return quarantine.repaired.read().unionByName(repair_messages(quarantine.waiting(), dimension))


def private_database(name: str) -> Database:
    """An in-memory Derby database that only this Spark process can see."""
    return Database(f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true")


def database_monthly_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic's daily statistics into a database copy of the monthly table, delivered twice."""
    table = DatabaseTable(spark, private_database("monthly"), "monthly_stats", "monthly")
    table.create(tables.stored_monthly(spark, folder))
    daily = batch.daily_stats(spark, folder)
    table.deliver(daily, BATCH_ID, query_id="database_monthly_sync")
    table.deliver(daily, BATCH_ID, query_id="database_monthly_sync")
    return table.read()


def database_anomaly_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the topic's new anomaly windows into a database copy of the anomaly table, delivered twice."""
    table = DatabaseTable(spark, private_database("anomalies"), "anomalies", "anomalies")
    table.create(tables.stored_anomalies(spark, folder))
    anomalies = batch.share_anomalies(spark, folder)
    table.deliver(anomalies, BATCH_ID, query_id="database_anomaly_sync")
    table.deliver(anomalies, BATCH_ID, query_id="database_anomaly_sync")
    return table.read()


def both_results(monthly: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Rows of both result tables, told apart by ``result``; columns that a table lacks are NULL."""
    def part(rows: DataFrame, name: str) -> DataFrame:
        columns = [part.split() for part in RESULT_COLUMNS.split(", ")]
        return rows.select(F.lit(name).alias("result"), *(
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns))

    return part(monthly, "monthly").unionByName(part(anomalies, "anomaly"))
