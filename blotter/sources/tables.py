"""Readers for the Parquet tables a deployment keeps in one folder.

``report_lines``        export files, one row per text line (file, line_no, value, file_mtime)
``raw_messages``        the incident topic as delivered (key, value, topic, partition, offset, timestamp, ...)
``offence_code_lines``  the offence-code CSV file, one row per line (line_no, value)
``later_code_lines``    the same file as exported later
``stored_monthly``      the monthly statistics result table
``stored_anomalies``    the anomaly result table
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_LINES = "report_lines"
RAW_MESSAGES = "raw_messages"
CODE_LINES = "offence_code_lines"
LATER_CODE_LINES = "later_code_lines"
STORED_MONTHLY = "stored_monthly"
STORED_ANOMALIES = "stored_anomalies"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_LINES)


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_MESSAGES)


def code_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CODE_LINES)


def later_code_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LATER_CODE_LINES)


def stored_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_MONTHLY)


def stored_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_ANOMALIES)
