"""The result tables' constraints, checked before rows are written.

Both tables have NOT NULL columns and text keys of at most 10 characters.
Values are never altered or escaped: a row that does not fit is rejected
and kept verbatim for a rejects table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 10


def fits(columns: Sequence[str], text_columns: Sequence[str], max_length: int = MAX_TEXT_LENGTH) -> Column:
    """True when no column is NULL and each text column has at most ``max_length`` code points."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    for c in text_columns:
        ok = ok & (F.length(c) <= F.lit(max_length))
    return F.coalesce(ok, F.lit(False))


def mark_monthly(rows: DataFrame) -> DataFrame:
    """Monthly rows with ``accepted``: district and category fit, nothing NULL."""
    return rows.withColumn("accepted", fits(rows.columns, ["district", "category"]))


def mark_anomalies(rows: DataFrame) -> DataFrame:
    """Anomaly rows with ``accepted``: district fits, nothing NULL."""
    return rows.withColumn("accepted", fits(rows.columns, ["district"]))


def accepted(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("accepted")).drop("accepted")


def rejected(marked: DataFrame) -> DataFrame:
    return marked.where(~F.col("accepted")).drop("accepted")
