"""Merging new rows into the result tables, as set-based joins.

Keys compare as exact text. Counts are stored as INT in the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.measures import share_percent
from blotter.operators.stats import COUNT_COLUMNS, MONTHLY_KEY

ANOMALY_KEY = ["day_start", "day_end", "district"]


def as_stored_monthly(rows: DataFrame) -> DataFrame:
    """Monthly rows with the table's column order and INT counts."""
    return rows.select(*MONTHLY_KEY, *[F.col(c).cast("int").alias(c) for c in COUNT_COLUMNS])


def as_stored_anomalies(rows: DataFrame) -> DataFrame:
    """Anomaly rows with INT counts and the share rounded to FLOAT."""
    return rows.select(
        *ANOMALY_KEY,
        F.col("total").cast("int").alias("total"),
        F.col("fbi").cast("int").alias("fbi"),
        share_percent(F.col("fbi"), F.col("total")).cast("float").alias("percent"),
    )


def merge_monthly_add(stored: DataFrame, new_monthly: DataFrame) -> DataFrame:
    """Upsert that adds all four counts on a key conflict; one row per key."""
    s = stored.select(*MONTHLY_KEY, *[F.col(c).alias(f"s_{c}") for c in COUNT_COLUMNS])
    n = new_monthly.select(*MONTHLY_KEY, *[F.col(c).alias(f"n_{c}") for c in COUNT_COLUMNS])
    merged = s.join(n, MONTHLY_KEY, "full_outer")
    return merged.select(
        *MONTHLY_KEY,
        *[(F.coalesce(F.col(f"s_{c}").cast("long"), F.lit(0)) + F.coalesce(F.col(f"n_{c}"), F.lit(0)))
          .cast("int").alias(c) for c in COUNT_COLUMNS],
    )


def merge_monthly_total_only(stored: DataFrame, new_first_day: DataFrame) -> DataFrame:
    """Compat upsert: on a key conflict only ``total`` grows.

    ``new_first_day`` holds, per key, the summed total and the other three
    counts of the key's first new daily row (``stats.monthly_first_day``). A
    stored key keeps its stored domestic, arrested and fbi.
    """
    s = stored.select(*MONTHLY_KEY, *[F.col(c).alias(f"s_{c}") for c in COUNT_COLUMNS])
    n = new_first_day.select(*MONTHLY_KEY, *[F.col(c).alias(f"n_{c}") for c in COUNT_COLUMNS])
    merged = s.join(n, MONTHLY_KEY, "full_outer")
    total = F.coalesce(F.col("s_total").cast("long"), F.lit(0)) + F.coalesce(F.col("n_total"), F.lit(0))
    return merged.select(
        *MONTHLY_KEY,
        total.cast("int").alias("total"),
        *[F.coalesce(F.col(f"s_{c}"), F.col(f"n_{c}").cast("int")).alias(c) for c in ("domestic", "arrested", "fbi")],
    )


def insert_if_absent(stored: DataFrame, new_rows: DataFrame, key: list[str] = ANOMALY_KEY) -> DataFrame:
    """Stored rows unchanged plus new rows whose key is not stored yet."""
    fresh = new_rows.join(stored.select(*key), key, "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))
