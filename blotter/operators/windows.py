"""Sliding D-day district windows and share anomalies.

Windows are ``[s, s + D days)`` for every UTC midnight ``s``; an incident lies
in the D windows that contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.functions.measures import (
    exceeds_share,
    exceeds_single_precision,
    share_percent,
    single_precision_percent,
)

WINDOW_DAYS = 7
THRESHOLD_PERCENT = 40
WINDOW_COLUMNS = ["day_start", "day_end", "district", "total", "fbi", "percent"]


def check_window_days(days: int) -> int:
    if int(days) < 1:
        raise ValueError(f"window length must be at least one day, got {days}")
    return int(days)


def daily_district_counts(enriched: DataFrame) -> DataFrame:
    """Incidents with an id (``total``) and index offences (``fbi``) per UTC day and district."""
    return (
        enriched.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), P.label(F.col("district")).alias("district"))
        .agg(F.count("id").alias("total"),
             F.count_if(P.is_index_offence(F.col("index_code"))).alias("fbi"))
    )


def sliding_from_daily(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Roll daily district counts up into every D-day window containing them.

    Works on pre-aggregated days, so the D-fold expansion touches one row per
    (day, district) rather than one per incident.
    """
    days = check_window_days(days)
    expanded = daily.select(
        F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("day_start"),
        "district", "total", "fbi",
    )
    windows = expanded.groupBy("day_start", "district").agg(F.sum("total").alias("total"),
                                                          F.sum("fbi").alias("fbi"))
    return windows.select(
        "day_start",
        F.date_add("day_start", days).alias("day_end"),
        "district", "total", "fbi",
        share_percent(F.col("fbi"), F.col("total")).alias("percent"),
    )


def sliding_district_counts(enriched: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Counts per D-day window and district label, with the index share in percent."""
    return sliding_from_daily(daily_district_counts(enriched), days)


def share_anomalies(windows: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Windows whose index share is strictly above ``percent``, compared exactly."""
    return windows.where(exceeds_share(F.col("fbi"), F.col("total"), percent))


def share_anomalies_single_precision(windows: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Compat mode: windows above ``percent`` judged on the share rounded to FLOAT."""
    narrowed = windows.withColumn("percent", single_precision_percent(F.col("fbi"), F.col("total")))
    return narrowed.where(exceeds_single_precision(F.col("percent"), percent))


def district_anomaly_days(anomalies: DataFrame) -> DataFrame:
    """Anomalous windows per district and month of their start, with the top share."""
    return anomalies.groupBy(
        "district", F.year("day_start").alias("year"), F.month("day_start").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("windows"),
        F.max("percent").alias("max_percent"),
        F.min("day_start").alias("first_start"),
        F.max("day_start").alias("last_start"),
    )


def anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge a district's overlapping or adjacent anomalous windows into episodes.

    One burst of index offences flags up to D overlapping windows; an episode
    reports it once: its first window start, last window end, number of
    windows, peak share and where the peak starts (earliest on ties). The
    ordering window runs per district over one row per anomalous window, so
    its size is bounded by the number of days, not by incidents.
    """
    ordered = Window.partitionBy("district").orderBy("day_start")
    reach = F.max("day_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = anomalies.select(
        "district", "day_start", "day_end", "percent",
        F.when(reach.isNull() | (F.col("day_start") > reach), 1).otherwise(0).alias("_new"),
    )
    numbered = starts.withColumn("_episode", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("district", "_episode").agg(
        F.min("day_start").alias("episode_start"),
        F.max("day_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("percent").alias("peak_percent"),
        F.min_by("day_start", F.struct((-F.col("percent")).alias("p"), F.col("day_start").alias("d"))).alias("peak_start"),
    ).drop("_episode")
