"""Anomaly alerts while their window is still running.

A share judged on a few incidents swings widely, so a running window alerts only once its index share is more than two
standard errors above the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import parsing as P
from blotter.operators.enrich import enrich, fits_broadcast
from blotter.operators.incidents import MESSAGE_KEYS, incidents_from_messages
from blotter.session import use_utc
from blotter.sinks.result_tables import RowTable
from blotter.streaming.jobs import StreamSettings, start_query

ALERT_COLUMNS = "day_start date, day_end date, district string, alerted_at timestamp, total long, fbi long"
_COUNT_COLUMNS = "day_start date, district string, total long, fbi long"
_WINDOW = ["day_start", "district"]
_MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def clearly_above(fbi: Column, total: Column, percent: int) -> Column:
    """Whether ``fbi / total`` is more than two standard errors above ``percent``, in whole numbers."""
    ahead = (fbi * 100 - total * percent).cast("decimal(19,0)")
    return (total > 0) & (ahead > 0) & (ahead * ahead > total * (4 * percent * (100 - percent)))


class EarlyAlerts:
    """The alerts raised so far, and what each micro-batch added to the counts of its windows.

    A micro-batch is judged by the counts of those before it, so it gives the same alerts when it is delivered again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.alerts = RowTable(spark, f"{path.rstrip('/')}/alerts", ALERT_COLUMNS)
        self.counts = RowTable(spark, f"{path.rstrip('/')}/counts", _COUNT_COLUMNS)

    def add(self, incidents: DataFrame, batch_id: int, settings: StreamSettings = StreamSettings()) -> None:
        """Count a micro-batch's incidents, in order of their messages, and raise the alerts that become clear."""
        day = F.to_date("ts")
        placed = incidents.select(
            *_MESSAGE_ORDER, F.col("id").isNotNull().cast("long").alias("total"),
            F.coalesce(P.is_index_offence(F.col("index_code")), F.lit(False)).cast("long").alias("fbi"),
            P.label(F.col("district")).alias("district"), F.explode(F.sequence(F.date_sub(day, settings.days - 1), day)).alias("day_start"))
        # Messages sent after a window's end raise no alert, nor do any after them.
        day_end = F.date_add("day_start", settings.days)
        placed = placed.where(F.col("timestamp") < day_end.cast("timestamp"))

        sums = [F.sum(c).alias(c) for c in ("total", "fbi")]
        before = self.counts.read_before(batch_id).groupBy(*_WINDOW).agg(*sums).withColumnsRenamed({"total": "total_before", "fbi": "fbi_before"})
        so_far = Window.partitionBy(*_WINDOW).orderBy(*_MESSAGE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
        running = placed.select(*_WINDOW, *_MESSAGE_ORDER, *(F.sum(c).over(so_far).alias(c) for c in ("total", "fbi"))).join(
            before, _WINDOW, "left").withColumns({c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in ("total", "fbi")})
        first = running.where(clearly_above(F.col("fbi"), F.col("total"), settings.percent)).groupBy(*_WINDOW).agg(
            F.min(F.struct(*_MESSAGE_ORDER, "total", "fbi")).alias("first"))
        new = first.join(self.alerts.read_before(batch_id), _WINDOW, "left_anti")
        self.alerts.deliver(new.select("day_start", day_end.alias("day_end"), "district", F.col("first.timestamp").alias("alerted_at"),
                                       "first.total", "first.fbi"), batch_id, single_file=True)
        self.counts.deliver(placed.groupBy(*_WINDOW).agg(*sums), batch_id, single_file=True)


def start_early_alerts(spark: SparkSession, messages: DataFrame, dimension: DataFrame, target: EarlyAlerts, checkpoint: str,
                       settings: StreamSettings = StreamSettings()) -> StreamingQuery:
    """Raise each alert in the micro-batch that brings its message, once also after a restart.

    Messages should arrive in order of timestamp; within a micro-batch any order will do.
    """
    use_utc(spark)
    settings = settings.checked()
    target.alerts.bind(checkpoint)
    incidents = incidents_from_messages(messages, keep=[*MESSAGE_KEYS, "timestamp"]).where("ts is not null")
    enriched = enrich(incidents, dimension, broadcast=fits_broadcast(dimension))
    return start_query(enriched, checkpoint, settings, sink=lambda batch, batch_id: target.add(batch, batch_id, settings))


def with_confirmation(alerts: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Alerts with ``confirmed``: whether the complete window is an anomaly."""
    found = anomalies.select(*_WINDOW, F.lit(True).alias("found"))
    return alerts.join(found, _WINDOW, "left").select(*alerts.columns, F.coalesce("found", F.lit(False)).alias("confirmed"))
