"""What the event-time watermark costs: incidents dropped as late.

Given incidents tagged with the micro-batch (trigger) that delivered them,
this batch job reconstructs the watermark timeline of the streaming queries:

* the watermark at a trigger's start is the latest event time of earlier
  triggers minus the delay (unset before any event time);
* a window is emitted in the first trigger whose starting watermark is at or
  past its end;
* an incident misses a window containing it when an earlier trigger emitted
  it, that is when the previous trigger's watermark had reached its end.

The timeline has one row per trigger. Incidents are joined to it and filtered
before anything is expanded into windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.functions.measures import exceeds_share
from blotter.operators import windows
from blotter.operators.incidents import incidents_from_messages

WATERMARK_DELAY_SECONDS = 3600

LATE_COLUMNS = ["partition", "offset", "query", "window_start", "ts", "district"]


def closing_times(incidents: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """``(trigger, closed_until)``: windows ending by then no longer take incidents of that trigger.

    ``incidents`` has ``trigger`` (ascending delivery order) and ``ts``. Every
    trigger counts, also one whose incidents all lack an event time.
    ``closed_until`` is the watermark at the previous trigger's start, NULL while
    that is unset. The running maximum runs over one row per trigger.
    """
    per_trigger = incidents.groupBy("trigger").agg(F.max("ts").alias("max_ts"))
    before_previous = Window.orderBy("trigger").rowsBetween(Window.unboundedPreceding, -2)
    return per_trigger.select("trigger", (
        F.max("max_ts").over(before_previous) - F.make_interval(secs=F.lit(delay_seconds))).alias("closed_until"))


def with_closed_until(incidents: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Incidents with the ``closed_until`` of their trigger, see ``closing_times``."""
    return incidents.join(closing_times(incidents, delay_seconds), "trigger", "left")


def daily_closing_times(messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """``(produce_day, closed_until)`` of a topic's messages, as if a stream had read one UTC day per trigger.

    Give it to a stream that catches up with the topic (``StreamSettings.closing_times``). Reads the messages once;
    the result is one row per day and is kept, so the stream's micro-batches don't read them again.
    """
    incidents = incidents_from_messages(messages, keep=["timestamp"]).select(F.to_date("timestamp").alias("trigger"), "ts")
    times = closing_times(incidents, delay_seconds).withColumnRenamed("trigger", "produce_day")
    return messages.sparkSession.createDataFrame(times.collect(), times.schema)


def is_closed(end: Column) -> Column:
    """Whether a window that ends then has closed before the incident's ``closed_until``."""
    return F.coalesce(end.cast("timestamp") <= F.col("closed_until"), F.lit(False))


def late_rows(incidents: DataFrame, days: int = windows.WINDOW_DAYS,
              delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Incidents dropped as late, per window they miss, for the daily and sliding queries.

    ``incidents`` has ``partition``, ``offset``, ``trigger``, ``ts`` and ``district``.
    """
    days = windows.check_window_days(days)
    slim = incidents.select("partition", "offset", "trigger", "ts", P.label(F.col("district")).alias("district"),
                            F.to_date("ts").alias("day"))
    # The first window to close on an incident, of either query, ends with its day.
    late = with_closed_until(slim, delay_seconds).where(is_closed(F.date_add("day", 1)))
    starts = F.filter(F.sequence(F.date_sub("day", days - 1), F.col("day")),
                      lambda start: is_closed(F.date_add(start, days)))
    missed = F.concat(F.array(F.struct(F.lit("daily").alias("query"), F.col("day").alias("window_start"))),
                      F.transform(starts, lambda start: F.struct(F.lit("sliding").alias("query"),
                                                                 start.alias("window_start"))))
    return late.select("*", F.inline(missed)).select(*LATE_COLUMNS)


def late_cost_by_district(enriched: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per month and district: all incidents and index offences, and those the daily query drops as late.

    ``enriched`` are enriched incidents with their ``trigger``. Incidents without an event time are left out.
    """
    index = P.is_index_offence(F.col("index_code"))
    slim = enriched.select("trigger", "ts", F.col("id").isNotNull().alias("counted"), index.alias("index"),
                           P.label(F.col("district")).alias("district"))
    flagged = with_closed_until(slim, delay_seconds).where(F.col("ts").isNotNull()).withColumn(
        "late", is_closed(F.date_add(F.to_date("ts"), 1)))
    return flagged.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month"), "district").agg(
        F.count_if("counted").alias("total"),
        F.count_if("index").alias("fbi"),
        F.count_if(F.col("late") & F.col("counted")).alias("late_total"),
        F.count_if(F.col("late") & F.col("index")).alias("late_fbi"),
    )


def late_alert_revisions(enriched: DataFrame, days: int = windows.WINDOW_DAYS, percent: int = windows.THRESHOLD_PERCENT,
                         delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Windows that the stream judged otherwise than complete data does, with both counts.

    ``enriched`` are enriched incidents with their ``trigger``. The stream's counts are the complete ones without the
    incidents that came late for the window. Windows that the last watermark has not reached are left out.
    """
    slim = enriched.select("trigger", "ts", "id", "index_code", P.label(F.col("district")).alias("district"))
    late = with_closed_until(slim, delay_seconds).withColumn("day", F.to_date("ts")).where(is_closed(F.date_add("day", 1)))
    # One row per day, district and watermark met, before days become windows.
    per_day = late.groupBy("day", "district", "closed_until").agg(
        F.count("id").alias("late_total"), F.count_if(P.is_index_offence(F.col("index_code"))).alias("late_fbi"))
    missed = per_day.withColumn("day_start", F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day")))).where(
        is_closed(F.date_add("day_start", days))).groupBy("day_start", "district").agg(
        F.sum("late_total").alias("late_total"), F.sum("late_fbi").alias("late_fbi"))
    reached = enriched.select(F.max("ts") - F.make_interval(secs=F.lit(delay_seconds))).scalar()
    complete = windows.sliding_district_counts(slim, days).where(F.col("day_end").cast("timestamp") <= reached)
    judged = complete.join(missed, ["day_start", "district"]).select(
        "day_start", "district", (F.col("total") - F.col("late_total")).alias("stream_total"),
        (F.col("fbi") - F.col("late_fbi")).alias("stream_fbi"), "total", "fbi")
    found, alerted = exceeds_share(F.col("fbi"), F.col("total"), percent), exceeds_share(F.col("stream_fbi"), F.col("stream_total"), percent)
    return judged.where(found != alerted).select(
        "day_start", "district", F.when(found, "missed").otherwise("withdrawn").alias("change"), "stream_total", "stream_fbi", "total", "fbi")
