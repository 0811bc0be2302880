"""Structured Streaming jobs over the incident topic.

The transforms are the batch ones; streaming adds a one-hour event-time
watermark and append-mode windows, so each window is emitted once, when the
watermark passes its end, and never revised. Late rows are dropped per
window: an incident too late for its day can still count in a longer
sliding window that is still open.

State stays small: about two open days x districts x codes for the daily
query and D + 1 windows x districts for the sliding one.

A stream that catches up with a topic can read many days per micro-batch. Its
watermark then moves in large steps, and fewer incidents come too late than in a
stream that kept up. ``StreamSettings.closing_times`` makes both give the same rows.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import parsing as P
from blotter.functions.measures import share_percent
from blotter.operators import ingest, windows
from blotter.operators.enrich import enrich, fits_broadcast
from blotter.operators.incidents import incidents_from_lines, incidents_from_messages
from blotter.operators.stats import COUNT_COLUMNS
from blotter.session import use_utc
from blotter.sinks.jdbc import DatabaseTable
from blotter.sinks.result_tables import AnomalyTable, MonthlyTable
from blotter.sources.exports import numbered_lines
from blotter.streaming import watermark

WATERMARK = "1 hour"


@dataclass(frozen=True)
class StreamSettings:
    """Launch parameters of the streaming jobs.

    ``state_partitions`` fixes the number of state-store partitions when a
    checkpoint is created (it cannot change afterwards); by default the
    cluster's default parallelism. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (e.g. ``{"processingTime": "1 minute"}``).
    ``closing_times`` says until when windows are closed to the messages of a
    produce day (``watermark.daily_closing_times``), for streams whose micro-batches
    hold whole days, one or more. Days it doesn't list follow the watermark alone.
    """

    days: int = windows.WINDOW_DAYS
    percent: int = windows.THRESHOLD_PERCENT
    watermark: str = WATERMARK
    compat: bool = False
    state_partitions: int | None = None
    trigger: dict | None = None
    closing_times: DataFrame | None = None

    def checked(self) -> StreamSettings:
        windows.check_window_days(self.days)
        if not 0 <= int(self.percent) <= 100:
            raise ValueError(f"threshold percent must lie in 0..100, got {self.percent}")
        if self.state_partitions is not None and self.state_partitions < 1:
            raise ValueError("state_partitions must be positive")
        return self


def enriched_from_topic(messages: DataFrame, dimension: DataFrame, settings: StreamSettings) -> DataFrame:
    """Timed, enriched incidents from a topic stream, with the event-time watermark.

    A stream-static left join: the code table is read once per micro-batch
    plan and broadcast after its size is checked.
    """
    if settings.closing_times is None:
        incidents = incidents_from_messages(messages, compat=settings.compat)
    else:
        incidents = incidents_from_messages(messages, compat=settings.compat, keep=["timestamp"]).join(
            F.broadcast(settings.closing_times), F.to_date("timestamp") == F.col("produce_day"), "left")
    return _with_watermark(enrich(incidents, dimension, broadcast=fits_broadcast(dimension)), settings)


def enriched_from_lines(lines: DataFrame, dimension: DataFrame, settings: StreamSettings,
                        header_lines: int = ingest.HEADER_LINES) -> DataFrame:
    """Timed, enriched incidents from a stream of export lines (file, line_no, value)."""
    incidents = incidents_from_lines(ingest.admit_lines(lines, header_lines), compat=settings.compat)
    return _with_watermark(enrich(incidents, dimension, broadcast=fits_broadcast(dimension)), settings)


def _with_watermark(enriched: DataFrame, settings: StreamSettings) -> DataFrame:
    return enriched.where(F.col("ts").isNotNull()).withWatermark("ts", settings.watermark)


def _in_open_windows(enriched: DataFrame, window: Column) -> DataFrame:
    """Incidents with each window ``w`` that holds them and, where closing times are known, still takes them."""
    placed = enriched.withColumn("w", window)
    return placed.where(~watermark.is_closed(F.col("w.end"))) if "closed_until" in enriched.columns else placed


def daily_stats_stream(enriched: DataFrame) -> DataFrame:
    """Daily statistics per district and code, emitted once each UTC day is final."""
    counts = _in_open_windows(enriched, F.window("ts", "1 day")).groupBy(
        "w",
        P.label(F.col("district")).alias("district"),
        P.label(F.col("code")).alias("category"),
    ).agg(
        F.count("id").alias("total"),
        F.count_if(F.col("domestic")).alias("domestic"),
        F.count_if(F.col("arrest")).alias("arrested"),
        F.count_if(P.is_index_offence(F.col("index_code"))).alias("fbi"),
    )
    day = F.to_date(F.col("w.start"))
    return counts.select(day.alias("day"), F.year(day).alias("year"), F.month(day).alias("month"),
                         "district", "category", *COUNT_COLUMNS)


def sliding_counts_stream(enriched: DataFrame, days: int = windows.WINDOW_DAYS) -> DataFrame:
    """D-day district windows sliding daily, emitted once each window is final."""
    days = windows.check_window_days(days)
    counts = _in_open_windows(enriched, F.window("ts", f"{days} days", "1 day")).groupBy(
        "w",
        P.label(F.col("district")).alias("district"),
    ).agg(
        F.count("id").alias("total"),
        F.count_if(P.is_index_offence(F.col("index_code"))).alias("fbi"),
    )
    return counts.select(
        F.to_date(F.col("w.start")).alias("day_start"),
        F.to_date(F.col("w.end")).alias("day_end"),
        "district", "total", "fbi",
        share_percent(F.col("fbi"), F.col("total")).alias("percent"),
    )


def share_anomalies_stream(enriched: DataFrame, settings: StreamSettings) -> DataFrame:
    """Final sliding windows above the threshold; a window not anomalous when final never is."""
    counts = sliding_counts_stream(enriched, settings.days)
    if settings.compat:
        return windows.share_anomalies_single_precision(counts, settings.percent)
    return windows.share_anomalies(counts, settings.percent)


def start_publishing(files: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str,
                     settings: StreamSettings = StreamSettings(), header_lines: int = ingest.HEADER_LINES) -> StreamingQuery:
    """Publish the record lines of a stream of export files, in file and line order.

    ``publish`` takes the ``(key, value)`` rows of a micro-batch and its id. After a failure a micro-batch comes again
    with the same id and the same files; a target that knows ids, such as ``MessageArchive``, then adds nothing.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        publish(ingest.ordered_topic_records(ingest.admit_lines(numbered_lines(batch), header_lines)), batch_id)

    return start_query(files, checkpoint, settings, sink=deliver)


# --- starting and waiting -----------------------------------------------------

def start_query(frame: DataFrame, checkpoint: str, settings: StreamSettings, name: str | None = None,
                sink: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
                output_format: str = "parquet") -> StreamingQuery:
    """Start an append-mode query into ``sink`` (a batch function) or files at ``path``.

    The checkpoint holds offsets, the watermark and window state; starting
    again with the same checkpoint resumes where the query stopped.
    """
    spark = frame.sparkSession
    writer = frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if settings.trigger:
        writer = writer.trigger(**settings.trigger)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(output_format).option("path", path)
    partitions = settings.state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def advance_without_writing(batch: DataFrame) -> None:
    """Run a micro-batch that is already applied, writing nothing.

    The batch must still be computed: that is what advances and commits the
    query's window state for this batch id.
    """
    batch.write.format("noop").mode("append").save()


def monthly_sink(table: MonthlyTable | DatabaseTable, since: dt.date | None = None) -> Callable[[DataFrame, int], None]:
    """Deliver each micro-batch of final daily rows to the monthly table, once per batch id.

    Days before ``since`` are left to a load of the history (``results.add_history``).
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        if since is not None:
            batch = batch.where(F.col("day") >= F.lit(since))
        if not table.deliver_daily(batch, batch_id, single_file=True):
            advance_without_writing(batch)
    return deliver


def anomaly_sink(table: AnomalyTable | DatabaseTable) -> Callable[[DataFrame, int], None]:
    """Insert each micro-batch of final anomalies whose keys are absent, once per batch id."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        if not table.deliver_anomalies(batch, batch_id, single_file=True):
            advance_without_writing(batch)
    return deliver


def start_monthly_job(spark: SparkSession, messages: DataFrame, dimension: DataFrame, table: MonthlyTable | DatabaseTable,
                      checkpoint: str, settings: StreamSettings = StreamSettings(),
                      sink: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the monthly table up to date from finalized daily counts."""
    use_utc(spark)
    settings = settings.checked()
    table.bind(checkpoint)
    daily = daily_stats_stream(enriched_from_topic(messages, dimension, settings))
    return start_query(daily, checkpoint, settings, sink=sink or monthly_sink(table))


def start_anomaly_job(spark: SparkSession, messages: DataFrame, dimension: DataFrame, table: AnomalyTable | DatabaseTable,
                      checkpoint: str, settings: StreamSettings = StreamSettings(),
                      sink: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Record each final D-day district window above P percent; the first stored row wins."""
    use_utc(spark)
    settings = settings.checked()
    table.bind(checkpoint)
    anomalies = share_anomalies_stream(enriched_from_topic(messages, dimension, settings), settings)
    return start_query(anomalies, checkpoint, settings, sink=sink or anomaly_sink(table))


def start_processor(spark: SparkSession, read_topic: Callable[[], DataFrame], dimension: DataFrame,
                    monthly: MonthlyTable | DatabaseTable, anomalies: AnomalyTable | DatabaseTable, checkpoint_root: str,
                    settings: StreamSettings = StreamSettings()) -> list[StreamingQuery]:
    """The processing job: both queries side by side, each with its own offsets and state."""
    root = checkpoint_root.rstrip("/")
    return [
        start_monthly_job(spark, read_topic(), dimension, monthly, f"{root}/monthly", settings),
        start_anomaly_job(spark, read_topic(), dimension, anomalies, f"{root}/anomalies", settings),
    ]


def await_all(spark: SparkSession, queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait until any query ends; then stop the others and raise the first failure.

    A failed query is never left unnoticed while its sibling keeps running.
    Only the given queries are watched, not others ended earlier in the session.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    failure: Exception | None = None
    try:
        while all(q.isActive for q in queries) and (deadline is None or time.monotonic() < deadline):
            for q in queries:
                if q.awaitTermination(1):
                    break
    except Exception as err:
        failure = err
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    if failure is not None:
        raise RuntimeError("a streaming query failed; all were stopped") from failure
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed") from err


def drain(queries: list[StreamingQuery]) -> None:
    """Process everything available now, then stop (for bounded replays).

    A failure in any query stops all of them and is raised as a RuntimeError.
    """
    failure: Exception | None = None
    try:
        for q in queries:
            q.processAllAvailable()
    except Exception as err:
        failure = err
    finally:
        for q in queries:
            q.stop()
    if failure is not None:
        raise RuntimeError("streaming query failed") from failure
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed") from err
