"""Alerts of running windows, and history loaded beside a stream, on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from blotter.plans.results import add_history
from blotter.sinks.result_tables import MonthlyTable
from blotter.streaming.early_alerts import EarlyAlerts, with_confirmation
from blotter.streaming.jobs import StreamSettings, monthly_sink

FIRST = dt.date(2020, 1, 1)
ONE_DAY = StreamSettings(days=1, percent=40)


def _incidents(spark, rows):
    """Rows of (second sent, id, class), made up for these tests; all happened on the first day."""
    start = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(start + dt.timedelta(seconds=s), 0, s, i, start, None, kind) for s, i, kind in rows],
        "timestamp timestamp, partition int, offset long, id int, ts timestamp, district string, index_code string")


def test_alert_comes_with_the_message_that_makes_it_clear(spark, scratch_dir):
    # Two of two are 60 points above 40 percent, and two standard errors are 69 points; three of three are clear.
    batches = [_incidents(spark, [(2, 2, "I"), (1, 1, "I")]), _incidents(spark, [(5, 5, "N"), (4, 4, "I"), (3, 3, "I")])]
    for batch_id in (0, 1, 1):  # the second comes again, as after a restart
        EarlyAlerts(spark, scratch_dir).add(batches[batch_id], batch_id, ONE_DAY)
    EarlyAlerts(spark, scratch_dir).add(_incidents(spark, [(6, 6, "I")]), 2, ONE_DAY)  # no second alert
    alerts = EarlyAlerts(spark, scratch_dir).alerts.read()
    row = (FIRST, FIRST + dt.timedelta(1), "null", dt.datetime(2020, 1, 1, 0, 0, 3), 3, 3)
    assert [tuple(r) for r in alerts.collect()] == [row]
    anomalies = spark.createDataFrame([(FIRST, "null")], "day_start date, district string")
    assert [r["confirmed"] for r in with_confirmation(alerts, anomalies).collect()] == [True]
    assert [r["confirmed"] for r in with_confirmation(alerts, anomalies.limit(0)).collect()] == [False]


def test_messages_after_the_window_raise_no_alert(spark, scratch_dir):
    late = 24 * 3600
    EarlyAlerts(spark, scratch_dir).add(_incidents(spark, [(late + i, i, "I") for i in range(5)]), 0, ONE_DAY)
    assert EarlyAlerts(spark, scratch_dir).alerts.read().isEmpty()


def test_history_and_stream_share_a_table_without_overlap(spark, scratch_dir):
    columns = "day date, year int, month int, district string, category string, total long, domestic long, arrested long, fbi long"
    cut_over = dt.date(2020, 1, 10)
    table = MonthlyTable(spark, f"{scratch_dir}/monthly")
    table.start_generation(spark.createDataFrame([], table.base_schema()))
    history = spark.createDataFrame(
        [(i, dt.datetime(2020, 1, day, 23), "8", "0110", "I", False, False) for i, day in enumerate((1, 9, 10))],
        "id int, ts timestamp, district string, code string, index_code string, arrest boolean, domestic boolean")
    sink = monthly_sink(table, since=cut_over)
    sink(spark.createDataFrame([(dt.date(2020, 1, day), 2020, 1, "8", "0110", 10, 0, 0, 0) for day in (9, 10)], columns), 0)
    assert add_history(MonthlyTable(spark, table.path), history, cut_over)
    assert not add_history(MonthlyTable(spark, table.path), history, cut_over)
    sink(spark.createDataFrame([(dt.date(2020, 1, 11), 2020, 1, "8", "0110", 100, 0, 0, 0)], columns), 1)
    assert [tuple(r) for r in MonthlyTable(spark, table.path).read().collect()] == [(2020, 1, "8", "0110", 112, 0, 0, 2)]
