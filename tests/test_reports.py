"""Reports on resends, spellings and late incidents, on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from blotter.operators import reports, stats
from blotter.streaming import watermark

# Made up for these tests.
MESSAGES = [  # id, minute sent, offset, line, district, code
    (1, 0, 0, "first", "8", "0110"),
    (1, 5, 1, "second", None, "0110"),
    (1, 5, 2, "second", None, "0110"),
    (2, 1, 3, "only", "9", "0XYZ"),
    (None, 2, 4, "no id", "9", "0XYZ"),
]


def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, day, hour, minute)


def _messages(spark):
    rows = [(i, _at(1, 12, minute), 0, offset, line, _at(1, 10), code, code.lower(), True, False, district, "I")
            for i, minute, offset, line, district, code in MESSAGES]
    return spark.createDataFrame(rows, "id int, timestamp timestamp, partition int, offset long, value string, ts timestamp, "
                                       "code string, code_text string, arrest boolean, domestic boolean, district string, index_code string")


def test_spellings_of_one_district_are_added_up(spark):
    labels = ["8", "08", "8.0", " 8", "00", "HQ", "8.5", "null"]
    monthly = spark.createDataFrame([(2020, 1, label, "0110", 1, 0, 0, 1) for label in labels], (
        "year int, month int, district string, category string, total long, domestic long, arrested long, fbi long"))
    got = {r["district"]: (r["total"], r["spellings"]) for r in stats.district_reconciled_monthly(monthly).collect()}
    assert got == {"8": (4, [" 8", "08", "8", "8.0"]), "0": (1, ["00"]), "HQ": (1, ["HQ"]),
                   "8.5": (1, ["8.5"]), "null": (1, ["null"])}


def test_late_cost_counts_what_the_daily_query_drops(spark):
    rows = [  # trigger, id, event time, class
        (1, 1, _at(1, 10), "I"),
        (2, 2, _at(3, 10), "N"),  # the watermark passes 2 January, from trigger 3 on
        (3, 3, _at(1, 11), "I"),  # still in time: trigger 3 itself emits 1 January
        (4, 4, _at(1, 12), "I"),
        (4, None, _at(1, 12), "I"),  # late, and without an id
        (4, 5, None, "I"),
    ]
    incidents = spark.createDataFrame([(*r, "8") for r in rows],
                                      "trigger long, id int, ts timestamp, index_code string, district string")
    assert [tuple(r) for r in watermark.late_cost_by_district(incidents).collect()] == [(2020, 1, "8", 4, 4, 1, 2)]


def test_sweep_counts_windows_anomalies_and_alerts(spark):
    day = dt.date(2020, 1, 10)
    rows = [(day, "8", 2, 1), (day + dt.timedelta(1), "8", 2, 2), (day + dt.timedelta(3), "8", 1, 1), (day, "9", 0, 1)]
    daily = spark.createDataFrame(rows, "day date, district string, total long, fbi long")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in reports.alert_parameter_sweep(daily, (1, 2), (40, 50, 99)).collect()}
    # One-day windows of district 8: 1 of 2, 2 of 2, none, 1 of 1. Two-day windows from the 9th: 1 of 2, 3 of 4, 2 of 2, 1 of 1, 1 of 1.
    assert found == {(1, 40): (4, 3, 1, 2), (1, 50): (4, 2, 1, 2), (1, 99): (4, 2, 1, 2),
                     (2, 40): (7, 5, 1, 1), (2, 50): (7, 4, 1, 1), (2, 99): (7, 3, 1, 1)}
    assert {tuple(r)[2:] for r in reports.alert_parameter_sweep(daily.limit(0), (1, 2), (40,)).collect()} == {(0, 0, 0, 0)}


def test_breakdown_adds_up_to_the_anomaly(spark):
    rows = [(9, "A"), (10, "A"), (11, "A"), (11, "B"), (8, "C"), (12, "B")]  # day of an index offence, its code
    enriched = spark.createDataFrame([(_at(d, 23), None, code, "I", f"about {code}") for d, code in rows],
                                     "ts timestamp, district string, code string, index_code string, primary_description string")
    anomalies = spark.createDataFrame([(dt.date(2020, 1, 10), "null", 3)], "day_start date, district string, fbi long")
    found = {r["category"]: tuple(r)[3:] for r in reports.anomaly_offence_breakdown(enriched, anomalies, days=2).collect()}
    assert {k: (v[0], v[1], round(v[2], 1), v[3]) for k, v in found.items()} == {
        "A": ("about A", 2, 66.7, 1), "B": ("about B", 1, 33.3, 0)}


def test_drift_lists_added_removed_and_changed_codes(spark):
    schema = "line_no long, code string, index_code string, primary_description string, secondary_description string"
    old = spark.createDataFrame([(2, "486", "N", "BETA", None), (3, "110", "I", "ALPHA", "x"), (4, "141A", "N", "D", "y"),
                                 (5, "0486", "I", "later line", "z"), (6, " ", "I", "no key", "z")], schema)
    new = spark.createDataFrame([(2, "0486", "N", "BETA", None), (3, "110", "I ", "ALPHA", "x"), (4, "915", "I", "E", "y")], schema)
    incidents = spark.createDataFrame([("0110",), ("0110",), ("141A",), (None,), ("0486",)], "code string")
    found = {r["code"]: (r["old_index_code"], r["new_index_code"], r["incidents"], r["reclassified"])
             for r in reports.code_drift_report(old, new, incidents).collect()}
    assert found == {"0110": ("I", "I ", 2, 2), "141A": ("N", None, 1, 0), "0915": (None, "I", 0, 0)}


def test_yearly_comparison_keeps_pairs_absent_in_the_month(spark):
    monthly = spark.createDataFrame([(2020, 1, "8", "A", 10), (2020, 3, "8", "A", 5), (2021, 1, "8", "B", 4), (2021, 2, "8", "A", 6)],
                                    "year int, month int, district string, category string, total long")
    found = {(r["year"], r["month"], r["category"]): tuple(r)[4:] for r in reports.year_over_year_report(monthly).collect()}
    assert found == {(2020, 1, "A"): (10, 0, 10, 0, None), (2020, 3, "A"): (5, 0, 15, 0, None),
                     (2021, 1, "A"): (0, 10, 0, 10, -100.0), (2021, 1, "B"): (4, 0, 4, 0, None),
                     (2021, 2, "A"): (6, 0, 6, 10, -40.0), (2021, 2, "B"): (0, 0, 4, 0, None)}
