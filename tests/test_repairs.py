"""Quarantine and repair, routed rows, near repeats, baselines and late verdicts, on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.measures import exceeds_quotient
from blotter.operators import constraints, reports
from blotter.operators.repair import repair_messages
from blotter.sinks.quarantine import Quarantine
from blotter.sinks.result_tables import CheckedTable
from blotter.streaming import watermark

# Lines made up for these tests, with damage on purpose.
LINES = [
    "1,2020-01-02T03:04:05,0110,True,False,8",
    "2,01/02/2020 12:04:05 AM,0110,True,False,8",
    "3,01/02/2020 12:04:05 PM,031a,1,FALSE,08.0",
    "4,13/02/2020 01:04:05 PM,0xyz,yes,False,HQ",
    "5,02/30/2020 01:04:05 PM,0110,True,False,08",
    "x,01/02/2020 01:04:05 PM,0110,True,False, 12 ",
    "7,2020-01-02,0110",
    None,
]


def _messages(spark):
    return spark.createDataFrame([(0, i, line) for i, line in enumerate(LINES)], "partition int, offset long, value string")


def _dimension(spark):
    return spark.createDataFrame([("0110", "I"), ("031A", "I"), ("031A", "N"), (None, "I")], "code string, index_code string")


def test_repairs_only_faults_with_a_plain_meaning(spark):
    rows = {r["offset"]: r for r in repair_messages(_messages(spark), _dimension(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 7}
    assert (rows[1]["ts"], rows[1]["repaired"], rows[1]["faults"]) == (dt.datetime(2020, 1, 2, 0, 4, 5), ["bad_time"], [])
    assert rows[2].asDict() == {
        "partition": 0, "offset": 2, "id": 3, "ts": dt.datetime(2020, 1, 2, 12, 4, 5), "code": "031A", "arrest": True, "domestic": False,
        "district": "8", "index_code": "I", "repaired": ["bad_time", "unknown_code", "bad_flag", "bad_district"], "faults": []}
    assert (rows[3]["code"], rows[3]["district"], rows[3]["repaired"]) == ("0xyz", "HQ", [])
    assert rows[3]["faults"] == ["bad_time", "unknown_code", "bad_flag", "bad_district"]
    assert (rows[4]["district"], rows[4]["ts"], rows[4]["faults"]) == ("08", None, ["bad_time"])
    assert (rows[5]["district"], rows[5]["repaired"], rows[5]["faults"]) == ("12", ["bad_time", "bad_district"], ["bad_id"])
    assert rows[6]["faults"] == ["short_line", "bad_flag", "bad_district"]
    assert (rows[7]["faults"], rows[7]["repaired"]) == (["no_value"], [])


def test_checked_rows_go_to_the_table_or_its_rejects(spark, scratch_dir):
    rows = spark.createDataFrame([("8", "0110"), ("O'DELL YARD", "0110"), (None, "0110")], "district string, category string")
    marked = constraints.mark_monthly(rows)
    table = CheckedTable(spark, f"{scratch_dir}/checked", marked.schema)
    assert table.deliver(marked, 0) and not table.deliver(marked, 0)
    assert [tuple(r) for r in table.accepted().collect()] == [("8", "0110")]
    assert {r["district"] for r in table.rejects().collect()} == {"O'DELL YARD", None}


@pytest.mark.parametrize("a, b, c, d", [(7, 2, 10, 3), (10, 3, 7, 2), (4, 2, 2, 1), (0, 5, 0, 1), (10**36, 10**18 - 1, 10**36 + 1, 10**18 - 1),
                                        (10**36 + 1, 10**18, 10**36, 10**18)])
def test_quotients_compare_without_rounding(spark, a, b, c, d):
    columns = [F.lit(str(x)).cast("decimal(38,0)") for x in (a, b, c, d)]
    assert spark.range(1).select(exceeds_quotient(*columns)).first()[0] == (a * d > c * b)


def test_baseline_anomalies_need_more_than_three_standard_errors(spark):
    first = dt.date(2020, 1, 1)
    # 10 of 100 before. Shares of 19 and 29 in 100 lie 1.8 and 3.4 standard errors above.
    rows = [(first, "8", 100, 10), (first, "9", 100, 10), (first, "10", 100, 100), (first + dt.timedelta(7), "8", 100, 29),
            (first + dt.timedelta(7), "9", 100, 19), (first + dt.timedelta(7), "10", 100, 100), (first + dt.timedelta(7 + 63), "9", 5, 5)]
    found = reports.baseline_anomalies(spark.createDataFrame(rows, "day date, district string, total long, fbi long")).collect()
    assert {r["district"] for r in found} == {"8"}
    assert {(r["total"], r["fbi"], r["base_total"], r["base_fbi"], round(r["score"], 2)) for r in found} == {(100, 29, 100, 10, 3.39)}
    assert sorted(r["day_start"] for r in found) == [first + dt.timedelta(i) for i in range(1, 8)]


def test_late_incidents_overturn_verdicts(spark):
    def at(day):
        return dt.datetime(2020, 1, day, 12)

    rows = [(1, at(1), "N"), (2, at(4), "N"), (3, at(5), "N"), (4, at(1), "I"), (4, at(1), "I")]
    incidents = spark.createDataFrame([(t, i, ts, kind, "8") for i, (t, ts, kind) in enumerate(rows)],
                                      "trigger long, id int, ts timestamp, index_code string, district string")
    found = watermark.late_alert_revisions(incidents, days=1).collect()
    assert [tuple(r) for r in found] == [(dt.date(2020, 1, 1), "8", "missed", 1, 0, 3, 2)]
