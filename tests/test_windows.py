"""Daily, monthly and sliding statistics on the small golden stream, in batch."""

from __future__ import annotations

import datetime as dt

import golden
import pytest

from blotter.operators import codes, stats, windows
from blotter.operators.enrich import enrich
from blotter.operators.incidents import incidents_from_lines
from blotter.sources.code_table import scan_code_lines


def _d(s):
    return dt.date.fromisoformat(s)


def test_id_free_counts_can_exceed_total(spark):
    # An unreadable id with an index code, alone in its window: total 0, fbi 1, no share, no anomaly.
    lines = spark.createDataFrame([("f", 2, "2x,2020-01-30T10:00:00,0110,True,False,5")],
                                  "file string, line_no int, value string")
    dim = codes.code_dimension(scan_code_lines(golden.code_lines(spark)))
    counts = windows.sliding_district_counts(enrich(incidents_from_lines(lines), dim), days=1)
    assert [(r["total"], r["fbi"], r["percent"]) for r in counts.collect()] == [(0, 1, None)]
    assert windows.share_anomalies(counts).count() == 0


def test_null_and_literal_null_share_a_label(spark):
    lines = spark.createDataFrame(
        [("f", 2, "1,2020-01-30T10:00:00,0110,True,False"), ("f", 3, "2,2020-01-30T11:00:00,0110,True,False,null")],
        "file string, line_no int, value string")
    dim = codes.code_dimension(scan_code_lines(golden.code_lines(spark)))
    rows = stats.daily_stats(enrich(incidents_from_lines(lines), dim)).collect()
    assert [(r["district"], r["total"]) for r in rows] == [("null", 2)]
