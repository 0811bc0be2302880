"""Field parsing rules on small rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.functions.measures import exceeds_share, share_percent, single_precision_percent
from blotter.operators.incidents import incidents_from_lines, positional_fields


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_parse_id(spark):
    values = ["1234", "0012", "8.0", "8.5", " 12 ", "1234x", "", None, "1234.", "-5", "99999999999", "+7"]
    assert _one_column(spark, values, P.parse_id) == [1234, 12, 8, 8, 12, None, None, None, None, None, None, None]


def test_parse_event_time(spark):
    values = ["2022-03-05T14:30:00", "2022-03-05 14:30:00", "2022-03-05T14:30:00Z", "2022-03-05",
              "2022-03-05T14:30:00.250", "03/05/2022 02:30:00 PM", "", "N/A", None, "2022-02-30",
              "2022-03-05T14:30", " 2022-03-05", "2022-03-05  14:30:00"]
    got = _one_column(spark, values, P.parse_event_time)
    t = dt.datetime(2022, 3, 5, 14, 30)
    assert got[:5] == [t, t, t, dt.datetime(2022, 3, 5), dt.datetime(2022, 3, 5, 14, 30, 0, 250000)]
    assert got[5:] == [None] * 8


def test_flags_only_exact_true(spark):
    got = _one_column(spark, ["True", "true", "TRUE", "1", "", None, "False"], P.parse_flag)
    assert got == [True, False, False, False, False, False, False]


def test_code_keys(spark):
    values = ["486", "0486", "031A", "031a", " 486", "", None, "12345", "9"]
    assert _one_column(spark, values, P.code_key) == ["0486", "0486", "031A", "031a", "0486", None, None,
                                                      "12345", "0009"]
    assert _one_column(spark, values, P.compat_code_key) == ["486", "486", None, None, "486", None, None,
                                                             "12345", "9"]


def test_positional_fields_keep_empty_and_null_past_end(spark):
    lines = spark.createDataFrame([("1,,0486,True",), ("1,2,3,4,5,6,7,8",), (None,)], "value string")
    rows = positional_fields(lines, keep=[]).collect()
    assert tuple(rows[0]) == ("1", "", "0486", "True", None, None)
    assert tuple(rows[1]) == ("1", "2", "3", "4", "5", "6")
    assert tuple(rows[2]) == (None,) * 6


def test_typed_incident_from_line(spark):
    lines = spark.createDataFrame([(1, "7,2022-01-31T23:59:59Z,31A,true,True,08,x")], "line_no int, value string")
    row = incidents_from_lines(lines, keep=["line_no"]).collect()[0]
    assert row["id"] == 7 and row["year"] == 2022 and row["month"] == 1
    assert row["code"] == "031A" and row["arrest"] is False and row["domestic"] is True
    assert row["district"] == "08"


def test_share_and_threshold_edges(spark):
    df = spark.createDataFrame([(2, 5, 40), (11, 20, 55), (7, 100, 7), (1, 1, 40), (1, 0, 40), (3, 7, 40)],
                               "fbi long, total long, p int")
    rows = df.select(
        share_percent(F.col("fbi"), F.col("total")).alias("pct"),
        single_precision_percent(F.col("fbi"), F.col("total")).alias("pct_f"),
        *[exceeds_share(F.col("fbi"), F.col("total"), p).alias(f"over{p}") for p in (7, 40, 55)],
    ).collect()
    assert rows[1]["pct"] == 55.0
    assert [r["over40"] for r in rows] == [False, True, False, True, False, True]
    assert rows[1]["over55"] is False and rows[2]["over7"] is False
    assert rows[4]["pct"] is None and rows[4]["pct_f"] is None


def test_final_line_end_is_not_part_of_a_value(spark):
    frame = spark.createDataFrame([("2022-03-05\n",), ("2022-03-05T10:00:00\r",), ("2022-03-05",)], "text string")
    parsed = [r[0] is not None for r in frame.select(P.parse_event_time(F.col("text"))).collect()]
    assert parsed == [False, False, True]
