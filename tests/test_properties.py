"""Properties over generated incident lines: roll-ups agree with each other and with a direct count."""

from __future__ import annotations

import golden
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.operators import codes, stats, windows
from blotter.operators.enrich import enrich
from blotter.operators.incidents import incidents_from_lines
from blotter.sources.code_table import scan_code_lines

IDS = st.one_of(st.integers(0, 10**6).map(str), st.sampled_from(["", "12x", "7.0", " 8"]))
DATES = st.one_of(
    st.tuples(st.integers(2019, 2021), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23))
    .map(lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d}T{t[3]:02d}:15:00"),
    st.sampled_from(["", "N/A", "03/05/2022 02:30:00 PM", "2020-02-30"]))
CODES = st.sampled_from(["110", "0110", "486", "031A", "031a", "141A", "9999", "", " 915"])
FLAGS = st.sampled_from(["True", "False", "true", "1", ""])
DISTRICTS = st.sampled_from(["1", "01", "1.0", " 1", "2", "", "null", "O'DELL YARD"])
LINES = st.lists(st.tuples(IDS, DATES, CODES, FLAGS, FLAGS, DISTRICTS).map(",".join), min_size=1, max_size=40)


def _enriched(spark, lines):
    df = spark.createDataFrame([("f", i + 2, v) for i, v in enumerate(lines)], "file string, line_no int, value string")
    dim = codes.code_dimension(scan_code_lines(golden.code_lines(spark)))
    return enrich(incidents_from_lines(df), dim, broadcast=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES, days=st.integers(1, 9))
def test_rollups_agree(spark, lines, days):
    enriched = _enriched(spark, lines).cache()
    counted = enriched.where(F.col("ts").isNotNull() & F.col("id").isNotNull()).count()
    index = enriched.where(F.col("ts").isNotNull() & (F.col("index_code") == "I")).count()
    daily = stats.daily_stats(enriched)
    monthly = stats.monthly_stats(enriched)
    d = daily.agg(*[F.sum(c) for c in stats.COUNT_COLUMNS]).first()
    m = monthly.agg(*[F.sum(c) for c in stats.COUNT_COLUMNS]).first()
    assert tuple(d) == tuple(m) or (counted == 0 and m[0] is None)
    assert (m[0] or 0) == counted and (m[3] or 0) == index
    assert {tuple(r) for r in stats.monthly_from_daily(daily).collect()} == {tuple(r) for r in monthly.collect()}
    sliding = windows.sliding_district_counts(enriched, days).agg(F.sum("total"), F.sum("fbi")).first()
    assert (sliding[0] or 0) == days * counted and (sliding[1] or 0) == days * index
    enriched.unpersist()
