"""Physical plan shape: broadcast lookups, pruned scans, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import os

from conftest import data_folder

from blotter.operators.enrich import lookup_join
from blotter.plans import batch


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_code_lookup_is_broadcast_and_all_jvm(spark):
    plan = _formatted(batch.daily_stats(spark, data_folder("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_large_dimension_is_not_broadcast(spark):
    facts = spark.range(100).withColumnRenamed("id", "code")
    dim = spark.range(50).withColumnRenamed("id", "code")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(lookup_join(facts, dim, "code", max_broadcast_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _formatted(batch.topic_partition_summary(spark, data_folder("sf0.01")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("key" not in line.split("ReadSchema")[1] for line in read_schema)


def test_header_filter_reaches_the_scan(spark):
    plan = _formatted(batch.admitted_lines(spark, data_folder("sf0.01")))
    assert "PushedFilters" in plan and "line_no" in plan.split("PushedFilters")[1].splitlines()[0]


def test_sliding_windows_aggregate_partially_before_shuffle(spark):
    plan = _formatted(batch.sliding_district_counts(spark, data_folder("sf0.01")))
    assert plan.count("partial_count") >= 1 and plan.count("partial_sum") >= 1
