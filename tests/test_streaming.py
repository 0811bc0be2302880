"""Streaming jobs on the five-file golden stream: one file per trigger."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import golden
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.operators import codes
from blotter.sinks.result_tables import AnomalyTable, MonthlyTable
from blotter.sources.code_table import scan_code_lines
from blotter.streaming import jobs
from blotter.streaming.watermark import daily_closing_times, late_rows

SETTINGS = jobs.StreamSettings(days=2, percent=40, state_partitions=2)
MONTHLY = "year int, month int, district string, category string, total int, domestic int, arrested int, fbi int"
ANOMALY = "day_start date, day_end date, district string, total int, fbi int, percent float"


def _write_files(folder, tables):
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, table in enumerate(tables):
        path = os.path.join(folder, f"{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    return paths


def _line_tables():
    out = []
    for f, lines in enumerate(golden.FILES):
        name = f"exports/unit-000/report-{f:05d}.csv"
        out.append(pa.table({
            "file": pa.array([name] * len(lines), pa.string()),
            "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
            "value": pa.array(lines, pa.string()),
            "file_mtime": pa.array([dt.datetime(2024, 1, 1, 0, 0, f)] * len(lines), pa.timestamp("us", tz="UTC")),
        }))
    return out


def _message_tables():
    """Each file's record lines as topic messages (the header is dropped as a producer would)."""
    out, offset = [], 0
    for f, lines in enumerate(golden.FILES):
        records = [line for line in lines[1:] if line[0].isdigit()]
        n = len(records)
        out.append(pa.table({
            "key": pa.array([None] * n, pa.binary()),
            "value": pa.array([r.encode() for r in records], pa.binary()),
            "topic": pa.array(["reports"] * n, pa.string()),
            "partition": pa.array([0] * n, pa.int32()),
            "offset": pa.array(range(offset, offset + n), pa.int64()),
            "timestamp": pa.array([dt.datetime(2020, 3, 2, 0, 0, f)] * n, pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * n, pa.int32()),
        }))
        offset += n
    return out


def _dimension(spark, compat=False):
    return codes.code_dimension(scan_code_lines(golden.code_lines(spark)), compat=compat)


def _run_to_files(spark, frame, out):
    query = jobs.start_query(frame, f"{out}/ck", SETTINGS, path=f"{out}/rows")
    jobs.drain([query])
    return spark.read.schema(frame.schema).parquet(f"{out}/rows")


def test_late_rows_analysis_matches_the_stream(spark):
    rows = []
    for t, table in enumerate(_message_tables()):
        for r in table.to_pylist():
            rows.append((r["partition"], r["offset"], t, r["value"].decode()))
    lines = spark.createDataFrame(rows, "partition int, offset long, trigger long, value string")
    from blotter.operators.incidents import incidents_from_lines
    incidents = incidents_from_lines(lines, keep=["partition", "offset", "trigger"])
    late = {(r["offset"], r["query"], str(r["window_start"])) for r in late_rows(incidents, days=2).collect()}
    assert late == {(7, "daily", "2020-01-30"), (7, "sliding", "2020-01-29")}


def test_settings_are_checked():
    with pytest.raises(ValueError):
        jobs.StreamSettings(days=0).checked()
    with pytest.raises(ValueError):
        jobs.StreamSettings(percent=140).checked()


def test_command_line_processor(spark, scratch_dir):
    from blotter.__main__ import main

    tables_dir = f"{scratch_dir}/tables"
    os.makedirs(tables_dir)
    pq.write_table(pa.table({"line_no": pa.array(range(1, len(golden.CODE_LINES) + 1), pa.int64()),
                             "value": pa.array(golden.CODE_LINES, pa.string())}),
                   f"{tables_dir}/offence_code_lines.parquet")
    spark.createDataFrame([(2020, 1, "1", "0110", 10, 1, 1, 1)], MONTHLY).write.parquet(
        f"{tables_dir}/stored_monthly.parquet")
    spark.createDataFrame([], ANOMALY).write.parquet(f"{tables_dir}/stored_anomalies.parquet")
    _write_files(f"{scratch_dir}/archive", _message_tables())
    main(["process", "--tables", tables_dir, "--archive", f"{scratch_dir}/archive", "--results",
          f"{scratch_dir}/results", "--checkpoints", f"{scratch_dir}/ck", "--days", "2", "--state-partitions", "2",
          "--until-drained"])
    monthly = {tuple(r) for r in MonthlyTable(spark, f"{scratch_dir}/results/monthly").read().collect()}
    assert (2020, 1, "1", "0110", 12, 2, 3, 3) in monthly and len(monthly) == 6
    assert AnomalyTable(spark, f"{scratch_dir}/results/anomalies").read().count() == 6
