"""The processor into a database, publishing of real files, and writers of a replaced table.

Incident lines, codes and stored rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import uuid

import golden
import pytest
from test_streaming import MONTHLY

from blotter.functions.parsing import parse_event_time
from blotter.operators import codes
from blotter.session import use_utc
from blotter.sinks.result_tables import MonthlyTable, TableReplaced
from blotter.sources.code_table import read_code_csv

DAILY = "day date, year int, month int, district string, category string, total long, domestic long, arrested long, fbi long"


def test_code_file_without_its_columns_is_refused(spark, scratch_dir):
    with open(f"{scratch_dir}/codes.csv", "w") as file:
        file.write("CODE;DESCRIPTION\n110;ALPHA\n")
    with pytest.raises(ValueError, match="columns"):
        read_code_csv(spark, f"{scratch_dir}/codes.csv")


def test_writer_of_a_replaced_table_is_refused(spark, scratch_dir):
    def daily(total):
        return spark.createDataFrame([(dt.date(2020, 1, 9), 2020, 1, "1", "0110", total, 0, 0, 0)], DAILY)

    first = MonthlyTable(spark, f"{scratch_dir}/table")
    first.start_generation(spark.createDataFrame([], MONTHLY))
    assert first.deliver_daily(daily(1), 0)
    MonthlyTable(spark, f"{scratch_dir}/table").replace_with(daily(10))
    with pytest.raises(TableReplaced):
        first.deliver_daily(daily(100), 1)
    reopened = MonthlyTable(spark, f"{scratch_dir}/table")
    assert reopened.deliver_daily(daily(1000), 0)  # a stream's first batch isn't taken for the rebuild
    MonthlyTable(spark, f"{scratch_dir}/table").compact()
    assert reopened.deliver_daily(daily(10_000), 1)
    assert [row["total"] for row in MonthlyTable(spark, f"{scratch_dir}/table").read().collect()] == [11_010]


def test_zone_mark_needs_a_time(spark):
    use_utc(spark)
    texts = ["2022-03-05Z", "2022-03-05", "2022-03-05T01:02:03Z", "2022-03-05 01:02:03"]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [str(row[0]) for row in table.select(parse_event_time(table["text"]).cast("string")).collect()] == [
        "None", "2022-03-05 00:00:00", "2022-03-05 01:02:03", "2022-03-05 01:02:03"]
