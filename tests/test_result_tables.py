"""Result tables: merge rules, constraints, retries and checkpoint binding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.sinks.result_tables import AnomalyTable, MonthlyTable, RowTable

DAILY = "day date, year int, month int, district string, category string, total long, domestic long, arrested long, fbi long"
STORED = "year int, month int, district string, category string, total int, domestic int, arrested int, fbi int"
ANOMALY = "day_start date, day_end date, district string, total long, fbi long, percent double"
STORED_ANOMALY = "day_start date, day_end date, district string, total int, fbi int, percent float"


def _monthly(spark, path, total_only=False):
    table = MonthlyTable(spark, path, total_only=total_only)
    table.start_generation(spark.createDataFrame([(2020, 1, "1", "0110", 2, 1, 1, 1)], STORED))
    return table


def _daily(spark, *rows):
    return spark.createDataFrame(list(rows), DAILY)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_later_day_adds_all_counts(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m")
    table.deliver_daily(_daily(spark, (dt.date(2020, 1, 9), 2020, 1, "1", "0110", 3, 2, 2, 2)), 0)
    assert _rows(table.read()) == {(2020, 1, "1", "0110", 5, 3, 3, 3)}


def test_total_only_sink_keeps_stored_flags(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m", total_only=True)
    table.deliver_daily(_daily(spark,
                               (dt.date(2020, 1, 9), 2020, 1, "1", "0110", 3, 2, 2, 2),
                               (dt.date(2020, 2, 2), 2020, 2, "1", "0110", 4, 3, 2, 1),
                               (dt.date(2020, 2, 1), 2020, 2, "1", "0110", 1, 1, 1, 1)), 0)
    table.deliver_daily(_daily(spark, (dt.date(2020, 2, 3), 2020, 2, "1", "0110", 5, 5, 5, 5)), 1)
    assert _rows(table.read()) == {(2020, 1, "1", "0110", 5, 1, 1, 1), (2020, 2, "1", "0110", 10, 1, 1, 1)}


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m")
    daily = _daily(spark, (dt.date(2020, 3, 9), 2020, 3, "4", "0486", 3, 2, 2, 2))
    assert table.deliver_daily(daily, 7) is True
    assert table.deliver_daily(daily, 7) is False
    again = MonthlyTable(spark, f"{scratch_dir}/m")  # a restarted writer reads the commit records
    assert again.deliver_daily(daily, 7) is False
    assert _rows(again.read()) == {(2020, 1, "1", "0110", 2, 1, 1, 1), (2020, 3, "4", "0486", 3, 2, 2, 2)}


def test_uncommitted_attempt_is_invisible(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m")
    # Rows written by an attempt that died before its commit record.
    orphan = _daily(spark, (dt.date(2020, 3, 9), 2020, 3, "4", "0486", 9, 9, 9, 9))
    (orphan.withColumn("accepted", F.lit(True)).withColumn("contents", F.lit(table.current()[1]))
     .withColumn("batch_id", F.lit(3).cast("long")).withColumn("attempt", F.lit("dead"))
     .write.mode("append").partitionBy("contents", "batch_id", "attempt").parquet(f"{scratch_dir}/m/data"))
    assert _rows(table.read()) == {(2020, 1, "1", "0110", 2, 1, 1, 1)}
    table.deliver_daily(_daily(spark, (dt.date(2020, 3, 9), 2020, 3, "4", "0486", 1, 0, 0, 0)), 3)
    assert (2020, 3, "4", "0486", 1, 0, 0, 0) in _rows(table.read())


def test_constraints_reject_long_text_verbatim(spark, scratch_dir):
    # District names made up for the test: one too long, one with an apostrophe.
    table = _monthly(spark, f"{scratch_dir}/m")
    table.deliver_daily(_daily(spark,
                               (dt.date(2020, 3, 9), 2020, 3, "O'DELL YARD", "0486", 1, 0, 0, 0),
                               (dt.date(2020, 3, 9), 2020, 3, "O'Hare", "0486", 1, 0, 0, 0)), 0)
    assert (2020, 3, "O'Hare", "0486", 1, 0, 0, 0) in _rows(table.read())
    rejected = table.rejects().collect()
    assert [r["district"] for r in rejected] == ["O'DELL YARD"]


def test_insert_if_absent_keeps_stored_and_first_delivery(spark, scratch_dir):
    table = AnomalyTable(spark, f"{scratch_dir}/a")
    d1, d8, d9 = dt.date(2020, 1, 1), dt.date(2020, 1, 8), dt.date(2020, 1, 9)
    table.start_generation(spark.createDataFrame([(d1, d8, "1", 10, 9, 90.0)], STORED_ANOMALY))
    new = spark.createDataFrame([(d1, d8, "1", 20, 10, 50.0), (d8, d9, "1", 2, 1, 50.0)], ANOMALY)
    table.deliver_anomalies(new, 0)
    table.deliver_anomalies(spark.createDataFrame([(d8, d9, "1", 4, 4, 100.0)], ANOMALY), 1)
    assert _rows(table.read()) == {(d1, d8, "1", 10, 9, 90.0), (d8, d9, "1", 2, 1, 50.0)}


def test_table_refuses_another_checkpoint(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m")
    table.bind("ck-a")
    table.bind("ck-a")
    with pytest.raises(RuntimeError):
        MonthlyTable(spark, f"{scratch_dir}/m").bind("ck-b")


def test_new_generation_replaces_contents(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m")
    table.deliver_daily(_daily(spark, (dt.date(2020, 3, 9), 2020, 3, "4", "0486", 3, 2, 2, 2)), 0)
    table.start_generation(spark.createDataFrame([(2021, 5, "7", "0110", 1, 1, 1, 1)], STORED))
    assert _rows(table.read()) == {(2021, 5, "7", "0110", 1, 1, 1, 1)}
    assert table.deliver_daily(_daily(spark, (dt.date(2021, 5, 9), 2021, 5, "7", "0110", 1, 0, 0, 0)), 0)
    assert _rows(table.read()) == {(2021, 5, "7", "0110", 2, 1, 1, 1)}


def test_single_file_batches_commit_themselves(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m")
    daily = _daily(spark, (dt.date(2020, 3, 9), 2020, 3, "4", "0486", 3, 2, 2, 2))
    assert table.deliver_daily(daily, 2, single_file=True) is True
    assert table.deliver_daily(daily, 2, single_file=True) is False
    again = MonthlyTable(spark, f"{scratch_dir}/m")
    assert again.deliver_daily(daily, 2, single_file=True) is False
    assert _rows(again.read()) == {(2020, 1, "1", "0110", 2, 1, 1, 1), (2020, 3, "4", "0486", 3, 2, 2, 2)}


def test_compaction_keeps_contents_and_refuses_old_batches(spark, scratch_dir):
    for total_only in (False, True):
        plain = _monthly(spark, f"{scratch_dir}/plain{total_only}", total_only)
        packed = _monthly(spark, f"{scratch_dir}/packed{total_only}", total_only)
        first = _daily(spark, (dt.date(2020, 1, 9), 2020, 1, "1", "0110", 3, 2, 2, 2),
                       (dt.date(2020, 1, 9), 2020, 1, "O'DELL YARD", "0110", 1, 0, 0, 0))
        later = _daily(spark, (dt.date(2020, 1, 10), 2020, 1, "1", "0110", 4, 4, 4, 4))
        for table in (plain, packed):
            table.deliver_daily(first, 0, single_file=True)
        packed.compact()
        assert packed.deliver_daily(first, 0, single_file=True) is False
        for table in (plain, packed):
            table.deliver_daily(later, 1, single_file=True)
        assert _rows(packed.read()) == _rows(plain.read())
        assert MonthlyTable(spark, f"{scratch_dir}/packed{total_only}").deliver_daily(first, 0) is False
        assert [r["district"] for r in packed.rejects().collect()] == ["O'DELL YARD"]


def test_batches_of_an_open_writer_survive_compaction(spark, scratch_dir):
    day = dt.date(2020, 3, 9)
    writer = _monthly(spark, f"{scratch_dir}/m")
    writer.deliver_daily(_daily(spark, (day, 2020, 3, "4", "0486", 1, 0, 0, 0)), 0)
    other = MonthlyTable(spark, f"{scratch_dir}/m")
    other.compact()
    assert writer.deliver_daily(_daily(spark, (day, 2020, 3, "4", "0486", 10, 0, 0, 0)), 1) is True
    MonthlyTable(spark, f"{scratch_dir}/m").compact()
    assert writer.deliver_daily(_daily(spark, (day, 2020, 3, "4", "0486", 100, 0, 0, 0)), 2) is True
    fresh = MonthlyTable(spark, f"{scratch_dir}/m")
    expected = {(2020, 1, "1", "0110", 2, 1, 1, 1), (2020, 3, "4", "0486", 111, 0, 0, 0)}
    assert _rows(fresh.read()) == _rows(writer.read()) == _rows(other.read()) == expected
    assert [fresh.deliver_daily(_daily(spark, (day, 2020, 3, "4", "0486", 1, 0, 0, 0)), i) for i in range(3)] == [False] * 3


def test_failed_replacement_leaves_the_old_contents(spark, scratch_dir):
    table = _monthly(spark, f"{scratch_dir}/m")
    daily = _daily(spark, (dt.date(2020, 3, 9), 2020, 3, "4", "0486", 3, 2, 2, 2))
    broken = daily.withColumn("total", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace_with(broken, 0)
    assert _rows(MonthlyTable(spark, f"{scratch_dir}/m").read()) == {(2020, 1, "1", "0110", 2, 1, 1, 1)}
    table.replace_with(daily, 0)
    assert _rows(MonthlyTable(spark, f"{scratch_dir}/m").read()) == {(2020, 3, "4", "0486", 3, 2, 2, 2)}


def test_a_large_batch_is_read_by_several_tasks(spark, scratch_dir):
    table = RowTable(spark, f"{scratch_dir}/rows", "id long")
    table.deliver(spark.range(0, 4000, 1, 4), 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for rows too many to send to every task
    try:
        tasks = table.delivered().groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(tasks) == 4 and sum(r["count"] for r in tasks) == 4000
