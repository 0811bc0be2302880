"""Repair faulty topic messages whose meaning is plain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.incidents import MESSAGE_KEYS, positional_fields
from blotter.operators.quality import with_faults
from blotter.operators.stats import reconciled_district

REPAIRED_COLUMNS = ("partition int, offset long, id int, ts timestamp, code string, arrest boolean, domestic boolean, "
                    "district string, index_code string, repaired array<string>, faults array<string>")

# Month, day, year, hour of 12, minutes and seconds, half of the day.
_US_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) (0[1-9]|1[0-2]):([0-9]{2}:[0-9]{2}) (AM|PM)\z"
_TRUE, _FALSE = ("true", "1"), ("false", "0")


def parse_us_time(text: Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM`` or ``PM`` as UTC; else NULL."""
    month, day, year, hour, rest, half = (F.regexp_extract(text, _US_TIME, i) for i in range(1, 7))
    hours = hour.try_cast("int") % 12 + F.when(half == "PM", 12).otherwise(0)
    return F.when(year != "", F.format_string("%s-%s-%s %02d:%s", year, month, day, hours, rest).try_cast("timestamp"))


def _parse_any_flag(text: Column) -> Column:
    return F.when(F.lower(text).isin(*_TRUE), True).when(F.lower(text).isin(*_FALSE), False)


def repair_messages(messages: DataFrame, dimension: DataFrame) -> DataFrame:
    """Faulty messages as incidents, with the faults ``repaired`` and the ``faults`` left.

    ``messages`` have ``partition, offset`` and the decoded line in ``value``; those without a fault give no row.
    Repaired are US-style times, codes in lower case, flags in other spellings and other spellings of a district's
    number. A field without a repaired fault keeps its value. Of several rows of the code table with one key, the
    first in order of ``index_code`` counts.
    """
    classes = dimension.where("code is not null").groupBy("code").agg(F.min("index_code").alias("index_code"))
    found = with_faults(positional_fields(messages, keep=[*MESSAGE_KEYS, "value"]), dimension).where(F.size("faults") > 0)
    upper = F.translate("code", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    known = classes.select(F.col("code").alias("upper_code"), F.col("index_code").alias("upper_class"))
    joined = found.withColumn("upper_code", upper).join(classes, "code", "left").join(known.withColumn("known", F.lit(True)), "upper_code", "left")

    number = reconciled_district(F.col("district"))
    arrest, domestic = _parse_any_flag(F.col("arrest_text")), _parse_any_flag(F.col("domestic_text"))
    repairs = {  # fault: whether it can be repaired, and the columns that change
        "bad_time": (parse_us_time(F.col("date_text")).isNotNull(), {"ts": parse_us_time(F.col("date_text"))}),
        "unknown_code": (F.col("known").isNotNull(), {"code": F.col("upper_code"), "index_code": F.col("upper_class")}),
        "bad_flag": (arrest.isNotNull() & domestic.isNotNull(), {"arrest": arrest, "domestic": domestic}),
        "bad_district": (number.rlike(r"^[0-9]{1,10}\z"), {"district": number}),
    }
    values, plain = {}, []
    for fault, (possible, columns) in repairs.items():
        repaired = F.array_contains("faults", fault) & F.coalesce(possible, F.lit(False))
        plain.append(F.when(repaired, F.lit(fault)))
        values |= {name: F.when(repaired, value).otherwise(F.col(name)) for name, value in columns.items()}
    judged = joined.withColumn("repaired", F.array_compact(F.array(*plain)))
    return judged.select(*MESSAGE_KEYS, "id", *(values[c].alias(c) for c in ("ts", "code", "arrest", "domestic", "district", "index_code")),
                         "repaired", F.array_except("faults", "repaired").alias("faults"))
