"""From incident lines to typed incidents.

A line is ``id,date,code,arrest,domestic,district[,...]`` split at plain
commas. Works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing as P

INCIDENT_COLUMNS = ["id", "ts", "year", "month", "code", "arrest", "domestic", "district"]
MESSAGE_KEYS = ["partition", "offset"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic messages with ``value`` decoded as UTF-8 text; the key is ignored."""
    return messages.withColumn("value", F.col("value").cast("string"))


def positional_fields(lines: DataFrame, keep: Sequence[str] = MESSAGE_KEYS, text: str = "value") -> DataFrame:
    """Name the first six comma-separated fields; a field past the end is NULL.

    ``keep`` columns are carried through in front; the text column is kept
    as ``value`` when it is not listed.
    """
    fields = P.split_fields(F.col(text))
    named = [P.field(fields, i).alias(name) for i, name in enumerate(P.FIELD_NAMES)]
    return lines.select(*keep, *named)


def typed_incident(compat: bool = False) -> list[Column]:
    """Expressions for the typed incident over the six named text fields."""
    ts = P.parse_event_time(F.col("date_text"))
    code = (P.compat_code_key if compat else P.code_key)(F.col("code_text"))
    return [
        P.parse_id(F.col("id_text")).alias("id"),
        ts.alias("ts"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        code.alias("code"),
        P.parse_flag(F.col("arrest_text")).alias("arrest"),
        P.parse_flag(F.col("domestic_text")).alias("domestic"),
        F.col("district_text").alias("district"),
    ]


def parse_incidents(fields: DataFrame, keep: Sequence[str] = MESSAGE_KEYS, compat: bool = False) -> DataFrame:
    """Typed incidents from named fields (see ``positional_fields``).

    ``compat`` reads the offence code as an integer (compat mode).
    """
    return fields.select(*keep, *typed_incident(compat))


def incidents_from_messages(messages: DataFrame, compat: bool = False,
                            keep: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Decode, split and type topic messages in one projection."""
    return parse_incidents(positional_fields(decode_messages(messages), keep=keep), keep=keep, compat=compat)


def incidents_from_lines(lines: DataFrame, compat: bool = False,
                         keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Typed incidents from text lines (e.g. admitted export lines)."""
    return parse_incidents(positional_fields(lines, keep=keep), keep=keep, compat=compat)
