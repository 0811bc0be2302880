"""Column expressions that turn incident text fields into typed values.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen; none of them throws on malformed text, they give NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Incident lines are split at every plain comma; these name fields one to six.
FIELD_NAMES = ["id_text", "date_text", "code_text", "arrest_text", "domestic_text", "district_text"]

# Text equal to this, and only this, is a true flag.
TRUE_TEXT = "True"

# The label stored for a missing district or code.
NULL_LABEL = "null"

_ID = r"^\s*([0-9]+)(?:\.[0-9]+)?\s*\z"
_EVENT_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)Z?)?\z"
_COMPAT_INT = r"^\s*([+-]?[0-9]+)\s*\z"
_SURROUNDING_SPACE = r"^\s+|\s+\z"

CODE_KEY_WIDTH = 4


def split_fields(text: Column) -> Column:
    """Split at every comma; quotes mean nothing and empty fields are kept."""
    return F.split(text, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Zero-based field of a split line; NULL past the end."""
    return F.get(fields, position)


def parse_id(text: Column) -> Column:
    """Digits, optionally followed by a dropped decimal fraction, within INT range."""
    digits = F.regexp_extract(text, _ID, 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_event_time(text: Column) -> Column:
    """ISO-like UTC event time: ``yyyy-MM-dd[(T| )HH:mm:ss[.f][Z]]``; else NULL.

    A bare date means midnight. Impossible dates such as February 30 give
    NULL. The session time zone must be UTC (see ``session.use_utc``).
    """
    date_part = F.regexp_extract(text, _EVENT_TIME, 1)
    time_part = F.regexp_extract(text, _EVENT_TIME, 2)
    normalized = F.concat_ws(
        " ", date_part, F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part)
    )
    return F.when(date_part != "", normalized.try_cast("timestamp"))


def parse_flag(text: Column) -> Column:
    """True exactly when the text is ``True``; false otherwise, NULL included."""
    return F.coalesce(text == F.lit(TRUE_TEXT), F.lit(False))


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _SURROUNDING_SPACE, "")


def code_key(text: Column) -> Column:
    """Default offence-code key: trimmed, zero-padded to four characters.

    Longer codes stay whole (``lpad`` alone would truncate them), an empty
    code is NULL, and letters keep their case, so ``486`` is ``0486`` and
    ``031A`` stays ``031A``.
    """
    trimmed = strip_space(text)
    return (
        F.when(trimmed == "", F.lit(None).cast("string"))
        .when(F.length(trimmed) < CODE_KEY_WIDTH, F.lpad(trimmed, CODE_KEY_WIDTH, "0"))
        .otherwise(trimmed)
    )


def compat_code_key(text: Column) -> Column:
    """Integer offence-code key, as a job that casts codes to INT keys them.

    Only an optional sign and decimal digits within INT range read as a
    number; the key is that number as text without leading zeros. Codes with
    letters give NULL, so ``0486`` and ``486`` are ``486`` and ``031A`` is lost.
    """
    digits = F.regexp_extract(text, _COMPAT_INT, 1)
    return F.when(digits != "", digits.try_cast("int")).cast("string")


def label(value: Column) -> Column:
    """Grouping label: NULL becomes the text ``null``, as the result tables store it."""
    return F.coalesce(value, F.lit(NULL_LABEL))


def is_index_offence(index_code: Column) -> Column:
    """An index (serious) offence has index code exactly ``I``; NULL is not one."""
    return index_code == F.lit("I")
