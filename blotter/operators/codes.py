"""The offence-code dimension and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing as P

DIMENSION_COLUMNS = ["code", "index_code", "primary_description", "secondary_description"]


def code_dimension(scan: DataFrame, compat: bool = False) -> DataFrame:
    """Key the code table for joining incidents.

    Default key: trimmed code, zero-padded to four characters. ``compat``:
    the code read as an integer, so lettered codes get a NULL key and never
    match. Descriptions and the index code are verbatim.
    """
    key = (P.compat_code_key if compat else P.code_key)(F.col("code"))
    return scan.select(
        key.alias("code"),
        "index_code",
        "primary_description",
        "secondary_description",
    )


def code_table_quality(scan: DataFrame) -> DataFrame:
    """Issues that make a code row unsafe to join, one row per affected code row.

    ``duplicate_key``: its default key is NULL or shared with another row;
    ``bad_index_code``: index code not exactly ``I`` or ``N``;
    ``blanks``: some field has leading or trailing white space;
    ``lettered``: the code does not read as an integer, so integer keys lose it.
    """
    keyed = scan.withColumn("_key", P.code_key(F.col("code")))
    key_counts = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
    joined = keyed.join(key_counts, "_key", "left")
    blank = F.lit(False)
    for name in ("code", "primary_description", "secondary_description", "index_code"):
        blank = blank | F.coalesce(F.col(name).rlike(r"^\s|\s$"), F.lit(False))
    issues = F.array_compact(
        F.array(
            F.when(F.col("_key").isNull() | (F.col("_rows") > 1), F.lit("duplicate_key")),
            F.when(~F.coalesce(F.col("index_code").isin("I", "N"), F.lit(False)), F.lit("bad_index_code")),
            F.when(blank, F.lit("blanks")),
            F.when(P.compat_code_key(F.col("code")).isNull(), F.lit("lettered")),
        )
    )
    return joined.select("code", issues.alias("issues")).where(F.size("issues") > 0)
