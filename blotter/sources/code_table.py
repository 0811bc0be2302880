"""The offence-code table: a small CSV file with a header line.

Columns, in header order: code, primary description, secondary description,
index code (``I`` for an index offence, else ``N``). Everything stays text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.csv_fields import csv_split, unquote

CODE_COLUMNS = ["code", "primary_description", "secondary_description", "index_code"]

CODE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CODE_COLUMNS])


def scan_code_lines(lines: DataFrame, header_lines: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the lines of the code CSV (``line_no``, ``value``) into four text columns.

    Every line after the header gives one row. Fields split at commas outside
    double quotes; quoted fields lose their quotes and ``""`` becomes ``"``.
    Values are not trimmed, converted or deduplicated. ``keep`` names columns of ``lines`` to carry along.
    """
    fields = csv_split(F.col("value"))
    return (
        lines.where(F.col("line_no") > F.lit(header_lines))
        .select(*keep, fields.alias("_f"))
        .select(*keep, *[unquote(F.get("_f", i)).alias(name) for i, name in enumerate(CODE_COLUMNS)])
    )


def read_code_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the code CSV file itself: header row, quote-aware, all text, blanks kept.

    A file whose header doesn't name as many columns raises ``ValueError`` before any job relies on it.
    """
    header = spark.read.option("header", True).csv(path).columns
    if len(header) != len(CODE_COLUMNS):
        raise ValueError(f"the code file {path} has the columns {header}; {len(CODE_COLUMNS)} are needed")
    return (
        spark.read.schema(CODE_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
