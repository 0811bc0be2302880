"""Quote-aware splitting of one CSV line, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^"(.*)"$'


def csv_split(line: Column) -> Column:
    """Fields of a CSV line, split at commas outside double quotes."""
    return F.split(line, _COMMA_OUTSIDE_QUOTES, -1)


def unquote(value: Column) -> Column:
    """A quoted field loses its quotes and ``""`` inside stands for ``"``.

    Unquoted text is returned exactly as written, blanks included.
    """
    inner = F.regexp_extract(value, "(?s)" + _QUOTED, 1)
    quoted = value.rlike("(?s)" + _QUOTED)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(value)
