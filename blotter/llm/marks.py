"""Keep the rows whose key may be in a set of keys, without a shuffle.

The keys set bits in a bitmap of fixed size, which every task gets. A row passes if its key's bit is set: all
wanted rows do, and a few others. With far more keys than bits most rows pass, so callers match keys afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2**26  # 8 MB in all, whatever the size of the table


def _mark(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def rows_with_marks(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str, found: bool = True) -> DataFrame:
    """The ``rows`` whose ``key`` is among the values of ``wanted_key``, and few others; or all the rest, if not ``found``."""
    marks = wanted.select(_mark(F.col(wanted_key)).alias("mark")).groupBy(
        F.bitmap_bucket_number("mark").alias("mark_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("mark_bits"))
    position = F.bitmap_bit_position(_mark(key))
    byte = F.conv(F.hex(F.substring("mark_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(_mark(key)) == F.col("mark_bucket"),
                     "inner" if found else "left").where(marked if found else ~marked).select(*(rows[name] for name in rows.columns))
