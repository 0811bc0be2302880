"""Share and threshold expressions for windowed counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_percent(part: Column, total: Column) -> Column:
    """``part * 100 / total`` as DOUBLE; NULL when total is 0.

    Multiplying first keeps whole shares exact: 11 of 20 is 55.0, whereas
    dividing first gives 55.00000000000001.
    """
    return F.try_divide(part * F.lit(100), total)


def single_precision_percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` in double precision, then rounded to FLOAT."""
    return (F.try_divide(part, total) * F.lit(100)).cast("float")


def exceeds_share(part: Column, total: Column, percent: int) -> Column:
    """Exactly ``part / total > percent / 100``, compared in integers."""
    return (total > F.lit(0)) & (part * F.lit(100) > F.lit(int(percent)) * total)


def exceeds_single_precision(percent_float: Column, percent: int) -> Column:
    """The single-precision share compared with the threshold."""
    return percent_float > F.lit(float(percent)).cast("float")


def exceeds_quotient(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Exactly ``a / b > c / d`` for whole ``a, c >= 0`` and ``b, d > 0``, without their cross products.

    Compares the whole parts, then what is left of each division, so ``a`` may have all 38 digits of a decimal.
    """
    def whole(column: Column) -> Column:
        return column.cast("decimal(38,0)")

    def small(column: Column) -> Column:
        return column.cast("decimal(19,0)")

    def quotient(x: Column, y: Column) -> Column:
        return F.call_function("div", whole(x), whole(y))

    left, right = quotient(a, b), quotient(c, d)
    return (left > right) | ((left == right) & (small(whole(a) % whole(b)) * small(d) > small(whole(c) % whole(d)) * small(b)))
