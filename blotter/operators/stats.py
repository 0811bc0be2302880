"""Daily and monthly incident statistics per district and offence code.

Counts: ``total`` counts incidents with a parsed id; ``domestic`` and
``arrested`` count true flags; ``fbi`` counts index offences. The last three
ignore the id, so ``fbi`` may exceed ``total``. All counts are algebraic, so
Spark aggregates them partially before the shuffle and a hot district or
code costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.functions.measures import share_percent

COUNT_COLUMNS = ["total", "domestic", "arrested", "fbi"]
DAILY_COLUMNS = ["day", "year", "month", "district", "category", *COUNT_COLUMNS]
MONTHLY_KEY = ["year", "month", "district", "category"]
MONTHLY_COLUMNS = [*MONTHLY_KEY, *COUNT_COLUMNS]


def _counts() -> list[Column]:
    return [
        F.count("id").alias("total"),
        F.count_if(F.col("domestic")).alias("domestic"),
        F.count_if(F.col("arrest")).alias("arrested"),
        F.count_if(P.is_index_offence(F.col("index_code"))).alias("fbi"),
    ]


def _labelled(enriched: DataFrame) -> DataFrame:
    """Timed incidents with NULL district and code replaced by their labels."""
    return enriched.where(F.col("ts").isNotNull()).select(
        "id",
        "ts",
        "arrest",
        "domestic",
        "index_code",
        P.label(F.col("district")).alias("district"),
        P.label(F.col("code")).alias("category"),
    )


def daily_stats(enriched: DataFrame) -> DataFrame:
    """Counts per UTC day, district label and category (code) label."""
    daily = _labelled(enriched).groupBy(F.to_date("ts").alias("day"), "district", "category").agg(*_counts())
    return daily.select("day", F.year("day").alias("year"), F.month("day").alias("month"),
                        "district", "category", *COUNT_COLUMNS)


def monthly_stats(enriched: DataFrame) -> DataFrame:
    """Counts per UTC calendar month, district label and category label.

    Equal to summing ``daily_stats`` per month, computed in one aggregation.
    """
    labelled = _labelled(enriched)
    return labelled.groupBy(
        F.year("ts").alias("year"), F.month("ts").alias("month"), "district", "category"
    ).agg(*_counts())


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Sum daily rows per month: the roll-up a daily stream feeds."""
    return daily.groupBy(*MONTHLY_KEY).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def monthly_first_day(daily: DataFrame, order: Column | None = None) -> DataFrame:
    """Monthly rows as an accumulate-total-only sink leaves them.

    ``total`` sums the month's daily totals; ``domestic``, ``arrested`` and
    ``fbi`` are those of the key's first daily row. ``order`` ranks daily
    rows (default: the day), e.g. ``struct(batch_id, day)`` for emission order.
    """
    rank = order if order is not None else F.col("day")
    first = F.min_by(F.struct("domestic", "arrested", "fbi"), rank)
    grouped = daily.groupBy(*MONTHLY_KEY).agg(F.sum("total").alias("total"), first.alias("_first"))
    return grouped.select(*MONTHLY_KEY, "total", "_first.domestic", "_first.arrested", "_first.fbi")


def monthly_district_totals(enriched: DataFrame) -> DataFrame:
    """Monthly counts per district over all offence codes."""
    labelled = _labelled(enriched)
    return labelled.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month"), "district").agg(*_counts())


def reconciled_district(label: Column) -> Column:
    """The number a district label spells, without leading zeros; other labels verbatim.

    ``8``, ``08``, ``8.0`` and `` 8`` are all ``8``.
    """
    number = F.regexp_extract(label, r"^\s*0*([0-9]+?)(?:\.0)?\s*\z", 1)
    return F.when(number != "", number).otherwise(label)


def district_reconciled_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly statistics with all spellings of a district in one row, listed in ``spellings``."""
    return monthly.withColumnRenamed("district", "spelling").groupBy(
        "year", "month", reconciled_district(F.col("spelling")).alias("district"), "category",
    ).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.array_sort(F.collect_set("spelling")).alias("spellings"))


def monthly_index_share(district_totals: DataFrame) -> DataFrame:
    """Index-offence and arrest shares per district and month, in percent."""
    return district_totals.select(
        "year", "month", "district", "total", "fbi",
        share_percent(F.col("fbi"), F.col("total")).alias("index_percent"),
        share_percent(F.col("arrested"), F.col("total")).alias("arrest_percent"),
    )


def arrest_rate_by_category(enriched: DataFrame, dimension: DataFrame) -> DataFrame:
    """Arrest and domestic shares per code over the whole history, with its class."""
    per_code = _labelled(enriched).groupBy("category").agg(
        F.count("id").alias("total"),
        F.count_if(F.col("arrest")).alias("arrested"),
        F.count_if(F.col("domestic")).alias("domestic"),
    )
    dim = dimension.where(F.col("code").isNotNull()).select(
        F.col("code").alias("category"), "primary_description", "index_code")
    return per_code.join(dim, "category", "left").select(
        "category", "total", "arrested", "domestic",
        share_percent(F.col("arrested"), F.col("total")).alias("arrest_percent"),
        share_percent(F.col("domestic"), F.col("total")).alias("domestic_percent"),
        "primary_description", "index_code",
    )
