"""Reports for those who set up and read the alerts: parameter choice, causes, code changes, yearly comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.functions.measures import exceeds_quotient, exceeds_share, share_percent
from blotter.operators.windows import WINDOW_DAYS

SWEEP_DAYS = (1, 3, 7, 14, 28)
SWEEP_PERCENTS = (10, 20, 30, 40, 50, 60, 70, 80, 90)
BASELINE_DAYS = 56
LEAST_SCORE = 3
DESCRIBING = ["index_code", "primary_description", "secondary_description"]


def _window_starts(daily: DataFrame, days: int) -> DataFrame:
    """Every district and day on which a window of ``days`` with incidents may start, with that day's own counts."""
    day = F.unix_date("day")
    starts = daily.select("district", F.explode(F.sequence(day - days + 1, day)).alias("start")).distinct()
    return starts.join(daily.select("district", day.alias("start"), "total", "fbi", F.lit(1).alias("seen")),
                       ["district", "start"], "left")


def alert_parameter_sweep(daily: DataFrame, days: Sequence[int] = SWEEP_DAYS,
                          percents: Sequence[int] = SWEEP_PERCENTS) -> DataFrame:
    """How many windows, anomalies and alerts every window length and threshold would give.

    ``daily`` has ``day, district, total, fbi``. Every day on which a window may start gets a row; sums over the days
    that follow then give the windows of all lengths in one pass. An alert is an anomaly whose
    district had none a day earlier. A combination without any window has a row of zeros.
    """
    calendar, by_start = _window_starts(daily, max(days)), Window.partitionBy("district").orderBy("start")
    lengths = [F.struct(F.lit(length).alias("days"), *(F.sum(c).over(by_start.rangeBetween(0, length - 1)).alias(c)
                                                       for c in ("total", "fbi", "seen"))) for length in days]
    windows = calendar.select("district", "start", F.array(*lengths).alias("lengths")).select(
        "district", "start", F.inline("lengths")).where("seen > 0")
    earlier = F.lag(F.struct("start", "total", "fbi")).over(Window.partitionBy("district", "days").orderBy("start"))
    follows = F.coalesce(F.col("earlier.start") == F.col("start") - 1, F.lit(False))
    judged = windows.withColumn("earlier", earlier).select("days", "district", F.inline(F.array(*(F.struct(
        F.lit(percent).alias("percent"), exceeds_share(F.col("fbi"), F.col("total"), percent).alias("found"),
        (follows & exceeds_share(F.col("earlier.fbi"), F.col("earlier.total"), percent)).alias("continued")) for percent in percents))))
    counted = judged.groupBy("days", "percent").agg(
        F.count("*").alias("windows"), F.count_if("found").alias("anomalies"),
        F.count_distinct(F.when(F.col("found"), F.col("district"))).alias("districts"),
        F.count_if(F.col("found") & ~F.col("continued")).alias("alerts"))
    grid = daily.sparkSession.createDataFrame([(d, p) for d in days for p in percents], "days int, percent int")
    return grid.join(counted, ["days", "percent"], "left").fillna(0)


def baseline_anomalies(daily: DataFrame, days: int = WINDOW_DAYS, baseline_days: int = BASELINE_DAYS,
                       least_score: int = LEAST_SCORE) -> DataFrame:
    """District windows whose index share is far above that of the district's own ``baseline_days`` before.

    ``daily`` has ``day, district, total, fbi``, with ``fbi`` never above ``total``. ``score`` is the difference of both
    shares in standard errors (a two-proportion z-test). Rows score more than ``least_score``, decided in whole numbers.
    """
    by_start = Window.partitionBy("district").orderBy("start")
    windows = _window_starts(daily, days).select("district", "start", *(
        F.coalesce(F.sum(c).over(by_start.rangeBetween(*frame)), F.lit(0)).alias(name + c)
        for name, frame in (("", (0, days - 1)), ("base_", (-baseline_days, -1))) for c in ("total", "fbi")))
    t, f, bt, bf = (F.col(c) for c in ("total", "fbi", "base_total", "base_fbi"))
    ahead = F.greatest((f.cast("decimal(19,0)") * bt - bf.cast("decimal(19,0)") * t).cast("decimal(19,0)"), F.lit(0)).cast("decimal(19,0)")
    # score^2 = ahead^2 * (t + bt) / (index offences * others * t * bt)
    index, others = (f + bf).cast("decimal(19,0)"), t + bt - f - bf
    far = exceeds_quotient(ahead * ahead, index * others * least_score**2, t.cast("decimal(19,0)") * bt, t + bt)
    share = (f + bf) / (t + bt)
    start = F.date_from_unix_date(F.col("start"))
    # Where a share of all or nothing would divide by 0, the window isn't ahead.
    return windows.where(F.when((t > 0) & (bt > 0) & (index > 0) & (others > 0), far)).select(
        start.alias("day_start"), F.date_add(start, days).alias("day_end"), "district", "total", "fbi", "base_total", "base_fbi",
        ((f / t - bf / bt) / F.sqrt(share * (1 - share) * (1 / t + 1 / bt))).alias("score"))


def anomaly_offence_breakdown(enriched: DataFrame, anomalies: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The index offences inside each anomaly by code, next to those of the ``days`` before it.

    Offences are counted per day first. Each day then names the windows that it is part of or precedes, so windows and
    days meet by equal keys.
    """
    daily = (enriched.where(F.col("ts").isNotNull() & P.is_index_offence(F.col("index_code")))
             .groupBy(F.to_date("ts").alias("day"), P.label(F.col("district")).alias("district"), P.label(F.col("code")).alias("category"))
             .agg(F.count("*").alias("count"), F.min("primary_description").alias("primary_description")))
    inside = F.col("day_start") <= F.col("day")
    placed = daily.withColumn("day_start", F.explode(F.sequence(F.date_sub("day", days - 1), F.date_add("day", days))))
    offences = placed.groupBy("day_start", "district", "category").agg(
        F.min("primary_description").alias("primary_description"),
        F.sum(F.when(inside, F.col("count")).otherwise(0)).alias("fbi"),
        F.sum(F.when(inside, 0).otherwise(F.col("count"))).alias("previous_fbi")).where("fbi > 0")
    whole = anomalies.select("day_start", "district", F.col("fbi").alias("window_fbi"))
    return offences.join(whole, ["day_start", "district"]).select(
        "day_start", "district", "category", "primary_description", "fbi",
        share_percent(F.col("fbi"), F.col("window_fbi")).alias("share_percent"), "previous_fbi")


def _first_load(scan: DataFrame, prefix: str) -> DataFrame:
    """One row per code key of a load, that of the lowest line; columns get the load's prefix."""
    first = scan.withColumn("code", P.code_key(F.col("code"))).where("code is not null").groupBy("code").agg(
        F.min_by(F.struct(*DESCRIBING), "line_no").alias("row"))
    return first.select("code", *(F.col(f"row.{name}").alias(f"{prefix}_{name}") for name in DESCRIBING))


def code_drift_report(old: DataFrame, new: DataFrame, incidents: DataFrame) -> DataFrame:
    """Codes that two loads of the code table describe differently, with the incidents that carry them.

    ``old`` and ``new`` are scans of the code lines with their ``line_no``. ``reclassified`` counts incidents that
    become or cease to be index offences.
    """
    both = _first_load(old, "old").join(_first_load(new, "new"), "code", "full")
    same = F.lit(True)
    for name in DESCRIBING:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    carried = incidents.where("code is not null").groupBy("code").agg(F.count("*").alias("incidents"))
    count = F.coalesce("incidents", F.lit(0))
    was, becomes = (F.coalesce(P.is_index_offence(F.col(f"{load}_index_code")), F.lit(False)) for load in ("old", "new"))
    pairs = [f"{load}_{name}" for name in DESCRIBING for load in ("old", "new")]
    return both.where(~same).join(carried, "code", "left").select(
        "code", *pairs, count.alias("incidents"), F.when(was == becomes, 0).otherwise(count).cast("long").alias("reclassified"))


def year_over_year_report(monthly: DataFrame) -> DataFrame:
    """Each month and year to date beside the same period a year earlier, per district and category.

    Every monthly row adds to the reports of its month and the later months of its year, and to those a year on. So a
    pair that is absent in the report month still has its row.
    """
    def reports(years_on: int) -> DataFrame:
        def counts(name: str, column: Column, now: bool) -> Column:
            return (column if now else F.lit(0)).cast("long").alias(name)

        own = F.when(F.col("report_month") == F.col("month"), F.col("total")).otherwise(0)
        return monthly.withColumn("report_month", F.explode(F.sequence("month", F.lit(12)))).select(
            (F.col("year") + years_on).cast("int").alias("year"), F.col("report_month").cast("int").alias("month"), "district", "category",
            counts("total", own, not years_on), counts("previous_total", own, bool(years_on)),
            counts("year_total", F.col("total"), not years_on), counts("previous_year_total", F.col("total"), bool(years_on)))

    sums = ["total", "previous_total", "year_total", "previous_year_total"]
    added = reports(0).unionByName(reports(1)).groupBy("year", "month", "district", "category").agg(*(F.sum(c).alias(c) for c in sums))
    months = monthly.select("year", "month").distinct()
    return added.join(months, ["year", "month"], "left_semi").select(
        "*", share_percent(F.col("year_total") - F.col("previous_year_total"), F.col("previous_year_total")).alias("change_percent"))
