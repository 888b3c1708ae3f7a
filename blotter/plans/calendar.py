"""When crimes happen and get reported: counts by month, year, day, hour and delay.

Every analysis here is one or two hash aggregates over the incidents. Spark
combines counts inside each task before the shuffle, so the shuffled volume is
(number of tasks) x (number of groups), independent of how many rows share a
group; a hot area or day costs nothing extra. Windows run only over the
aggregated rows, which are small (at most 12 months x years, or one row per
calendar day per area).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from blotter.functions import hour_of, is_clock_time
from blotter.operators.ranking import rank_within
from blotter.session import materialize



def monthly_counts(incidents: DataFrame, by: tuple[str, ...] = (), date_col: str = "date_rptd") -> DataFrame:
    """Incidents per (by..., year, month) of `date_col`; rows with a NULL date are left out."""
    d = F.col(date_col)
    return (
        incidents.where(d.isNotNull())
        .groupBy(*by, F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


MONTH_SHARE = 0.05  # of a usual month's incidents: months with fewer do not begin or end the data


def covered_months(monthly: DataFrame) -> tuple[Column, Column]:
    """First and last month that `monthly` (month number `m`, incidents `n`) covers.

    A few mistyped dates, long before the others or in the future, move neither.
    """
    totals = monthly.groupBy("m").agg(F.sum("n").alias("n"))
    usual = totals.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).scalar()  # the month that an average incident is in
    covered = totals.where(F.col("n") >= usual * MONTH_SHARE)
    return covered.agg(F.min("m")).scalar(), covered.agg(F.max("m")).scalar()


def top_months_per_year(incidents: DataFrame, k: int = 3, ties: str = "row_number", date_col: str = "date_rptd") -> DataFrame:
    """The k busiest report months of every year.

    `ties="row_number"` numbers months 1..k, equal counts by month ascending;
    `ties="rank"` lets equal counts share a rank, so a year can show more than k.
    """
    counts = monthly_counts(incidents, date_col=date_col)
    order = [F.col("crime_total").desc()] + ([F.col("month").asc()] if ties == "row_number" else [])
    ranked = rank_within(counts, order, partition_by=["year"], ties=ties, k=k)
    return ranked.select("year", "month", "crime_total", F.col("rank").cast("int")).orderBy("year", "rank", "month")


def top_months_per_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest report months of each (area, year), numbered 1..k, ties by month ascending."""
    counts = monthly_counts(incidents, by=("area",))
    order = [F.col("crime_total").desc(), F.col("month").asc()]
    ranked = rank_within(counts, order, partition_by=["area", "year"], ties="row_number", k=k)
    return ranked.select("area", "year", "month", "crime_total", F.col("rank").cast("int"))


def monthly_counts_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per area and report month: the basic trend table."""
    return monthly_counts(incidents, by=("area",)).select(
        "area", "year", "month", F.col("crime_total").alias("crime_count")
    )


def yearly_counts_by_crime_type(incidents: DataFrame) -> DataFrame:
    """Incidents per crime code and occurrence year."""
    d = F.col("date_occ")
    return (
        incidents.where(d.isNotNull())
        .groupBy("crm_cd", F.year(d).alias("year"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )


def crime_type_yoy_change(incidents: DataFrame) -> DataFrame:
    """Per crime code and report year: count, previous year's count and the percentage change.

    The previous year is matched by value (year - 1) with a self-join of the
    small aggregate, so a missing year gives NULL rather than an older year.
    """
    d = F.col("date_rptd")
    counts = materialize(
        incidents.where(d.isNotNull()).groupBy("crm_cd", F.year(d).alias("year")).agg(F.count(F.lit(1)).alias("crime_count"))
    )
    prev = counts.select(
        "crm_cd", (F.col("year") + 1).alias("year"), F.col("crime_count").alias("prev_count")
    )
    joined = counts.join(prev, ["crm_cd", "year"], "left")
    pct = F.lit(100.0) * (F.col("crime_count") - F.col("prev_count")) / F.col("prev_count")
    return joined.select("crm_cd", "year", "crime_count", "prev_count", pct.alias("pct_change"))


def daily_counts_filled(incidents: DataFrame, date_col: str = "date_rptd") -> DataFrame:
    """One row per area and calendar day from its first to its last report date, 0 on empty days.

    Daily counts are aggregated first and materialized (they are read twice);
    the day range of each area is then generated with `sequence` and
    left-joined to them. Both sides hold one row per area-day, so the join
    never sees raw incidents.
    """
    d = F.col(date_col)
    daily = materialize(
        incidents.where(d.isNotNull()).groupBy("area", d.alias("day")).agg(F.count(F.lit(1)).alias("crime_count"))
    )
    spans = daily.groupBy("area").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("area", F.explode(F.sequence("first", "last")).alias("day"))
    counted = daily.select(F.col("area").alias("_area"), F.col("day").alias("_day"), "crime_count")
    same = F.col("area").eqNullSafe(F.col("_area")) & (F.col("day") == F.col("_day"))  # unreadable areas are one group
    return days.join(counted, same, "left").select(
        "area", "day", F.coalesce("crime_count", F.lit(0)).cast("long").alias("crime_count")
    )


def _day_number(day: str = "day"):
    return F.unix_date(F.col(day))


def rolling_30_day_area_counts(incidents: DataFrame) -> DataFrame:
    """Daily report counts per area with the total over that day and the 29 days before it."""
    filled = daily_counts_filled(incidents)
    w = Window.partitionBy("area").orderBy(_day_number()).rangeBetween(-29, 0)
    return filled.withColumn("rolling_30_day", F.sum("crime_count").over(w).cast("long"))


def daily_area_spikes(incidents: DataFrame, lookback_days: int = 28, min_count: int = 10, factor: float = 3.0) -> DataFrame:
    """Area-days whose count is at least `min_count` and `factor` times the mean of the
    previous `lookback_days` days (empty days count 0); days too close to the area's
    first report date to have a full lookback are skipped."""
    filled = daily_counts_filled(incidents)
    w = Window.partitionBy("area").orderBy(_day_number()).rangeBetween(-lookback_days, -1)
    first = Window.partitionBy("area")
    scored = filled.withColumn("trailing_mean", F.sum("crime_count").over(w) / F.lit(float(lookback_days))).withColumn(
        "first_day", F.min("day").over(first)
    )
    kept = scored.where(
        (F.datediff("day", "first_day") >= lookback_days)
        & (F.col("crime_count") >= min_count)
        & (F.col("crime_count") >= F.lit(factor) * F.coalesce("trailing_mean", F.lit(0.0)))
    )
    return kept.select("area", "day", "crime_count", F.coalesce("trailing_mean", F.lit(0.0)).alias("trailing_mean"))


def _delays(incidents: DataFrame) -> DataFrame:
    dated = incidents.where(F.col("date_rptd").isNotNull() & F.col("date_occ").isNotNull())
    return dated.withColumn("delay", F.datediff("date_rptd", "date_occ"))


def reporting_delay_by_year(incidents: DataFrame) -> DataFrame:
    """Per report year: incidents, mean and maximum days from occurrence to report, and how
    many were reported before occurring or more than 30 days late."""
    delays = _delays(incidents)
    return delays.groupBy(F.year("date_rptd").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") < 0).alias("negative_count"),
        F.count_if(F.col("delay") > 30).alias("over_30_count"),
    )


def late_reports_by_crime_type(incidents: DataFrame, late_days: int = 30) -> DataFrame:
    """Per crime code: incidents, how many were reported more than `late_days` late, and the share."""
    delays = _delays(incidents)
    agg = delays.groupBy("crm_cd").agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("delay") > late_days).alias("late_count"))
    return agg.withColumn("late_share", F.col("late_count") / F.col("incidents"))


def report_before_occurrence(incidents: DataFrame) -> DataFrame:
    """Incident rows reported before they occurred, with how many days before."""
    dated = incidents.where(F.col("date_rptd") < F.col("date_occ"))
    return dated.select("dr_no", "date_rptd", "date_occ", F.datediff("date_occ", "date_rptd").alias("days_before"))


def approx_delay_quantiles_by_crime_type(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile reporting delay per crime code.

    `percentile_approx` keeps a fixed-size sketch per group and task and merges
    them, so no group is ever sorted in one place; with `accuracy` 10,000 the
    rank error is at most 1/10,000 of the group size.
    """
    delays = _delays(incidents)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = delays.groupBy("crm_cd").agg(F.count(F.lit(1)).alias("incidents"), q.alias("q"))
    return agg.select(
        "crm_cd",
        "incidents",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def hourly_profile_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per hour of occurrence in each area; invalid and missing times are left out."""
    valid = incidents.where(is_clock_time("time_occ"))
    return valid.groupBy("area", hour_of("time_occ").alias("hour")).agg(F.count(F.lit(1)).alias("crime_count"))


def weekday_hour_matrix(incidents: DataFrame) -> DataFrame:
    """Incidents by weekday (1 = Monday .. 7 = Sunday) and hour of occurrence."""
    valid = incidents.where(F.col("date_occ").isNotNull() & is_clock_time("time_occ"))
    weekday = ((F.dayofweek("date_occ") + 5) % 7 + 1).alias("weekday")
    return valid.groupBy(weekday, hour_of("time_occ").alias("hour")).agg(F.count(F.lit(1)).alias("crime_count"))


def occurrence_count_nowcast(incidents: DataFrame, first_month: str = "2010-01", last_month: str = "2023-12") -> DataFrame:
    """Incidents per crime code and month of occurrence, corrected for those not reported yet.

    From how many incidents of earlier months were reported d months after them
    rather than sooner, a growth is found for every d. A month's count grows by
    all those that are still ahead of it in `last_month`.

    An incident reported `lag` months later counts for each d from its lag to the
    age of its month. Both ends are noted as changes, and a running total over d
    gives the counts.
    """
    number = lambda date: F.year(date) * 12 + F.month(date) - 1
    first, last = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first_month, last_month))
    rows = incidents.select("crm_cd", number("date_occ").alias("m"), (number("date_rptd") - number("date_occ")).alias("lag"))
    cells = materialize(
        rows.where((F.col("m") >= first) & (F.col("lag") >= 0) & (F.col("m") + F.col("lag") <= last))
        .groupBy("crm_cd", "m", "lag").agg(F.count(F.lit(1)).alias("n"))
    )
    end = F.lit(last) - F.col("m") + 1

    def change(d, so_far, sooner):
        return F.struct(d.alias("d"), so_far.alias("so_far"), sooner.alias("sooner"))

    n, none = F.col("n"), F.lit(0).cast("long")
    changes = F.array(change(F.col("lag"), n, none), change(F.col("lag") + 1, none, n), change(end, -n, -n))
    by_lag = cells.select("crm_cd", F.explode(changes).alias("c")).groupBy("crm_cd", "c.d").agg(
        F.sum("c.so_far").alias("so_far"), F.sum("c.sooner").alias("sooner")
    )
    upto = Window.partitionBy("crm_cd").orderBy("d")
    ahead = Window.partitionBy("crm_cd").orderBy(F.desc("d"))
    growth = by_lag.select("crm_cd", "d", F.sum("so_far").over(upto).alias("so_far"), F.sum("sooner").over(upto).alias("sooner"))
    log_growth = F.when((F.col("d") > 0) & (F.col("sooner") > 0), F.log(F.col("so_far") / F.col("sooner"))).otherwise(0.0)
    factors = growth.withColumn("g", log_growth).select("crm_cd", "d", F.exp(F.sum("g").over(ahead)).alias("factor"))
    months = cells.groupBy("crm_cd", "m").agg(F.sum("n").alias("incidents")).withColumn("d", end)
    return months.join(factors, ["crm_cd", "d"]).select(
        "crm_cd", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"),
        "incidents", (F.col("incidents") * F.col("factor")).alias("expected_incidents"),
    )
