"""Weekly replays of the overdue and unstaffed reports over a range of Mondays.

Replaying a report once per week would rescan the tables once per week.
Instead each row is scanned once: its age (or gap) at the first Monday is
computed, and since every week adds exactly seven days, the first week from
which it passes the threshold follows by arithmetic. Rows are counted per
first week, and a running sum over the (parameter-sized) list of weeks gives
each week's backlog. The data is aggregated before it meets the weeks, so
no row is repeated per week.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators import staffing as stf
from receivables.operators.joins import broadcast_if_small

RUN_TIME = _dt.time(11, 0)
DAYS_PER_WEEK = 7


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip()[:10])


def week_range(spark: SparkSession, first_monday, last_monday, run_time: _dt.time) -> tuple[DataFrame, _dt.datetime, int]:
    """The weeks of a range (``week`` from 0, ``as_of``), the first run time and the number of weeks."""
    first = _as_date(first_monday)
    last = _as_date(last_monday)
    if last < first:
        raise ValueError("last_monday is before first_monday")
    n_weeks = (last - first).days // DAYS_PER_WEEK + 1
    start = _dt.datetime.combine(first, run_time)
    weeks = spark.range(n_weeks).select(
        F.col("id").alias("week"),
        (D.as_of_literal(start) + F.make_dt_interval(F.col("id") * DAYS_PER_WEEK)).alias("as_of"),
    )
    return weeks, start, n_weeks


def first_week_above(value_at_start: Column, threshold: int) -> Column:
    """First week index from which ``value_at_start + 7 * week > threshold`` (0 at the earliest)."""
    k = F.floor((F.lit(int(threshold)) - value_at_start) / F.lit(DAYS_PER_WEEK)) + F.lit(1)
    return F.greatest(k, F.lit(0)).cast("bigint")


def overdue_history_weekly(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    first_monday,
    last_monday,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    run_time: _dt.time = RUN_TIME,
) -> DataFrame:
    """Overdue report rows and distinct invoices at 11:00 on every Monday of a range.

    A report row is an invoice row times its tag rows (at least one), so tag
    rows are counted per invoice instead of being joined row by row.
    """
    spark = invoices.sparkSession
    weeks, start, n_weeks = week_range(spark, first_monday, last_monday, run_time)
    issued_type = inv.column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    test = inv.pending_filter(pending_statuses) & strict.isNotNull()
    if years is not None:
        test = test & D.in_years(strict, years)
    first_week = first_week_above(D.issue_age_days("issued_at", issued_type, start), overdue_after_days)
    rows = (
        invoices.where(test)
        .select("invoice_key", "payer_id", "service_id", first_week.alias("week"))
        .where(F.col("week") < F.lit(n_weeks))
        .join(broadcast_if_small(payers.select("payer_id")), "payer_id", "left_semi")
        .join(services.select("service_id"), "service_id", "left_semi")
    )
    tag_rows = invoice_tags.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("tag_rows"))
    fanned = rows.join(tag_rows, "invoice_key", "left").select(
        "week", "invoice_key", F.greatest(F.coalesce("tag_rows", F.lit(0)), F.lit(1)).alias("report_rows")
    )
    per_week = fanned.groupBy("week").agg(
        F.sum("report_rows").alias("new_rows"), F.count_distinct("invoice_key").alias("new_invoices")
    )
    running = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        weeks.join(per_week, "week", "left")
        .select(
            "week",
            "as_of",
            F.sum(F.coalesce("new_rows", F.lit(0))).over(running).cast("bigint").alias("overdue_rows"),
            F.sum(F.coalesce("new_invoices", F.lit(0))).over(running).cast("bigint").alias("overdue_invoices"),
        )
        .select("as_of", "overdue_rows", "overdue_invoices")
    )


def unstaffed_history_weekly(
    services: DataFrame,
    assignments: DataFrame,
    first_monday,
    last_monday,
    *,
    unstaffed_after_days: int = stf.UNSTAFFED_AFTER_DAYS,
    run_time: _dt.time = RUN_TIME,
) -> DataFrame:
    """Unstaffed services and their largest gap at 11:00 on every Monday of a range.

    A service's gap grows by seven each week, so the largest gap of a week is
    the largest starting gap among the services counted so far, plus seven
    per week elapsed.
    """
    spark = services.sparkSession
    weeks, start, n_weeks = week_range(spark, first_monday, last_monday, run_time)
    gaps = stf.last_assignment(services, assignments, start).where(F.col("gap_days").isNotNull())
    per_week = (
        gaps.select(first_week_above(F.col("gap_days"), unstaffed_after_days).alias("week"), "gap_days")
        .where(F.col("week") < F.lit(n_weeks))
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("new_services"), F.max("gap_days").alias("largest_start_gap"))
    )
    running = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = weeks.join(per_week, "week", "left").select(
        "week",
        "as_of",
        F.sum(F.coalesce("new_services", F.lit(0))).over(running).cast("bigint").alias("unstaffed"),
        F.max("largest_start_gap").over(running).alias("largest_start_gap"),
    )
    return counted.select(
        "as_of",
        "unstaffed",
        F.when(
            F.col("unstaffed") > 0, F.col("largest_start_gap") + F.col("week") * DAYS_PER_WEEK
        ).cast("bigint").alias("max_gap_days"),
    )
