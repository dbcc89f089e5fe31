"""Staffing reports: which active services are left without an assistant.

The assignment history is aggregated per service before it meets the
services table, so the shuffle carries one partial aggregate per service and
map task instead of every history row, and the join reuses the aggregate's
hash partitioning on ``service_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.schemas import UNSTAFFED_COLUMNS

EXCLUDED_SERVICE_TYPES = ("TERAPIAS",)
ACTIVE_STATE = 1
EXCLUDED_STUDENT_IDS = (522,)
UNSTAFFED_AFTER_DAYS = 60

# Stand-in end for an open assignment when merging coverage periods: later than any stored date.
OPEN_END = "+10000-01-01"


def eligible_services(
    services: DataFrame,
    *,
    excluded_service_types: Iterable[str] = EXCLUDED_SERVICE_TYPES,
    active_state: int = ACTIVE_STATE,
    excluded_student_ids: Iterable[int] = EXCLUDED_STUDENT_IDS,
) -> DataFrame:
    """Services the staffing report watches, with all columns as stored.

    Active, of a type that is neither NULL nor excluded (ignoring case and
    accents; spaces count), without a current assistant, and held by a known
    student who is not excluded.
    """
    excluded_ids = [int(i) for i in excluded_student_ids]
    test = (
        F.col("service_type").isNotNull()
        & ~X.matches_any(F.col("service_type"), excluded_service_types)
        & F.col("assistant_id").isNull()
        & (F.col("state") == F.lit(int(active_state)))
        & F.col("student_id").isNotNull()
    )
    if excluded_ids:
        test = test & ~F.col("student_id").isin(*excluded_ids)
    return services.where(test)


def assignment_summary(assignments: DataFrame) -> DataFrame:
    """Per service: history rows, latest non-NULL end and earliest non-NULL start."""
    return assignments.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("assignment_rows"),
        F.max("ended_on").alias("last_end"),
        F.min("started_on").alias("first_start"),
    )


def last_assignment(
    services: DataFrame,
    assignments: DataFrame,
    as_of,
    *,
    excluded_service_types: Iterable[str] = EXCLUDED_SERVICE_TYPES,
    active_state: int = ACTIVE_STATE,
    excluded_student_ids: Iterable[int] = EXCLUDED_STUDENT_IDS,
) -> DataFrame:
    """For each watched service, its history summary and days without an assistant.

    ``gap_days`` counts from the last end, or from activation when no
    assignment has ended; ``last_end_label`` falls back to the first start
    instead. An open assignment neither ends nor resets the gap.
    """
    watched = eligible_services(
        services,
        excluded_service_types=excluded_service_types,
        active_state=active_state,
        excluded_student_ids=excluded_student_ids,
    ).select("service_id", "student_id", "first_name", "last_name", "activated_on")
    summary = assignment_summary(assignments)
    run_day = F.lit(D.to_datetime(as_of).date())
    return watched.join(summary, "service_id", "left").select(
        "service_id",
        "student_id",
        "first_name",
        "last_name",
        F.coalesce(F.col("assignment_rows"), F.lit(0)).cast("bigint").alias("assignment_rows"),
        "last_end",
        "first_start",
        D.day_month_year(F.coalesce("last_end", "first_start")).alias("last_end_label"),
        F.datediff(run_day, F.coalesce("last_end", "activated_on")).cast("bigint").alias("gap_days"),
        "activated_on",
    )


def unstaffed_services(
    services: DataFrame,
    assignments: DataFrame,
    as_of,
    *,
    unstaffed_after_days: int = UNSTAFFED_AFTER_DAYS,
    excluded_service_types: Iterable[str] = EXCLUDED_SERVICE_TYPES,
    active_state: int = ACTIVE_STATE,
    excluded_student_ids: Iterable[int] = EXCLUDED_STUDENT_IDS,
    sort: bool = True,
) -> DataFrame:
    """Watched services more than ``unstaffed_after_days`` without an assistant.

    Sorted by ``gap_days`` then ``service_id``; a NULL gap drops the service.
    The student name is NULL when either part is NULL.
    """
    rows = last_assignment(
        services, assignments, as_of,
        excluded_service_types=excluded_service_types,
        active_state=active_state,
        excluded_student_ids=excluded_student_ids,
    ).where(F.col("gap_days") > F.lit(int(unstaffed_after_days)))
    out = rows.select(
        "service_id",
        X.full_name(F.col("last_name"), F.col("first_name")).alias("student"),
        "last_end_label",
        "gap_days",
    ).select(*UNSTAFFED_COLUMNS)
    return out.orderBy("gap_days", "service_id") if sort else out


def _merge_covers(covers: DataFrame, keys: list[str]) -> DataFrame:
    """Merge covers (``started_on``, ``end_on``, ``repeats``) that overlap or touch, per ``keys``.

    Gaps-and-islands: a running maximum of the end over earlier covers marks
    where a new period starts (a start more than one day after it), and a
    running sum of those marks numbers the periods. The order is total
    because the covers of a key are distinct.
    """
    ordered = Window.partitionBy(*keys).orderBy("started_on", "end_on")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = covers.withColumn("reach", F.max("end_on").over(before)).withColumn(
        "starts_period",
        (F.col("reach").isNull() | (F.datediff("started_on", "reach") > 1)).cast("int"),
    )
    numbered = marked.withColumn("period", F.sum("starts_period").over(upto))
    return numbered.groupBy(*keys, "period").agg(
        F.min("started_on").alias("started_on"),
        F.max("end_on").alias("end_on"),
        F.sum("repeats").alias("repeats"),
    ).drop("period")


def staffing_coverage_intervals(assignments: DataFrame, services: DataFrame) -> DataFrame:
    """Merge each service's assignments into maximal covered periods.

    A usable assignment has a start and no end before it; an open one covers
    every later day. Periods that overlap or touch (a start at most one day
    after the running end) merge.

    Merging is associative, so it runs in two levels: first within each
    service and start year, then across the already merged periods of the
    service. Assignments with the same start always merge, so they are collapsed
    (and counted) before either level: a task sees at most one row for each day
    of a service's year, however long its history is.
    """
    open_end = F.lit(OPEN_END).cast("date")
    usable = (
        assignments.join(services.select("service_id"), "service_id", "left_semi")
        .where(
            F.col("started_on").isNotNull()
            & (F.col("ended_on").isNull() | (F.col("ended_on") >= F.col("started_on")))
        )
        .select("service_id", "started_on", F.coalesce("ended_on", open_end).alias("end_on"))
    )
    covers = usable.groupBy("service_id", "started_on").agg(F.max("end_on").alias("end_on"), F.count(F.lit(1)).alias("repeats"))
    by_year = _merge_covers(covers.withColumn("start_year", F.year("started_on")), ["service_id", "start_year"])
    periods = _merge_covers(by_year.drop("start_year"), ["service_id"])
    return periods.select(
        "service_id",
        F.col("started_on").alias("covered_from"),
        F.when(F.col("end_on") != open_end, F.col("end_on")).alias("covered_to"),
        F.col("repeats").cast("bigint").alias("assignment_rows"),
    )


def assistant_state_conflicts(services: DataFrame, assignments: DataFrame) -> DataFrame:
    """Services whose current-assistant field disagrees with their open assignments."""
    open_rows = (
        assignments.where(F.col("ended_on").isNull() & F.col("started_on").isNotNull())
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("open_assignments"))
    )
    joined = services.select("service_id", "assistant_id").join(open_rows, "service_id", "left")
    n_open = F.coalesce(F.col("open_assignments"), F.lit(0)).cast("bigint")
    conflict = (
        F.when(F.col("assistant_id").isNull() & (n_open > 0), F.lit("open_without_assistant"))
        .when(F.col("assistant_id").isNotNull() & (n_open == 0), F.lit("assistant_without_open"))
    )
    return joined.select(
        "service_id", "assistant_id", n_open.alias("open_assignments"), conflict.alias("conflict")
    ).where(F.col("conflict").isNotNull())


def invalid_assignment_intervals(assignments: DataFrame, services: DataFrame) -> DataFrame:
    """Assignment rows that cannot describe a real staffing interval, with the first problem found."""
    known = services.select("service_id", F.lit(True).alias("known_service"))
    joined = assignments.join(known, "service_id", "left")
    problem = (
        F.when(F.col("known_service").isNull(), F.lit("unknown_service"))
        .when(F.col("started_on").isNull(), F.lit("no_start"))
        .when(F.col("ended_on") < F.col("started_on"), F.lit("ends_before_start"))
    )
    return joined.select("service_id", "started_on", "ended_on", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def assistant_workload(
    services: DataFrame, assignments: DataFrame, *, active_state: int = ACTIVE_STATE
) -> DataFrame:
    """Per current assistant: services held, active ones, distinct students and open assignment rows.

    Open assignment rows (a start and no end) are counted per service first,
    so the join to services meets one row per service.
    """
    open_rows = (
        assignments.where(F.col("ended_on").isNull() & F.col("started_on").isNotNull())
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("open_rows"))
    )
    held = services.where(F.col("assistant_id").isNotNull()).select(
        "service_id", "assistant_id", "student_id", "state"
    )
    joined = held.join(open_rows, "service_id", "left")
    return joined.groupBy("assistant_id").agg(
        F.count(F.lit(1)).alias("services"),
        F.count_if(F.col("state") == F.lit(int(active_state))).alias("active_services"),
        F.count_distinct("student_id").alias("students"),
        F.coalesce(F.sum("open_rows"), F.lit(0)).cast("bigint").alias("open_assignments"),
    )
