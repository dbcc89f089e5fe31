"""Which months each service was billed for, and what is missing or claimed twice."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.functions import text as X
from receivables.operators import staffing as stf

# A billed month as text: two digits from 01 to 12, a slash, and a year other than 0000.
MONTH_PATTERN = r"\A(0[1-9]|1[0-2])/(?!0000)[0-9]{4}\z"
CANCELLED_STATUSES = ("ANULADA",)


def billed_months(invoices: DataFrame, *keep: str, cancelled_statuses: Iterable[str] = CANCELLED_STATUSES) -> DataFrame:
    """``service_id``, the first day of the billed ``month`` and the columns in ``keep`` of each live invoice row.

    Rows whose period is no month and cancelled invoices are left out; an invoice without a status is live.
    """
    live = ~F.coalesce(X.matches_any("status", cancelled_statuses), F.lit(False))
    month = F.make_date(F.substring("period", 4, 4).cast("int"), F.substring("period", 1, 2).cast("int"), F.lit(1))
    return invoices.where(F.col("period").rlike(MONTH_PATTERN) & live).select("service_id", month.alias("month"), *keep)


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def unbilled_service_months(
    invoices: DataFrame, services: DataFrame, *, cancelled_statuses: Iterable[str] = CANCELLED_STATUSES
) -> DataFrame:
    """Runs of months in which a service was not billed although it was billed before and after.

    Months are made distinct per service first, so a service that bills very often
    brings no more rows into the window than it has months.
    """
    months = billed_months(invoices, cancelled_statuses=cancelled_statuses).distinct()
    before = F.lag("month").over(Window.partitionBy("service_id").orderBy("month"))
    gaps = (
        months.withColumn("before", before)
        .withColumn("months", (_month_number("month") - _month_number("before") - 1).cast("int"))
        .where("months > 0")
    )
    return gaps.join(services.select("service_id", "student_id"), "service_id").select(
        "service_id", "student_id",
        F.add_months("before", 1).alias("first_month"), F.add_months("month", -1).alias("last_month"), "months",
    )


def double_billed_months(invoices: DataFrame, *, cancelled_statuses: Iterable[str] = CANCELLED_STATUSES) -> DataFrame:
    """Service months claimed more than once: live invoices of one amount that no credit note takes back.

    A credit note is an invoice of exactly the negative amount for the same service
    and month. ``excess_amount`` is what was claimed beyond the first invoice, and
    ``invoice_keys`` lists the invoices without the credit notes.
    """
    billed = billed_months(invoices, "invoice_key", "amount", cancelled_statuses=cancelled_statuses)
    once = billed.where("service_id IS NOT NULL AND amount != 0").distinct()
    claimed = F.col("amount") > 0
    groups = once.groupBy("service_id", "month", F.abs("amount").cast("decimal(18,2)").alias("claimed_amount")).agg(
        F.count_if(claimed).alias("invoices"),
        F.count_if(~claimed).alias("credit_notes"),
        F.array_sort(F.collect_list(F.when(claimed, F.col("invoice_key")))).alias("invoice_keys"),
    )
    excess = F.col("invoices") - F.col("credit_notes") - 1
    return groups.where(excess > 0).select(
        "service_id", "month", F.col("claimed_amount").alias("amount"), "invoices", "credit_notes",
        (F.col("claimed_amount") * excess).cast("decimal(28,2)").alias("excess_amount"), "invoice_keys",
    )


def billed_without_assistant(
    invoices: DataFrame,
    services: DataFrame,
    assignments: DataFrame,
    *,
    excluded_service_types: Iterable[str] = stf.EXCLUDED_SERVICE_TYPES,
    excluded_student_ids: Iterable[int] = stf.EXCLUDED_STUDENT_IDS,
    cancelled_statuses: Iterable[str] = CANCELLED_STATUSES,
) -> DataFrame:
    """Invoices for months in which the service had no assistant on any day.

    Periods with an assistant do not overlap, so only the last one that starts by the
    end of a month can reach into it. Billed months and periods are put in one order
    per service to find it; the invoices join afterwards, so they add no rows there.
    """
    staffed = services.where(
        ~X.matches_any("service_type", excluded_service_types) & ~F.col("student_id").isin(*excluded_student_ids)
    ).select("service_id")
    billed = billed_months(invoices, "invoice_key", "invoice_no", "payer_id", "amount", cancelled_statuses=cancelled_statuses)
    months = billed.select("service_id", "month").distinct().join(staffed, "service_id", "left_semi")
    periods = stf.staffing_coverage_intervals(assignments, services).select(
        "service_id", F.col("covered_from").alias("day"), F.lit(None).cast("date").alias("month"),
        F.coalesce("covered_to", F.lit(stf.OPEN_END).cast("date")).alias("covered_to"),
    )
    in_order = months.select("service_id", F.last_day("month").alias("day"), "month", F.lit(None).cast("date").alias("covered_to")).unionByName(periods)
    so_far = Window.partitionBy("service_id").orderBy("day", F.col("month").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    uncovered = in_order.withColumn("last_covered_on", F.last("covered_to", ignorenulls=True).over(so_far)).where(
        F.col("month").isNotNull() & (F.col("last_covered_on").isNull() | (F.col("last_covered_on") < F.col("month")))
    )
    return billed.distinct().join(uncovered.select("service_id", "month", "last_covered_on"), ["service_id", "month"]).select(
        "invoice_key", "invoice_no", "payer_id", "service_id", "amount", "month", "last_covered_on"
    )
