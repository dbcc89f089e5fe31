"""Per-payer and per-student rollups of the invoice and staffing reports.

A rollup counts invoices, not report rows: tags only repeat an invoice, so
the tag join is skipped, and repeated invoice rows are collapsed with one
aggregation by ``invoice_key`` before the rollup. The rollup itself is a
partial (map-side) aggregation, so a payer holding a large share of the
invoices is combined in every map task rather than in one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators import staffing as stf
from receivables.operators.joins import broadcast_if_small

# Accuracy of the approximate percentile sketches: rank error about n / 10,000.
PERCENTILE_ACCURACY = 10_000


def _known_invoices(invoices: DataFrame, payers: DataFrame, services: DataFrame, where) -> DataFrame:
    """Invoice rows passing ``where`` with a known payer (and its name) and a known service."""
    payer_side = broadcast_if_small(payers.select("payer_id", "payer_name"))
    return (
        invoices.where(where)
        .join(payer_side, "payer_id", "inner")
        .join(services.select("service_id"), "service_id", "left_semi")
    )


def _one_row_per_invoice(rows: DataFrame, values: dict) -> DataFrame:
    """Collapse repeated rows of an invoice.

    Rows with one invoice_key are copies, so the key and its values are made
    distinct together: a hash aggregation on fixed keys, combined map-side,
    with no per-group string buffers.
    """
    return rows.select("invoice_key", *[expr.alias(name) for name, expr in values.items()]).distinct()


def pending_invoices_by_key(invoices, payers, services, as_of, *, years, overdue_after_days, pending_statuses):
    """One row per pending invoice: payer, amount, age and whether it is overdue."""
    issued_type = inv.column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    age = D.issue_age_days("issued_at", issued_type, as_of)
    overdue = age > F.lit(int(overdue_after_days))
    if years is not None:
        overdue = overdue & D.in_years(strict, years)
    rows = _known_invoices(invoices, payers, services, inv.pending_filter(pending_statuses) & strict.isNotNull())
    return _one_row_per_invoice(
        rows,
        {
            "payer_id": F.col("payer_id"),
            "payer_name": F.col("payer_name"),
            "amount": F.col("amount"),
            "age_days": age,
            "is_overdue": overdue,
        },
    )


def overdue_by_payer(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
) -> DataFrame:
    """Pending and overdue invoice counts and exact amounts per payer, each invoice once."""
    per_invoice = pending_invoices_by_key(
        invoices, payers, services, as_of,
        years=years, overdue_after_days=overdue_after_days, pending_statuses=pending_statuses,
    )
    overdue_amount = F.when(F.col("is_overdue"), F.col("amount"))
    return per_invoice.groupBy("payer_id", "payer_name").agg(
        F.count(F.lit(1)).alias("pending_invoices"),
        F.sum("amount").cast("decimal(28,2)").alias("pending_amount"),
        F.count_if(F.col("is_overdue")).alias("overdue_invoices"),
        F.sum(overdue_amount).cast("decimal(28,2)").alias("overdue_amount"),
        F.max("age_days").alias("max_age_days"),
    )


def age_quantiles_by_payer(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate median and 90th percentile age of each payer's pending invoices.

    ``percentile_approx`` keeps a mergeable quantile sketch per payer and
    returns values that occur in the data.
    """
    per_invoice = pending_invoices_by_key(
        invoices, payers, services, as_of,
        years=None, overdue_after_days=inv.OVERDUE_AFTER_DAYS, pending_statuses=pending_statuses,
    )
    q = F.percentile_approx("age_days", [0.5, 0.9], accuracy)
    return per_invoice.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("q")
    ).select(
        "payer_id",
        "invoices",
        F.col("q")[0].cast("bigint").alias("p50_age_days"),
        F.col("q")[1].cast("bigint").alias("p90_age_days"),
    )


def collected_delays_by_key(invoices, payers, services, *, collected_statuses) -> DataFrame:
    """One row per collected invoice paid on or after submission, with its delay in days."""
    sent = D.lenient_date("submitted_on", inv.column_type(invoices, "submitted_on"))
    paid = D.lenient_date("paid_on", inv.column_type(invoices, "paid_on"))
    days = D.calendar_days(sent, paid)
    rows = _known_invoices(invoices, payers, services, inv.collected_filter(collected_statuses) & (days >= 0))
    return _one_row_per_invoice(
        rows,
        {"payer_id": F.col("payer_id"), "payer_name": F.col("payer_name"), "days_to_payment": days},
    )


def collection_delay_by_payer(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    collected_within_days: int = inv.COLLECTED_WITHIN_DAYS,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
) -> DataFrame:
    """How fast each payer pays after submission, over its collected invoices, each once."""
    per_invoice = collected_delays_by_key(invoices, payers, services, collected_statuses=collected_statuses)
    return per_invoice.groupBy("payer_id", "payer_name").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("days_to_payment") <= int(collected_within_days)).alias("within_window"),
        F.avg("days_to_payment").alias("avg_days"),
        F.max("days_to_payment").alias("max_days"),
    )


def payment_delay_quantiles(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate median and 90th percentile payment delay per payer."""
    per_invoice = collected_delays_by_key(invoices, payers, services, collected_statuses=collected_statuses)
    q = F.percentile_approx("days_to_payment", [0.5, 0.9], accuracy)
    return per_invoice.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("q")
    ).select(
        "payer_id",
        "invoices",
        F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


def distinct_students_pending_approx(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
) -> DataFrame:
    """Pending report rows per payer and their distinct students, both exact.

    A report row is an invoice row times its tag rows (at least one), so the
    tags are counted per invoice and joined as one row per key instead of
    being fanned out; the fan-out does not change which students appear.
    """
    issued_type = inv.column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    rows = (
        invoices.where(inv.pending_filter(pending_statuses) & strict.isNotNull())
        .select("invoice_key", "payer_id", "service_id")
        .join(broadcast_if_small(payers.select("payer_id")), "payer_id", "left_semi")
        .join(services.select("service_id", "student_id"), "service_id", "inner")
    )
    tag_rows = invoice_tags.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("tag_rows"))
    fanned = rows.join(tag_rows, "invoice_key", "left").select(
        "payer_id", "student_id", F.greatest(F.coalesce("tag_rows", F.lit(0)), F.lit(1)).alias("report_rows")
    )
    return fanned.groupBy("payer_id").agg(
        F.sum("report_rows").cast("bigint").alias("exact_rows"),
        F.count_distinct("student_id").alias("students"),
    )


def overdue_tag_lists(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
) -> DataFrame:
    """One row per overdue invoice with its distinct tags, sorted by code point.

    Tag pairs are made distinct before they are joined, so a repeated tag row
    never grows a list; invoices without tags get an empty list.
    """
    issued_type = inv.column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    age = D.issue_age_days("issued_at", issued_type, as_of)
    test = inv.pending_filter(pending_statuses) & strict.isNotNull() & (age > F.lit(int(overdue_after_days)))
    if years is not None:
        test = test & D.in_years(strict, years)
    rows = _known_invoices(invoices, payers, services, test)
    per_invoice = _one_row_per_invoice(rows, {"invoice_no": F.col("invoice_no"), "age_days": age})
    tag_pairs = invoice_tags.where(F.col("tag").isNotNull()).select("invoice_key", "tag").distinct()
    # The join leaves the rows hash-partitioned by invoice_key, so the list
    # aggregation needs no further shuffle; collect_list skips the NULL tag
    # of an untagged invoice, which leaves its list empty.
    joined = per_invoice.join(tag_pairs, "invoice_key", "left")
    return joined.groupBy("invoice_key", "invoice_no", "age_days").agg(
        F.array_sort(F.collect_list("tag")).alias("tags"),
    )


def students_overdue_and_unstaffed(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    assignments: DataFrame,
    as_of,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    unstaffed_after_days: int = stf.UNSTAFFED_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
) -> DataFrame:
    """Students with both overdue invoices and a service left without an assistant."""
    issued_type = inv.column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    age = D.issue_age_days("issued_at", issued_type, as_of)
    test = inv.pending_filter(pending_statuses) & strict.isNotNull() & (age > F.lit(int(overdue_after_days)))
    if years is not None:
        test = test & D.in_years(strict, years)
    payer_keys = broadcast_if_small(payers.select("payer_id"))
    overdue_keys = (
        invoices.where(test)
        .select("invoice_key", "payer_id", "service_id")
        .join(payer_keys, "payer_id", "left_semi")
        .join(services.select("service_id", "student_id"), "service_id", "inner")
        .where(F.col("student_id").isNotNull())
        .select("student_id", "invoice_key")
        .distinct()
    )
    overdue_per_student = overdue_keys.groupBy("student_id").agg(F.count(F.lit(1)).alias("overdue_invoices"))
    unstaffed_per_student = (
        stf.last_assignment(services, assignments, as_of)
        .where(F.col("gap_days") > F.lit(int(unstaffed_after_days)))
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("unstaffed_services"))
    )
    return overdue_per_student.join(unstaffed_per_student, "student_id", "inner").select(
        "student_id", "overdue_invoices", "unstaffed_services"
    )


# Upper ends (inclusive, in days) of the ageing buckets; older invoices fall in the last one.
AGEING_BUCKETS = (("0_30", 30), ("31_60", 60), ("61_90", 90))
OLDEST_BUCKET = "over_90"


def ageing_buckets_by_payer(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
) -> DataFrame:
    """Pending invoices and exact amounts per payer in the standard ageing buckets.

    Each invoice counts once, in the bucket of its age at ``as_of``; an issue
    date after ``as_of`` (a negative age) counts in the first bucket. NULL
    amounts count as invoices but add nothing to the amounts.
    """
    per_invoice = pending_invoices_by_key(
        invoices, payers, services, as_of,
        years=None, overdue_after_days=inv.OVERDUE_AFTER_DAYS, pending_statuses=pending_statuses,
    )
    age = F.col("age_days")
    aggs = []
    lower = None
    for name, upper in AGEING_BUCKETS:
        in_bucket = (age <= upper) if lower is None else ((age > lower) & (age <= upper))
        aggs += [
            F.count_if(in_bucket).alias(f"invoices_{name}"),
            F.sum(F.when(in_bucket, F.col("amount"))).cast("decimal(28,2)").alias(f"amount_{name}"),
        ]
        lower = upper
    oldest = age > lower
    aggs += [
        F.count_if(oldest).alias(f"invoices_{OLDEST_BUCKET}"),
        F.sum(F.when(oldest, F.col("amount"))).cast("decimal(28,2)").alias(f"amount_{OLDEST_BUCKET}"),
        F.count(F.lit(1)).alias("pending_invoices"),
        F.sum("amount").cast("decimal(28,2)").alias("pending_amount"),
    ]
    return per_invoice.groupBy("payer_id", "payer_name").agg(*aggs)


def collection_rate_by_issue_month(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    collected_within_days: int = inv.COLLECTED_WITHIN_DAYS,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
) -> DataFrame:
    """Per payer and issue month: invoices issued, collected, and collected within the window.

    Invoices count once, with a known payer and service and a lenient issue
    date; the month is that date's first day. An invoice is collected when its
    status is a collected one, and on time when its lenient payment date also
    lies 0 to ``collected_within_days`` days after its lenient submission date.
    """
    types = {c: inv.column_type(invoices, c) for c in ("issued_at", "submitted_on", "paid_on")}
    issued = D.lenient_date("issued_at", types["issued_at"])
    sent = D.lenient_date("submitted_on", types["submitted_on"])
    paid = D.lenient_date("paid_on", types["paid_on"])
    window = int(collected_within_days)
    collected = F.coalesce(inv.collected_filter(collected_statuses), F.lit(False))
    on_time = collected & F.coalesce(paid.between(sent, F.date_add(sent, window)), F.lit(False))
    rows = _known_invoices(invoices, payers, services, issued.isNotNull())
    per_invoice = _one_row_per_invoice(
        rows,
        {
            "payer_id": F.col("payer_id"),
            "payer_name": F.col("payer_name"),
            "issue_month": F.trunc(issued, "month"),
            "amount": F.col("amount"),
            "is_collected": collected,
            "on_time": on_time,
        },
    )
    return (
        per_invoice.groupBy("payer_id", "payer_name", "issue_month")
        .agg(
            F.count(F.lit(1)).alias("issued_invoices"),
            F.sum("amount").cast("decimal(28,2)").alias("issued_amount"),
            F.count_if(F.col("is_collected")).alias("collected_invoices"),
            F.count_if(F.col("on_time")).alias("collected_on_time"),
        )
        .select(
            "payer_id", "payer_name", "issue_month", "issued_invoices", "issued_amount",
            "collected_invoices", "collected_on_time",
            (F.col("collected_on_time") / F.col("issued_invoices")).alias("on_time_share"),
        )
    )
