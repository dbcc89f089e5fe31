"""Where every invoice of a weekly run ended up, so that no amount goes missing unseen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators.joins import broadcast_if_small


def invoice_reconciliation(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    collected_within_days: int = inv.COLLECTED_WITHIN_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
) -> DataFrame:
    """Invoices and amounts by outcome and status: the report they reached, or why they reached none.

    Each invoice has the first outcome that applies, tested in the order of the reports:
    unknown payer or service, then what its status and dates lead to. It counts once,
    so the counts add up to the number of invoices.
    """
    types = {c: inv.column_type(invoices, c) for c in ("issued_at", "submitted_on", "paid_on")}
    strict, lenient = D.strict_date("issued_at", types["issued_at"]), D.lenient_date("issued_at", types["issued_at"])
    sent, paid = (D.lenient_date(c, types[c]) for c in ("submitted_on", "paid_on"))
    days = D.calendar_days(sent, paid)

    def in_years(day):
        return day.isNotNull() if years is None else F.coalesce(D.in_years(day, years), F.lit(False))

    old = D.issue_age_days("issued_at", types["issued_at"], as_of) > int(overdue_after_days)
    pending = (
        F.when(D.is_blank("issued_at", types["issued_at"]), "no_issue_date")
        .when(strict.isNull(), "rejected_issue_date")
        .when(~in_years(strict), "pending_other_year")
        .when(old, "overdue")
        .otherwise("pending_recent")
    )
    collected = (
        F.when(~in_years(lenient) | days.isNull() | (days < 0), "collected_unreported")
        .when(days <= int(collected_within_days), "collected_on_time")
        .otherwise("collected_late")
    )
    by_status = (
        F.when(inv.pending_filter(pending_statuses), pending)
        .when(inv.collected_filter(collected_statuses), collected)
        .otherwise("other_status")
    )
    payer_side = broadcast_if_small(payers.select("payer_id", F.lit(True).alias("payer_known")))
    known = (
        invoices.select("invoice_key", "payer_id", "service_id", "status", "amount", by_status.alias("outcome")).distinct()
        .join(payer_side, "payer_id", "left")
        .join(services.select("service_id", F.lit(True).alias("service_known")), "service_id", "left")
    )
    outcome = (
        F.when(F.col("payer_known").isNull(), "unknown_payer")
        .when(F.col("service_known").isNull(), "unknown_service")
        .otherwise(F.col("outcome"))
    )
    return known.groupBy(outcome.alias("outcome"), "status").agg(
        F.count("*").alias("invoices"), F.sum("amount").cast("decimal(28,2)").alias("amount")
    )
