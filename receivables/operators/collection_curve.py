"""How long invoices stay unpaid, open ones included, and the cash to expect from them.

Delays of collected invoices alone make a slow payer look fast, since its late
payments have not happened yet. The Kaplan-Meier estimate also counts each open
invoice as unpaid for as long as it has been open.

Invoices are counted per payer and day before anything is put in order, so the
windows see at most one row per payer and day, however many invoices a payer has.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators.joins import broadcast_if_small

FORECAST_WEEKS = 13
DAYS_PER_WEEK = 7


def invoices_by_duration(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
) -> DataFrame:
    """Per payer and number of days since submission: ``paid`` and ``open`` invoices, and the ``amount`` open.

    A collected invoice lasts until its payment, a pending one until ``as_of``.
    Invoices paid before or submitted after that are left out; each counts once.
    """
    sent = D.lenient_date("submitted_on", inv.column_type(invoices, "submitted_on"))
    paid = D.lenient_date("paid_on", inv.column_type(invoices, "paid_on"))
    is_open = F.coalesce(inv.pending_filter(pending_statuses), F.lit(False))
    end = F.when(is_open, F.lit(D.to_datetime(as_of).date())).otherwise(paid)
    known = (
        invoices.where(is_open | inv.collected_filter(collected_statuses))
        .withColumn("day", D.calendar_days(sent, end))
        .where("day >= 0")
        .join(broadcast_if_small(payers.select("payer_id")), "payer_id", "left_semi")
        .join(services.select("service_id"), "service_id", "left_semi")
    )
    once = known.select("invoice_key", "payer_id", "day", "amount", is_open.alias("is_open")).distinct()
    return once.groupBy("payer_id", "day").agg(
        F.count_if(~F.col("is_open")).alias("paid"),
        F.count_if("is_open").alias("open"),
        F.coalesce(F.sum(F.when(F.col("is_open"), F.col("amount"))), F.lit(0)).alias("amount"),
    )


def unpaid_curve(durations: DataFrame) -> DataFrame:
    """The share of each payer's invoices still unpaid after each day with a payment (Kaplan-Meier)."""
    from_day = Window.partitionBy("payer_id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    to_day = Window.partitionBy("payer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = durations.withColumn("at_risk", F.sum(F.col("paid") + F.col("open")).over(from_day))
    still_unpaid = (F.col("at_risk") - F.col("paid")) / F.col("at_risk")
    return (
        at_risk.withColumn("unpaid_share", F.product(still_unpaid).over(to_day))
        .where("paid > 0")
        .select("payer_id", F.col("day").cast("int").alias("day"), "at_risk", "paid", "unpaid_share")
    )


def payer_unpaid_curve(invoices: DataFrame, payers: DataFrame, services: DataFrame, as_of, **statuses) -> DataFrame:
    """Share of each payer's invoices still unpaid by days since submission, with open invoices counted in."""
    return unpaid_curve(invoices_by_duration(invoices, payers, services, as_of, **statuses))


def collections_forecast_weekly(
    invoices: DataFrame, payers: DataFrame, services: DataFrame, as_of, *, weeks: int = FORECAST_WEEKS, **statuses
) -> DataFrame:
    """Invoices and cash to expect from each payer in each of the coming ``weeks``.

    An open invoice's chance to be paid in a week is the fall of its payer's unpaid
    curve over that week, given that it is still unpaid today. Open invoices of one
    payer and age share their chances, so the curve is looked up once per age and
    week: both go into one column of days, and the last known share is carried on.
    """
    durations = invoices_by_duration(invoices, payers, services, as_of, **statuses)
    curve = unpaid_curve(durations).select(
        "payer_id", "day", "unpaid_share", *[F.lit(None).cast("bigint").alias(c) for c in ("age", "week", "open")],
        F.lit(None).cast("decimal(28,2)").alias("amount"),
    )
    week = F.explode(F.sequence(F.lit(0), F.lit(int(weeks)))).alias("week")
    looked_up = durations.where("open > 0").select("payer_id", "day", "open", "amount", week).select(
        "payer_id", (F.col("day") + F.col("week") * DAYS_PER_WEEK).alias("day"), F.lit(None).cast("double").alias("unpaid_share"),
        F.col("day").cast("bigint").alias("age"), F.col("week").cast("bigint").alias("week"), "open", "amount",
    )
    # A payment on the very day counts, so the curve's own rows come first.
    so_far = Window.partitionBy("payer_id").orderBy("day", F.col("age").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.coalesce(F.last("unpaid_share", ignorenulls=True).over(so_far), F.lit(1.0))
    one_age = Window.partitionBy("payer_id", "age").orderBy("week")
    fall = F.lag("share").over(one_age) - F.col("share")
    chances = (
        curve.unionByName(looked_up)
        .withColumn("share", share)
        .where("age IS NOT NULL")
        .withColumn("chance", fall / F.first("share").over(one_age))
        .where("week > 0")
    )
    return chances.groupBy("payer_id", F.col("week").cast("int").alias("week")).agg(
        F.sum("open").alias("open_invoices"),
        F.sum(F.col("open") * F.col("chance")).alias("expected_invoices"),
        F.sum(F.col("amount").cast("double") * F.col("chance")).alias("expected_amount"),
    )
