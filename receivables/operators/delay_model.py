"""Payment-delay model: how long each payer takes to pay after submission.

The model is a per-payer quantile estimate learned from collected invoices:
the median delay predicts the payment date of a submitted pending invoice,
the 90th percentile gives a late bound. Each payer's quantiles are blended with
those over all payers, and count the more the more invoices it has paid. Learning is one
partial aggregation of mergeable quantile sketches, so it scales with the
number of invoices, and prediction is a join of pending invoices to a
payer-sized table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators import rollups as R
from receivables.operators.joins import broadcast_if_small
from receivables.session import checkpoint_root

# How many of a payer's own invoices weigh as much as the quantiles over all payers.
PRIOR_INVOICES = 5


def fit_delay_model(
    training: DataFrame,
    *,
    prior_invoices: int = PRIOR_INVOICES,
    accuracy: int = R.PERCENTILE_ACCURACY,
) -> DataFrame:
    """Learn per-payer delay quantiles from rows of (payer_id, days_to_payment).

    Returns one row per payer seen in training plus one row with a NULL
    payer_id holding the quantiles over all payers, the fallback.
    """
    q = F.percentile_approx("days_to_payment", [0.5, 0.9], accuracy)
    per_payer = training.groupBy("payer_id").agg(F.count(F.lit(1)).alias("training_invoices"), q.alias("q"))
    overall = training.agg(F.count(F.lit(1)).alias("training_invoices"), q.alias("q")).select(
        F.lit(None).cast("bigint").alias("payer_id"), "training_invoices", "q"
    )
    usual = overall.first()["q"] or [None, None]
    share = F.col("training_invoices") / (F.col("training_invoices") + F.lit(int(prior_invoices)))
    blended = F.array(*(F.round(F.col("q")[i] * share + F.lit(usual[i]) * (1 - share)) for i in range(2)))
    return (
        per_payer.withColumn("q", blended)
        .unionByName(overall.withColumn("q", F.col("q").cast("array<double>")))
        .select(
            "payer_id",
            "training_invoices",
            F.col("q")[0].cast("int").alias("median_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


def predict_payment_dates(model: DataFrame, pending: DataFrame) -> DataFrame:
    """Predict payment dates for rows of (payer_id, submitted_date, ...); other columns pass through.

    The model has one row per payer, so it is broadcast behind a size check;
    the single fallback row is read once and applied as literals.
    """
    fallback = model.where(F.col("payer_id").isNull()).first()
    all_invoices = fallback["training_invoices"] if fallback else 0
    all_median = fallback["median_days"] if fallback else None
    all_p90 = fallback["p90_days"] if fallback else None
    own = broadcast_if_small(
        model.where(F.col("payer_id").isNotNull()).select(
            "payer_id",
            F.col("training_invoices").alias("payer_invoices"),
            F.col("median_days").alias("payer_median"),
            F.col("p90_days").alias("payer_p90"),
        )
    )
    joined = pending.join(own, "payer_id", "left")
    use_own = F.col("payer_median").isNotNull()
    median = F.when(use_own, F.col("payer_median")).otherwise(F.lit(all_median).cast("int"))
    p90 = F.when(use_own, F.col("payer_p90")).otherwise(F.lit(all_p90).cast("int"))
    passed = [c for c in pending.columns]
    return joined.select(
        *passed,
        median.alias("predicted_days"),
        F.date_add("submitted_date", median).alias("predicted_paid_on"),
        F.date_add("submitted_date", p90).alias("late_bound_paid_on"),
        F.when(use_own, F.lit("payer")).otherwise(F.lit("all_payers")).alias("basis"),
        F.when(use_own, F.col("payer_invoices")).otherwise(F.lit(all_invoices)).cast("bigint").alias("training_invoices"),
    )


def training_delays(invoices, payers, services, *, collected_statuses=X.COLLECTED_STATUSES) -> DataFrame:
    """Collected invoices, each once, with a known payer and service and a delay of 0 or more days."""
    return R.collected_delays_by_key(invoices, payers, services, collected_statuses=collected_statuses).select(
        "invoice_key", "payer_id", "days_to_payment"
    )


def submitted_pending(invoices, payers, services, *, pending_statuses=X.PENDING_STATUSES) -> DataFrame:
    """Pending invoices, each once, with a known payer and service and a readable submission date."""
    sent = D.lenient_date("submitted_on", inv.column_type(invoices, "submitted_on"))
    rows = R._known_invoices(invoices, payers, services, inv.pending_filter(pending_statuses) & sent.isNotNull())
    return rows.select("invoice_key", "payer_id", sent.alias("submitted_date")).distinct()


def payment_delay_model(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
    prior_invoices: int = PRIOR_INVOICES,
) -> DataFrame:
    """Learn delays from collected invoices and predict payment of submitted pending ones."""
    checkpoint_root(invoices.sparkSession)
    model = fit_delay_model(
        training_delays(invoices, payers, services, collected_statuses=collected_statuses),
        prior_invoices=prior_invoices,
    ).checkpoint()
    return predict_payment_dates(model, submitted_pending(invoices, payers, services, pending_statuses=pending_statuses))


def mean_absolute_error(model: DataFrame, held_out: DataFrame) -> DataFrame:
    """Mean absolute error in days of the model's median on held-out (payer_id, days_to_payment) rows."""
    probe = held_out.select("payer_id", "days_to_payment", F.lit(None).cast("date").alias("submitted_date"))
    return predict_payment_dates(model, probe).agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("days_to_payment"))).alias("mae_days"),
        F.count(F.lit(1)).alias("rows"),
    )
