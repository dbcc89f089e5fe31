"""The payment-delay model is checked on held-out invoices."""

import datetime as dt

from pyspark.sql import functions as F

from receivables.operators import delay_model as dm


def test_payer_model_beats_a_single_median_on_held_out_rows(spark):
    # Invented history: payer 1 pays in about 10 days, payer 2 in about 50, payer 3 has paid two invoices.
    rows = [(i, 1, 8 + i % 5) for i in range(200)] + [(1000 + i, 2, 45 + i % 11) for i in range(200)] + [(5000, 3, 30), (5001, 3, 31)]
    data = spark.createDataFrame(rows, "invoice_key bigint, payer_id bigint, days_to_payment int")
    held = F.pmod(F.xxhash64("invoice_key"), F.lit(5)) == 0
    train, test = data.where(~held), data.where(held)
    model = dm.fit_delay_model(train)
    payer_mae = dm.mean_absolute_error(model, test).first()["mae_days"]
    single = dm.fit_delay_model(train.withColumn("payer_id", F.lit(0).cast("bigint")), prior_invoices=10**9)
    single_mae = dm.mean_absolute_error(single, test).first()["mae_days"]
    assert payer_mae < 5 < single_mae
    median = {r["payer_id"]: r["median_days"] for r in model.collect()}
    own = train.where("payer_id = 3").agg(F.median("days_to_payment")).first()[0]
    assert min(own, median[None]) <= median[3] <= max(own, median[None])


def test_predictions_cover_every_submitted_pending_invoice(spark, medium_tables):
    t = medium_tables
    preds = dm.payment_delay_model(t.invoices, t.payers, t.services)
    pending = dm.submitted_pending(t.invoices, t.payers, t.services)
    assert preds.count() == pending.count()
    row = preds.where(F.col("basis") == "payer").first()
    assert row["predicted_paid_on"] == row["submitted_date"] + dt.timedelta(days=row["predicted_days"])
    assert preds.where(F.col("late_bound_paid_on") < F.col("predicted_paid_on")).count() == 0


def test_held_out_accuracy_on_the_tables(spark, medium_tables):
    t = medium_tables
    delays = dm.training_delays(t.invoices, t.payers, t.services)
    held = F.pmod(F.xxhash64("invoice_key"), F.lit(5)) == 0
    train, test = delays.where(~held), delays.where(held)
    payer_mae = dm.mean_absolute_error(dm.fit_delay_model(train), test).first()["mae_days"]
    single = dm.fit_delay_model(train.withColumn("payer_id", F.lit(0).cast("bigint")), prior_invoices=10**9)
    single_mae = dm.mean_absolute_error(single, test).first()["mae_days"]
    assert payer_mae <= single_mae * 1.05
