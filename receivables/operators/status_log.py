"""The backlog as the log of status changes recorded it, instead of today's statuses.

The log holds one row per status change (``invoice_key``, ``status``,
``changed_at``), in no order and with repeats. An invoice's recorded status at
a moment is that of its latest row up to then; of several rows with that very
time, one that is pending wins. Rows without a time are ignored.

Time and pending state travel in one number, :func:`status_mark`, whose maximum
per invoice answers both questions. Such a maximum combines map-side in fixed
memory, so an invoice that changes very often is no hot key, and rows may come
late or twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators.history import DAYS_PER_WEEK, RUN_TIME, first_week_above, week_range
from receivables.operators.joins import broadcast_if_small

EPOCH = "1970-01-01 00:00:00"


def microseconds(time: Column | str) -> Column:
    """A timestamp without time zone as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", D.as_of_literal(EPOCH), F.col(time) if isinstance(time, str) else time)


def status_mark(pending_statuses: Iterable[str] = X.PENDING_STATUSES) -> Column:
    """One number per log row that orders by time, and at equal times puts pending rows last."""
    pending = F.coalesce(X.is_pending("status", pending_statuses), F.lit(False))
    return microseconds("changed_at") * 2 + pending.cast("bigint")


def mark_is_pending(mark: Column | str) -> Column:
    return F.coalesce(F.pmod(F.col(mark) if isinstance(mark, str) else mark, F.lit(2)) == 1, F.lit(False))


def ageing_candidates(
    invoices: DataFrame, payers: DataFrame, services: DataFrame, as_of, *, years: Iterable[int] | None, keep: Iterable[str] = ()
) -> DataFrame:
    """One row per invoice that the ageing reports list whenever it is pending.

    These have a known payer and service and a strict issue date. Columns:
    ``invoice_key``, ``amount``, those in ``keep``, ``age_days`` at ``as_of``, and
    ``in_years``: whether the issue year is one of ``years``.
    """
    issued_type = inv.column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    known = (
        invoices.where(strict.isNotNull())
        .join(broadcast_if_small(payers.select("payer_id", "payer_name")), "payer_id", "inner")
        .join(services.select("service_id"), "service_id", "left_semi")
    )
    in_years = F.lit(True) if years is None else D.in_years(strict, years)
    return known.select(
        "invoice_key", "amount", *keep, D.issue_age_days("issued_at", issued_type, as_of).alias("age_days"), in_years.alias("in_years")
    ).distinct()


def _pending_weeks(log: DataFrame, start: _dt.datetime, n_weeks: int, pending_statuses) -> DataFrame:
    """Spans of weeks (``week`` to before ``until``) in which the log has an invoice pending.

    Only the last change before a week's run time counts, so the log shrinks to one
    mark per invoice and week of change before the changes are put in order.
    """
    late = microseconds("changed_at") - microseconds(D.as_of_literal(start))
    week = F.greatest(F.ceil(late / F.lit(DAYS_PER_WEEK * D.MICROSECONDS_PER_DAY)), F.lit(0)).cast("int")
    changes = (
        log.where(F.col("changed_at").isNotNull())
        .select("invoice_key", week.alias("week"), status_mark(pending_statuses).alias("mark"))
        .where(F.col("week") < n_weeks)
        .groupBy("invoice_key", "week")
        .agg(F.max("mark").alias("mark"))
    )
    following = F.lead("week", 1, n_weeks).over(Window.partitionBy("invoice_key").orderBy("week"))
    return changes.withColumn("until", following).where(mark_is_pending("mark")).select("invoice_key", "week", "until")


def overdue_backlog_as_recorded(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    status_log: DataFrame,
    first_monday,
    last_monday,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    run_time: _dt.time = RUN_TIME,
) -> DataFrame:
    """Pending and overdue invoices at 11:00 on every Monday of a range, by their recorded status.

    The log becomes spans of weeks during which an invoice was pending. Each span
    adds an entry in its first week and an exit in the week after its last, and a
    running sum over the weeks gives the backlog: no invoice is repeated per week.
    ``overdue_amount`` is NULL in a week without any overdue amount.
    """
    weeks, start, n_weeks = week_range(invoices.sparkSession, first_monday, last_monday, run_time)
    candidates = ageing_candidates(invoices, payers, services, start, years=years)
    overdue_from = F.when(F.col("in_years"), first_week_above(F.col("age_days"), overdue_after_days))
    spans = _pending_weeks(status_log, start, n_weeks, pending_statuses).join(
        candidates.select("invoice_key", "amount", overdue_from.alias("overdue_from")), "invoice_key"
    )
    overdue_week = F.greatest("week", "overdue_from")
    overdue = F.col("overdue_from").isNotNull() & (overdue_week < F.col("until"))

    def change(week: Column, pending: int, overdue: int) -> Column:
        return F.struct(week.cast("bigint").alias("week"), F.lit(pending).alias("pending"), F.lit(overdue).alias("overdue"))

    changes = F.concat(
        F.array(change(F.col("week"), 1, 0), change(F.col("until"), -1, 0)),
        F.when(overdue, F.array(change(overdue_week, 0, 1), change(F.col("until"), 0, -1))).otherwise(F.array()),
    )
    per_week = (
        spans.select("amount", F.inline(changes))
        .groupBy("week")
        .agg(
            F.sum("pending").alias("pending"),
            F.sum("overdue").alias("overdue"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("overdue"))).alias("valued"),
            F.sum(F.col("amount") * F.col("overdue")).alias("amount"),
        )
    )
    running = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        return F.sum(F.coalesce(name, F.lit(0))).over(running)

    return weeks.join(per_week, "week", "left").select(
        "as_of",
        total("pending").alias("pending_invoices"),
        total("overdue").alias("overdue_invoices"),
        F.when(total("valued") > 0, total("amount")).cast("decimal(28,2)").alias("overdue_amount"),
    )


def overdue_changes_between_runs(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    status_log: DataFrame,
    as_of,
    previous_as_of=None,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
) -> DataFrame:
    """Invoices that joined or left the overdue list since the previous run (a week earlier by default).

    ``change`` is 'left', 'aged' (already pending then, but too young) or
    'reopened' (not pending then). ``new_status`` says what an invoice that left
    became; of several statuses recorded at one time it is the smallest. Both states
    of an invoice come from one pass over the log.
    """
    now = D.to_datetime(as_of)
    before = D.to_datetime(previous_as_of) if previous_as_of is not None else now - _dt.timedelta(days=DAYS_PER_WEEK)
    if before > now:
        raise ValueError("the previous run is later than the current one")
    issued_type = inv.column_type(invoices, "issued_at")
    recorded = (
        status_log.where(F.col("changed_at") <= D.as_of_literal(now))
        .withColumn("mark", status_mark(pending_statuses))
        .groupBy("invoice_key")
        .agg(
            F.max("mark").alias("mark"),
            F.max(F.when(F.col("changed_at") <= D.as_of_literal(before), F.col("mark"))).alias("mark_before"),
            F.min(F.struct(-microseconds("changed_at"), F.col("status").isNull(), "status")).alias("latest"),
        )
        .where(mark_is_pending("mark") | mark_is_pending("mark_before"))
    )
    kept = invoices.withColumn("age_before", D.issue_age_days("issued_at", issued_type, before))
    candidates = ageing_candidates(
        kept, payers, services, now, years=years, keep=("invoice_no", "payer_id", "age_before")
    ).where(F.col("in_years") & (F.col("age_days") > int(overdue_after_days)))
    pending, pending_before = mark_is_pending("mark"), mark_is_pending("mark_before")
    listed_before = pending_before & (F.col("age_before") > int(overdue_after_days))
    change = F.when(~pending, F.lit("left")).when(pending_before, F.lit("aged")).otherwise(F.lit("reopened"))
    return candidates.join(recorded, "invoice_key").where(pending != listed_before).select(
        "invoice_key", "invoice_no", "payer_id", "amount", change.alias("change"),
        F.when(~pending, F.col("latest.status")).alias("new_status"),
    )


# What an invoice is at one moment, from the strongest of the rows recorded for it.
OTHER_STATE, COLLECTED_STATE, PENDING_STATE = range(3)


def receivables_rollforward(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    status_log: DataFrame,
    first_month,
    last_month,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
) -> DataFrame:
    """Each payer's pending balance month by month: opening, added, collected, gone otherwise and closing.

    An invoice matters only in the months in which its status changed. Those changes are
    summed per payer and month, and a running sum over a payer's months gives the
    balances, so no invoice is repeated for the months in which it just stays open.
    Opening plus added equals collected plus other plus closing.
    """
    first, last = (D.to_datetime(m).date().replace(day=1) for m in (first_month, last_month))
    n_months = (last.year - first.year) * 12 + last.month - first.month + 1
    if n_months < 1:
        raise ValueError("the last month is before the first")
    day = F.col("changed_at").cast("date")
    within = F.col("changed_at") > F.trunc(day, "month").cast("timestamp_ntz")
    # The month's end at which a change is first seen, counted from the start of the first month.
    end = (F.year(day) - first.year) * 12 + F.month(day) - first.month + within.cast("int")
    pending, collected = (
        F.coalesce(X.matches_any("status", words), F.lit(False)) for words in (pending_statuses, collected_statuses)
    )
    state = F.when(pending, PENDING_STATE).when(collected, COLLECTED_STATE).otherwise(OTHER_STATE)
    changes = (
        status_log.where(F.col("changed_at").isNotNull())
        .select("invoice_key", F.greatest(end, F.lit(0)).alias("end"), (microseconds("changed_at") * 4 + state).alias("mark"), pending.alias("pending"))
        .where(F.col("end") <= n_months)
        .groupBy("invoice_key", "end")
        .agg(F.pmod(F.max("mark"), F.lit(4)).alias("state"), F.max("pending").alias("was_pending"))
    )
    before = F.coalesce(F.lag("state").over(Window.partitionBy("invoice_key").orderBy("end")) == PENDING_STATE, F.lit(False))
    known = (
        invoices.select("invoice_key", "payer_id", "service_id", F.coalesce("amount", F.lit(0)).alias("amount")).distinct()
        .join(broadcast_if_small(payers.select("payer_id")), "payer_id", "left_semi")
        .join(services.select("service_id"), "service_id", "left_semi")
    )
    moved = changes.withColumn("before", before).join(known, "invoice_key")
    open_now, in_month = F.col("state") == PENDING_STATE, F.col("end") > 0
    parts = {
        "balance": open_now.cast("int") - F.col("before").cast("int"),
        "added": (in_month & ~F.col("before") & F.col("was_pending")).cast("int"),
        "collected": (in_month & (F.col("before") | F.col("was_pending")) & (F.col("state") == COLLECTED_STATE)).cast("int"),
        "other": (in_month & (F.col("before") | F.col("was_pending")) & (F.col("state") == OTHER_STATE)).cast("int"),
    }
    per_end = moved.groupBy("payer_id", "end").agg(
        *[F.sum(part).alias(f"{name}_invoices") for name, part in parts.items()],
        *[F.sum(part * F.col("amount")).alias(f"{name}_amount") for name, part in parts.items()],
    )
    ends = per_end.select("payer_id").distinct().select("payer_id", F.explode(F.sequence(F.lit(0), F.lit(n_months))).alias("end"))
    of_payer = Window.partitionBy("payer_id").orderBy("end")
    out = ends.join(per_end, ["payer_id", "end"], "left").fillna(0)
    for kind in ("invoices", "amount"):
        closing = F.sum(f"balance_{kind}").over(of_payer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(f"closing_{kind}", closing).withColumn(f"opening_{kind}", F.lag(f"closing_{kind}").over(of_payer))
    columns = [
        F.col(f"{part}_{kind}").cast(to).alias(f"{part}_{kind}")
        for part in ("opening", "added", "collected", "other", "closing")
        for kind, to in (("invoices", "bigint"), ("amount", "decimal(28,2)"))
    ]
    month = F.add_months(F.lit(first), F.col("end") - 1).alias("month")
    return out.where("end > 0 AND opening_invoices + added_invoices > 0").select("payer_id", month, *columns)


# Status words told apart in the flow; the first one wins where several are recorded at one time.
FLOW_STATUSES = ("PENDIENTE", "ANULADA", "COBRADA PARCIAL", "COBRADA TOTAL", "EN PROCESO", "RECHAZADA")
OTHER_STATUS = "other"


def status_flow(status_log: DataFrame, as_of, *, statuses: Iterable[str] = FLOW_STATUSES) -> DataFrame:
    """How long invoices stay in each status and which one follows.

    A stay is a run of changes to one status, from its first change to the first of
    the next stay, or to ``as_of``. Of several statuses recorded at one time the one
    listed first in ``statuses`` counts.
    """
    words = [*statuses, OTHER_STATUS]
    number = F.lit(len(words) - 1)
    for i, word in reversed(list(enumerate(words[:-1]))):
        number = F.when(X.matches_any("status", [word]), i).otherwise(number)
    changes = (
        status_log.where(F.col("changed_at") <= D.as_of_literal(as_of))
        .groupBy("invoice_key", "changed_at")
        .agg(F.min(number).alias("number"))
    )
    in_order = Window.partitionBy("invoice_key").orderBy("changed_at")
    starts = changes.withColumn("before", F.lag("number").over(in_order)).where(~F.col("number").eqNullSafe(F.col("before")))
    end = F.coalesce(F.lead("changed_at").over(in_order), D.as_of_literal(as_of))
    days = (microseconds(end) - microseconds("changed_at")) / F.lit(D.MICROSECONDS_PER_DAY)
    stays = starts.select("number", F.lead("number").over(in_order).alias("following"), days.alias("days"))
    named = F.array(*map(F.lit, words))
    return stays.groupBy("number", "following").agg(
        F.count("*").alias("stays"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days")
    ).select(F.get(named, F.col("number")).alias("status"), F.get(named, F.col("following")).alias("next_status"), "stays", "avg_days", "max_days")
