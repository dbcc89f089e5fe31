"""Invoice reports: enrichment, overdue, pending ageing, collections and rejects.

Every report starts from the same enriched rows: an invoice joined to a known
payer and a known service, once per tag row (or once with a NULL tag). The
reports differ only in their row tests and column choice, so each is a filter
and a projection over :func:`enrich_invoices`. Catalyst pushes the invoice-side
tests below the joins, so only the matching invoices are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators.joins import broadcast_if_small
from receivables.schemas import (
    COLLECTED_COLUMNS,
    INVOICE_COLUMNS,
    LATE_COLUMNS,
    OVERDUE_COLUMNS,
    PENDING_COLUMNS,
    REJECTED_COLUMNS,
)

DEFAULT_YEARS = (2025, 2026)
OVERDUE_AFTER_DAYS = 45
COLLECTED_WITHIN_DAYS = 60

ENRICHED_COLUMNS = INVOICE_COLUMNS + ["payer_name", "student_id", "first_name", "last_name", "tag"]


def enrich_invoices(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    where: Column | None = None,
) -> DataFrame:
    """Invoices with payer name, student and tags, as every invoice report sees them.

    Inner joins to payers and services drop NULL or unknown keys; the left
    join to tags gives one row per tag row, or one row with a NULL tag.
    ``where`` is an optional test on invoice columns, applied before any join.

    Payers are few and broadcast behind a size check. Services and tags grow
    with the data, so their joins are left to Spark (sort-merge, or a
    broadcast chosen by adaptive execution from the measured size).
    """
    inv = invoices.select(*INVOICE_COLUMNS)
    if where is not None:
        inv = inv.where(where)
    payer_side = broadcast_if_small(payers.select("payer_id", "payer_name"))
    service_side = services.select("service_id", "student_id", "first_name", "last_name")
    tag_side = invoice_tags.select("invoice_key", "tag")
    joined = (
        inv.join(payer_side, "payer_id", "inner")
        .join(service_side, "service_id", "inner")
        .join(tag_side, "invoice_key", "left")
    )
    return joined.select(*ENRICHED_COLUMNS)


def _strict_year_prefix(years: Iterable[int]) -> Column | None:
    """A pushable necessary test for a strict date in ``years``: the text starts with the year.

    A strict date is the whole text, so its first four characters are the
    year; the prefix test reaches the Parquet scan and skips row groups.
    """
    prefixes = [f"{int(y):04d}" for y in sorted(set(years)) if 1 <= int(y) <= 9999]
    if not prefixes:
        return None
    test = None
    for p in prefixes:
        part = F.col("issued_at").startswith(p)
        test = part if test is None else (test | part)
    return test


def pending_filter(pending_statuses: Iterable[str] = X.PENDING_STATUSES) -> Column:
    return X.is_pending(F.col("status"), pending_statuses)


def collected_filter(collected_statuses: Iterable[str] = X.COLLECTED_STATUSES) -> Column:
    return X.is_collected(F.col("status"), collected_statuses)


def column_type(df: DataFrame, name: str):
    """The data type of column ``name`` of ``df``; date builders pick their reading from it."""
    return df.schema[name].dataType


def _aged(rows: DataFrame, as_of, issued_type) -> DataFrame:
    return rows.withColumn("age_days", D.issue_age_days("issued_at", issued_type, as_of)).withColumn(
        "issued_on", D.strict_date("issued_at", issued_type)
    )


def _pending_test(invoices: DataFrame, pending_statuses) -> Column:
    issued_type = column_type(invoices, "issued_at")
    return pending_filter(pending_statuses) & D.strict_date("issued_at", issued_type).isNotNull()


def _report_columns(rows: DataFrame, columns: list[str], null_name: str) -> DataFrame:
    extras = {
        "student": X.display_name(F.col("last_name"), F.col("first_name"), null_name),
        "follow_up": F.lit(""),
    }
    return rows.select(*[extras[c].alias(c) if c in extras else F.col(c) for c in columns])


def pending_ageing(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    null_name: str = X.NULL_NAME,
) -> DataFrame:
    """Every pending invoice with a strict issue date and its age at ``as_of``.

    No year test and no threshold: ages of future issue dates are negative.
    Rows whose issue date is NULL, empty or unreadable are left out (the
    unreadable ones are listed by :func:`rejected_dates`).
    """
    return _report_columns(
        pending_rows(invoices, invoice_tags, payers, services, as_of, pending_statuses=pending_statuses),
        PENDING_COLUMNS,
        null_name,
    )


def overdue_invoices(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    years: Iterable[int] | None = DEFAULT_YEARS,
    overdue_after_days: int = OVERDUE_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    null_name: str = X.NULL_NAME,
) -> DataFrame:
    """Pending invoices issued in ``years`` and more than ``overdue_after_days`` old.

    ``years=None`` disables the year test. The age test is strict: exactly
    ``overdue_after_days`` is not overdue.
    """
    return _report_columns(
        overdue_rows(
            invoices, invoice_tags, payers, services, as_of,
            years=years, overdue_after_days=overdue_after_days, pending_statuses=pending_statuses,
        ),
        OVERDUE_COLUMNS,
        null_name,
    )


def overdue_rows(
    invoices, invoice_tags, payers, services, as_of, *,
    years=DEFAULT_YEARS, overdue_after_days=OVERDUE_AFTER_DAYS, pending_statuses=X.PENDING_STATUSES,
) -> DataFrame:
    """Enriched rows passing the overdue tests, with ``issued_on`` and ``age_days``, keeping keys and ids.

    A pushable test goes first: the strict year prefix for text issue dates,
    the year boundaries for typed ones.
    """
    issued_type = column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    test = _pending_test(invoices, pending_statuses)
    if years is not None:
        test = test & D.in_years(strict, years)
        if isinstance(issued_type, T.StringType):
            prefix = _strict_year_prefix(years)
        else:
            prefix = D.raw_in_years("issued_at", issued_type, years)
        if prefix is not None:
            test = prefix & test
    test = test & (D.issue_age_days("issued_at", issued_type, as_of) > F.lit(int(overdue_after_days)))
    rows = enrich_invoices(invoices, invoice_tags, payers, services, where=test)
    return _aged(rows, as_of, issued_type)


def pending_rows(invoices, invoice_tags, payers, services, as_of, *, pending_statuses=X.PENDING_STATUSES) -> DataFrame:
    """Enriched rows passing the pending-ageing tests, keeping keys and ids for rollups."""
    rows = enrich_invoices(
        invoices, invoice_tags, payers, services, where=_pending_test(invoices, pending_statuses)
    )
    return _aged(rows, as_of, column_type(invoices, "issued_at"))


def _collection_rows(
    invoices, invoice_tags, payers, services, *, years, collected_statuses, payment_test,
) -> DataFrame:
    types = {c: column_type(invoices, c) for c in ("issued_at", "submitted_on", "paid_on")}
    sent = D.lenient_date("submitted_on", types["submitted_on"])
    paid = D.lenient_date("paid_on", types["paid_on"])
    test = collected_filter(collected_statuses) & F.col("submitted_on").isNotNull() & payment_test(sent, paid)
    if years is not None:
        test = test & D.in_years(D.lenient_date("issued_at", types["issued_at"]), years)
        pushable = D.raw_in_years("issued_at", types["issued_at"], years)
        if pushable is not None:
            test = pushable & test
    rows = enrich_invoices(invoices, invoice_tags, payers, services, where=test)
    return (
        rows.withColumn("issued_on", D.lenient_date("issued_at", types["issued_at"]))
        .withColumn("submitted_on", sent)
        .withColumn("paid_on", paid)
        .withColumn("days_to_payment", D.calendar_days("submitted_on", "paid_on"))
    )


def collected_on_time(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    years: Iterable[int] | None = DEFAULT_YEARS,
    collected_within_days: int = COLLECTED_WITHIN_DAYS,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
    null_name: str = X.NULL_NAME,
) -> DataFrame:
    """Collected invoices issued in ``years`` and paid 0 to ``collected_within_days`` after submission.

    Both ends of the window are included; the run time plays no part.
    """
    window = int(collected_within_days)
    rows = _collection_rows(
        invoices, invoice_tags, payers, services,
        years=years, collected_statuses=collected_statuses,
        payment_test=lambda sent, paid: paid.between(sent, F.date_add(sent, window)),
    )
    return _report_columns(rows, COLLECTED_COLUMNS, null_name)


def late_collections(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    years: Iterable[int] | None = DEFAULT_YEARS,
    collected_within_days: int = COLLECTED_WITHIN_DAYS,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
    null_name: str = X.NULL_NAME,
) -> DataFrame:
    """Collected invoices paid more than ``collected_within_days`` after submission.

    The counterpart of :func:`collected_on_time`: payments before submission
    belong to neither report.
    """
    window = int(collected_within_days)
    rows = _collection_rows(
        invoices, invoice_tags, payers, services,
        years=years, collected_statuses=collected_statuses,
        payment_test=lambda sent, paid: paid > F.date_add(sent, window),
    )
    return _report_columns(rows, LATE_COLUMNS, null_name)


def rejected_dates(
    invoices: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
) -> DataFrame:
    """Pending invoices whose issue date is present but has no strict reading.

    One row per distinct (invoice_no, raw_value): the tags join cannot add
    rows after ``distinct``, so it is skipped; a semi join to each dimension
    keeps only invoices the reports would have seen.
    """
    issued_type = column_type(invoices, "issued_at")
    test = (
        pending_filter(pending_statuses)
        & ~D.is_blank("issued_at", issued_type)
        & D.strict_date("issued_at", issued_type).isNull()
    )
    inv = invoices.where(test).select("invoice_no", "issued_at", "payer_id", "service_id")
    payer_keys = broadcast_if_small(payers.select("payer_id"))
    seen = inv.join(payer_keys, "payer_id", "left_semi").join(
        services.select("service_id"), "service_id", "left_semi"
    )
    return seen.select(F.col("invoice_no"), F.col("issued_at").alias("raw_value")).distinct().select(
        *REJECTED_COLUMNS
    )



def status_match(
    invoices: DataFrame,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
) -> DataFrame:
    """One row per stored status spelling with its row count and status class.

    The flags are computed after the grouping, once per distinct spelling,
    so the collation runs on a handful of values instead of every row.
    """
    counts = invoices.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "status",
        "rows",
        F.coalesce(X.is_pending("status", pending_statuses), F.lit(False)).alias("is_pending"),
        F.coalesce(X.is_collected("status", collected_statuses), F.lit(False)).alias("is_collected"),
    )


def issue_year_filter(invoices: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Invoice rows whose lenient issue date falls in ``years``, with that year."""
    issued = D.lenient_date("issued_at", column_type(invoices, "issued_at"))
    return invoices.where(D.in_years(issued, years)).select(
        "invoice_key", F.year(issued).alias("issue_year")
    )


def date_parsing(invoices: DataFrame) -> DataFrame:
    """Every reading of the three text dates of each invoice row."""
    types = {c: column_type(invoices, c) for c in ("issued_at", "submitted_on", "paid_on")}
    issued_type = types["issued_at"]
    state = (
        F.when(D.is_blank("issued_at", issued_type), F.lit("missing"))
        .when(D.strict_date("issued_at", issued_type).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("rejected"))
    )
    return invoices.select(
        "invoice_key",
        state.alias("issued_state"),
        D.strict_date("issued_at", issued_type).alias("issued_on"),
        F.year(D.lenient_date("issued_at", issued_type)).alias("issue_year"),
        D.lenient_date("submitted_on", types["submitted_on"]).alias("submitted_date"),
        D.lenient_date("paid_on", types["paid_on"]).alias("paid_date"),
    )


def invoice_age(invoices: DataFrame, as_of) -> DataFrame:
    """Age in whole days at ``as_of`` of each invoice row with a strict issue date."""
    issued_type = column_type(invoices, "issued_at")
    strict = D.strict_date("issued_at", issued_type)
    return invoices.where(strict.isNotNull()).select(
        "invoice_key",
        strict.alias("issued_on"),
        D.issue_age_days("issued_at", issued_type, as_of).alias("age_days"),
    )


def payment_window(invoices: DataFrame, collected_within_days: int = COLLECTED_WITHIN_DAYS) -> DataFrame:
    """Days from submission to payment for each invoice row with both lenient dates."""
    sent = D.lenient_date("submitted_on", column_type(invoices, "submitted_on"))
    paid = D.lenient_date("paid_on", column_type(invoices, "paid_on"))
    days = D.calendar_days(sent, paid)
    return invoices.where(sent.isNotNull() & paid.isNotNull()).select(
        "invoice_key",
        days.alias("days_to_payment"),
        days.between(0, int(collected_within_days)).alias("within_window"),
    )


def student_names(services: DataFrame, null_name: str = X.NULL_NAME) -> DataFrame:
    """Both display forms of each service's student name."""
    return services.select(
        "service_id",
        X.display_name(F.col("last_name"), F.col("first_name"), null_name).alias("student_display"),
        X.full_name(F.col("last_name"), F.col("first_name")).alias("student_full"),
    )


SUBMITTED_FOLLOW_UP_DAYS = 30


def submitted_not_collected(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    *,
    after_days: int = SUBMITTED_FOLLOW_UP_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    null_name: str = X.NULL_NAME,
) -> DataFrame:
    """Pending invoices submitted to the payer more than ``after_days`` days before ``as_of``.

    The follow-up list for claims: one row per invoice (tags are not joined,
    repeated rows collapse), with a known payer and service and a lenient
    submission date. ``has_payment_date`` flags pending invoices that carry a
    readable payment date anyway, which usually means the status is stale.
    """
    sent = D.lenient_date("submitted_on", column_type(invoices, "submitted_on"))
    paid = D.lenient_date("paid_on", column_type(invoices, "paid_on"))
    days = F.datediff(F.lit(D.to_datetime(as_of).date()), sent)
    test = pending_filter(pending_statuses) & sent.isNotNull() & (days > F.lit(int(after_days)))
    rows = (
        invoices.where(test)
        .join(broadcast_if_small(payers.select("payer_id", "payer_name")), "payer_id", "inner")
        .join(services.select("service_id", "first_name", "last_name"), "service_id", "inner")
    )
    return rows.select(
        "invoice_key",
        "invoice_no",
        "payer_id",
        "payer_name",
        X.display_name(F.col("last_name"), F.col("first_name"), null_name).alias("student"),
        "amount",
        sent.alias("submitted_date"),
        days.alias("days_since_submission"),
        paid.isNotNull().alias("has_payment_date"),
    ).distinct()
