"""Data-quality quarantines: the rows every report silently drops, listed for correction.

Each check is a join and at most two hash aggregations, all combined
map-side, so a key with very many rows never gathers them in one place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators.joins import broadcast_if_small
from receivables.schemas import INVOICE_COLUMNS

DATE_TEXT_COLUMNS = ("issued_at", "submitted_on", "paid_on")


def duplicate_invoice_rows(invoices: DataFrame) -> DataFrame:
    """Invoice keys delivered more than once, and whether all copies agree.

    Two hash aggregations: whole rows are counted first (grouping treats NULL
    as equal to NULL, and identical copies combine map-side, so even a key with
    a huge number of copies never gathers in one task), then the distinct
    variants of each key are counted. The copies agree when there is one.
    """
    variants = invoices.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy("invoice_key").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("copies") > 1).select(
        "invoice_key", F.col("copies").cast("bigint"), (F.col("variants") == 1).alias("identical")
    )


def orphan_invoice_tags(invoice_tags: DataFrame, invoices: DataFrame) -> DataFrame:
    """Tag keys that match no invoice, with their tag rows counted (NULL tags included).

    Tags are counted per key first, so the anti join only moves one row per key.
    """
    per_key = invoice_tags.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("tag_rows"))
    return per_key.join(invoices.select("invoice_key"), "invoice_key", "left_anti")


def dropped_invoices(invoices: DataFrame, payers: DataFrame, services: DataFrame) -> DataFrame:
    """Invoices that the payer or service join drops, with the reason for each side."""
    payer_keys = broadcast_if_small(payers.select("payer_id", F.lit(True).alias("payer_known")))
    service_keys = services.select("service_id", F.lit(True).alias("service_known"))
    joined = invoices.select("invoice_key", "invoice_no", "status", "payer_id", "service_id").join(
        payer_keys, "payer_id", "left"
    ).join(service_keys, "service_id", "left")

    def problem(key: str, known: str):
        return F.when(F.col(key).isNull(), F.lit("null")).when(F.col(known).isNull(), F.lit("unknown"))

    return (
        joined.select(
            "invoice_key",
            "invoice_no",
            "status",
            problem("payer_id", "payer_known").alias("payer_problem"),
            problem("service_id", "service_known").alias("service_problem"),
        )
        .where(F.col("payer_problem").isNotNull() | F.col("service_problem").isNotNull())
        .distinct()
    )


def date_text_profile(invoices: DataFrame) -> DataFrame:
    """How each text date column is written: rows per (column, form)."""
    forms = invoices.select(*[D.date_text_form(c).alias(c) for c in DATE_TEXT_COLUMNS])
    long = forms.unpivot([], list(DATE_TEXT_COLUMNS), "column_name", "form")
    return long.groupBy("column_name", "form").agg(F.count(F.lit(1)).alias("rows"))


def unparsed_collection_dates(
    invoices: DataFrame, collected_statuses: Iterable[str] = X.COLLECTED_STATUSES
) -> DataFrame:
    """Collected invoices whose submission or payment text has no lenient date."""
    collected = invoices.where(X.is_collected("status", collected_statuses))
    texts = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), (~D.is_blank(c) & D.lenient_date(c).isNull()).alias("unread")
            )
            for c in ("submitted_on", "paid_on")
        ]
    )
    return collected.select("invoice_key", "invoice_no", F.inline(texts)).where("unread").drop("unread").distinct()


# Runs of white space and ASCII punctuation, left out when a status is compared loosely.
LOOSE_SEPARATORS = r"[\s\p{Punct}]+"


def status_spelling_suggestions(
    invoices: DataFrame,
    *,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    collected_statuses: Iterable[str] = X.COLLECTED_STATUSES,
) -> DataFrame:
    """Stored statuses that match no status word, but would if spaces and punctuation were tidied.

    Spaces and punctuation are left out on both sides of the case- and
    accent-insensitive comparison, so missing spaces are found too. One row per such
    spelling with its row count and the word it was meant to be. Grouping by
    the stored spelling first means the comparisons run once per spelling.
    """
    words = list(pending_statuses) + list(collected_statuses)
    spellings = invoices.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    loose = F.regexp_replace("status", LOOSE_SEPARATORS, "")
    suggestion = None
    for word in words:
        hit = F.collate(loose, X.CASE_ACCENT_INSENSITIVE) == F.regexp_replace(F.lit(word), LOOSE_SEPARATORS, "")
        suggestion = F.when(hit, F.lit(word)) if suggestion is None else suggestion.when(hit, F.lit(word))
    exact = X.matches_any("status", words)
    return spellings.select("status", "rows", suggestion.alias("suggested_status")).where(
        F.col("suggested_status").isNotNull() & ~exact
    )


def invoice_number_collisions(invoices: DataFrame) -> DataFrame:
    """Printed invoice numbers, exactly as stored, that belong to more than one invoice key.

    Counts rather than lists the keys, so a number shared by very many
    invoices never gathers them in one place: the distinct (number, key)
    pairs are counted per number, with the smallest and largest key to start
    the correction from.
    """
    pairs = invoices.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no", "invoice_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_number = pairs.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("invoice_keys"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min("invoice_key").alias("first_key"),
        F.max("invoice_key").alias("last_key"),
    )
    return per_number.where(F.col("invoice_keys") > 1)
