"""Column builders for status words and student names.

Statuses and service types are typed by hand, so they are compared the way the
source database compares them: ignoring letter case and accents, but not
spaces or punctuation. Spark's ICU collation ``UNICODE_CI_AI`` does that and
keeps the comparison a JVM expression. It also ignores invisible characters and
character width, so the text must first consist of ordinary characters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that ignores letter case and accents; spaces still count.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

# Printable ASCII, accented Latin letters and combining accents; U+034F among them is no accent but invisible.
ORDINARY_TEXT = r"\A[\x20-\x7E\u00C0-\u024F\u1E00-\u1EFF\u0300-\u034E\u0350-\u036F]*\z"

# Status words of the collection workflow, as the reports match them.
PENDING_STATUSES = ("PENDIENTE",)
COLLECTED_STATUSES = ("COBRADA TOTAL", "COBRADA PARCIAL")

# Name written for a missing part in the invoice reports' "Last, First" text.
NULL_NAME = "None"
NAME_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when the text equals one of ``words`` ignoring case and accents only.

    NULL text gives NULL, which a filter treats as false.
    """
    folded = F.collate(_col(c), CASE_ACCENT_INSENSITIVE)
    words = list(words)
    if not words:
        return F.lit(False)
    return folded.isin(*words) & _col(c).rlike(ORDINARY_TEXT)


def is_pending(status: Column | str, statuses: Iterable[str] = PENDING_STATUSES) -> Column:
    return matches_any(status, statuses)


def is_collected(status: Column | str, statuses: Iterable[str] = COLLECTED_STATUSES) -> Column:
    return matches_any(status, statuses)


def display_name(last: Column | str, first: Column | str, null_name: str = NULL_NAME) -> Column:
    """``last, first`` where a missing part is written as ``null_name``."""
    return F.concat(
        F.coalesce(_col(last), F.lit(null_name)),
        F.lit(NAME_SEPARATOR),
        F.coalesce(_col(first), F.lit(null_name)),
    )


def full_name(last: Column | str, first: Column | str) -> Column:
    """``last, first``, NULL when either part is NULL."""
    return F.concat(_col(last), F.lit(NAME_SEPARATOR), _col(first))
