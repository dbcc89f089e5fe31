"""Substring deduplication over bytes: removes long strings that also start earlier in the corpus.

Windows of bytes are grouped around anchors chosen by content and compared in
Spark, as :mod:`receivables.llm.repeats` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from receivables.llm.cut import cut_bytes
from receivables.llm.repeats import byte_units, repeated_stretches
from receivables.llm.tables import keyed, same_document


def remove_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Each document without the bytes of every ``length``-byte string that also starts earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (binary: a cut may fall inside a character), one row for
    each input row. "Earlier" means a smaller ``doc_id`` (null first, equal ids by
    a hash of the text), or further left in the same text; overlaps count, and
    strings are judged on the input. A null text is empty. Copies of a whole row
    are one document, and each is returned. Other columns are ignored.
    """
    texts = keyed(documents)
    found = repeated_stretches(texts, byte_units, length, min(32, 1 << length.bit_length() - 1))
    return (
        texts.join(found, same_document(texts, found), "left")
        .select(texts["doc_id"], "text", "removed")
        .mapInArrow(cut_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
