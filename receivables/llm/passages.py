"""Substring deduplication over words: removes long passages that also start earlier in the corpus.

Windows of words are grouped around anchors chosen by content and compared in
Spark, as :mod:`receivables.llm.repeats` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from receivables.llm.cut import cut_words
from receivables.llm.repeats import repeated_stretches, word_units
from receivables.llm.tables import keyed, same_document


def remove_repeated_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """Each document without the words of every ``length``-word passage that also starts earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by one space), one row for each input row. Order, null texts, equal ids
    and repeated rows are treated as in ``suffixes.remove_repeated_bytes``.
    """
    texts = keyed(documents)
    found = repeated_stretches(texts, word_units, length, min(8, 1 << length.bit_length() - 1))
    return (
        texts.join(found, same_document(texts, found), "left")
        .select(texts["doc_id"], "text", "removed")
        .mapInArrow(cut_words, "doc_id long, n_words long, n_removed long, kept string")
    )
