"""Exact histogram of encoded document lengths, and what it answers for each context limit."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.words import slices

# How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoded_lengths(documents: DataFrame, vocabulary: str, split: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each whole text; a null text has none.

    ``vocabulary`` is a file of byte sequences in base 64 and their ranks, one each
    line. The driver reads it once; tasks get its content.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        encoding = tiktoken.Encoding("documents", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        for batch in slices(batches):
            lengths = [len(encoding.encode_ordinary(text)) if text else 0 for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, from ``n_tokens`` of every document.

    ``documents`` and ``tokens`` are of that length. With the length as context
    limit, ``documents_cut`` are longer, ``tokens_kept`` is the corpus total after
    cutting each document there, and ``share_whole`` is the share of documents that
    fit: the quantile of the length. The first row's suffix sums are the totals.
    An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    longer = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut = F.coalesce(F.sum("documents").over(longer), F.lit(0))
    cut_tokens = F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return counts.select(
        "n_tokens",
        "documents",
        "tokens",
        cut.alias("documents_cut"),
        (F.sum("tokens").over(everything) - cut_tokens + cut * F.col("n_tokens")).alias("tokens_kept"),
        (1 - cut / F.sum("documents").over(everything)).alias("share_whole"),
    )
