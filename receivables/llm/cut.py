"""Removing ranges of bytes or words from whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from receivables.llm.words import per_text, slices, utf8, words


def marked(first: np.ndarray, ranges: pa.ListArray) -> np.ndarray:
    """Which units the (start, end) ranges of each text cover; a null list covers none."""
    change = np.zeros(int(first[-1]) + 1, np.int64)
    start, end = (x.to_numpy(zero_copy_only=False) for x in ranges.flatten().flatten())
    base = np.repeat(first[:-1], ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    np.add.at(change, base + start, 1)
    np.add.at(change, base + end, -1)
    return np.cumsum(change[:-1]) > 0


def cut_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` from rows with ``text`` and ``removed``."""
    for batch in slices(batches):
        data, first = utf8(batch["text"])
        gone = marked(first, batch["removed"])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[first[:-1][first[:-1] < len(gone)]] = gone[first[:-1][first[:-1] < len(gone)]]
        removed = per_text(gone.astype(np.int64), first)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(first)), pa.array(removed), pa.array(per_text(begins.astype(np.int64), first)), _texts(data[~gone], np.diff(first) - removed, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_words, n_removed, kept``: the words outside ``removed``, joined by one space."""
    for batch in slices(batches):
        data, offsets = utf8(batch["text"])
        found = words(data, offsets)
        gone = marked(found.first, batch["removed"])
        kept = np.flatnonzero(~gone)
        text = np.searchsorted(found.first, kept, "right")
        spaced = np.concatenate([text[1:] == text[:-1], [False]])[: len(kept)]  # another kept word follows
        change = np.zeros(len(data) + 1, np.int8)
        np.add.at(change, found.starts[kept], 1)
        np.add.at(change, found.ends[kept] + spaced, -1)
        stays = np.cumsum(change[:-1], dtype=np.int8) > 0
        data = data.copy()
        data[found.ends[kept][spaced]] = 0x20
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(found.first)), pa.array(per_text(gone.astype(np.int64), found.first)), _texts(data[stays], per_text(stays.astype(np.int64), offsets), pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def _texts(data: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
