"""Stretches of text that occur earlier in the corpus: the core of both substring deduplications.

A window is ``length`` neighbouring units (bytes or words) of one document. It
is a repeat when the same units also start earlier: in a document with a
smaller id, or further left in the same one. Comparing every window would move
many times the corpus, so windows travel in groups:

1. In each window the run of ``seed`` units with the smallest hash is its
   anchor. Equal windows have equal anchors, and neighbouring windows mostly
   share one. All windows that reach far to the left of an anchor form a *block*,
   and so do the others, which reach far to its right. The block's key is the
   anchor with the text on that side.
2. Spark sorts the blocks by key. A block that equals an earlier block is
   repeated as a whole. A key with one block only is unique: done.
3. Where different blocks meet in one key, the first of each is taken apart
   into its windows, and Spark sorts those.

Repeats within one slice of a task are settled there, so a passage that a third
of all documents share reaches the shuffle once for each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.tables import same_document, written
from receivables.llm.words import BYTE_CODES, doubled, mix, pair, run_hashes, slices, utf8, words

_ROW = "doc_id long, copy int, start int, span int, anchor long, block long, repeated boolean"
_SLICE, _SECTION = 4 << 20, 1 << 18
_INDEX_BITS = np.uint64(24)

Units = tuple[Callable[[int, int], np.ndarray], np.ndarray]


def byte_units(texts: pa.Array) -> Units:
    data, first = utf8(texts)
    return lambda low, high: BYTE_CODES[data[low:high]], first


def word_units(texts: pa.Array) -> Units:
    found = words(*utf8(texts))
    return lambda low, high: found.hashes[low:high], found.first


def repeated_stretches(documents: DataFrame, units: Callable[[pa.Array], Units], length: int, seed: int) -> DataFrame:
    """For each document with repeats, ``removed``: a list of (start, end) ranges of units, which may overlap.

    ``documents`` comes from ``tables.keyed``; the key columns identify a document
    in the result. ``seed`` is a power of two, at most ``length``. A row that is
    delivered twice is one document: its copies are not repeats of each other.
    """
    blocks = documents.mapInArrow(partial(_blocks, units=units, length=length, seed=seed), _ROW)
    anchor, block = Window.partitionBy("anchor"), Window.partitionBy("anchor", "block")
    place = F.struct("doc_id", "copy", "start")
    later = F.col("repeated") | (F.min(place).over(block) < place)
    found = written(
        blocks.repartition("anchor")
        .sortWithinPartitions("anchor", "block")
        .withColumn("branches", F.min("block").over(anchor) != F.max("block").over(anchor))
        .withColumn("repeated", later)
        .filter("repeated or branches"),
        "blocks",
    )
    apart = (
        found.filter("not repeated")
        .groupBy("doc_id", "copy")
        .agg(F.collect_list(F.struct("start", "span", "anchor")).alias("blocks"))
    )
    windows = (
        documents.join(apart, same_document(documents, apart), "inner")
        .select(documents["doc_id"], documents["copy"], "text", "blocks")
        .mapInArrow(partial(_windows, units=units, length=length), _ROW)
        .withColumn("repeated", later)
    )
    return (
        found.drop("branches")
        .unionByName(written(windows.filter("repeated"), "windows"))
        .filter("repeated")
        .groupBy("doc_id", "copy")
        .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("span") + length).alias("end"))).alias("removed"))
    )


def _blocks(batches: Iterator[pa.RecordBatch], units, length: int, seed: int) -> Iterator[pa.RecordBatch]:
    reach = (length - seed) // 2
    for batch in slices(batches, _SLICE):
        values, first = units(batch["text"])
        parts = []
        for begin in range(0, max(0, first[-1] - length + 1), _SECTION):
            levels = doubled(values(begin, begin + _SECTION + length - 1), length)
            inside = _fits(first - begin, len(levels[0]) - length + 1, length)
            anchors = _anchors(levels[seed.bit_length() - 1], length - seed + 1)
            left = anchors - np.arange(len(anchors)) >= reach
            same = inside[1:] & inside[:-1] & (anchors[1:] == anchors[:-1]) & (left[1:] == left[:-1])
            low = np.flatnonzero(inside & ~np.concatenate([[False], same]))
            span = np.flatnonzero(inside & ~np.concatenate([same, [False]])) - low
            block = pair(run_hashes(levels, length, low), run_hashes(levels, length, low + span) + span.astype(np.uint64))
            anchor = run_hashes(levels, seed + reach, anchors[low] - reach * left[low])
            parts.append((begin + low, span, anchor, block))
        if parts:
            yield _rows(batch, first, *map(np.concatenate, zip(*parts, strict=True)))


def _windows(batches: Iterator[pa.RecordBatch], units, length: int) -> Iterator[pa.RecordBatch]:
    """Each window of the listed blocks, keyed by its own hash and half of its anchor's."""
    for batch in slices(batches, _SLICE):
        values, first = units(batch["text"])
        lists = batch["blocks"]
        start, span, anchor = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
        start = start + np.repeat(first[:-1], lists.value_lengths().to_numpy())
        at = np.repeat(start, span + 1) + _counts(span + 1)
        order = np.argsort(at, kind="stable")
        at, half = at[order], np.repeat(anchor.view(np.uint64) >> np.uint64(32), span + 1)[order]
        names = np.empty(len(at), np.uint64)
        for begin in range(0, first[-1], _SECTION):
            low, high = np.searchsorted(at, [begin, begin + _SECTION])
            if low < high:
                levels = doubled(values(begin, begin + _SECTION + length - 1), length)
                names[low:high] = run_hashes(levels, length, at[low:high] - begin)
        yield _rows(batch, first, at, np.zeros(len(at), np.int64), names, half)


def _counts(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _fits(first: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of the first ``size`` starts have a whole window before their text ends."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(first[1:] - length + 1, 0, size), 1)
    np.add.at(change, np.clip(first[1:], 0, size), -1)
    return np.cumsum(change[:-1]) == 0


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` neighbouring hashes, the leftmost of equals."""
    low = hashes >> _INDEX_BITS << _INDEX_BITS
    low |= np.arange(len(hashes), dtype=np.uint64)
    count, size = len(hashes) - width + 1, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:count], low[width - size : width - size + count])
    return (low & ((np.uint64(1) << _INDEX_BITS) - np.uint64(1))).astype(np.int64)


def _rows(batch: pa.RecordBatch, first, at, span, anchor, block) -> pa.RecordBatch:
    """Rows of the shuffle. What repeats an earlier row of this slice gets a key of its own, as it
    needs no partner, and neighbouring windows of that kind become one row."""
    text = np.searchsorted(first, at, "right") - 1
    start = at - first[text]
    keys = [(x is not None, x or 0, y) for x, y in zip(batch["doc_id"].to_pylist(), batch["copy"].to_pylist(), strict=True)]
    ranks = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    place = np.array([ranks[key] for key in keys], np.int64)[text] << 32 | start
    both = pair(anchor, block)
    order = np.lexsort((place, both))
    new = np.concatenate([[True], both[order][1:] != both[order][:-1]])[: len(order)]
    repeated = np.empty(len(order), bool)
    repeated[order] = place[order] > place[order][new][np.cumsum(new) - 1]
    anchor = np.where(repeated, mix(both + place.astype(np.uint64)), anchor)
    follows = repeated[1:] & repeated[:-1] & (text[1:] == text[:-1]) & (at[1:] == at[:-1] + span[:-1] + 1)
    heads = np.flatnonzero(~np.concatenate([[False], follows])[: len(at)])
    last = np.append(heads[1:], len(at))[: len(heads)] - 1
    rows = pa.array(text[heads])
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"].take(rows),
            batch["copy"].take(rows),
            pa.array(start[heads].astype(np.int32)),
            pa.array((at[last] + span[last] - at[heads]).astype(np.int32)),
            pa.array(anchor[heads].view(np.int64)),
            pa.array(np.where(repeated, np.uint64(0), block)[heads].view(np.int64)),
            pa.array(repeated[heads]),
        ],
        ["doc_id", "copy", "start", "span", "anchor", "block", "repeated"],
    )
