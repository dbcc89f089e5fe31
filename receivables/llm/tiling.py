"""Benchmark decontamination by greedy string tiling.

A document is compared with the benchmark items that share a run of words with
it. The longest common run of words is marked as a tile in both, then the
longest of what is left, and so on. The tiles' share of the item decides, so a
passage is caught whole, in pieces, or in another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.tables import keyed, written
from receivables.llm.words import doubled, run_hashes, slices, utf8, words
from receivables.operators.joins import broadcast_if_small

_FILTER_BITS = np.uint64(22)
MATCHES = "doc_id long, copy int, item_id long, item_words long, covered_words long, n_tiles long"


def contaminated(documents: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5, block_chars: int = 64 << 20) -> DataFrame:
    """``doc_id, copy, item_id, item_words, covered_words, n_tiles`` where tiles of at least
    ``tile`` words cover ``coverage`` of a benchmark item; ``copy`` is that of ``tables.keyed``.

    Words are compared without regard to the case of A-Z. Items with fewer than
    ``tile`` words, or null, can't match, nor can null texts. The benchmark travels to
    the tasks in blocks of about ``block_chars`` characters; each takes one pass over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.length("text") > 0)
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    texts = keyed(documents)
    blocks = (items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow() for block in range(n_blocks))
    return reduce(DataFrame.unionAll, (texts.mapInArrow(partial(_compare, items=block, tile=tile, coverage=coverage), MATCHES) for block in blocks))


def _compare(batches: Iterator[pa.RecordBatch], items: pa.Table, tile: int, coverage: float) -> Iterator[pa.RecordBatch]:
    if not items.num_rows:
        return
    item_seeds, item_first, item_sizes = _seeds(items["text"].combine_chunks(), tile)
    order = np.argsort(item_seeds[0], kind="stable")
    known, places = item_seeds[0][order], item_seeds[1][order]
    maybe = np.zeros(1 << int(_FILTER_BITS), bool)
    maybe[known >> (np.uint64(64) - _FILTER_BITS)] = True
    item_ids = items["item_id"].to_pylist()
    for batch in slices(batches):
        (seeds, at), first, _ = _seeds(batch["text"], tile)
        likely = np.flatnonzero(maybe[seeds >> (np.uint64(64) - _FILTER_BITS)])
        low, high = (np.searchsorted(known, seeds[likely], side) for side in ("left", "right"))
        count = high - low
        here = np.repeat(at[likely], count)  # one entry for each place of the benchmark with the same words
        there = places[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
        text, item = np.searchsorted(first, here, "right") - 1, np.searchsorted(item_first, there, "right") - 1
        order = np.lexsort((here, there - here, item, text))
        here, there, text, item = (x[order] for x in (here, there, text, item))
        found = []
        for part in np.split(np.arange(len(here)), np.flatnonzero(np.diff(text) | np.diff(item)) + 1):
            if not len(part) or len(np.unique(there[part])) * tile < coverage * item_sizes[item[part[0]]]:
                continue
            row, which = int(text[part[0]]), int(item[part[0]])
            tiles = _tiles(here[part], there[part], tile)
            if sum(tiles) >= coverage * item_sizes[which]:
                found.append((batch["doc_id"][row].as_py(), batch["copy"][row].as_py(), item_ids[which], int(item_sizes[which]), sum(tiles), len(tiles)))
        if found:
            names = [column.split()[0] for column in MATCHES.split(", ")]
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)], names)


def _seeds(texts: pa.Array, tile: int) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of all runs of ``tile`` words within a text and their places; where texts begin; their sizes."""
    found = words(*utf8(texts), lower=True)
    ends = np.repeat(found.first[1:], np.diff(found.first))
    at = np.flatnonzero(np.arange(len(ends)) + tile <= ends)
    return (run_hashes(doubled(found.hashes, tile), tile, at) if len(at) else np.zeros(0, np.uint64), at), found.first, np.diff(found.first)


def _tiles(here: np.ndarray, there: np.ndarray, tile: int) -> list[int]:
    """Lengths of the tiles. Seeds come sorted by diagonal: neighbours on one form a longer run."""
    breaks = np.flatnonzero((np.diff(here) != 1) | (np.diff(there) != 1)) + 1
    begins, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(here)]])
    longest = [(-int(e - b) - tile + 1, int(here[b]), int(there[b])) for b, e in zip(begins, ends, strict=True)]
    heapq.heapify(longest)
    used_here, used_there, tiles = set(), set(), []
    while longest:
        size, a, b = heapq.heappop(longest)
        free = [a + i not in used_here and b + i not in used_there for i in range(-size)]
        if all(free):
            used_here.update(range(a, a - size))
            used_there.update(range(b, b - size))
            tiles.append(-size)
            continue
        start = None
        for i, is_free in enumerate([*free, False]):  # what earlier tiles leave of this run
            if is_free and start is None:
                start = i
            elif not is_free and start is not None:
                if i - start >= tile:
                    heapq.heappush(longest, (start - i, a + start, b + start))
                start = None
    return tiles


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no item of the benchmark."""
    leaks = contaminated(documents, benchmark).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).distinct()
    leaks = broadcast_if_small(written(leaks, "leaks"))
    return documents.join(leaks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash("text") == F.col("_copy")), "left_anti")
