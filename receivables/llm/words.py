"""Words of whole Arrow text columns, found and hashed with numpy.

Tasks read texts as Arrow batches. The functions here work on the UTF-8 bytes
of many texts at once, so the cost is a few nanoseconds a byte and there is no
Python object for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word as a Java regular expression: characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Texts are taken in slices of about this size, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(20_240_229).integers(1, 2**64, 256, np.uint64) | np.uint64(1)
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


BYTE_CODES, _LOWER_CODES = _byte_codes(False), _byte_codes(True)


class Words(NamedTuple):
    """Words of several texts in a row: byte ranges, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more than there are texts


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch["text"])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between them. A null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each ordered pair."""
    values = left * np.uint64(0xA0761D6478BD642F)
    values += right
    return mix(values)


def doubled(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all runs of 1, 2, 4, ... neighbouring values, up to ``longest``: each is a pair of shorter ones."""
    levels = [values]
    while (size := 1 << len(levels)) <= min(longest, len(values)):
        levels.append(pair(levels[-1][: -size // 2], levels[-1][size // 2 :]))
    return levels


def run_hashes(levels: list[np.ndarray], length: int, at: np.ndarray) -> np.ndarray:
    """Hash of the run of ``length`` values that begins at each of ``at``, from :func:`doubled` levels."""
    out, offset = None, 0
    for power, level in enumerate(levels):
        if length >> power & 1:
            part = level[at + offset]
            out = part if out is None else pair(out, part)
            offset += 1 << power
    return out


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts that :func:`utf8` returned; ``lower`` hashes A-Z as a-z."""
    space = _SPACE[data]
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = space[:-1] if len(data) else False
    apart[offsets] = True
    starts = np.flatnonzero(apart[:-1] & ~space)
    apart[:-1] = space
    apart[offsets] = True
    ends = np.flatnonzero(apart[1:] & ~space) + 1
    return Words(starts, ends, _hashes(data, starts, ends, lower), np.searchsorted(starts, offsets))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Polynomial hash of each byte range, a stretch of ranges at a time."""
    out, codes, at = np.empty(len(starts), np.uint64), _LOWER_CODES if lower else BYTE_CODES, 0
    while at < len(starts):
        origin = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, origin + (1 << 18), "right")))
        up, down = _powers(int(ends[end - 1] - origin))
        part = codes[data[origin : ends[end - 1]]]
        part[_SPACE[data[origin : ends[end - 1]]]] = 0
        part *= up[: len(part)]
        begin = starts[at:end] - origin
        out[at:end] = np.add.reduceat(part, begin) * down[begin]
        at = end
    return mix(out)


_kept: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    if not _kept or len(_kept[0]) < size:
        size = max(size, 1 << 18)
        _kept.clear()
        for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            powers = np.full(size, factor, np.uint64)
            powers[0] = 1
            _kept.append(np.cumprod(powers, dtype=np.uint64))
    return _kept[0], _kept[1]


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's range ``first[i]:first[i + 1]``."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
