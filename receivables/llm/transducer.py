"""Counts for text filters from one pass of a finite-state transducer over UTF-8 bytes.

Every byte has a class. The transducer is between words or in one, moves on by
the class of the byte it reads, and writes marks: a word begins or ends, a
capital, a symbol, a continuation byte. Its next state depends on that byte
alone, so the two tables can be applied to all bytes of many texts at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from receivables.llm.words import mix

SPACE, CAPITAL, SYMBOL, OTHER, CONTINUATION = range(5)
SYMBOLS = b"#$%&*|"

BYTE_CLASS = np.full(256, OTHER, np.uint8)
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
BYTE_CLASS[ord("A") : ord("Z") + 1] = CAPITAL
BYTE_CLASS[list(SYMBOLS)] = SYMBOL
BYTE_CLASS[0x80:0xC0] = CONTINUATION

BETWEEN, INSIDE = 0, 1
NEXT_STATE = np.array([BETWEEN, INSIDE, INSIDE, INSIDE, INSIDE], np.uint8)

BEGINS, ENDS, IS_CAPITAL, IS_SYMBOL, CONTINUES = 1, 2, 4, 8, 16
# Marks written for a byte, by the state before it and the class of the byte.
MARKS = np.array(
    [
        [0, BEGINS | IS_CAPITAL, BEGINS | IS_SYMBOL, BEGINS, BEGINS | CONTINUES],
        [ENDS, IS_CAPITAL, IS_SYMBOL, 0, CONTINUES],
    ],
    np.uint8,
)

# Longer words are compared as Python bytes.
LONGEST = 64


class Counts(NamedTuple):
    """One number per text in each array."""

    words: np.ndarray
    distinct_words: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray
    code_points: np.ndarray


def run(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The marks of all bytes in ``data``, and where its words begin and end. Texts lie between ``offsets``."""
    classes = BYTE_CLASS[data]
    before = np.zeros(len(data) + 1, np.uint8)
    before[1:] = NEXT_STATE[classes]
    open_end = offsets[1:][(before[offsets[1:]] == INSIDE) & (np.diff(offsets) > 0)]
    before[offsets] = BETWEEN
    marks = MARKS[before[:-1], classes]
    return marks, np.flatnonzero(marks & BEGINS), np.sort(np.concatenate([np.flatnonzero(marks & ENDS), open_end]))


def count(data: np.ndarray, offsets: np.ndarray) -> Counts:
    """Counts of the texts that lie between ``offsets`` in ``data``."""
    marks, starts, ends = run(data, offsets)

    def per_text(mark: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marks & mark), offsets))

    first = np.searchsorted(starts, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Counts(
        np.diff(first),
        _distinct(data, starts, ends, texts, len(offsets) - 1),
        per_text(IS_CAPITAL),
        per_text(IS_SYMBOL),
        np.diff(offsets) - per_text(CONTINUES),
    )


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """How many different words each text has."""
    long = np.flatnonzero(ends - starts > LONGEST)
    seen = {(texts[i], data[starts[i] : ends[i]].tobytes()) for i in long}
    counts = np.bincount(np.array([text for text, _ in seen], np.int64), minlength=n_texts)
    short = np.flatnonzero(ends - starts <= LONGEST)
    new = insert(_pieces(data, starts[short], ends[short]), texts[short])
    return counts + np.bincount(texts[short][new], minlength=n_texts)


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each word's bytes as rows of eight-byte numbers, filled up with zeros, and its length as the last number."""
    lengths = ends - starts
    width = -(-int(lengths.max(initial=0)) // 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    every = np.lib.stride_tricks.sliding_window_view(padded, 8)
    pieces = np.zeros((width + 1, len(starts)), np.uint64)
    for i in range(width):
        at = np.flatnonzero(lengths > 8 * i)
        piece = np.ascontiguousarray(every[starts[at] + 8 * i]).view("<u8")[:, 0]
        unused = 8 * np.maximum(8 * (i + 1) - lengths[at], 0).astype(np.uint64)
        pieces[i, at] = piece << unused
    pieces[width] = lengths
    return pieces


def insert(pieces: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Put all words into one open hash table; true for each that was not there yet for its text.

    A word whose place is taken is compared with the word there, byte for byte, and
    goes on to the next place if they differ, so equal hashes never merge two words.
    """
    n = pieces.shape[1]
    new = np.zeros(n, bool)
    if not n:
        return new
    hashes = texts.astype(np.uint64)
    for piece in pieces:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + piece)
    size = 1 << (2 * n).bit_length()
    table = np.full(size, -1, np.int64)
    places = (hashes & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(n)
    while len(left):
        free = left[table[places[left]] < 0]
        table[places[free]] = free
        there = table[places[left]]
        new[left[there == left]] = True
        same = texts[there] == texts[left]
        for piece in pieces:
            same &= piece[there] == piece[left]
        left = left[~same]
        places[left] = (places[left] + 1) & (size - 1)
    return new
