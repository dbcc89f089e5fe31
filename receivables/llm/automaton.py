"""A minimal acyclic automaton that numbers words, kept in flat arrays so that it can be memory-mapped.

Words that end alike share states. Each transition puts out how many words come
before those that go through it, so the outputs along a word's path add up to its
place in the sorted list. A second list holds the ids of each word by that number.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

_PARTS = ("keys", "targets", "outputs", "final", "first", "ids")


class Lexicon:
    """Words with their ids, read from the arrays that :func:`compiled` wrote."""

    def __init__(self, content: np.ndarray):
        sizes, at = content[: len(_PARTS)], len(_PARTS)
        for name, size in zip(_PARTS, sizes):
            setattr(self, name, content[at : at + size])
            at += size
        self.start = len(self.final) - 1

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        """The lexicon in a local file, shared by all processes that map it."""
        return cls(np.memmap(path, np.int32, "r"))

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word given as a range of bytes, or -1 if it is not in the lexicon. All take a step at a time."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        left, state, number, step = np.arange(len(starts)), np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64), 0
        while len(left):
            ended = ends[left] - starts[left] == step
            accepted = ended & (self.final[state] > 0)
            found[left[accepted]] = number[accepted]
            left, state, number = left[~ended], state[~ended], number[~ended]
            keys = (state << 8) | data[starts[left] + step]
            at = np.minimum(np.searchsorted(self.keys, keys.astype(np.int32)), len(self.keys) - 1)
            known = self.keys[at] == keys
            left, at = left[known], at[known]
            state, number, step = self.targets[at].astype(np.int64), number[known] + self.outputs[at], step + 1
        return found


def compiled(words: Sequence[bytes], ids: Iterable[Sequence[int]]) -> bytes:
    """The minimal automaton of different ``words`` in ascending order, each with its ``ids``.

    States are merged as soon as no later word can change them, so only one word's
    path is ever open.
    """
    merged: dict[tuple, int] = {}
    accepted: list[int] = []  # words that can still follow from each state, itself included

    def close(node: tuple[list, list]) -> int:
        state = merged.setdefault((bool(node[0]), *node[1]), len(merged))
        if state == len(accepted):
            accepted.append(len(node[0]) + sum(accepted[target] for _, target in node[1]))
        return state

    path, previous = [([], [])], b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        for depth in range(len(previous), shared, -1):
            path[depth - 1][1].append((previous[depth - 1], close(path.pop())))
        path += [([], []) for _ in word[shared:]]
        path[-1][0].append(True)
        previous = word
    for depth in range(len(previous), 0, -1):
        path[depth - 1][1].append((previous[depth - 1], close(path.pop())))
    # The start comes last, whatever it would merge with.
    states = [*merged, (bool(path[0][0]), *path[0][1])]

    keys, targets, outputs = [], [], []
    for state, (final, *edges) in enumerate(states):
        before = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(before)
            before += accepted[target]
    ids = [np.asarray(i, np.int32) for i in ids]
    first = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
    parts = [keys, targets, outputs, [int(state[0]) for state in states], first, np.concatenate([*ids, np.zeros(0, np.int32)])]
    return np.concatenate([[len(part) for part in parts], *parts]).astype(np.int32).tobytes()
