"""Cross-entropy difference: how much more a text looks like a target than like the corpus.

Two bigram models are counted alike, one on the target documents and one on all.
Every word and word pair has its own count. Documents are dealt into chunks, and
each chunk asks for the counts of its distinct words and pairs: Spark brings all
questions about one key together, sums them, and sends the sums back to the
chunks that asked. Halves of the key range take turns, so that only half of the
questions are on disk at a time. No task holds a whole model. A document's score is
its mean loss a word under the target model less that under the background. Its own
words are taken out of both models first, so no document vouches for itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.tables import written
from receivables.llm.words import pair, utf8, words

CHUNK_BYTES = 3 << 20
_TURNS = 2


def _keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its key, then for each its pair with the word before, then for each that word as one that is followed; and where texts begin.
    Only keys of words are odd. A text's first word follows an empty one."""
    found = words(*utf8(texts.combine_chunks()), lower=True)
    before = np.concatenate([np.zeros(1, np.uint64), found.hashes[:-1]])[: len(found.hashes)]
    before[found.first[:-1][found.first[:-1] < len(before)]] = 0
    odd = np.uint64(1)
    others = np.concatenate([pair(before, found.hashes), pair(before, np.zeros_like(before))])
    return np.concatenate([found.hashes | odd, others & ~odd]), found.first


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, all first bytes before all second ones, so that small values compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _targets(chunk: pa.Table) -> np.ndarray:
    """Which rows have an id that the chunk's marks name."""
    return pc.is_in(chunk["doc_id"], chunk.filter(chunk["mark"])["doc_id"].drop_null()).to_numpy()


_COUNTS = "everywhere binary, in_target binary"


def _questions(chunk: pa.Table, n_shares: int, turn: range) -> pa.Table:
    """The chunk's distinct keys with its own counts, in one row for each share of the key range that has its ``turn``."""
    keys, first = _keys(chunk["text"])
    target = np.tile(np.repeat(_targets(chunk), np.diff(first)), 3)
    share = (keys >> np.uint64(32)) * np.uint64(n_shares) >> np.uint64(32)
    asked = (share >= turn.start) & (share < turn.stop)
    target = target[asked]
    distinct, place = np.unique(keys[asked], return_inverse=True)
    counts = [np.bincount(x, minlength=len(distinct)) for x in (place, place[target])]
    shares, begin = np.unique((distinct >> np.uint64(32)) * np.uint64(n_shares) >> np.uint64(32), return_index=True)
    parts = [slice(*x) for x in zip(begin, [*begin, len(distinct)][1:], strict=True)]
    columns = {"chunk": pa.array([chunk["chunk"][0].as_py()] * len(parts), pa.int64()), "share": pa.array(shares.astype(np.int64))}
    columns["keys"] = pa.array([_packed(np.diff(distinct[x], prepend=np.uint64(0))) for x in parts], pa.binary())
    return pa.table(columns | {name: pa.array([_packed(x[part]) for part in parts], pa.binary()) for name, x in zip(("everywhere", "in_target"), counts, strict=True)})


def _answers(share: pa.Table) -> pa.Table:
    """Each chunk's row with the counts of all chunks. The first row also has how many words there are, distinct and in each model."""
    keys = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in share["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(x) for x in keys])[:-1]
    word = distinct & np.uint64(1) == 1
    columns, totals = {"chunk": share["chunk"], "share": share["share"]}, [word.sum()]
    for name in ("everywhere", "in_target"):
        sums = np.bincount(place, np.concatenate([_unpacked(x) for x in share[name]]), len(distinct)).astype(np.int64)
        columns[name] = pa.array([_packed(x) for x in np.split(sums[place], ends)], pa.binary())
        totals.append(sums[word].sum())
    for name, total in zip(("n_distinct", "n_everywhere", "n_in_target"), totals, strict=True):
        columns[name] = pa.array([int(total)] + [0] * (len(keys) - 1), pa.int64())
    return pa.table(columns)


def cross_entropy_difference(documents: DataFrame, target: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference``: the lower the difference, the closer to the target.

    ``target`` holds the ``doc_id`` of the target documents. Losses are in nats a
    word; without words they are null. Rows with a null id are never target.
    ``chunk_bytes`` is about how much text a task scores at a time.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("mark"))
    n_chunks = (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // chunk_bytes + 1
    # Target ids travel to the chunk of their document as rows without a text, so texts are dealt out only once.
    marks = target.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("mark")).filter("doc_id IS NOT NULL")
    dealt_by = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    texts = texts.union(marks).withColumn("chunk", F.pmod(dealt_by, F.lit(n_chunks)))

    def counted(turn: range) -> DataFrame:
        asked = texts.groupBy("chunk").applyInArrow(lambda chunk: _questions(chunk, n_chunks, turn), f"chunk long, share long, keys binary, {_COUNTS}")
        return written(asked.groupBy("share").applyInArrow(_answers, f"chunk long, share long, {_COUNTS}, n_distinct long, n_everywhere long, n_in_target long"), "counts")

    turns = [range(n_chunks * i // _TURNS, n_chunks * (i + 1) // _TURNS) for i in range(_TURNS)]
    answered = reduce(DataFrame.union, [counted(turn) for turn in turns if turn])
    n_distinct, *totals = (x or 0 for x in answered.agg(F.sum("n_distinct"), F.sum("n_everywhere"), F.sum("n_in_target")).first())

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        keys, first = _keys(chunk["text"])
        place = np.unique(keys, return_inverse=True)[1].reshape(3, -1)
        sizes = np.diff(first)
        text = np.repeat(np.arange(len(sizes)), sizes)
        own = [_own(text, x) for x in place]
        answers = answers.sort_by("share")
        losses = []
        for name, total, weight in (("in_target", totals[1], _targets(chunk)[text]), ("everywhere", totals[0], 1)):
            counts = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, answers[name])])
            word, follows, seen = (counts[x] - mine * weight for x, mine in zip(place, own, strict=True))
            alone = (word + 1) / (total - sizes[text] * weight + n_distinct)
            # The prior: as many imagined followers as an average word needs to be trusted half.
            loss = -np.log((follows + 20 * alone) / (seen + 20))
            losses.append(np.bincount(text, loss, len(sizes)) / np.where(sizes, sizes, np.nan))
        columns = [chunk["doc_id"], pa.array(sizes), *(pa.array(x, from_pandas=True) for x in (*losses, losses[0] - losses[1]))]
        return pa.table(columns, ["doc_id", "n_words", "target_loss", "background_loss", "difference"]).filter(pc.invert(chunk["mark"]))

    scored = texts.groupBy("chunk").cogroup(answered.select("chunk", "share", "everywhere", "in_target").groupBy("chunk"))
    return scored.applyInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double, difference double")


def _own(text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often each word's key occurs in its own text."""
    _, same, counts = np.unique(text << 32 | place, return_inverse=True, return_counts=True)
    return counts[same]
