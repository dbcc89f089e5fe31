"""Encoding and decoding documents with a vocabulary of merged word pieces.

Such a vocabulary drops white space and merges pieces within words only, so a
document's ids are those of its words in a row. The corpus's frequent words are
encoded once and compiled into a lexicon (:mod:`receivables.llm.automaton`) that
every task maps into memory. Words that are not in it are merged by the
vocabulary's own rules, so the lexicon changes the speed and never the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.automaton import Lexicon, compiled
from receivables.llm.tables import shipped, written
from receivables.llm.transducer import run
from receivables.llm.words import slices, utf8

# Words in the lexicon at most, and the longest one in bytes. Both bound what passes through the driver.
LEXICON_WORDS = 1 << 18
LONGEST_WORD = 48
# Merged words that a task keeps for later texts.
KEPT_WORDS = 1 << 18

# Characters by how a vocabulary splits them: letters, single digits, and the rest. Only ASCII and
# Latin letters with accents are told apart; next to any other character, words are left whole.
LETTER, DIGIT, OTHER, UNKNOWN = range(4)
APOSTROPHE = ord("'")


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each single byte, and of each pair of bytes that is one character."""
    single, double = np.full(256, UNKNOWN, np.uint8), np.full(1 << 16, UNKNOWN, np.uint8)
    for code in range(0x21, 0x7F):
        single[code] = LETTER if chr(code).isalpha() else DIGIT if chr(code).isdigit() else OTHER
    for code in range(0xC0, 0x180):
        # U+0130 falls apart when it is put into lower case.
        if chr(code).isalpha() and code != 0x130:
            lead, follow = chr(code).encode()
            double[lead << 8 | follow] = LETTER
    return single, double


_SINGLE, _DOUBLE = _kinds()


def word_parts(data: np.ndarray, offsets: np.ndarray, whole: tuple[bytes, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of words begin and end that a vocabulary always encodes apart.

    A part ends where letters meet other characters, and around digits, but not after
    an apostrophe, as it may belong to an ending like 's. Words with one of the
    two-byte beginnings ``whole`` may hold a special token and are not divided.
    """
    _, starts, ends = run(data, offsets)
    kinds = _SINGLE[data]
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC5))
    kinds[lead] = kinds[lead + 1] = _DOUBLE[data[lead].astype(np.int64) << 8 | data[lead + 1]]
    left, right = kinds[:-1], kinds[1:]
    cut = ((left != right) | (left == DIGIT)) & (left != UNKNOWN) & (right != UNKNOWN) & (data[:-1] != APOSTROPHE)
    at = np.flatnonzero(cut) + 1
    word = np.searchsorted(starts, at, "right") - 1
    inside = (word >= 0) & (at > starts[word]) & (at < ends[word]) if len(starts) else np.zeros(len(at), bool)
    for beginning in whole:
        found = np.flatnonzero((data[:-1] == beginning[0]) & (data[1:] == beginning[1]))
        inside &= ~np.isin(word, np.searchsorted(starts, found, "right") - 1)
    at = at[inside]
    return np.sort(np.concatenate([starts, at])), np.sort(np.concatenate([ends, at]))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow array."""
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    gathered = data[np.repeat(starts - places[:-1], ends - starts) + np.arange(places[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(gathered)])


@cache
def _tokenizer(vocabulary: str):
    import os

    # Spark already runs a task on each core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _special(tokenizer) -> tuple[bytes, ...]:
    return tuple({token.content.encode()[:2] for token in tokenizer.get_added_tokens_decoder().values()})


def frequent_words(documents: DataFrame, whole: tuple[bytes, ...], limit: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent parts of words in all documents, ``limit`` at most, in ascending order.

    Equally frequent ones come together or not at all: words are first counted by how
    frequent they are, in steps of a twelfth or less, and only those above the last
    step that fits reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            data, offsets = utf8(batch["text"])
            starts, ends = word_parts(data, offsets, whole)
            short = ends - starts <= LONGEST_WORD
            counted = _strings(data, starts[short], ends[short]).value_counts()
            yield pa.RecordBatch.from_arrays([counted.field(0), counted.field(1)], names=["word", "count"])

    counts = documents.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counts = written(counts.withColumn("step", F.floor(8 * F.log2("count"))), "word-counts")
    least, total = None, 0
    for step, words in sorted(counts.groupBy("step").count().collect(), reverse=True):
        total += words
        if total > limit:
            break
        least = step
    return sorted(counts.where(F.col("step") >= F.lit(least)).select("word").toArrow()["word"].to_pylist())


def encode(documents: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text, as unsigned 32-bit numbers in a row, least byte first.

    ``vocabulary`` is a tokenizer file. Special tokens that a text spells out get their
    own id and none is added. A null text has no ids; repeated rows are encoded each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        rules = file.read()
    tokenizer = _tokenizer(rules)
    whole = _special(tokenizer)
    words = frequent_words(documents, whole, lexicon_words)
    known = tokenizer.encode_batch([word.decode() for word in words], add_special_tokens=False)
    name = shipped(documents.sparkSession, compiled(words, [encoding.ids for encoding in known]), "lexicon")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, merger, merged = Lexicon.mapped(SparkFiles.get(name)), _tokenizer(rules), {}
        for batch in slices(batches):
            data, offsets = utf8(batch["text"])
            starts, ends = word_parts(data, offsets, whole)
            numbers = lexicon.numbers(data, starts, ends)
            unseen = np.flatnonzero(numbers < 0)
            found = _strings(data, starts[unseen], ends[unseen]).dictionary_encode()
            spelled = found.dictionary.to_pylist()
            if len(merged) > KEPT_WORDS:
                merged.clear()
            new = [word for word in spelled if word not in merged]
            merged.update(zip(new, (np.array(e.ids, np.int32) for e in merger.encode_batch([word.decode() for word in new], add_special_tokens=False))))
            pieces = [merged[word] for word in spelled]
            # The ids of merged words follow those of the lexicon.
            first = np.concatenate([lexicon.first, len(lexicon.ids) + np.cumsum([len(piece) for piece in pieces], dtype=np.int64)])
            ids = np.concatenate([lexicon.ids, *pieces])
            numbers[unseen] = len(lexicon.first) - 1 + found.indices.to_numpy()
            lengths = first[numbers + 1] - first[numbers]
            places = np.concatenate([[0], np.cumsum(lengths)])
            row = ids[np.repeat(first[numbers] - places[:-1], lengths) + np.arange(places[-1])]
            bounds = 4 * places[np.searchsorted(starts, offsets)]
            encoded = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(row.astype("<i4"))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], encoded], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(convert, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the tokens of ``ids`` as the vocabulary spells them, with spaces between.

    For vocabularies that define no other way to put tokens together.
    """
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = _tokenizer(file.read())
    if tokenizer.decoder is not None:
        raise ValueError("the vocabulary puts its tokens together by rules of its own")
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(tokens)
        for batch in batches:
            for row in range(0, len(batch), 64):
                part = batch.slice(row, 64)
                ids = part["ids"].to_pylist()
                bounds = np.concatenate([[0], np.cumsum([len(i or b"") // 4 for i in ids])]).astype(np.int32)
                taken = spelled.take(pa.array(np.frombuffer(b"".join(i or b"" for i in ids), "<u4")))
                decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), taken), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    schema = encoded.schema
    return encoded.mapInArrow(spell, type(schema)([*schema.fields]).add("decoded", "string"))
