"""The lexicon and the encoding against the tokenizer itself, on invented texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from receivables.llm import word_encoding
from receivables.llm.automaton import Lexicon, compiled
from receivables.llm.words import utf8

PIECES = [*"aAbzsStTmMdDrReEvVlL'''.,-<|>#0129 \n\t\r\x0b\x00\x1c_", "<|endoftext|>", "<|startoftext|>", "É", "é", "ñ", "×", "÷", "İ", "ı", "ſ", "ŉ"]
PIECES += ["́", "̸", "Σ", "ß", "𝄞", "\xa0", "​", "ᄀ", "ᅡ", "中", "٣", "½", "ª", "ǆ", "ﬁ", "Å", "\x85", "\x7f", "the", "The", "don't"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_lexicon_numbers_words_and_shares_endings():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(0, 6))).encode() for _ in range(400)} | {b"walking", b"talking", b"walked", b"talked"})
    ids = [[i] * (i % 3) for i in range(len(words))]
    lexicon = Lexicon(np.frombuffer(compiled(words, ids), np.int32))
    tried = words + [b"walk", b"walkings", b"d", b"abcabca"]
    data, offsets = utf8(pa.array([w.decode() for w in tried]))
    got = lexicon.numbers(data, offsets[:-1], offsets[1:])
    assert got.tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert [lexicon.ids[lexicon.first[i] : lexicon.first[i + 1]].tolist() for i in range(len(words))] == ids
    few = Lexicon(np.frombuffer(compiled([b"talked", b"talking", b"walked", b"walking"], [[]] * 4), np.int32))
    assert len(few.final) == 9  # one path for both words once their first letter is read
    assert Lexicon(np.frombuffer(compiled([], []), np.int32)).numbers(data, offsets[:-1], offsets[1:]).max() == -1


def test_parts_of_words_encode_apart(vocabulary):
    tokenizer, rng = Tokenizer.from_file(vocabulary), random.Random(2)
    whole = word_encoding._special(tokenizer)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(20_000)]
    data, offsets = utf8(pa.array(texts))
    starts, ends = word_encoding.word_parts(data, offsets, whole)
    parts = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    first = np.searchsorted(starts, offsets)
    ids = [e.ids for e in tokenizer.encode_batch(parts, add_special_tokens=False)]
    for i, expected in enumerate(tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert [x for part in ids[first[i] : first[i + 1]] for x in part] == expected.ids, texts[i]


@pytest.mark.parametrize("lexicon_words", [1 << 18, 20, 0])
def test_encoding_and_decoding_equal_the_tokenizer(spark, vocabulary, lexicon_words):
    tokenizer, rng = Tokenizer.from_file(vocabulary), random.Random(3)
    texts = [None, "", " \n", "x" * 3000, "the cat " * 200_000] + ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, text, 1, b"") for i, text in enumerate(texts)] + [(7, texts[7], 1, b""), (None, "the", 1, b"")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, decoded int, ids binary")
    got = word_encoding.decode(word_encoding.encode(docs, vocabulary, lexicon_words), vocabulary).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "the" if row.doc_id is None else texts[row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_encoding.decode(word_encoding.encode(docs.limit(0), vocabulary), vocabulary).count() == 0
