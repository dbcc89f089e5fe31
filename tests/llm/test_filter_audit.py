"""Filter counts and their interactions against plain counting, on invented texts."""

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from receivables.llm import filter_audit, transducer
from receivables.llm.words import WORD, utf8

ODD = [None, "", " \n\t ", "\x0bx\x85y\xa0z\x1cw", "É É é", "A#B|$ % & * A#B|$", "𝄞𝄞 𝄞", "x" * 65 + " " + "x" * 65 + " " + "x" * 64, "a\x00 a \x00a"]


def facts(text):
    text = text or ""
    words = re.findall(WORD, text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(text)


def texts(rng, n):
    made = [rng.choice([" ", "\n", "  "]).join("".join(rng.choice("abÉ𝄞AB#") for _ in range(rng.choice([1, 2, 3, 9, 70]))) for _ in range(rng.randint(0, 150))) for _ in range(n)]
    return ODD + made


def test_transducer_counts_like_plain_python():
    made = texts(random.Random(1), 60)
    data, offsets = utf8(pa.array(made))
    assert list(zip(*transducer.count(data, offsets))) == [facts(text) for text in made]
    assert [len(values) for values in transducer.count(*utf8(pa.array([], pa.string())))] == [0] * 5


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(transducer, "mix", lambda values: values * np.uint64(0))
    made = ["a b a c", "a a", "b c d e f b"]
    assert transducer.count(*utf8(pa.array(made))).distinct_words.tolist() == [3, 1, 5]


def fails(name, text, earlier):
    words, distinct, capitals, symbols, points = facts(text)
    return {"A": words < 100, "B": 100 * distinct < 80 * words, "C": 100 * capitals > 10 * points, "D": symbols > 0, "E": earlier}[name]


def test_every_order_against_plain_filtering(spark):
    rng = random.Random(2)
    made = texts(rng, 20) + ["one two", "one two"] + [" ".join(map(str, range(120)))] * 4
    rows = [(i * 3, text, rng.choice(["en", "de", "", None]), "x", 7) for i, text in enumerate(made)]
    rng.shuffle(rows)
    labels = [(i * 3, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "clash") for i in range(0, len(made), 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, digest string, failed int")
    label = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string")
    got = filter_audit.interactions(filter_audit.failure_counts(filter_audit.measured(docs), label)).collect()

    first, marks = {}, {key: (quality, toxic) for key, quality, toxic, _ in labels}
    for key, text, *_ in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    expected = {}
    for part in {row[2] or "" for row in rows}:
        mine = [(row[0], {f for f in "ABCDE" if fails(f, row[1], first[row[1] or ""] < row[0])}) for row in rows if (row[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, f in enumerate(order):
                before = set(order[:step])
                removed = [key for key, failed in mine if f in failed and not failed & before]
                total[f] += len(removed)
                expected[part, "".join(order), step + 1] = (
                    sum(not failed & (before | {f}) for _, failed in mine), len(removed), sum(f in failed and bool(failed & before) for _, failed in mine),
                    sum(failed == {f} for _, failed in mine), sum(marks.get(k, (0, 0))[0] == 1 for k in removed), sum(marks.get(k, (0, 0))[1] == 1 for k in removed),
                )
        for order in permutations("ABCDE"):
            for step, f in enumerate(order):
                expected[part, "".join(order), step + 1] += (total[f],)
    keys = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): tuple(r[k] for k in keys) for r in got} == expected and len(got) == len(expected)


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string"
    label = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    run = lambda rows: {(r.failed, r.documents) for r in filter_audit.failure_counts(filter_audit.measured(spark.createDataFrame(rows, schema)), label).collect() if r.documents}
    assert run([]) == set()
    # Too short: 1. Of three copies under one id, one is the first; the one without an id comes last.
    assert run([(1, "a b", "en")] * 3 + [(None, "a b", "en")]) == {(1, 1), (17, 3)}
