"""The other corpus operators and the pipeline, on invented texts."""

import math
import os
import random
import re
import textwrap
from collections import Counter

import pytest

import corpus_pipeline
from receivables.llm import jobs, language, lengths, licences, mixing, rules, tiling
from receivables.llm.words import WORD

DOCS = "doc_id long, text string, source string"


def sentence(rng, n=30, letters="aeiou"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def test_tiles_find_whole_and_reordered_items(spark):
    rng = random.Random(1)
    items = [sentence(rng, 24) for _ in range(5)] + [None, "too short"]
    halves = items[1].split()
    texts = {
        1: sentence(rng) + " " + items[0].upper() + " " + sentence(rng),
        2: " ".join(halves[12:]) + " " + sentence(rng, 5) + "\n" + " ".join(halves[:12]),
        3: sentence(rng, 100) + " " + " ".join(items[2].split()[:7]),
        4: None,
        5: "too short",
    }
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(1, texts[1], 1)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block_chars in (64 << 20, 100):
        got = tiling.contaminated(docs, bench, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.covered_words, r.n_tiles) for r in got) == [(1, 0, 24, 1), (1, 0, 24, 1), (2, 1, 24, 2)]
    assert sorted(r.doc_id for r in tiling.without_leaks(docs, bench).collect()) == [3, 4, 5]
    assert tiling.contaminated(docs, bench.limit(0)).count() == tiling.contaminated(docs.limit(0), bench).count() == 0


def facts(text):
    found = re.findall(WORD, text or "")
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_rules_against_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a b\na b\n\n \n#<é>", "x " * 50, "a b c d e f g h i " * 3, "\x0bx\x85y\xa0z\x1cw"]
    texts += [rng.choice([" ", "\n"]).join(sentence(rng, rng.randint(1, 9), "ab") for _ in range(9)) for _ in range(30)]
    rows = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], DOCS + ", rules int")
    for row in rules.measured(rows).collect():
        assert tuple(row.rules)[:5] == facts(row.text)
        assert row.rules.base_failed == (row.rules.n_words < 20 or 100 * row.rules.n_repeat_words > 30 * row.rules.n_words)


def test_a_bad_host_takes_its_documents_down(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng) if i % 10 else "bad", f"good{i % 7}") for i in range(700)]
    rows += [(1000 + i, "bad" if i % 10 else sentence(rng), "awful") for i in range(100)]
    rows += [(2000, sentence(rng), None), (2001, sentence(rng), "single")]
    got = {r.doc_id: r.kept for r in rules.judged(rules.measured(spark.createDataFrame(rows, DOCS))).collect()}
    assert all(got[i] == (i % 10 > 0) for i in range(700)) and not any(got[1000 + i] for i in range(100))
    assert got[2000] and got[2001]
    assert rules.judged(rules.measured(spark.createDataFrame([], DOCS))).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(1, 40)), "abcdefg"[min(6, int(rng.expovariate(0.7)))]) for i in range(3000)]
    rows += [(5000, None, None), (5001, "one two", None), (5002, "", "empty"), (1, rows[1][1], rows[1][2])]
    docs = mixing.sized(spark.createDataFrame(rows, DOCS)).cache()
    mix = mixing.copies(docs, mixing.mix_plan(docs)).collect()
    assert len(mix) == len(rows)
    total, taken, size, target = sum(r.size for r in mix), Counter(), Counter(), {}
    for r in mix:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * total)
    levels = {}
    for place, source in enumerate(sorted((x for x in target if x), key=str.encode) + [None]):
        assert abs(taken[source] - target[source]) <= 20.5 and target[source] <= 2 * size[source]
        if target[source] < 2 * size[source]:
            levels[source] = target[source] / (5, 2, 1)[place % 3]
    assert max(levels.values()) == pytest.approx(min(levels.values()))
    assert {(r.doc_id, r.copies) for r in mixing.copies(docs, mixing.mix_plan(docs)).collect()} == {(r.doc_id, r.copies) for r in mix}
    assert mixing.copies(docs.limit(0), mixing.mix_plan(docs.limit(0))).count() == 0


def test_histogram_answers_every_limit(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = [None, "", "one", "one two", "one two", "é" * 50, "a b c " * 20]
    found = lengths.encoded_lengths(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    sizes = sorted(r.n_tokens for r in found.collect())
    rows = lengths.length_histogram(found).collect()
    assert {r.n_tokens for r in rows} == set(sizes) and sizes[:5] == [0, 0, 1, 2, 2]
    for r in rows:
        assert r.tokens_kept == sum(min(x, r.n_tokens) for x in sizes)
        assert r.documents_cut == sum(x > r.n_tokens for x in sizes)
        assert r.share_whole == pytest.approx(sum(x <= r.n_tokens for x in sizes) / len(sizes))
    assert lengths.length_histogram(found.limit(0)).count() == 0


def test_target_like_texts_score_lower_unseen(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 60, "abcd" if i % 2 else "cdef")) for i in range(600)] + [(900, None), (901, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.filter("doc_id < 300 and doc_id % 2 = 1")
    got = {r.doc_id: r.difference for r in language.cross_entropy_difference(docs, target).collect()}
    unseen = [(got[i], i % 2) for i in range(300, 600)]
    better = sum(a < b for a, x in unseen if x for b, y in unseen if not y) / 150**2
    assert better > 0.95 and got[900] is None and got[901] is None


def test_losses_match_plain_counts_of_words_and_pairs(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.3)) % 5000}" for _ in range(rng.randint(1, 80))) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [(text or "").split() for text in texts]
    pairs = [list(zip(["", *x], x)) for x in split]

    def loss(i, others):
        one, two = Counter(w for k in others for w in split[k]), Counter(p for k in others for p in pairs[k])
        seen = Counter(a for k in others for a, _ in pairs[k])
        alone = lambda w: (one[w] + 1) / (one.total() + len({w for x in split for w in x}))
        return -sum(math.log((two[a, w] + 20 * alone(w)) / (seen[a] + 20)) for a, w in pairs[i]) / len(split[i])

    for chunk_bytes in (1 << 20, 2000):
        got = {r.doc_id: r for r in language.cross_entropy_difference(docs, docs.filter("doc_id < 50"), chunk_bytes).collect()}
        assert len(got) == len(texts)
        for i in (0, 7, 49, 50, 120, 199):
            assert got[i].background_loss == pytest.approx(loss(i, set(range(202)) - {i}))
            assert got[i].target_loss == pytest.approx(loss(i, set(range(50)) - {i}))


def test_only_half_of_the_counts_are_asked_for_at_a_time(spark, monkeypatch):
    tables, written = [], language.written
    monkeypatch.setattr(language, "written", lambda df, purpose: tables.append(written(df, purpose)) or tables[-1])
    docs = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(id, id + 40), x -> hash(x))) AS text")
    assert language.cross_entropy_difference(docs, docs.filter("doc_id < 50"), 20_000).count() == 200
    shares = [{r.share for r in table.select("share").distinct().collect()} for table in tables]
    assert len(shares) == 2 and not shares[0] & shares[1] and abs(len(shares[0]) - len(shares[1])) <= 1


def test_notices_are_confirmed_by_wording(spark):
    texts = {
        1: "Some words. Licensed under the Apache License, Version 2.0. More.",
        2: "x\nreleased under the  MIT license\ny",
        3: "He lost his driving licence, and the permission to drive, for one year.",
        4: None,
        5: "This work is licensed under the GNU General Public License, version 3.",
    }
    got = licences.find_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.changed) for r in got) == [(1, "Apache-2.0", 0.0), (2, "MIT", 0.0), (5, "GPL-3.0", 0.0)]
    assert texts[1][got[0].start : got[0].end] == licences.NOTICES["Apache-2.0"]


def test_notices_keep_their_licence_across_lines_and_in_full(spark):
    permission = licences.TEXTS["MIT"].split("\n\n")[0]
    texts = {
        1: ("Some words.\nAll rights reserved.", ["All-rights-reserved"]),
        2: ("# SPDX-License-Identifier: MIT\nimport this", ["MIT"]),
        3: ("Title\n\n" + textwrap.fill(permission, 60), ["MIT"]),
        4: ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        5: ("This work is licensed under the GNU General Public\nLicense, version 3.", ["GPL-3.0"]),
        6: ("Licensed under the Apache License, Version 1.1.", []),
        7: ("\n\n".join(licences.TEXTS["BSD-3-Clause"].split(". ")), ["BSD-3-Clause"] * 6),
    }
    got = licences.find_notices(spark.createDataFrame([(k, v[0]) for k, v in texts.items()], "doc_id long, text string")).collect()
    for k, (_, names) in texts.items():
        assert [r.licence for r in got if r.doc_id == k] == names, k
    for name, sentence in licences._templates(licences.NOTICES, licences.TEXTS):
        assert any(re.search(rf"(?i)\b{cue}(?=[0-9]|\b)", sentence) for cue in licences._cues(sentence)), name


def test_no_changed_word_hides_a_notice(spark):
    """Each word of a long sentence is changed in turn, and its longest ones together."""
    permission = licences.TEXTS["MIT"].split("\n\n")[0]
    found = permission.split(" ")
    longest = sorted(set(re.findall("[a-z]+", permission)), key=len)[-8:]
    texts = [" ".join([*found[:i], "xyz", *found[i + 1 :]]) for i in range(len(found))] + [re.sub("|".join(longest), "xyz", permission), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in licences.find_notices(docs).collect()) == [(i, "MIT") for i in range(len(texts) - 2)]
    assert licences.find_notices(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(7)
    clean = [sentence(rng, 80) for _ in range(40)]
    item = sentence(rng, 20)
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(clean)]
    rows += [(100 + i, text, "en", "s0", 0) for i, text in enumerate(clean[:10])]
    rows += [(200, f"{clean[0][::-1]} {item}", "en", "s1", 0), (201, "short", "en", "s1", 0), (202, None, None, None, None)]
    rows += [(300, sentence(rng, 40) + " me@mail.example", "en", "s2", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 300} and kept[300].endswith(" <email>")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mix} <= set(kept) and max(r.repeat for r in mix) == 2


@pytest.mark.parametrize("job", ["benchmark_leaks", "personal_identifiers", "source_mix", "quality_verdicts", "similar_documents", "language_scores", "licence_notices"])
def test_jobs_run_over_a_folder(spark, data_dir, job):
    assert getattr(jobs, job)(spark, f"{data_dir}/sf0.001").count() > 0


def test_stages_keep_columns_with_the_names_they_use(spark):
    rng = random.Random(9)
    names = ["host", "host_kept", "rules", "kept", "name", "certain", "fraction", "last_rank", "chance", "size", "copies", "target", "document", "with.dot"]
    rows = [(i, sentence(rng, 40), f"h{i % 3}", *(f"{name}{i}" for name in names)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in names))
    passed = corpus_pipeline.apply_quality_rules(spark, docs, "")
    assert passed.columns == docs.columns and sorted(map(tuple, passed.collect())) == rows
    mixed = corpus_pipeline.mix_sources(spark, docs.withColumn("repeat", docs["doc_id"]), "")
    assert mixed.columns == [*docs.columns, "repeat"]
    assert {tuple(r)[:-1] for r in mixed.collect()} <= set(rows)
