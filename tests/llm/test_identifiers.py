"""Identifiers in invented texts; no address, number or card here belongs to anyone."""

import re

from receivables.llm import identifiers
from receivables.llm.identifiers import find_identifiers, known_identifiers, redacted


def test_fixed_formats_match_the_plain_expressions():
    text = "a.b@c.d a@b@c.d.e@f.g x@ y@z 1.2.3.4.5 300.1.1.1 001.2.3.4 +1 (555) 010-2000) +1 2; 4111 1111-1111 1111; 4111111111111112; é+12345678 (0) é 7"
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found = known_identifiers(text)
    assert [x[1:] for x in found if x[0] == 0] == emails
    assert [x[1:] for x in found if x[0] == 1] == ips
    assert [text[a:b] for kind, a, b in found if kind == 2] == ["4111 1111-1111 1111"]
    assert [text[a:b] for kind, a, b in found if kind == 3] == ["+1 (555) 010-2000", "+12345678 (0"]


def test_patterns_find_what_no_format_describes(spark):
    rows = [(i, f"Please call us +1 555 010 {1000 + i} today") for i in range(6)]
    rows += [(10, "please call us 555 010 9999 today"), (11, "order number 555 010 7777 shipped"), (12, None), (13, ""), (13, ""), (None, "me@mail.example")]
    got = {r.doc_id: [(s.kind, s.known) for s in r.spans] for r in find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == [(3, True)] and got[10] == [(3, False)]
    assert got[11] == got[12] == got[13] == [] and got[None] == [(0, True)]


def test_redaction_keeps_the_rest_and_all_columns(spark):
    rows = [(1, "é me@mail.example, 10.0.0.1!", "x"), (1, "é me@mail.example, 10.0.0.1!", "x"), (2, "nothing", "y"), (3, None, "z")]
    got = redacted(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    assert got.columns == ["doc_id", "text", "spans"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "é <email>, <ip>!", "x"), (1, "é <email>, <ip>!", "x"), (2, "nothing", "y"), (3, None, "z")]


def test_every_kind_gains_spans_from_its_surroundings(spark):
    """Invented identifiers in unusual formats stand where usual ones do; other things stand elsewhere."""
    seeds = {
        "write to {} for details": [f"user{i}@mail.example" for i in range(12)],
        "logged in from {} at noon": [f"10.0.{i}.7" for i in range(12)],
        "please charge card {} for it": ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "3088000000000009"],
        "ring her on {} after lunch": [f"+1 555 010 {2000 + i}" for i in range(12)],
    }
    unusual = {"write to {} for details": "jane [at] mail [dot] com", "logged in from {} at noon": "fe80::1", "please charge card {} for it": "4111-xxxx-1112", "ring her on {} after lunch": "(555) 010 9999"}
    rows = [frame.format(value) for frame, values in seeds.items() for value in values]
    hidden = len(rows)
    rows += [f"Words before; {frame.format(unusual[frame])}, and after." for frame in seeds]
    rows += ["the 12 of us [all] left at 10:30 for lunch", "write to him for details", "section 4.2 holds (see note) 17 items"]
    found = find_identifiers(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    got = {r.doc_id: [(s.kind, s.known, rows[r.doc_id][s.start : s.end]) for s in r.spans] for r in found}
    for i, frame in enumerate(seeds):
        assert got[hidden + i] == [(i, False, unusual[frame])]
    assert all(len(got[i]) == 1 and got[i][0][1] for i in range(hidden)) and not any(got[i] for i in range(hidden + 4, len(rows)))


def test_found_identifiers_lead_to_new_patterns(spark):
    rows = ["what is 555-7777 please write"]
    rows += [f"my number is +1 555 010 {3000 + i} please" for i in range(60)]
    rows += [f"her number is 555-{i:04} please write back" for i in range(20)]
    for searches, spans in ((1, 0), (2, 1)):
        found = find_identifiers(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), searches).collect()
        assert {r.doc_id: len(r.spans) for r in found}[0] == spans
    assert find_identifiers(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_with_many_numbers(spark):
    text = " ".join(f"no {i} 555 010 {i % 9000 + 1000}" for i in range(60_000)) + " a" + "b1" * 500_000
    rows = [(i, f"no +1 555 010 {i + 1000} no") for i in range(9)] + [(100, text)]
    assert find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).count() == 10


def test_texts_are_searched_only_where_something_new_can_stand(spark, monkeypatch):
    """Texts without a digit, at sign or bracket aren't split; without a new pattern the texts aren't read again."""
    with monkeypatch.context() as patched:
        patched.setattr(identifiers, "_Surroundings", None)
        assert list(identifiers._fillers("plain words and nothing else", lambda key: True)) == []
    searches, filter_of = [], identifiers._filter_of
    monkeypatch.setattr(identifiers, "_filter_of", lambda patterns: searches.append(1) or filter_of(patterns))
    rows = [(i, f"Please call us +1 555 010 {1000 + i} today") for i in range(6)]
    assert find_identifiers(spark.createDataFrame(rows, "doc_id long, text string"), searches=5).count() == 6
    assert len(searches) == 1
