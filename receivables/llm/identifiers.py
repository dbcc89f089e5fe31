"""Personal identifiers: fixed formats, and others that the corpus itself gives away.

Identifiers in a fixed format are the seeds. The words around them form lexical
patterns. All texts are searched again for whatever else stands in those patterns,
and Spark scores both sides of this graph in turn: a pattern by the share of known
identifiers among what fills it, a filler by its best pattern. Confident fillers are
identifiers that no format describes; their surroundings give patterns for the next
search.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.tables import keyed, written
from receivables.llm.words import slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What fills a pattern's slot has one of these characters; plain prose is never an identifier.
_MARK = re.compile(r"[0-9@\[(]+")
_TOKEN = re.compile(r"\S+")
_NO_LETTERS = re.compile(r"[\W\d_]+")
_LONGEST = 6  # tokens in a slot
_BITS = 1 << 24

_MENTION = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
_MENTIONS = "doc_id long, copy int, mentions array<struct<kind int, start int, end int, value string, patterns array<string>>>"


def known_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all identifiers in a fixed format, leftmost and without overlap for each kind."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and _is_card(m[0])]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_card(text: str) -> bool:
    digits = [int(x) for x in text if x.isdigit()]
    doubled = [x * 2 - 9 * (x > 4) for x in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


class _Surroundings:
    """A text's tokens, and the patterns around any run of them."""

    def __init__(self, text: str) -> None:
        self.text, self.spans = text, [m.span() for m in _TOKEN.finditer(text)]
        self.starts = [start for start, _ in self.spans]
        self._words: dict[int, str] = {}

    def word(self, i: int) -> str:
        """A token's letters in lower case; a bar beyond the text's ends; nothing for a token without letters."""
        if not 0 <= i < len(self.spans):
            return "|"
        if i not in self._words:
            self._words[i] = _NO_LETTERS.sub("", self.text[slice(*self.spans[i])]).lower()
        return self._words[i]

    def patterns(self, first: int, last: int) -> list[str]:
        """Three words around the slot ``first`` to ``last``: two before and one after, or the other way round."""
        b, a, c, d = (self.word(i) for i in (first - 2, first - 1, last + 1, last + 2))
        both = [(f"{b} {a}_{c}", (b, a, c)), (f"{a}_{c} {d}", (a, c, d))]
        return [pattern for pattern, words in both if all(words) and set(words) != {"|"}]


def _value(text: str) -> str:
    return re.sub(r"\W", "", text).lower()


def _seeds(text: str) -> Iterator[dict]:
    """Identifiers in a fixed format, with the patterns around them."""
    if known := known_identifiers(text):
        around = _Surroundings(text)
        for kind, start, end in known:
            patterns = around.patterns(bisect_right(around.starts, start) - 1, bisect_right(around.starts, end - 1) - 1)
            yield {"kind": kind, "start": start, "end": end, "value": _value(text[start:end]), "patterns": patterns}


def _fillers(text: str, wanted: Callable[[str], bool]) -> Iterator[dict]:
    """What stands in one of the ``wanted`` patterns and overlaps no identifier in a fixed format.
    A pattern takes the shortest filler around a mark."""
    if not _MARK.search(text):
        return
    around, before, taken = _Surroundings(text), -1, None
    for mark in _MARK.finditer(text):
        marked = bisect_right(around.starts, mark.start()) - 1
        if marked == before:
            continue
        seen: set[str] = set()
        for first in range(marked, max(before, marked - _LONGEST), -1):
            if not wanted(around.word(first - 1)):
                continue
            for last in range(marked, min(first + _LONGEST, len(around.spans))):
                patterns = [x for x in around.patterns(first, last) if x not in seen]
                if not any(map(wanted, patterns)):
                    continue
                seen.update(patterns)
                if taken is None:
                    taken = _merged(known_identifiers(text))
                filler = text[around.spans[first][0] : around.spans[last][1]]
                start = around.spans[first][0] + len(filler) - len(filler.lstrip(".,;:!?\"'"))
                end = around.spans[first][0] + len(filler.rstrip(".,;:!?\"'"))
                place = bisect_right(taken, (end - 1, len(text))) - 1
                if start < end and not (place >= 0 and taken[place][1] > start):
                    yield {"kind": None, "start": start, "end": end, "value": _value(text[start:end]), "patterns": patterns}
        before = marked


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What the spans of all kinds cover, in order and apart."""
    covered: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, start, end in spans):
        if covered and start <= covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]))
        else:
            covered.append((start, end))
    return covered


def _mentions(documents: DataFrame, find: Callable[[str], Iterator[dict]]) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            mentions = [list(find(text)) if text else [] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy"], pa.array(mentions, pa.list_(_MENTION))], ["doc_id", "copy", "mentions"])

    return keyed(documents).mapInArrow(extract, _MENTIONS)


def _filter_of(patterns: DataFrame) -> Callable[[str], bool]:
    """A test that every pattern passes, and the word before its slot; few other texts do. Its size is fixed (2 MB)."""
    keys = patterns.select(F.explode(F.array("pattern", F.regexp_extract("pattern", r"([^ _]*)_", 1))).alias("key"))
    bit = keys.select((F.crc32(F.col("key").cast("binary")) % _BITS + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = bytearray(_BITS // 8)
    for part in parts:
        bits[(part["part"] - 1) * len(part["bits"]) : part["part"] * len(part["bits"])] = part["bits"]
    bits = bytes(bits)

    def wanted(key: str) -> bool:
        bit = zlib.crc32(key.encode()) % _BITS
        return bits[bit >> 3] >> (bit & 7) & 1 == 1

    return wanted


def _scored(graph: DataFrame, rounds: int) -> DataFrame:
    """``kind, value, score`` of all fillers. ``graph`` has ``kind, value, known, pattern``."""
    scores = graph.filter("known").select("kind", "value", F.lit(1.0).alias("score")).distinct()
    for _ in range(rounds):
        # One imagined stranger keeps patterns that were seen once or twice from being sure.
        patterns = graph.join(scores, ["kind", "value"], "left").groupBy("kind", "pattern").agg((F.coalesce(F.sum("score"), F.lit(0.0)) / (F.count("*") + 1)).alias("trust"))
        scores = written(graph.join(patterns, ["kind", "pattern"]).groupBy("kind", "value").agg(F.max(F.when(F.col("known"), 1.0).otherwise(F.col("trust"))).alias("score")), "scores")
    return scores


def find_identifiers(documents: DataFrame, searches: int = 2, rounds: int = 3, confidence: float = 0.75) -> DataFrame:
    """``doc_id``, ``copy`` (as in ``tables.keyed``) and ``spans`` for each document.

    ``spans`` is a sorted list of (kind, start, end, known): ``kind`` is a place in
    :data:`KINDS`, positions count characters, and ``known`` tells fixed formats
    from identifiers that the patterns add. The latter never overlap the former; they
    have up to six tokens and a digit, an at sign or a bracket. One that fits several
    kinds gets the surest, then the first. A null text has none; a repeated row has the
    same spans each time. ``searches`` is how often the texts are searched for fillers.
    """
    found = written(_mentions(documents, _seeds), "mentions")
    edges = lambda mentions: mentions.select("kind", "value", F.explode("patterns").alias("pattern"))
    known = written(edges(found.select(F.inline("mentions"))).distinct(), "seeds")
    # Fewer fillers can't make a pattern sure enough, whatever else fills it.
    fewest = confidence / (1 - confidence)
    sure, added, searched = known, None, 0
    for _ in range(searches):
        patterns = written(sure.groupBy("kind", "pattern").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest).select("kind", "pattern"), "patterns")
        # Patterns are only ever added. With no new one, another search would find the same again.
        if (n_patterns := patterns.count()) == searched:
            break
        searched, wanted = n_patterns, _filter_of(patterns)
        fillers = written(_mentions(documents, lambda text, wanted=wanted: _fillers(text, wanted)).select("doc_id", "copy", F.inline("mentions")), "fillers").drop("kind")
        filled = fillers.select("value", F.explode("patterns").alias("pattern")).distinct().join(patterns, "pattern").select("kind", "value", F.lit(False).alias("known"), "pattern")
        seeds = known.select("kind", "value", F.lit(True).alias("known"), "pattern")
        graph = filled.join(seeds, ["kind", "value", "pattern"], "left_anti").unionByName(seeds)
        scores = _scored(written(graph, "graph"), rounds).filter(F.col("score") >= confidence)
        added = written(fillers.join(scores, "value"), "added")
        sure = known.union(edges(added)).distinct()
    spans = F.transform("mentions", lambda m: F.struct(m["kind"], m["start"], m["end"], F.lit(True).alias("known")))
    if added is None:
        return found.select("doc_id", "copy", F.sort_array(spans).alias("spans"))
    added = (
        added.groupBy("doc_id", "copy", "start", "end")
        .agg(F.max(F.struct("score", (-F.col("kind")).alias("rank"))).alias("best"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
        .agg(F.collect_list(F.struct((-F.col("best")["rank"]).alias("kind"), "start", "end", F.lit(False).alias("known"))).alias("added"))
    )
    return found.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left").select(
        "doc_id", "copy", F.sort_array(F.concat(spans, F.coalesce("added", F.array().cast(added.schema["added"].dataType)))).alias("spans")
    )


def redacted(documents: DataFrame) -> DataFrame:
    """``documents`` with each identifier in ``text`` replaced by its kind in angle brackets."""
    spans = find_identifiers(documents).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "copy"]).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("spans").alias("_spans"))
    joined = documents.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash("text") == F.col("_copy")), "left")
    # The spans by start, each with the end of what is covered so far; pieces of text stand between them.
    ordered = F.sort_array(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    names = F.array(*map(F.lit, KINDS))
    text = F.aggregate(
        ordered,
        state,
        lambda s, x: F.when(x["start"] < s["done"], F.struct(s["text"].alias("text"), F.greatest(s["done"], x["end"]).alias("done"))).otherwise(
            F.struct(F.concat(s["text"], F.substring("text", s["done"] + 1, x["start"] - s["done"]), F.lit("<"), F.get(names, x["kind"]), F.lit(">")).alias("text"), x["end"].alias("done"))
        ),
        lambda s: F.concat(s["text"], F.substring("text", s["done"] + 1, F.length("text"))),
    )
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text)).select(*(f"`{x}`" for x in documents.columns))
