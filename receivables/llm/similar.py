"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two sets that are similar enough share one of the first elements of any common
order, if a prefix of the right length is taken. Several orders make several
such filters, and a pair must pass all of them before its sets are compared.
Every order puts elements that many documents share last, so that a common
passage brings no pairs together. The first one begins with elements of rare words:
two texts that have nothing to do with each other hardly ever share one, however many
texts there are.

Copies fall together first, as they have the same set. Within the groups that
share an element, documents are compared with one leader. What links to a leader
has joined its component, and only documents of different components are compared
further.

Large groups are split by size, as only sets of about the same size can link. In a
small group, all that remain are compared. A large one can hold many variants of one
text that are a little too far apart to link. They share nearly all of their elements,
so they are grouped anew by how they differ from a leader: two of them can only link
if these differences have much in common, and the changes that each variant made on
its own rarely do. Short sketches of the differences rule out most of the pairs that
share too little. What still meets is compared with more leaders at a time, until no
link between components can be missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.components import components
from receivables.llm.tables import keyed, only_results_stay, same_document, written
from receivables.llm.words import Words, doubled, mix, run_hashes, slices, utf8, words
from receivables.operators.joins import broadcast_if_small

_SLOTS = 1 << 19
_PARTS = 64
_LEADERS = 32
_SKETCH_BITS = 512
_BINS = 256


@only_results_stay
def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, copy, n_shingles, component_id`` for each document.

    A document's set holds its distinct runs of ``n`` words, with A-Z as a-z; a
    shorter text is one run. Two documents link when their sets have ``percent`` of
    their union in common. ``component_id`` is the smallest ``doc_id`` that links
    reach, its own included. Null texts and those without words link with nothing.
    ``copy`` is that of ``tables.keyed``. Rows with a null id take part and count as
    the largest.
    """
    texts = keyed(documents)
    common, rare = _common(texts, n)
    sets = written(
        texts.mapInArrow(partial(_prefixes, n=n, percent=percent, common=common, rare=rare), "doc_id long, copy int, n_shingles long, set long, first array<long>, second array<long>, bins array<byte>"),
        "sets",
    )
    members = _grouped(texts, sets, n, percent, common)
    sets = written(sets.select("doc_id", "copy", "n_shingles", "set"), "members")
    groups = sets.join(members, sets["set"] == members["node"], "left").select("doc_id", "copy", "n_shingles", F.coalesce("component", "set").alias("group"))
    lowest = groups.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return (
        groups.join(lowest, "group", "left")
        .select("doc_id", "copy", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))
    )


@only_results_stay
def without_near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` that stay when each group of near duplicates keeps its first one."""
    found = written(near_duplicates(documents, n, percent), "near")
    stay = found.filter("doc_id <=> component_id").select("doc_id", "copy").distinct()
    texts = documents.withColumn("_copy", F.hash("text"))
    kept = texts.join(stay, texts["doc_id"].eqNullSafe(stay["doc_id"]) & (texts["_copy"] == stay["copy"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_copy"]).select(*(f"`{x}`" for x in documents.columns))


@only_results_stay
def _grouped(texts: DataFrame, sets: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """The ``component`` of every set (``node``) that links with another."""
    member = F.struct("set", "n_shingles")
    # Dealt by element once, for both the leaders and the join with them.
    postings = sets.select(member.alias("member"), F.explode("first").alias("element")).repartition("element")
    shared = postings.groupBy("element").agg(F.max("member").alias("last"), F.min("member").alias("leader")).filter("last != leader").drop("last")
    postings = written(postings.join(shared, "element").filter("member != leader").distinct(), "postings")
    places = written(sets.filter("n_shingles > 0").groupBy("set").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy")).alias("place")), "places")
    # Once each with the first leader it meets: this brings most groups of near copies together.
    links = _verified(postings.groupBy("member").agg(F.min("leader").alias("leader")), texts, sets, places, n, percent)
    own = postings.select("element", F.col("leader").alias("member")).distinct()
    members = F.count("*").over(Window.partitionBy("element"))
    groups = components(links)
    postings = written(_mixed(postings.select("element", "member").unionAll(own), groups).withColumn("members", members), "postings")
    by_size = _mixed(_by_size(postings.filter(F.col("members") > _LEADERS), percent), groups).withColumn("members", members)
    postings = written(postings.filter(F.col("members") <= _LEADERS).unionByName(by_size), "postings")
    small = postings.filter(F.col("members") <= _LEADERS).select("member", F.lit(0).cast("long").alias("changes"), F.array_repeat(F.lit(0).cast("long"), _SKETCH_BITS // 64).alias("sketch"), "element", F.lit(0).cast("long").alias("left"), F.lit(True).alias("leads"))
    compared = _compared(postings.filter(F.col("members") > _LEADERS), texts, places, n, percent, common)
    links = compared.filter("alike").select("a", "b")
    postings = small.unionAll(compared.select(F.struct(F.col("a").alias("set"), "n_shingles").alias("member"), "changes", "sketch", F.inline("places")))
    n_leaders = _LEADERS
    while True:
        rank = F.row_number().over(Window.partitionBy("element").orderBy(F.desc("leads"), "changes", "member"))
        groups = components(links.unionAll(groups))
        postings = written(_mixed(postings, groups).withColumn("rank", rank), "postings")
        if postings.isEmpty():
            return groups
        leaders = postings.filter(F.col("leads") & (F.col("rank") <= n_leaders)).select(
            "element", F.col("member").alias("leader"), F.col("component").alias("other"), F.col("rank").alias("before"), F.col("changes").alias("changes_b"), F.col("left").alias("left_b"), F.col("sketch").alias("sketch_b")
        )
        # What two differences share begins at the first place they share, so at most the rest of each is common.
        allowed = (F.col("member.n_shingles") + F.col("leader.n_shingles")) * (100 - percent)
        needed = (F.col("changes") + F.col("changes_b")) * (100 + percent) - allowed
        enough = F.least("left", "left_b") * 2 * (100 + percent) >= needed
        # Each bit that only one sketch has stands for a shingle, or more, that only one of the two sets has.
        apart = F.aggregate(F.zip_with("sketch", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
        pairs = postings.join(leaders, "element").filter("rank > before and component != other and changes >= changes_b").filter(enough & (apart * (100 + percent) <= allowed))
        links = _verified(pairs, texts, sets, places, n, percent)
        postings = postings.filter(F.col("rank") > n_leaders).drop("rank", "component")
        n_leaders *= 64


def _by_size(postings: DataFrame, percent: int) -> DataFrame:
    """``element, member`` with every element split by the members' sizes.

    Sets that link differ in size by a factor of ``100 / percent`` at most. Bands are as wide as
    that, and each member is in its own and the next one, so it meets all that it can link with.
    """
    width = math.log(100 / percent) * (1 + 1e-9) if percent < 100 else 1e-9
    band = F.floor(F.log(F.col("member.n_shingles").cast("double")) / width)
    return postings.select("element", "member", F.explode(F.array(band, band + 1)).alias("band")).select(F.xxhash64("element", "band").alias("element"), "member")


def _mixed(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """``postings`` with each member's ``component``, where an element has several, and a member that leads if that is known."""
    element = Window.partitionBy("element")
    found = (
        postings.join(groups, F.col("member.set") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "member.set"))
        .withColumn("mixed", F.min("component").over(element) != F.max("component").over(element))
    )
    if "leads" in postings.columns:
        found = found.withColumn("mixed", F.col("mixed") & F.max("leads").over(element))
    return found.filter("mixed").select(*postings.columns, "component")


@only_results_stay
def _compared(postings: DataFrame, texts: DataFrame, places: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Each member ``a`` with the leader ``b`` of its elements: whether they link, and where to look for other partners."""
    leaders = postings.groupBy("element").agg(F.min("member").alias("leader"))
    pairs = postings.join(leaders, "element").filter("member != leader").select(F.col("member.set").alias("a"), F.col("leader.set").alias("b")).distinct()
    compared = _with_shingles(written(pairs, "pairs"), texts, places, n).mapInArrow(
        partial(_differences, percent=percent, common=common),
        "a long, b long, n_shingles long, alike boolean, changes long, sketch array<long>, places array<struct<element: long, left: long, leads: boolean>>",
    )
    return written(compared, "compared")


@only_results_stay
def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, places: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs of ``member`` and ``leader`` that have enough in common, as ``a`` and ``b``.

    Sizes, the second order and how the elements spread over bins leave few pairs; only their texts are read again.
    """
    sizes = F.least("member.n_shingles", "leader.n_shingles"), F.greatest("member.n_shingles", "leader.n_shingles")
    pairs = written(pairs.filter(sizes[0] * 100 >= sizes[1] * percent).select(F.col("member.set").alias("a"), F.col("leader.set").alias("b")).distinct(), "candidates")
    # Most sets are in no pair; the others are looked up first, so that the joins move only them.
    wanted = broadcast_if_small(written(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "wanted"))
    paired = written(sets.filter("second IS NOT NULL").select("set", "n_shingles", "second", "bins").join(wanted, "set", "left_semi").dropDuplicates(["set"]), "paired")
    # Each element that a bin has more of in one set is missing from the other.
    apart = F.aggregate(F.zip_with("bins_a", "bins_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda total, x: total + x)
    near = apart * (100 + percent) <= (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)
    # The short bins go first, so that the long prefixes move only for pairs that they leave.
    for columns, test in ((["n_shingles", "bins"], near), (["second"], F.arrays_overlap("second_a", "second_b"))):
        one, other = (paired.select(F.col("set").alias(x), *(F.col(name).alias(f"{name}_{x}") for name in columns)) for x in "ab")
        pairs = written(pairs.join(one, "a").join(other, "b").filter(test).select("a", "b"), "pairs")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    alike = common * 100 >= (F.size("shingles_a") + F.size("shingles_b") - common) * percent
    return written(_with_shingles(pairs, texts, places, n).filter(alike).select("a", "b"), "links")


def _with_shingles(pairs: DataFrame, texts: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """``a, b, shingles_a, shingles_b`` for each pair of sets."""
    wanted = places.join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set").select("set", "place.doc_id", "place.copy")
    wanted = broadcast_if_small(written(wanted, "wanted"))
    shingles = written(
        texts.join(wanted, same_document(texts, wanted)).select("set", "text").mapInArrow(partial(_shingles, n=n), "set long, shingles array<long>").dropDuplicates(["set"]),
        "shingles",
    )
    one, other = (shingles.select(F.col("set").alias(x), F.col("shingles").alias(f"shingles_{x}")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "shingles_a", "shingles_b")


def _differences(batches: Iterator[pa.RecordBatch], percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How each set ``a`` differs from its leader ``b``, as far as a third set that links to ``a`` must differ likewise.

    Sets x and y link if their difference has at most ``less / more`` of their sizes' sum. It is also what their
    differences from the leader don't share, so those must share the rest. Of two that do not both link to the
    leader, the one with fewer changes leads: it needs few places, and the other one has to look at more.
    """
    less, more = 100 - percent, 100 + percent
    for batch in batches:
        rows = [], [], [], []
        places, sketches = ([], [], []), []
        sets = ([np.asarray(x.values).view(np.uint64) for x in batch[f"shingles_{side}"]] for side in "ab")
        for leader, own, base in zip(batch["b"].to_pylist(), *sets, strict=True):
            added, removed = np.setdiff1d(own, base, assume_unique=True), np.setdiff1d(base, own, assume_unique=True)
            size, usual, changes = len(own), len(base), len(added) + len(removed)
            alike = changes * more <= less * (size + usual)
            elements = np.concatenate([added, removed])
            bits = np.zeros(_SKETCH_BITS, bool)
            bits[elements % np.uint64(_SKETCH_BITS)] = True
            sketches.append(np.packbits(bits).view(np.int64))
            # Rare elements first, then those that the leader does not have.
            order = common[elements % np.uint64(_SLOTS)].astype(np.uint64) << np.uint64(58) | elements >> np.uint64(7)
            order[len(added) :] |= np.uint64(1 << 57)
            largest = min(size * 100 // percent, usual + changes)
            shared = -((less * (largest + size) - more * (changes + max(changes, abs(largest - usual)))) // (2 * more))
            if alike:  # so the other one has too many changes to link to the leader
                shared = max(shared, (changes * more + less * (usual - size)) // (2 * more) + 1)
            leading = changes - max(shared, 1) + 1
            looking = changes - max(changes - less * (size + size * 100 // percent) // more, 1) + 1
            elements = elements[np.argsort(order)[: max(leading, looking)]]
            at = np.arange(len(elements))
            for column, value in zip(rows, (size, alike, changes, len(elements)), strict=True):
                column.append(value)
            for column, value in zip(places, (mix(elements ^ np.uint64(leader % 2**64)).view(np.int64), changes - at, at < leading), strict=True):
                column.append(value)
        if rows[0]:
            places = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in places], ["element", "left", "leads"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(rows[3])]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(rows[0], pa.int64()), pa.array(rows[1]), pa.array(rows[2], pa.int64()), _lists(sketches), pa.ListArray.from_arrays(offsets, places)],
                ["a", "b", "n_shingles", "alike", "changes", "sketch", "places"],
            )


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    return (np.unique(runs) for runs, _ in _runs(words(*utf8(texts), lower=True), n))


def _runs(found: Words, n: int, levels: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's shingle hashes in order, and the sums of their words' ``levels``."""
    hashes = doubled(found.hashes, n)
    at = np.arange(max(0, len(found.hashes) - n + 1))
    runs = run_hashes(hashes, n, at) if len(at) else at
    sums = np.concatenate([[0], np.cumsum(levels)]) if levels is not None else np.zeros(len(found.hashes) + 1, np.int64)
    for low, high in zip(found.first[:-1], found.first[1:], strict=True):
        if high - low >= n:
            yield runs[low : high - n + 1], sums[low + n : high + 1] - sums[low : high - n + 1]
        elif high > low:
            yield run_hashes(doubled(found.hashes[low:high], int(high - low)), int(high - low), np.zeros(1, np.int64)), sums[high : high + 1] - sums[low]
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)


def _common(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How common the elements of each slot are: 0 for most, more for those that many documents share. And how common words are.

    It counts all documents in tables of a fixed size. They only shape the orders, so they decide about speed, not results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _SLOTS), np.int64)
        for batch in slices(batches):
            found = words(*utf8(batch["text"]), lower=True)
            shingles = np.concatenate([np.unique(runs) for runs, _ in _runs(found, n)])
            for row, hashes in zip(counts, (shingles, found.hashes), strict=True):
                row += np.bincount((hashes % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS)
        yield packed(dict(enumerate(counts.reshape(_PARTS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, members in zip(batch["part"].to_pylist(), batch["members"], strict=True):
                sums[part] = sums.get(part, 0) + unpacked(members)
        yield packed(sums)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        # All first bytes before all second ones: counts are small, so most of this compresses to nothing.
        members = [x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in parts.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(members, pa.binary())], ["part", "members"])

    def unpacked(members: pa.Scalar) -> np.ndarray:
        return np.frombuffer(members.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()

    schema = "part int, members binary"
    found = texts.mapInArrow(count, schema).repartition(_PARTS, "part").mapInArrow(add, schema).toArrow().sort_by("part")
    counts, seen = np.concatenate([unpacked(x) for x in found["members"]]).reshape(2, -1) if len(found) else np.zeros((2, _SLOTS), np.int64)
    usual = np.median(counts)
    excess = np.maximum(counts - usual - 4 * np.sqrt(usual + 1), 0)
    return np.minimum(np.ceil(np.log2(excess + 1)), 63).astype(np.uint8), np.log2(seen + 1).astype(np.float32)


def _prefixes(batches: Iterator[pa.RecordBatch], n: int, percent: int, common: np.ndarray, rare: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's set; its prefixes and bins only where the task has not met the same set before."""
    met: set[int] = set()
    # Levels in whole steps, so that equal shingles have equal sums; 255 is the most that a sum can reach.
    rare = np.floor(rare * (255 / n / max(1, rare.max()))).astype(np.int64)
    for batch in slices(batches):
        sizes, sums, lists = [], [], ([], [], [])
        found = words(*utf8(batch["text"]), lower=True)
        for runs, levels in _runs(found, n, rare[found.hashes % np.uint64(_SLOTS)]):
            shingles, at = np.unique(runs, return_index=True)
            size = len(shingles)
            sizes.append(size)
            sums.append(int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) if size else 0)
            if not size or sums[-1] in met:
                for column in lists:
                    column.append(None)
                continue
            met.add(sums[-1])
            late = common[shingles % np.uint64(_SLOTS)].astype(np.uint64) << np.uint64(58)
            length = size + (-size * percent // 100) + 1  # less what similar sets must share, and one
            orders = levels[at].astype(np.uint64) << np.uint64(50) | shingles >> np.uint64(14), mix(shingles + np.uint64(1)) >> np.uint64(6)
            for column, order in zip(lists, orders, strict=False):
                keys = late | order
                column.append((np.partition(keys, length - 1)[:length] if length < size else keys).view(np.int64))
            lists[2].append(np.minimum(np.bincount((shingles >> np.uint64(32)).astype(np.int64) % _BINS, minlength=_BINS), 127))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["copy"], pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)), *map(_lists, lists[:2]), _lists(lists[2]).cast(pa.list_(pa.int8()))],
            ["doc_id", "copy", "n_shingles", "set", "first", "second", "bins"],
        )


def _shingles(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = _lists([x.view(np.int64) for x in _sets(batch["text"], n)])
        yield pa.RecordBatch.from_arrays([batch["set"], found], ["set", "shingles"])


def _lists(arrays: list[np.ndarray | None]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([0 if x is None else len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.int64), *(x for x in arrays if x is not None)]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=pa.array([x is None for x in arrays], pa.bool_()))
