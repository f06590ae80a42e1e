"""Groups of near-duplicate texts by a blocked product of the text-by-shingle matrix.

Texts link when their sets of five-word shingles have a Jaccard similarity of at
least the threshold t. The matrix has a row for each distinct set and a column for
each shingle; its product with its own transpose has the sizes of all overlaps.

* All sets use one order of shingles, rare ones first. Two sets of size n and m can
  only link if they share one of the first n - ceil(t n) + 1 and m - ceil(t m) + 1
  shingles, so only these entries take part. The order comes from hashed counts over
  all texts; it decides how much work there is, never what is found.
* Columns are dealt out in blocks by shingle. A set first meets one leader in each
  column; the pairs' overlaps are summed over the blocks, pairs whose sizes rule out
  a link are discarded, and each set is compared with its best leader: by sketches
  that bound the overlap from above first, and whole where these allow a link.
  That joins a group of thousands of copies with a few links for each. Sets that miss
  it are compared with some other leaders.
* Then, in columns where sets of different components still meet, the product is
  formed for the pairs of different components whose sizes and places in the column
  still allow enough overlap, so no link between them is lost. A pair is not formed
  again in a column that follows another one of the same two sets.

Texts with equal sets are one row of the matrix throughout. Words are split at ASCII
white space, and A to Z count as lower case. Shingles are held as 64-bit hashes.

Defined results: a text with fewer than five words has one shingle, all its words; a
NULL, empty or blank text has none and links with nothing. Rows that repeat a
document id are texts like others."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.components import connected_components, drawn_together
from wardflow.llm.tables import read_input, staged, staged_within
from wardflow.llm.tokens import blocks

WORDS, PERCENT = 5, 75
SLOT_BITS = 22
#: Rounds of comparing sets with leaders of other groups, and partners of a set in each, before all other pairs.
LEADER_ROUNDS, PARTNERS = 2, 4
#: Last columns of a set that tell whether a pair has met before.
EARLIER = 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * FACTOR
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, rare ones first, in one array, and where each set begins (with the end)."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    at = split.flatten().dictionary_encode()
    words = pd.util.hash_array(at.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(at) else np.zeros(0, np.uint64)
    empty = np.array([x == "" for x in at.dictionary.to_pylist()], bool)
    codes, offsets = at.indices.to_numpy(zero_copy_only=False), split.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    lengths[lengths == 1] -= empty[codes[offsets[:-1][lengths == 1]]]  # a blank text splits into one empty word
    counts = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    first = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(text))
    hashes, last = np.zeros(len(text), np.uint64), len(codes) - 1
    for k in range(WORDS):
        inside = k < lengths[text]
        hashes = np.where(inside, mixed(hashes + words[codes[np.minimum(first + k, last)]]), hashes) if len(text) else hashes
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[keep], hashes[keep]
    if levels is not None:
        order = np.lexsort((hashes, levels[hashes >> np.uint64(64 - SLOT_BITS)], text))
        hashes = hashes[order]
    return hashes, np.searchsorted(text, np.arange(len(lengths) + 1))


def least_count(shingles: int) -> int:
    """Counts below this are left out of the hashed counts of a block with so many shingles: most are of one shingle or chance.

    It falls with the block, so that what is frequent over all texts is also seen where they lie in many small parts."""
    return 2 + (shingles >> (SLOT_BITS - 3))


def column_levels(texts: DataFrame) -> np.ndarray:
    """For each slot of shingle hashes, the binary logarithm of its count over all texts; 0 for rare ones."""
    def run(batches):
        for batch in batches:
            for part in blocks(batch.column(0)):
                hashes, _ = shingle_sets(part)
                counts = np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
                slots = np.flatnonzero(counts >= least_count(len(hashes)))
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    found = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.log2(F.sum("n")).cast("int").alias("level")).toPandas()
    levels = np.zeros(1 << SLOT_BITS, np.uint8)  # the result has at most a row for each slot
    levels[found["slot"].to_numpy(np.int64)] = found["level"]
    return levels


def first_shingles(n: np.ndarray) -> np.ndarray:
    """How many of a set's first shingles a linked set must share one of."""
    return n - -(-n * PERCENT // 100) + 1


def may_link(n, m, at_most):
    """Whether sets of n and m shingles with an overlap of ``at_most`` can link: |A n B| >= t (n + m) / (1 + t)."""
    return (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT) & (at_most * (100 + PERCENT) >= (n + m) * PERCENT)


def set_names(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set, whatever the order of its shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ FACTOR), dtype=np.uint64)])
    return mixed(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def sketch(hashes: np.ndarray) -> bytes:
    """How many shingles of a set fall into each of some equal ranges of hashes, two to four on average."""
    bits = max(1, len(hashes).bit_length() - 2)
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes()


@F.arrow_udf(T.LongType())
def most_shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """The most shingles that sets with these sketches can share: the smaller count of each range, summed."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_py(), np.uint8), np.frombuffer(b.as_py(), np.uint8)
        ranges = min(len(a), len(b))
        out.append(int(np.minimum(a.reshape(ranges, -1).sum(1), b.reshape(ranges, -1).sum(1)).sum()))
    return pa.array(out, pa.int64())


def set_rows(texts: DataFrame, levels) -> DataFrame:
    """Per text: doc_id, n (shingles), set (a hash of them all), head (the first ones, packed) and sketch."""
    def run(batches):
        for batch in batches:
            at = 0
            for part in blocks(batch.column(1)):
                hashes, starts = shingle_sets(part, levels.value)
                n = np.diff(starts)
                ends = starts[:-1] + np.where(n > 0, first_shingles(n), 0)
                head = pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                sketches = pa.array([sketch(hashes[a:b]) for a, b in zip(starts, starts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(n), pa.array(set_names(hashes, starts)), head, sketches],
                                                 names=["doc_id", "n", "set", "head", "sketch"])
                at += len(part)

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, set long, head binary, sketch binary")


def shared_entries(sets: DataFrame) -> DataFrame:
    """Entries of columns that several sets have: column, set, n, place, and the column's leader, its first set.

    Most columns have two sets; if their sizes and places rule out a link, the column is left out."""
    names = ["column", "set", "n", "place"]

    def spread(batches):
        for batch in batches:
            name, n, head = batch.columns
            counts = pc.binary_length(head).to_numpy(zero_copy_only=False).astype(np.int64) // 8
            columns = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(x.as_py(), np.int64) for x in head]])
            place = np.arange(len(columns)) - np.repeat(np.cumsum(counts) - counts, counts)
            rows = [columns, np.repeat(name.to_numpy(), counts), np.repeat(n.to_numpy(), counts), place]
            for a in range(0, len(columns), 1 << 18):
                yield pa.RecordBatch.from_arrays([pa.array(x[a:a + (1 << 18)]) for x in rows], names=names)

    entries = sets.select("set", "n", "head").mapInArrow(spread, "column long, set long, n long, place long")
    order = Window.partitionBy("column").orderBy("set")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entry = F.struct("set", "n", "place")
    near = {"before": F.lag(entry), "before2": F.lag("set", 2), "after": F.lead(entry), "after2": F.lead("set", 2)}
    seen = entries.select("*", F.first(entry).over(so_far).alias("leader"), *[x.over(order).alias(name) for name, x in near.items()])
    other = F.coalesce("before", "after")
    more = (F.col("before").isNotNull() & F.col("after").isNotNull()) | F.col("before2").isNotNull() | F.col("after2").isNotNull()
    return seen.filter(other.isNotNull() & (more | could_be_first(F.col("n"), other["n"], F.col("place"), other["place"]))).drop(*near)


def could_be_first(n, m, left, right):
    """Whether sets can link if a column at these places is the first that they share: all else they share comes after it.

    Linked sets pass this at their first common column, so asking for it in each column loses none."""
    return may_link(n, m, F.least(n - left, m - right))


@F.arrow_udf(T.LongType())
def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Shingles that two whole sets share."""
    return pa.array([len(np.intersect1d(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), assume_unique=True)) for a, b in zip(left, right)], pa.int64())


def whole_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """set and all (its shingles) for the sets of the documents wanted (column doc), and a few others.

    Only texts whose id may be among them are split again. The filter has a fixed size; with very many documents wanted it
    lets more texts through than needed, and never fewer."""
    def slot(key: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(key), 64 - SLOT_BITS)

    found = wanted.select(slot("doc").alias("slot")).distinct().toPandas()
    chosen = np.zeros(1 << SLOT_BITS, bool)  # at most a row for each slot has come to the driver
    chosen[found["slot"].to_numpy(np.int64)] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(chosen))

    def run(batches):
        chosen = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for part in blocks(batch.column(0).filter(pa.array(chosen[batch.column(1).to_numpy()]))):
                hashes, starts = shingle_sets(part)
                names = set_names(hashes, starts)
                keep = np.unique(names, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(names[keep]), pa.array([hashes[starts[i]:starts[i + 1]].tobytes() for i in keep], pa.binary())], names=["set", "all"])

    return texts.select("text", slot("doc_id")).mapInArrow(run, "set long, all binary").groupBy("set").agg(F.first("all").alias("all"))


def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b, n, m) with a column of both their sets: left and right."""
    left, right = (sets.select(F.col("set").alias(f"{x}_set"), F.col(column).alias(name)) for x, name in (("a", "left"), ("b", "right")))
    return pairs.join(left, F.col("a") == F.col("a_set")).join(right, F.col("b") == F.col("b_set"))


def linked(pairs: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b, n, m) that link. Sketches rule most others out, so few sets are written and compared whole."""
    possible = staged(with_both(pairs, sketches, "sketch").filter(
        may_link(F.col("n"), F.col("m"), most_shared("left", "right"))).select("a", "b", "n", "m"), "possible-links")
    wanted = possible.select(F.col("a").alias("wanted")).unionAll(possible.select("b")).distinct()
    with staged_within(whole_sets(texts, sketches.join(wanted, F.col("set") == F.col("wanted"), "left_semi")), "shingle-sets") as sets:
        return staged(with_both(possible, sets, "all").filter(may_link(F.col("n"), F.col("m"), overlap("left", "right"))).select("a", "b"), "links-found")


def grouped(entries: DataFrame, links: DataFrame) -> DataFrame:
    """The entries of columns in which sets of several groups meet, with their group.

    A set's group is the smallest set that it has a link to. A component may have several groups for now: their sets
    are compared once more than needed, and no link is lost."""
    groups = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    known = entries.join(groups, F.col("set") == F.col("node"), "left").select("column", "set", "n", "place", F.coalesce("least", "set").alias("group"))
    several = known.groupBy(F.col("column").alias("c")).agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high").select("c")
    return staged(known.join(several, F.col("column") == F.col("c"), "left_semi"), "open-shingles")


def other_leaders(entries: DataFrame, number: int) -> DataFrame:
    """A few pairs for each set: with sets of other groups that lead its columns in an order that changes with ``number``."""
    order = F.struct(F.xxhash64("set", "column", F.lit(number)).alias("h"), F.col("set"), F.col("n"), F.col("group"))
    led = entries.withColumn("leader", F.min(order).over(Window.partitionBy("column"))).filter(
        (F.col("leader.group") != F.col("group")) & may_link(F.col("n"), F.col("leader.n"), F.least("n", "leader.n")))
    pairs = led.select(F.col("leader.set").alias("a"), F.col("set").alias("b"), F.col("leader.n").alias("n"), F.col("n").alias("m")).groupBy("a", "b", "n", "m").count()
    best = Window.partitionBy("b").orderBy(F.desc("count"), F.xxhash64("a", F.lit(number)))
    return pairs.withColumn("at", F.row_number().over(best)).filter(F.col("at") <= PARTNERS).select("a", "b", "n", "m")


def pairs_across(entries: DataFrame) -> DataFrame:
    """All pairs (a, b, n, m) of sets of different groups that may link, formed where they first meet; a few come twice.

    If the last columns of both sets before this one have one in common, they have met there."""
    before = Window.partitionBy("set").orderBy("place").rowsBetween(-EARLIER, -1)
    entries = entries.withColumn("earlier", F.collect_list("column").over(before))
    left = entries.select("column", F.col("set").alias("a"), "n", F.col("place").alias("left"), F.col("group").alias("g"), F.col("earlier").alias("met"))
    right = entries.select(F.col("column").alias("c"), F.col("set").alias("b"), F.col("n").alias("m"), F.col("place").alias("right"), F.col("group").alias("h"), "earlier")
    across = left.join(right, (F.col("column") == F.col("c")) & (F.col("a") < F.col("b")) & (F.col("g") != F.col("h")) & could_be_first(
        F.col("n"), F.col("m"), F.col("left"), F.col("right")) & ~F.arrays_overlap("met", "earlier"))
    return across.select("a", "b", "n", "m")


def near_duplicate_groups(texts: DataFrame) -> DataFrame:
    """Per row of ``texts`` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id of its group."""
    levels = texts.sparkSession.sparkContext.broadcast(column_levels(texts))
    with staged_within(set_rows(texts, levels), "shingle-heads") as whole:
        heads = whole.filter("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.first("head").alias("head"))
        entries = staged(shared_entries(heads), "shared-shingles")
        sketches = staged(whole.filter("n > 0").groupBy("set").agg(F.first("sketch").alias("sketch"), F.min("doc_id").alias("doc")), "sketches")
        rows = staged(whole.select("doc_id", "n", "set"), "set-names")

    with_leader = entries.filter("set <> leader.set").filter(may_link(F.col("n"), F.col("leader.n"), F.least("n", "leader.n"))).groupBy(
        F.col("leader.set").alias("a"), F.col("set").alias("b"), F.col("leader.n").alias("n"), F.col("n").alias("m")).agg(F.count("*").alias("overlap"))
    nearest = with_leader.groupBy("b").agg(F.max_by(F.struct("a", "n", "m"), F.struct("overlap", "a")).alias("x"))
    links = drawn_together(linked(nearest.select("x.a", "b", "x.n", "x.m"), texts, sketches))
    still_open = grouped(entries, links)
    for number in range(LEADER_ROUNDS):
        links = drawn_together(links.unionAll(linked(other_leaders(still_open, number), texts, sketches)))
        still_open = grouped(still_open, links)
    groups = connected_components(links.unionAll(linked(pairs_across(still_open).distinct(), texts, sketches)))

    named = rows.join(groups, F.col("set") == F.col("node"), "left").select("doc_id", "n", F.coalesce("component", "set").alias("group"))
    least = named.filter("n > 0").groupBy(F.col("group").alias("g")).agg(F.min("doc_id").alias("first"))
    return named.join(least, (F.col("group") == F.col("g")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_input(spark, root, "documents"))
