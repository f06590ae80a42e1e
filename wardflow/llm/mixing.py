"""Mixing sources to target weights by hash-threshold histograms.

Each source has a budget of words. A document is taken a whole number of times:
as often as the budget holds the whole source, and once more if the hash of its
id lies below the source's threshold. The threshold comes from nested histograms:
words are summed by source and by the first 16 bits of the hash, which shows in
which bucket the rest of the budget runs out, and only that bucket is divided by
the next 16 bits, and so on. Nothing is sorted, and the same rows are chosen on
every run and in any partitioning.

Targets: the sources, by code point with NULL last, have weights 1, 2, 3 and
again 1, 2, 3 ... of all words, but none gets more than ``most_times`` its own
size; what that leaves over is shared by weight among the others.

Defined results: NULL and empty texts have size 0 and are taken as 0 words; rows
that repeat a document id are taken or left together; an empty table gives an
empty mix; a source without words has target 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read_input, staged

WORD = r"[^\x20\x09-\x0D]+"
#: A document's hash has HASH_BITS bits; each histogram divides a bucket by STEP_BITS of them.
HASH_BITS, STEP_BITS = 50, 10


def source_targets(sizes: DataFrame, most_times: int = 3) -> DataFrame:
    """Per source: source_size and target. The windows run over one row per source."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.select(
        "source", "source_size", ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"),
        (F.lit(most_times) * F.col("source_size")).alias("limit"))
    # In the order of limit / weight, the sources that get their limit come first. `level` is what a weight of 1
    # would get if all sources before had their limit and the others shared the rest; it falls from the first free source on.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    levelled = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / weights)
    free = F.col("level") * F.col("weight") < F.col("limit")
    shared = F.max(F.when(free, F.col("level"))).over(everything) * F.col("weight")
    return levelled.select("source", "source_size", F.when(free, shared).otherwise(F.col("limit")).cast("double").alias("target"))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which its documents fill ``rest`` words best.

    ``sizes`` has source, hash and size; ``budgets`` has source and rest, no more than the source's words."""
    state = budgets.select("source", "rest", F.lit(0).cast("long").alias("prefix"))
    for depth in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        known = state.select(F.col("source").alias("of"), "rest", "prefix")
        inside = sizes.join(known, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", HASH_BITS - depth + STEP_BITS) == F.col("prefix")))
        buckets = inside.groupBy("source", "rest", F.shiftright("hash", HASH_BITS - depth).alias("bucket")).agg(
            F.sum("size").alias("words"), F.countDistinct("hash").alias("hashes"))
        filled = buckets.withColumn("filled", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
        found = filled.filter(F.col("filled") >= F.col("rest")).groupBy("source").agg(
            F.min(F.struct("bucket", "rest", "filled", "words", "hashes")).alias("x"))
        state = staged(found.select(
            "source", F.col("x.bucket").alias("prefix"), (F.col("x.rest") - F.col("x.filled") + F.col("x.words")).alias("rest"),
            F.col("x.words").alias("words"), F.col("x.hashes").alias("hashes")), "mix-boundary")
        if state.filter("hashes > 1").isEmpty():
            break
    # One hash is left in each boundary bucket: it is taken if that comes nearer to the budget.
    nearer = (F.col("rest") * 2 > F.col("words")).cast("long")
    return state.select("source", F.shiftleft(F.col("prefix") + nearer, HASH_BITS - depth).alias("below"))


def mix_sources(docs: DataFrame, key: str = "doc_id", most_times: int = 3) -> DataFrame:
    """Per row of ``docs`` (key, source, text): the key, source, size, source_size, target, times and taken words."""
    sizes = staged(docs.select(
        key, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS).alias("hash")), "mix-sizes")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(source_targets(sizes, most_times).withColumn("whole", whole).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")), "mix-targets")
    below = hash_thresholds(sizes.select("source", "hash", "size"), targets.select("source", "rest"))
    plan = targets.join(below.withColumnRenamed("source", "at"), F.col("source").eqNullSafe(F.col("at")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", "below")
    times = (F.col("whole") + (F.col("hash") < F.col("below")).cast("long")).alias("times")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        key, "source", "size", "source_size", "target", times).withColumn("taken", F.col("times") * F.col("size"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(read_input(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
