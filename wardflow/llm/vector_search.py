"""Exact top-k inner-product search with vectors grouped by length.

Vectors are put into buckets by length, longest first, and each bucket is cut into
blocks of bounded size. An inner product is the cosine times both lengths, so for a
query with a k-th best product t so far, a bucket whose longest vector has length l
holds a better one only at a cosine above t / (|q| * l): the query's local threshold.

* The longest vectors are searched first, which gives every query its first k-th
  best product.
* A query skips a bucket whose local threshold is above 1, and within a block all
  vectors after the length at which the threshold reaches 1 (length pruning).
* At a high local threshold a vector can only pass if its coordinates are near the
  query's: on the query's largest coordinates, the product of the parts plus the
  product of the remaining lengths bounds the cosine (coordinate pruning). A bucket
  uses it where the threshold is high enough to pay.

What is left is verified by full products. Queries travel in blocks to the blocks of
vectors; nothing is skipped that could change a result.

Defined results: vectors that are NULL, empty or have NULL or non-finite components
take no part; vectors of different dimension do not meet; equal products are ordered
by the smaller id; with fewer than k other vectors, all are returned; rows that
repeat an id are candidates each, but not for the query of their id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_input, staged

#: A block of vectors or queries has about as many rows; lengths fall into as many buckets by quantile.
BLOCK_ROWS = 8_192
LENGTH_BUCKETS = 8
#: Coordinates looked at first, and the local cosine threshold from which that pays.
FOCUS = 8
COORDINATE_THRESHOLD = 0.8
#: Products below this are exact in double precision.
EXACT = float(1 << 53)
FOUND = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Not NULL, not empty, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one size, as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores of a row, smaller ids first among equals."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def search_block(query_ids, queries, floors, ids, vectors, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and products of the block's vectors that may be among its k best.

    ``floors`` has each query's k-th best product so far (-inf: none)."""
    lengths = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    norms = np.sqrt((queries ** 2).sum(1))
    exact = norms.max(initial=0) * lengths.max(initial=0) < EXACT
    slack = 1 - 1e-9
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(floors > 0, floors * slack / (norms * lengths[0]), -1.0)
    plain = np.flatnonzero(local < COORDINATE_THRESHOLD)
    for at in range(0, len(plain), 256):  # many queries at once: one product of matrices
        some = plain[at:at + 256]
        products = queries[some] @ vectors.T if exact else queries[some].astype(np.int64) @ vectors.astype(np.int64).T
        for q, scores in zip(some, products):
            keep = np.flatnonzero((scores >= floors[q]) & (ids != query_ids[q]))
            top = keep[best(scores[keep], ids[keep], k)]
            yield q, ids[top], scores[top]
    for q in np.flatnonzero((local >= COORDINATE_THRESHOLD) & (local <= 1)):
        long_enough = int(np.searchsorted(-lengths, -floors[q] * slack / norms[q], side="right"))
        focus = np.argsort(-np.abs(queries[q]))[:FOCUS]
        part = vectors[:long_enough, focus]
        rest = np.sqrt(np.maximum(lengths[:long_enough] ** 2 - (part ** 2).sum(1), 0) * max(norms[q] ** 2 - (queries[q, focus] ** 2).sum(), 0))
        bound = part @ queries[q, focus] + rest
        near = np.flatnonzero((bound * (1 + 1e-9) + 1e-6 >= floors[q]) & (ids[:long_enough] != query_ids[q]))
        scores = vectors[near] @ queries[q] if exact else vectors[near].astype(np.int64) @ queries[q].astype(np.int64)
        near, scores = near[scores >= floors[q]], scores[scores >= floors[q]]
        top = best(scores, ids[near], k)
        yield q, ids[near[top]], scores[top]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k vectors with the largest inner product for each query row: query_id, rank, vec_id, score.

    ``vectors`` has whole-number components in an array column of doubles."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows = staged(vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("is_query"))
                  .filter(usable(F.col("v"))).withColumn("length", length).withColumn("dim", F.size("v")), "vectors")
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked"), F.approx_percentile("length", [i / LENGTH_BUCKETS for i in range(1, LENGTH_BUCKETS)], 1000).alias("cuts")).first()
    per_bucket = max(1, -(-counts["n"] // LENGTH_BUCKETS // BLOCK_ROWS))
    # Bucket 0 has the longest vectors. A block is a part of a bucket, by a hash of the id.
    bucket = sum((F.when(F.col("length") < cut, 1).otherwise(0) for cut in sorted(set(counts["cuts"] or []))), F.lit(0))
    placed = rows.withColumn("bucket", bucket).withColumn("block", F.col("bucket") * per_bucket + F.pmod(F.xxhash64("id"), F.lit(per_bucket)))
    parts = counts["asked"] // BLOCK_ROWS + 1  # blocks of queries
    heads = placed.groupBy("dim", "bucket", "block").agg(F.max("length").alias("longest"))
    queries = rows.filter("is_query").select("id", "v", "length", "dim", F.pmod(F.xxhash64("id", "length"), F.lit(parts)).alias("part"))

    def compare(block_key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[], [], []]
        if left.num_rows and right.num_rows:
            left, right = left.combine_chunks(), right.combine_chunks()
            query_ids = left["id"].to_numpy()
            candidates = search_block(query_ids, matrix(left["v"].chunk(0)), left["floor"].to_numpy(),
                                      right["id"].to_numpy(), matrix(right["v"].chunk(0)), k)
            for q, ids, scores in candidates:
                found[0].append(np.full(len(ids), query_ids[q]))
                found[1].append(ids)
                found[2].append(scores.astype(np.int64))
        return pa.table([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    def searched(asking: DataFrame, blocks: DataFrame) -> DataFrame:
        # New names for Spark's analyser: both sides come from the same table.
        asking = asking.select(*[F.col(x).alias(x) for x in ("id", "v", "dim", "block", "part", "floor")])
        blocks = blocks.select("id", "v", "dim", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
        return asking.groupBy("dim", "block", "part").cogroup(blocks.groupBy("dim", "block", "part")).applyInArrow(compare, FOUND)

    def merged(found: DataFrame) -> DataFrame:
        # Each block gives at most k rows a query, so a query's rows are few and sorting them is cheap.
        pairs = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
        return found.groupBy("query_id").agg(F.slice(pairs, 1, k).alias("best"))

    # First the longest vectors: one block of them is enough for a first k-th best product.
    opening = placed.groupBy("dim").agg(F.min("block").alias("block"))
    first = staged(searched(queries.join(opening, "dim").withColumn("floor", F.lit(float("-inf"))),
                            placed.join(opening, ["dim", "block"])), "first-products")
    floors = merged(first).select(F.col("query_id").alias("id"), F.when(F.size("best") == k, -F.element_at("best", -1)["below"]).alias("found"))
    known = queries.join(floors, "id", "left").withColumn("floor", F.coalesce(F.col("found").cast("double"), F.lit(float("-inf")))).drop("found")
    others = heads.join(opening.withColumnRenamed("block", "opened"), "dim").filter("block <> opened")
    asking = known.join(others, "dim").filter(F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("floor"))
    result = merged(first.unionByName(searched(asking, placed)))
    return result.select("query_id", F.posexplode("best").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"), (-F.col("x.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best products of every 50th embedding with all others, components scaled to whole numbers by 256."""
    vectors = read_input(spark, root, "embeddings").select("vec_id", F.when(usable(F.col("embedding")), F.transform(
        F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))).alias("vector"))
    return top_products(vectors, F.col("vec_id") % every == 0, k)
