"""Near-duplicate vectors by random-hyperplane signs, exact cosines and components.

A vector's signature in one table is the row of signs of its products with some
random hyperplanes. Two vectors with cosine 0.95 agree in a sign with probability
0.9, so 32 tables of 12 signs miss such a pair once in 30,000 times, and closer
pairs never in practice. Vectors with the same signature are compared exactly, as
products of matrices. Every vector carries its signatures in all tables, so a pair
that meets in several tables counts only in the first of them.

Equal vectors are joined into one with a weight before, so thousands of exact copies
cost nothing. A signature that many vectors share is cut into blocks which meet in
pairs, so no task holds it whole, and of a block pair's links only each vector's
number of links and a spanning set of links leave the task.

Defined results: vectors that are NULL, empty, zero or have NULL or non-finite
components link with nothing; vectors of different dimension do not link; rows that
repeat an id are vectors like others and link with each other under that id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.tables import read_input, staged
from wardflow.llm.vector_search import matrix, usable

TABLES, SIGNS, SEED = 32, 12, 20_240_607
BLOCK_ROWS = 2_048


def signatures(vectors: np.ndarray, tables: int = TABLES, signs: int = SIGNS) -> np.ndarray:
    """One whole number for each vector and table."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * signs))
    bits = (vectors @ planes > 0).reshape(len(vectors), tables, signs)
    return (bits * (1 << np.arange(signs))).sum(2).astype(np.int32)


def linked_pairs(left: np.ndarray, right: np.ndarray, left_signs: np.ndarray, right_signs: np.ndarray, table: int, least: float) -> np.ndarray:
    """Which pairs of unit vectors have a cosine of at least ``least`` and meet in no table before this one."""
    found = left @ right.T >= least
    rows, columns = np.nonzero(found)
    if table and len(rows):
        for at in range(0, len(rows), 1 << 18):
            part = slice(at, at + (1 << 18))
            found[rows[part], columns[part]] = (left_signs[rows[part], :table] != right_signs[columns[part], :table]).all(1)
    return found


def spanning_links(ids: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as all pairs (rows[i], columns[i]) do: each node with the smallest it reaches."""
    label = np.arange(len(ids))
    while len(rows):
        least = np.minimum(label[rows], label[columns])
        before = label.copy()
        np.minimum.at(label, rows, least)
        np.minimum.at(label, columns, least)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def near_duplicates(vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: the key, n_links (other rows with cosine >= ``least``), component_id and kept."""
    everything = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    nonzero = F.exists("v", lambda x: x != 0)
    rows = staged(everything.withColumn("v", F.when(usable(F.col("v")) & nonzero, F.transform("v", lambda x: x + F.lit(0.0)))).withColumn(
        "digest", F.sha2(F.to_json("v"), 256)), "vectors")
    distinct = rows.filter("v IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))

    def sign(batches):
        for batch in batches:
            at = batch.schema.get_field_index("v")
            lists = batch.column(at)
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                values = signatures(matrix(some.column(at)))
                packed = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), TABLES).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, packed], names=[*some.schema.names, "signs"])

    signed = staged(distinct.select("id", "copies", "v").mapInArrow(sign, "id long, copies long, v array<double>, signs array<int>"), "signed-vectors")
    met = signed.select("id", "copies", "v", "signs", F.size("v").alias("dim"), F.posexplode("signs").alias("table", "sign"))
    # A signature of n vectors is cut into blocks; block pair (i, j) with i <= j is one group.
    sizes = signed.select(F.size("v").alias("dim"), F.posexplode("signs").alias("table", "sign")).groupBy("dim", "table", "sign").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    placed = met.join(sizes, ["dim", "table", "sign"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    grouped = placed.withColumn("other", other).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(group: tuple, table: pa.Table) -> pa.Table:
        number, low, high = group[1].as_py(), group[3].as_py(), group[4].as_py()
        table = table.combine_chunks()
        ids, own, copies = table["id"].to_numpy(), table["own"].to_numpy(), table["copies"].to_numpy()
        values, signs = matrix(table["v"].chunk(0)), matrix(table["signs"].chunk(0)).astype(np.int32)
        values = values / np.abs(values).max(1, keepdims=True)
        values /= np.sqrt((values ** 2).sum(1, keepdims=True))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        found = linked_pairs(values[left], values[right], signs[left], signs[right], number, least)
        if low == high:
            np.fill_diagonal(found, False)
        links = np.zeros(len(ids), np.int64)
        links[left] += found @ copies[right]
        if low != high:
            links[right] += found.T @ copies[left]
        pairs = np.nonzero(found)
        a, b = spanning_links(ids, left[pairs[0]], right[pairs[1]])
        counted = np.flatnonzero(links)
        return pa.table({"a": np.concatenate([ids[counted], a]), "b": np.concatenate([ids[counted], b]),
                         "links": np.concatenate([links[counted], np.zeros(len(a), np.int64)])})

    keep = ["id", "copies", "v", "signs", "own", "dim", "table", "sign", "low", "high"]
    found = staged(grouped.select(*keep).groupBy("dim", "table", "sign", "low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("a <> b").select("a", "b"))
    classes = distinct.select("digest", F.col("id").alias("first"), "copies").join(counts, F.col("first") == F.col("a"), "left").join(
        groups, F.col("first") == F.col("node"), "left").select(
        F.col("digest").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return rows.join(classes, F.col("digest") == F.col("of"), "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id")).withColumn(
        "kept", F.col(key) == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicates(read_input(spark, root, "embeddings"))
