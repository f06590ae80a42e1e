"""Connected components of a table of links, computed in Spark alone.

Rounds of two steps, as in the alternating "large star, small star" method: every
node's larger neighbours are linked to its smallest neighbour, then every node and
its smaller neighbours to the smallest of them. Links never grow in number, and
after few rounds each node is linked to the smallest node of its component. A node
with very many links costs no more than a partial minimum on each side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import staged


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its smallest neighbour or itself."""
    if larger:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("least"))
    joined = both.join(least, F.col("a") == F.col("node"))
    if larger:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.filter("a <> b").distinct()


def drawn_together(links: DataFrame) -> DataFrame:
    """One round over the links (a, b): others with the same components, in which most nodes have their smallest one."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    return staged(_star(_star(ordered, True), False), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two id columns, a and b. Returns node and component (its smallest node) for every linked node."""
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = staged(links.select(a, b).filter("a <> b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        links = staged(_star(_star(links, True), False), "links")
