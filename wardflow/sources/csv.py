"""Headed CSV sink and source.

NULL is written as an empty field and text is quoted where it holds a comma,
quote or line break; doubles use Java's shortest round-trip form, so the file
reads back equal with the same declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_single_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write ``df`` as one headed CSV file in the new folder ``path`` (an
    existing folder is an error, never replaced), rows ordered by
    ``order_by``. A single ordered file is a sink-side requirement, so one task
    sorts (spilling to disk if need be) and writes."""
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (out.write.mode("errorifexists")
        .option("header", True).option("nullValue", "").option("emptyValue", '""')
        .option("quoteAll", False).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV by its header; with ``schema`` columns get those types
    (matched by name), else types are inferred. Empty fields read as NULL."""
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", True).option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    raw = reader.option("enforceSchema", False).schema(schema).csv(path)
    return raw.select(*[f.name for f in schema.fields])
