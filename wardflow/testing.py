"""Helpers for checking jobs against reference SQL run by DuckDB over the same
Parquet tables, and for comparing result frames with rounding and sorting."""

from __future__ import annotations

import math

import pandas as pd

from wardflow.sources.schemas import SCHEMAS


def duckdb_views(root: str, names=None):
    """A DuckDB connection with each table of ``root`` as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for name in names or SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalise(pdf: pd.DataFrame, digits: int = 9) -> list:
    rows = [tuple(_norm_value(v, digits) for v in row)
            for row in pdf.astype(object).where(pd.notna(pdf), None).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def frames_equal(spark_df, duck_pdf: pd.DataFrame, digits: int = 9):
    """(ok, message): same column names in order, same multiset of rows."""
    got = spark_df.toPandas()
    if list(got.columns) != list(duck_pdf.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(duck_pdf.columns)}"
    a, b = normalise(got, digits), normalise(duck_pdf, digits)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first differing row: {x} vs {y}"
    return True, f"{len(a)} rows equal"
