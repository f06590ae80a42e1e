"""Stage tables: a named, materialised result that later jobs read.

A stage is checkpointed into the session's shared checkpoint folder (so an
executor loss does not recompute it and its lineage is cut) and registered
as a temporary view under its name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.session import checkpoint_root


def publish_stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` reliably and register it as view ``name``."""
    checkpoint_root(df.sparkSession)
    # Persist first: writing a reliable checkpoint otherwise recomputes the plan.
    cached = df.persist()
    staged = cached.checkpoint(eager=True)
    cached.unpersist()
    staged.createOrReplaceTempView(name)
    return staged
