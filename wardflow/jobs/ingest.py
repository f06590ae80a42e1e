"""Ingestion job."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wardflow.session import results_root
from wardflow.sources.ingest import ingest_clinical_tables as ingest


def ingest_folder(spark: SparkSession, root: str) -> str:
    """Where the runs for one source folder go: the same for every run, so that
    ``latest_run`` finds the newest clean tables."""
    return f"{results_root(spark).rstrip('/')}/ingest-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def ingest_clinical_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Validate the nine raw tables, quarantine bad rows, drop exact copies
    and write clean tables below ``folder`` (default: ``ingest_folder``);
    returns per-table row accounting."""
    return ingest(spark, root, folder or ingest_folder(spark, root))
