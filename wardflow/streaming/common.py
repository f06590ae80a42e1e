"""Stream sources and sinks shared by the streaming jobs.

Sources read one raw table of a table root as a file stream, in file order,
with the declared schema. Keyed results go through an idempotent update
sink: micro-batch ``n`` appends the rows it changed under ``batch=n``, and
readers take the latest row per key. A batch replayed after a restart
recomputes the same rows for the same ``n``, so the result is exactly-once
without deleting anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.tables import is_folder, read_if_written, table_path

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

#: State lies in RocksDB files with a fixed share of memory, so it may outgrow the heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def table_stream(spark: SparkSession, root: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """A table stored as a folder grows by new part files; one stored as a single
    file is picked out of the root by its name. A micro-batch takes waiting files up to
    ``batch_bytes``, and at least one: their bytes, not their number, decide how many there are."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if is_folder(spark, table_path(root, name)):
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def micros(col: str):
    """Zone-independent microseconds since 1970 of a TIMESTAMP_NTZ column."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(col))


def keyed_update_sink(path: str):
    """foreachBatch writer: the batch's rows are appended to ``path/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch={batch_id}")
    return write


def read_latest(spark: SparkSession, path: str, key: list, columns: list, schema) -> DataFrame:
    """Latest written row per key across all batches (empty when none)."""
    df = read_if_written(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col("batch")).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in columns if c not in key])


def run_available(spark: SparkSession, query_builder, checkpoint: str):
    """Start a query over everything available now and wait for it."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:  # a query keeps the settings that it started with
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    q.awaitTermination()
    return q
