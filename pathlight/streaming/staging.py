"""Idempotent per-batch staging for ``foreachBatch`` sinks.

Spark re-runs a micro-batch with the same batch id after a failure.  Writing
each batch into its own ``batch=<id>`` folder with overwrite makes that
replay harmless: the folder is replaced, never appended to twice.  Readers
see the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def stage_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``root`` so that a replay of the batch replaces it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_staged(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All staged batches as one DataFrame (with a ``batch`` column), or an empty frame."""
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(f"{root.rstrip('/')}/batch=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        raise
