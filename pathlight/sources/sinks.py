"""Writers for dated outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_day(df: DataFrame, target: str, day, column: str = "dt") -> DataFrame:
    """Write ``df`` as the one day ``day`` of ``target`` and return it as read back.

    The day is replaced also when ``df`` is empty; other days stay as they are.
    """
    path = f"{target.rstrip('/')}/{column}={day}"
    rows = df.drop(column)
    rows.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path).withColumn(column, F.lit(day).cast("date"))


def write_day_partition(df: DataFrame, target: str, fmt: str = "parquet", column: str = "dt") -> None:
    """Write ``df`` into ``target`` partitioned by ``column``, replacing only the dates it holds.

    Dynamic partition overwrite makes a rerun for a date idempotent while
    other dates already in the folder stay as they are.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .format(fmt)
        .save(target)
    )
