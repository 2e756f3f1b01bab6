"""Sources outside the cluster's file system: row stores over JDBC or a Python driver,
and warehouse tables through any Spark data source.

A JDBC table is read in parallel: the bounds of a numeric split column are
asked from the database with one pushed-down aggregate, and Spark then issues
``num_partitions`` range queries, one per task.  Nothing is pulled through the
driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pathlight.sources.dbapi import DbApiSource


@dataclass(frozen=True)
class SourceSpec:
    """Where one table comes from.

    ``fmt`` is ``"jdbc"``, ``"dbapi"`` or any Spark data source name (``parquet``,
    ``orc``, a warehouse connector...).  For JDBC, ``location`` is the URL and
    ``table`` the table or parenthesised query; ``split_column`` (numeric,
    ideally indexed) spreads the read over ``num_partitions`` tasks.  For
    ``"dbapi"``, ``location`` is the driver's module, ``options`` are the arguments of
    its ``connect``, and ``schema`` names the columns to read.  For other formats
    ``location`` is the path or table name passed to ``load``.
    """

    fmt: str
    location: str
    table: str | None = None
    split_column: str | None = None
    num_partitions: int = 64
    options: dict = field(default_factory=dict)
    schema: str | None = None


def _split_bounds(spark: SparkSession, spec: SourceSpec) -> tuple[int, int] | None:
    probe = f"(SELECT MIN({spec.split_column}) AS lo, MAX({spec.split_column}) AS hi FROM {spec.table}) bounds"
    row = (
        spark.read.format("jdbc").options(**spec.options)
        .option("url", spec.location).option("dbtable", probe).load().first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])  # by place: some stores upper-case the labels


def _read_dbapi(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Filters reach the store only while the session lets Python sources have them, so this is turned on."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(DbApiSource)
    reader = spark.read.format(DbApiSource.name()).schema(spec.schema)
    reader = reader.options(driver=spec.location, arguments=json.dumps(spec.options), table=spec.table)
    if spec.split_column:
        reader = reader.options(split=spec.split_column, parts=spec.num_partitions)
    return reader.load()


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read one table described by ``spec`` as a DataFrame."""
    if spec.fmt == "dbapi":
        return _read_dbapi(spark, spec)
    if spec.fmt != "jdbc":
        return spark.read.format(spec.fmt).options(**spec.options).load(spec.location)
    reader = spark.read.format("jdbc").options(**spec.options).option("url", spec.location)
    reader = reader.option("dbtable", spec.table).option("fetchsize", spec.options.get("fetchsize", "10000"))
    if spec.split_column:
        bounds = _split_bounds(spark, spec)
        if bounds is not None:
            lo, hi = bounds
            reader = (
                reader.option("partitionColumn", spec.split_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi + 1))
                .option("numPartitions", str(max(1, spec.num_partitions)))
            )
    return reader.load()
