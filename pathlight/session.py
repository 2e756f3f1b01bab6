"""Session helpers: a shared work folder for written tables and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  A session that names none
    gets a folder below its warehouse, which every executor reaches as well.
    """
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        spark.conf.set("spark.checkpoint.dir", value)
    if not context.getCheckpointDir():
        context.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work folder for one job's output."""
    return "/".join([work_dir(spark), "pathlight", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run, so that later runs leave its output as it is."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder, so that it is computed once and outlives executors."""
    work_dir(df.sparkSession)
    return df.checkpoint()


class StepTables:
    """Tables that a job writes on its way, in a new shared folder that goes when the job is through.

    Parquet keeps them much smaller than checkpoints.  What the job returns must
    not read them any more, so it is stored last, with ``checkpoint``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = job_dir(spark, "steps", uuid.uuid4().hex)
        self._count = 0

    def __enter__(self) -> StepTables:
        return self

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._folder}/{self._count}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
