"""Turn raw documents into a training mix: judge, clean, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order.  Each takes the documents that the one before
kept and gives back what it keeps itself, in the same columns; the last adds how
often the mix uses a document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm import decontamination, line_quality, mixing, near_duplicates, site_lines
from pathlight.llm.text import read
from pathlight.session import job_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are mostly content, judged by a model fitted on the folder's ``labels``."""
    return line_quality.keep_content(docs, read(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    clean = site_lines.drop_boilerplate(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of copies."""
    return near_duplicates.drop_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's ``benchmark``."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix, with ``copies``: how often each is used."""
    return mixing.mixed_rows(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; each result is written and read again."""
    target = job_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
