"""Erasure of users who ask for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.session import run_dir
from pathlight.sources.tables import read_table, table_path

#: Every table that holds rows of single users.
USER_TABLES = (
    "page_views", "visitor_history", "service_usage", "ad_events", "shop_logs", "score_feed_a", "score_feed_b", "score_feed_past", "purchases",
)


def user_data_erasure(spark: SparkSession, folder: str, users: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Write all user tables anew without the listed users and report what went.

    ``users`` holds a ``user_id`` per row, by default those of ``excluded_users``.  Ids
    are compared as exact text; a null in the list erases nobody, and rows without a user
    stay.  The given tables are only read.  The new ones have the same names, columns and
    types and lie in ``target``, which must not hold them yet; by default each run gets a
    new folder, so a run that was stopped can simply be started again.

    The report has a row per table: ``rows_before, rows_removed, rows_after`` and
    ``users_removed``, the listed users that it held.
    """
    target = target or run_dir(spark, "erased")
    users = read_table(spark, folder, "excluded_users") if users is None else users
    listed = users.where("user_id is not null").select(F.col("user_id").alias("listed")).distinct()
    reports = []
    for name in USER_TABLES:
        table = spark.read.parquet(table_path(folder, name))
        table.join(listed, table["user_id"] == listed["listed"], "left_anti").write.parquet(table_path(target, name))
        # One row per user before the join, so that a very active user is no burden.
        held = table.groupBy("user_id").agg(F.count("*").alias("n")).join(listed, F.col("user_id") == F.col("listed"), "left")
        gone = F.col("listed").isNotNull()
        reports.append(held.agg(
            F.lit(name).alias("table_name"), F.sum("n").alias("rows_before"), F.sum(F.when(gone, F.col("n"))).alias("rows_removed"),
            F.lit(0).alias("rows_after"), F.count_if(gone).alias("users_removed"),
        ))
        left = spark.read.parquet(table_path(target, name)).agg(F.count("*").alias("n"))
        reports.append(left.select(F.lit(name), F.lit(0), F.lit(0), "n", F.lit(0)))
    figures = ("rows_before", "rows_removed", "rows_after", "users_removed")
    return reduce(DataFrame.union, reports).groupBy("table_name").agg(*[F.sum(F.coalesce(f, F.lit(0))).alias(f) for f in figures])
