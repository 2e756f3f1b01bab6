"""Scoring and audience jobs: interest scores, the dated score feed, merged feeds,
audience ranks and the audience reports built on them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.operators import audiences as U
from pathlight.operators import scoring as C
from pathlight.operators.signals import taxonomy_first_codes
from pathlight.plans import interests
from pathlight.plans.journeys import distinct_purchases
from pathlight.session import checkpoint, run_dir
from pathlight.sources.feeds import FEED_A_COLUMNS, FEED_B_COLUMNS, FEED_ENCODING, read_text_csv
from pathlight.sources.sinks import write_day
from pathlight.sources.tables import read_table

RUN_DATE = _dt.date(2031, 5, 22)

def _date(dt):
    return _dt.date.fromisoformat(dt) if isinstance(dt, str) else dt


def scores(spark: SparkSession, folder: str, dt=RUN_DATE, start=None, end=None, scorer=C.relative_scorer):
    feats = interests.features(spark, folder, start, end)
    return C.interest_scores(
        feats,
        taxonomy_first_codes(read_table(spark, folder, "taxonomy")),
        read_table(spark, folder, "excluded_users"),
        _date(dt),
        scorer=scorer,
    )


def interest_scores(spark: SparkSession, folder: str, dt=RUN_DATE, start=None, end=None) -> DataFrame:
    """Scored, graded and coded interest rows of the run date ``dt``, excluded users removed."""
    return scores(spark, folder, dt, start, end).drop("value")


def score_feed_export(spark: SparkSession, folder: str, dt=RUN_DATE, start=None, end=None,
                      target: str | None = None) -> DataFrame:
    """Write the run date's scores as the dated score feed and return the partition read back.

    The feed folder is partitioned by ``dt``; a rerun replaces only its own
    date.  The default target is a new folder for each run.
    """
    dt = _date(dt)
    target = target or run_dir(spark, "score_feed")
    rows = C.feed_rows(scores(spark, folder, dt, start, end))
    return write_day(rows, target, dt).select(
        "user_id", "code", "score", "grade", "signal_type", "clicks", "pageviews", "dt"
    )


def _feeds(spark, folder, feed_a=None, feed_b=None):
    """Both feeds; a path may hold Parquet files or headed EUC-KR CSV files (``.csv``)."""
    def read(path, table, columns):
        if not path:
            return read_table(spark, folder, table)
        return read_text_csv(spark, path, columns) if path.rstrip("/").endswith(".csv") else spark.read.parquet(path)

    return U.union_feeds(read(feed_a, "score_feed_a", FEED_A_COLUMNS), read(feed_b, "score_feed_b", FEED_B_COLUMNS))


def score_feed_union(spark: SparkSession, folder: str, feed_a=None, feed_b=None) -> DataFrame:
    """Both text score feeds aligned by column name into one stack of raw rows."""
    return _feeds(spark, folder, feed_a, feed_b)


def merged_scores(spark: SparkSession, folder: str, feed_a=None, feed_b=None) -> DataFrame:
    """Page views, clicks and scores summed per user and code over both feeds."""
    m = U.merge_scores(_feeds(spark, folder, feed_a, feed_b))
    return m.select("user_id", "code", "pageviews", "clicks", "score", "row_count")


def ranks(spark, folder, dt=RUN_DATE, feed_a=None, feed_b=None, size=U.AUDIENCE_SIZE) -> DataFrame:
    return U.rank_audiences(U.merge_scores(_feeds(spark, folder, feed_a, feed_b)), _date(dt), size=size)


RANK_COLUMNS = ("user_id", "code", "pageviews", "clicks", "activity", "rank", "rank_group", "scaled_score",
                "grade", "dt")


def audience_ranks(spark: SparkSession, folder: str, dt=RUN_DATE, feed_a=None, feed_b=None,
                   size: int = U.AUDIENCE_SIZE, target: str | None = None) -> DataFrame:
    """Rank users per code into audiences of ``size`` for run date ``dt`` and write them.

    ``feed_a`` and ``feed_b`` are paths of the two score feeds (default: the
    tables in ``folder``).  The ranks are written to ``target`` partitioned
    by ``dt`` (only that date is replaced) and returned as read back.
    """
    dt = _date(dt)
    target = target or run_dir(spark, "audience_ranks")
    r = ranks(spark, folder, dt, feed_a, feed_b, size).select(*RANK_COLUMNS)
    return write_day(r, target, dt).select(*RANK_COLUMNS)


def segment_counts(spark: SparkSession, folder: str, dt=RUN_DATE, feed_a=None, feed_b=None) -> DataFrame:
    """Users per category code and rank group, unknown codes included."""
    return U.segment_counts(ranks(spark, folder, dt, feed_a, feed_b))


def audience_segments(spark: SparkSession, folder: str, dt=RUN_DATE, feed_a=None, feed_b=None) -> DataFrame:
    """Users per code and rank group with the four category names (taxonomy codes only)."""
    return U.describe_segments(U.segment_counts(ranks(spark, folder, dt, feed_a, feed_b)),
                               read_table(spark, folder, "taxonomy"))


def audience_grade_mix(spark: SparkSession, folder: str, dt=RUN_DATE, feed_a=None, feed_b=None) -> DataFrame:
    """Ranked users per code, activity state and grade."""
    return U.grade_mix(ranks(spark, folder, dt, feed_a, feed_b))


def audience_overlap(spark: SparkSession, folder: str, dt=RUN_DATE, feed_a=None, feed_b=None) -> DataFrame:
    """Shared users and Jaccard similarity of the first active audiences of every pair of codes."""
    return U.first_group_overlap(ranks(spark, folder, dt, feed_a, feed_b))


def interest_to_audience(spark: SparkSession, folder: str, dt=RUN_DATE, start=None, end=None,
                         target: str | None = None) -> DataFrame:
    """Score the window's features, export them as the first feed, then rank and report.

    The exported feed is rendered in the text layout of the first score feed
    and ranked together with the second feed; the result is the audience
    segment report.
    """
    dt = _date(dt)
    target = target or run_dir(spark, "chained_score_feed")
    exported = score_feed_export(spark, folder, dt, start, end, target=target)
    merged = U.merge_scores(U.union_feeds(exported, read_table(spark, folder, "score_feed_b")))
    r = U.rank_audiences(merged, dt)
    return U.describe_segments(U.segment_counts(r), read_table(spark, folder, "taxonomy"))


def excluded_user_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the exclusion list matches feed users: exactly, or only after trimming and case folding."""
    def loose(c):
        return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+\z", ""))

    ex = read_table(spark, folder, "excluded_users").where(F.col("user_id").isNotNull())
    entries = ex.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))
    feeds = U.union_feeds(read_table(spark, folder, "score_feed_a"), read_table(spark, folder, "score_feed_b"))
    rows = feeds.groupBy(F.col("user_id").alias("_u")).agg(F.count(F.lit(1)).alias("_rows"))
    loose_keys = feeds.select(loose("user_id").alias("_l")).distinct()
    j = entries.join(rows, F.col("user_id") == F.col("_u"), "left")
    j = j.withColumn("_key", loose("user_id")).join(loose_keys, F.col("_key") == F.col("_l"), "left")
    return j.select(
        "user_id",
        F.col("_u").isNotNull().alias("exact"),
        F.col("_l").isNotNull().alias("loose"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("feed_rows"),
        "listed",
    )


def unknown_feed_codes(spark: SparkSession, folder: str, width: int = 8) -> DataFrame:
    """Feed codes missing from the taxonomy and whether restoring leading zeros would fix them."""
    feeds = _feeds(spark, folder)
    codes = read_table(spark, folder, "taxonomy").select(F.col("code").alias("_t"))
    unknown = feeds.join(codes, F.col("code") == F.col("_t"), "left_anti")
    g = unknown.groupBy("code").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("users"))
    g = g.withColumn("padded", F.when(F.length("code") < width, F.lpad("code", width, "0")).otherwise(F.col("code")))
    codes2 = read_table(spark, folder, "taxonomy").select(F.col("code").alias("_p"))
    j = g.join(codes2, F.col("padded") == F.col("_p"), "left")
    return j.select("code", "row_count", "users", "padded", F.col("_p").isNotNull().alias("fixable"))


def approx_score_quintiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Score quintiles per code from approximate boundaries (percentile sketches per code).

    The boundaries are the scores at descending ranks 0.2n, 0.4n, 0.6n and
    0.8n; ``accuracy`` bounds the rank error to about 1/accuracy of n.
    """
    m = U.merge_scores(_feeds(spark, folder)).where(F.col("score").isNotNull())
    b = m.groupBy("code").agg(
        F.percentile_approx(-F.col("score"), [0.2, 0.4, 0.6, 0.8], accuracy).alias("_b")
    )
    j = m.join(b, "code")
    q = (
        F.when(F.col("score") >= -F.col("_b")[0], 1).when(F.col("score") >= -F.col("_b")[1], 2)
        .when(F.col("score") >= -F.col("_b")[2], 3).when(F.col("score") >= -F.col("_b")[3], 4).otherwise(5)
    )
    return j.select("user_id", "code", "score", q.cast("int").alias("quintile"))


def _runs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The first feed of every run date, in order."""
    feeds = read_table(spark, folder, "score_feed_a").unionByName(read_table(spark, folder, "score_feed_past"))
    return {r.dt: feeds.where(F.col("dt") == r.dt) for r in feeds.select("dt").distinct().orderBy("dt").collect()}


def audience_backfill(spark: SparkSession, feeds: Mapping[str, str], feed_b: str, encoding: str = FEED_ENCODING,
                      target: str | None = None) -> DataFrame:
    """Rank the dated feed files of past runs into audiences.

    ``feeds`` gives the CSV file or folder of each run date; ``feed_b`` has no date and counts
    in every run.  Each run is ranked on its own and replaces only its date in ``target``.
    """
    target = target or run_dir(spark, "audience_backfill")
    second = read_text_csv(spark, feed_b, FEED_B_COLUMNS, encoding)
    out = None
    for dt, path in feeds.items():
        merged = U.merge_scores(U.union_feeds(read_text_csv(spark, path, FEED_A_COLUMNS, encoding), second))
        run = write_day(U.rank_audiences(merged, dt).select(*RANK_COLUMNS), target, dt).withColumn("dt", F.lit(dt))
        out = run if out is None else out.unionByName(run)
    if out is None:
        raise ValueError("no run to rank")
    return out.select("dt", *[c for c in RANK_COLUMNS if c != "dt"])


def audience_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Users who enter or leave each code's first active audience from one run to the next."""
    second, runs = read_table(spark, folder, "score_feed_b"), _runs(spark, folder)
    groups = {
        dt: checkpoint(U.rank_audiences(U.merge_scores(U.union_feeds(feed, second)), None).select("user_id", "code", "rank_group"))
        for dt, feed in runs.items()
    }
    out = None
    for before, dt in zip(list(runs), list(runs)[1:]):
        old, new = groups[before].withColumnRenamed("rank_group", "prev_group"), groups[dt].withColumnRenamed("rank_group", "new_group")
        was, is_in = F.col("prev_group").eqNullSafe(1), F.col("new_group").eqNullSafe(1)
        moved = old.join(new, ["user_id", "code"], "full").where(was != is_in).select(
            F.lit(dt).alias("dt"), F.lit(before).alias("prev_dt"), "code", "user_id",
            F.when(is_in, "entered").otherwise("left").alias("change"), "prev_group", "new_group",
        )
        out = moved if out is None else out.unionByName(moved)
    columns = "dt STRING, prev_dt STRING, code STRING, user_id STRING, change STRING, prev_group BIGINT, new_group BIGINT"
    return out if out is not None else spark.createDataFrame([], columns)


def audience_purchase_rate(spark: SparkSession, folder: str, dt=RUN_DATE) -> DataFrame:
    """Buyers, purchases and revenue after the run date per code and rank group."""
    dt = _date(dt)
    bought = distinct_purchases(spark, folder).where(F.to_date("purchased_at") > F.lit(dt)).groupBy("user_id").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("paid")
    )
    return ranks(spark, folder, dt).join(bought, "user_id", "left").groupBy("code", "rank_group").agg(
        F.count("*").alias("users"), F.count("n").alias("buyers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("purchases"), F.coalesce(F.sum("paid"), F.lit(0)).alias("revenue"),
    ).withColumn("buyer_rate", F.col("buyers") / F.col("users"))
