"""Score feeds, merged scores, audience ranks and audience reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlight.functions.numbers import band_grade, number_parts, plain_text, scaled_score, sum_number_parts
from pathlight.operators.ordered import position

AUDIENCE_SIZE = 10000
SCALED_BAND_WIDTH = 10
INACTIVE_MAX_ACTIVITY = 1


def as_text(feed: DataFrame) -> DataFrame:
    """The feed with every column as text, fractions in plain digits."""
    return feed.select(*[
        (plain_text(f"`{c}`") if kind in ("double", "float") else F.col(f"`{c}`").cast("string")).alias(c) for c, kind in feed.dtypes
    ])


def union_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Stack the two feeds by name, all columns as text; feed B's ``category_key`` is the code and
    ``band`` the grade.  Typed feeds, as the export writes them, are fine too."""
    feed_a, feed_b = as_text(feed_a), as_text(feed_b)
    a = feed_a.select("user_id", "code", "signal_type", "score", "grade", "clicks", "pageviews", "dt",
                      F.lit("a").alias("feed"))
    b = feed_b.select(
        "user_id", F.col("category_key").alias("code"), "signal_type", "score", F.col("band").alias("grade"),
        "clicks", "pageviews", F.lit(None).cast("string").alias("dt"), F.lit("b").alias("feed"),
    )
    return a.unionByName(b)


def merge_scores(feeds: DataFrame) -> DataFrame:
    """Sum page views, clicks and score per user and code over all feeds and signal types.

    Text numbers are summed exactly: missing markers are NULL and other junk counts as
    0, the way a SQL engine that sums text treats it.  The sums are NULL only when every
    value is missing.
    """
    numbers = ("pageviews", "clicks", "score")
    return feeds.select("user_id", "code", *[number_parts(c).alias(c) for c in numbers]).groupBy("user_id", "code").agg(
        sum_number_parts("pageviews").alias("pageviews"),
        sum_number_parts("clicks").alias("clicks"),
        sum_number_parts("score").alias("score"),
        F.count(F.lit(1)).alias("row_count"),
        sum_number_parts("pageviews", "clicks").alias("activity"),
    )


def rank_audiences(merged: DataFrame, dt, size: int = AUDIENCE_SIZE) -> DataFrame:
    """Rank users per code into audiences of ``size``, active users before inactive ones.

    Inactive means activity (page views + clicks) of at most 1; a NULL
    activity counts as active.  The rank is 0-based within (code, inactive)
    by activity then score, both descending with NULLs last, then user id;
    it is computed with :func:`position`, which spreads a popular code over
    many tasks.  The rank group is ``rank // size + 1``,
    negated for inactive users.
    """
    d = merged.withColumn(
        "_inactive", F.coalesce(F.col("activity") <= INACTIVE_MAX_ACTIVITY, F.lit(False))
    )
    r = position(d, ["code", "_inactive"], [("activity", True), ("score", True)], "user_id", out="rank")
    group = F.floor(F.col("rank") / F.lit(size)).cast("long") + 1
    s = scaled_score("score")
    return r.select(
        "user_id", "code", "pageviews", "clicks", "activity", "rank",
        F.when(F.col("_inactive"), -group).otherwise(group).alias("rank_group"),
        s.alias("scaled_score"),
        band_grade(s, SCALED_BAND_WIDTH).cast("int").alias("grade"),
        F.lit(dt).cast("date").alias("dt"),
        "score",
    )


def segment_counts(ranks: DataFrame) -> DataFrame:
    """Users per code and rank group."""
    return ranks.groupBy("code", "rank_group").agg(F.count("user_id").alias("users"))


def describe_segments(counts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the four category names; codes missing from the taxonomy vanish.  Counting happens
    before this join, so it touches one row per segment."""
    t = taxonomy.select(F.col("code").alias("_code"), "depth1", "depth2", "depth3", "depth4")
    j = counts.join(t, F.col("code") == F.col("_code"))
    return j.select("code", "rank_group", "depth1", "depth2", "depth3", "depth4", "users")


def grade_mix(ranks: DataFrame) -> DataFrame:
    """Users per code, activity state and grade, with NULL scores and the mean scaled score."""
    return ranks.groupBy("code", (F.col("rank_group") < 0).alias("inactive"), "grade").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("scaled_score").isNull()).alias("null_scores"),
        F.avg("scaled_score").alias("mean_scaled"),
    )


def first_group_overlap(ranks: DataFrame) -> DataFrame:
    """Shared users of the first active audiences of every pair of codes.

    The first active audience of a code holds at most ``AUDIENCE_SIZE``
    users, so the input of the user self-join is bounded by codes x size,
    whatever the size of the feeds.
    """
    g1 = ranks.where(F.col("rank_group") == 1).select("user_id", "code")
    sizes = g1.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    a = g1.select("user_id", F.col("code").alias("code_a"))
    b = g1.select("user_id", F.col("code").alias("code_b"))
    pairs = a.join(b, "user_id").where(F.col("code_a") < F.col("code_b"))
    shared = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("shared"))
    sa = sizes.select(F.col("code").alias("code_a"), F.col("n").alias("users_a"))
    sb = sizes.select(F.col("code").alias("code_b"), F.col("n").alias("users_b"))
    out = shared.join(sa, "code_a").join(sb, "code_b")
    return out.select(
        "code_a", "code_b", "shared", "users_a", "users_b",
        (F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared"))).alias("jaccard"),
    )
