"""Interest scores: score positive features, grade them and attach category codes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlight.functions.numbers import band_grade
from pathlight.operators.signals import DISPLAY_AD, SERVICE, SHOPPING

SCORE_BAND_WIDTH = 20


def relative_scorer(features: DataFrame) -> DataFrame:
    """Default scorer: 100 x value / the largest value of the same feature.

    The per-feature maxima form a table with one row per (category, signal
    type); it is joined back on those keys, and adaptive execution turns the
    join into a broadcast when the table is as small as it usually is.
    """
    top = features.groupBy("category", "signal_type").agg(F.max("value").alias("_top"))
    return features.join(top, ["category", "signal_type"]).withColumn(
        "score", F.lit(100.0) * F.col("value") / F.col("_top")
    ).drop("_top")


def interest_scores(
    features: DataFrame,
    first_codes: DataFrame,
    excluded: DataFrame,
    dt,
    scorer: Callable[[DataFrame], DataFrame] = relative_scorer,
) -> DataFrame:
    """Scored, graded and coded interest rows for one run date.

    Keeps features with value > 0, scores them with ``scorer`` (a
    DataFrame-to-DataFrame function adding ``score``), grades the score in
    bands of 20, gives each row every code whose first taxonomy row has the
    category as depth4, and drops excluded users (a NULL entry excludes
    nobody).  ``value`` is kept for the feed's click and page-view columns.
    """
    positive = features.where(F.col("value") > 0)
    scored = scorer(positive).withColumn("grade", band_grade("score", SCORE_BAND_WIDTH))
    codes = first_codes.select(F.col("depth4").alias("_d4"), "code")
    coded = scored.join(codes, F.col("category") == F.col("_d4")).drop("_d4")
    ex = excluded.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    kept = coded.join(ex, "user_id", "left_anti")
    return kept.select(
        "user_id", "code", F.col("score").cast("double").alias("score"), F.col("grade").cast("int").alias("grade"),
        "signal_type", "value", F.lit(dt).cast("date").alias("dt"),
    )


def feed_rows(scores: DataFrame) -> DataFrame:
    """Score rows in the feed layout read by audience ranking.

    Service usage becomes page views; ad and shopping signals become clicks.
    """
    clicks = F.when(F.col("signal_type").isin(DISPLAY_AD, SHOPPING), F.col("value")).otherwise(F.lit(0))
    pageviews = F.when(F.col("signal_type") == SERVICE, F.col("value")).otherwise(F.lit(0))
    return scores.select(
        "user_id", "code", "score", "grade", "signal_type",
        clicks.cast("long").alias("clicks"), pageviews.cast("long").alias("pageviews"), "dt",
    )
