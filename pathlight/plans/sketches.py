"""Approximate reports built from mergeable sketches.

Distinct counts use HyperLogLog, quantiles use Spark's percentile sketch and
audience similarity uses theta sketches; every sketch is built map-side and
merged in the shuffle, so no task ever holds the raw members of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.functions import weblog as W
from pathlight.operators import attribution as A
from pathlight.operators import sessions as S
from pathlight.operators.weblog import page_view_fields as parse_fields
from pathlight.operators.weblog import traffic_views
from pathlight.plans import audiences
from pathlight.plans.audiences import RUN_DATE
from pathlight.session import checkpoint
from pathlight.sources.tables import read_days

# Relative standard deviation asked of HyperLogLog distinct counts (about 1%).
DISTINCT_RSD = 0.01


def approx_daily_visitors(spark: SparkSession, folder: str, days=None, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Views and approximate distinct visitors per day and landing-service label of kept views."""
    v = traffic_views(read_days(spark, folder, "page_views", days=days))
    return v.groupBy("dt", "service").agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate"),
    )


def approx_session_duration_quantiles(spark: SparkSession, folder: str, days=None,
                                      accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile device-session length per day and landing service.

    ``accuracy`` bounds the rank error of each quantile to about n/accuracy.
    """
    r = S.device_session_summary(traffic_views(read_days(spark, folder, "page_views", days=days)))
    r = r.select(
        "dt", F.col("first_service").alias("landing_service"),
        W.seconds_between("start_ts", "end_ts").alias("duration_s"),
    )
    g = r.groupBy("dt", "landing_service").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_s", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "dt", "landing_service", "sessions",
        F.col("_q")[0].cast("long").alias("p50_s"), F.col("_q")[1].cast("long").alias("p90_s"),
    )


def approx_top_urls(spark: SparkSession, folder: str, days=None, k: int = 20, buckets: int = 64) -> DataFrame:
    """The ``k`` most viewed URLs per day over all raw rows, replays included.

    Counts per (day, URL) are combined map-side.  The top ``k`` is then taken
    in two steps: first inside each of ``buckets`` hash buckets of URLs, then
    over the at most ``k * buckets`` survivors of a day, so no task ranks all
    URLs of a day.  The counts are exact, which meets any error bound.
    """
    v = read_days(spark, folder, "page_views", days=days).where(F.col("url").isNotNull())
    counts = v.groupBy("dt", "url").agg(F.count(F.lit(1)).alias("views_estimate"))
    order = (F.col("views_estimate").desc(), F.col("url"))
    bucket = F.pmod(F.xxhash64("url"), F.lit(buckets))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("dt", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("dt").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "dt", F.col("rank").cast("int").alias("rank"), "url", "views_estimate"
    )


def approx_campaign_reach(spark: SparkSession, folder: str, days=None, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Touches and approximate distinct visitors per raw UTM triple over the whole span.

    Each day's visitors are summarised in a HyperLogLog sketch per triple and
    the day sketches are unioned, the layout a daily dashboard would store.
    """
    t = A.campaign_touches(parse_fields(read_days(spark, folder, "page_views", days=days)))
    lg = _hll_lg_k(rsd)
    keys = ("utm_source", "utm_medium", "utm_campaign")
    per_day = t.groupBy("dt", *keys).agg(
        F.count(F.lit(1)).alias("_touches"), F.hll_sketch_agg("user_id", lg).alias("_hll")
    )
    g = per_day.groupBy(*keys).agg(
        F.sum("_touches").cast("long").alias("touches"), F.hll_union_agg("_hll", True).alias("_hll")
    )
    return g.select(*keys, "touches", F.hll_sketch_estimate("_hll").cast("long").alias("users_estimate"))


def _hll_lg_k(rsd: float) -> int:
    """Smallest log2 register count whose HyperLogLog error (1.04/sqrt(m)) is at most ``rsd``."""
    lg = 4
    while 1.04 / (2 ** (lg / 2)) > rsd and lg < 21:
        lg += 1
    return lg


def approx_audience_overlap(spark: SparkSession, folder: str, dt=RUN_DATE, feed_a=None, feed_b=None,
                            lg_nom_entries: int = 14) -> DataFrame:
    """Approximate Jaccard similarity of the first active audiences of pairs of codes.

    Each code's first audience is summarised in a theta sketch.  Pairs are the codes
    that share a user of these audiences, which hold at most 10,000 users each.
    """
    r = audiences.ranks(spark, folder, dt, feed_a, feed_b)
    g1 = checkpoint(r.where(F.col("rank_group") == 1).select("user_id", "code"))
    sketches = checkpoint(g1.groupBy("code").agg(F.theta_sketch_agg("user_id", lg_nom_entries).alias("_s")))
    codes = g1.groupBy("user_id").agg(F.sort_array(F.collect_set("code")).alias("codes")).where("size(codes) > 1").select("codes").distinct()
    pairs = codes.select("codes", F.explode("codes").alias("code_a")).select("code_a", F.explode("codes").alias("code_b"))
    pairs = pairs.where("code_a < code_b").distinct()
    return _similarity(pairs, sketches, lg_nom_entries)


def _similarity(pairs: DataFrame, sketches: DataFrame, lg_nom_entries: int, pack_size: int = 64) -> DataFrame:
    """Estimated Jaccard similarity of ``pairs`` of codes (``code_a``, ``code_b``) from their ``sketches``.

    A sketch is thousands of times larger than a pair.  So sketches travel in packs of about
    ``pack_size``, once per pair of packs, and not once per pair of codes.
    """
    packs = max(1, round(sketches.count() / pack_size))
    pack = lambda code: F.pmod(F.xxhash64(code), F.lit(packs))
    packed = checkpoint(sketches.groupBy(pack("code").alias("_p")).agg(F.map_from_entries(F.collect_list(F.struct("code", "_s"))).alias("_m")))
    listed = pairs.groupBy(pack("code_a").alias("_pa"), pack("code_b").alias("_pb")).agg(F.collect_list(F.struct("code_a", "code_b")).alias("_pairs"))
    met = listed.join(packed.toDF("_pa", "_ma"), "_pa").join(packed.toDF("_pb", "_mb"), "_pb")

    def estimate(pair):
        sa, sb = F.element_at("_ma", pair["code_a"]), F.element_at("_mb", pair["code_b"])
        inter = F.theta_sketch_estimate(F.theta_intersection(sa, sb))
        union = F.theta_sketch_estimate(F.theta_union(sa, sb, lg_nom_entries))
        similarity = F.when(union > 0, inter / union).otherwise(F.lit(0.0)).cast("double")
        return F.struct(pair["code_a"].alias("code_a"), pair["code_b"].alias("code_b"), similarity.alias("jaccard_estimate"))

    return met.select(F.inline(F.transform("_pairs", estimate)))
