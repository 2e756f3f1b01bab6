"""Which sessions, campaigns, media and ads lead to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.operators import attribution as A
from pathlight.operators import sessions as S
from pathlight.operators import signals as G
from pathlight.operators.chains import channel_credit
from pathlight.operators.ordered import running
from pathlight.operators.weblog import UTM_KEYS, page_view_fields, traffic_views
from pathlight.plans.ingest import AD_EVENT_KEYS
from pathlight.plans.journeys import distinct_purchases
from pathlight.session import checkpoint
from pathlight.sources.tables import read_table


def _touches(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign touches, each delivery once."""
    touches = A.campaign_touches(page_view_fields(read_table(spark, folder, "page_views")))
    return touches.select("log_id", "user_id", F.col("event_ts").alias("ts"), *UTM_KEYS).dropDuplicates(["log_id"])


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of known users."""
    return distinct_purchases(spark, folder).where("user_id is not null").withColumnRenamed("purchased_at", "ts")


def _latest_before(events: DataFrame, purchases: DataFrame, value: str) -> DataFrame:
    """Each purchase with the greatest ``value``, a struct that starts with the time, among its user's events up to it."""
    stacked = events.select("user_id", "ts", value).unionByName(purchases, allowMissingColumns=True)
    stacked = stacked.withColumn("_bought", F.col("purchase_id").isNotNull().cast("int")).transform(checkpoint)
    return running(stacked, ["user_id"], "ts", ["ts", "_bought"], F.col(value), "_latest", how="max").where("_bought = 1")


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Credit of every medium for purchases, by how many would be lost without it.

    Last-touch reports give a purchase to one campaign.  Here all media on the way share it.
    """
    touches = _touches(spark, folder).select("user_id", "ts", F.col("utm_medium").alias("channel"), F.col("log_id").alias("touch_id"))
    sales = _purchases(spark, folder).select("user_id", "ts", F.col("purchase_id").alias("sale_id"))
    return channel_credit(touches, sales).withColumnRenamed("channel", "utm_medium")


def campaign_path_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase after a campaign touch, with the touch that opened the path, its touches and its days."""
    touches = _touches(spark, folder).transform(checkpoint)
    first = touches.groupBy("user_id").agg(F.min(F.struct("ts", *UTM_KEYS)).alias("first"))
    stacked = touches.select("user_id", "ts").unionByName(_purchases(spark, folder).select("user_id", "ts", "purchase_id"), allowMissingColumns=True)
    stacked = stacked.withColumn("_bought", F.col("purchase_id").isNotNull().cast("int")).transform(checkpoint)
    counted = running(stacked, ["user_id"], "ts", ["ts", "_bought"], 1 - F.col("_bought"), "touches", how="sum")
    paths = counted.where("_bought = 1 and touches > 0").join(first, "user_id")
    return paths.select(
        "purchase_id", "user_id", F.col("ts").alias("purchased_at"), F.col("first.ts").alias("first_touch_ts"),
        *[F.col(f"first.{k}").alias(k) for k in UTM_KEYS], F.col("touches").cast("long").alias("touches"),
        F.date_diff(F.to_date("ts"), F.to_date("first.ts")).alias("days"),
    )


def session_conversion(spark: SparkSession, folder: str, max_gap_s: int = 1800) -> DataFrame:
    """Share of device sessions that hold a purchase, per landing service and device.

    A purchase belongs to the session of its user's latest view, if that is at most
    ``max_gap_s`` older.  Views of the same moment go to the lowest device.
    """
    kept = traffic_views(read_table(spark, folder, "page_views")).select(*S.DEVICE_SESSION_KEYS, "event_ts", "service", "log_id", "url")
    views = S.device_sessions(kept.dropDuplicates(["log_id"]).transform(checkpoint)).transform(checkpoint)
    session = [*S.DEVICE_SESSION_KEYS, "session_number"]
    moments = views.groupBy("user_id", F.col("event_ts").alias("ts")).agg(F.min(F.struct("device", "dt", "session_number")).alias("s"))
    latest = _latest_before(
        moments.withColumn("view", F.struct("ts", "s")), _purchases(spark, folder).select("user_id", "ts", "purchase_id"), "view"
    )
    bought = latest.where(F.col("ts") <= F.col("_latest.ts") + F.make_dt_interval(secs=F.lit(max_gap_s))).select("user_id", "_latest.s.*")
    per_session = bought.groupBy(*session).agg(F.count("*").alias("_purchases"))
    landed = views.groupBy(*session).agg(F.min(F.struct("event_ts", "service"))["service"].alias("landing_service"))
    return landed.join(per_session, session, "left").groupBy("landing_service", "device").agg(
        F.count("*").alias("sessions"), F.count("_purchases").alias("converted_sessions"),
        F.coalesce(F.sum("_purchases"), F.lit(0)).cast("long").alias("purchases"),
        (F.count("_purchases") / F.count("*")).alias("conversion_rate"),
    )


def ad_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, purchases and revenue of every ad; a purchase goes to its user's latest click before it."""
    ads = read_table(spark, folder, "ads").select("ad_id", "ad_name")
    events = read_table(spark, folder, "ad_events").dropDuplicates(list(AD_EVENT_KEYS))
    known = F.col("ad_key") == F.col("ad_id")
    clicks = G.valid_ad_clicks(events).select("user_id", F.col("event_ts").alias("ts"), "ad_key").join(ads, known).select("user_id", "ts", "ad_id")
    clicks = clicks.transform(checkpoint)
    credited = _latest_before(clicks.withColumn("click", F.struct("ts", "ad_id")), _purchases(spark, folder), "click").where("_latest is not null")
    sold = credited.groupBy(F.col("_latest.ad_id").alias("ad_id")).agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"), F.sum("amount").alias("revenue")
    )
    clicked = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"), F.count_distinct("user_id").alias("clickers"))
    counts = ("clicks", "clickers", "purchases", "buyers", "revenue")
    joined = ads.join(clicked, "ad_id", "left").join(sold, "ad_id", "left")
    return joined.select("ad_id", "ad_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
