"""Reports that follow visitors across views, days and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.functions import weblog as W
from pathlight.operators import attribution as A
from pathlight.operators import graph as Gr
from pathlight.operators import sessions as S
from pathlight.operators.ordered import running
from pathlight.operators.sequences import frequent_sequences
from pathlight.operators.weblog import UTM_KEYS, keep_traffic, page_view_fields, traffic_views
from pathlight.session import checkpoint
from pathlight.sources.tables import read_days, read_table


def distinct_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase log without replayed deliveries."""
    return read_table(spark, folder, "purchases").dropDuplicates(["purchase_id"])


def section_paths(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Three-step section paths inside device sessions per day, ranked by how often they occur.

    Replays are dropped first.  Paths that occur equally often share a rank.
    """
    views = traffic_views(read_days(spark, folder, "page_views", days=days)).withColumn("section", Gr.section())
    path = ["dt", "section_1", "section_2", "section_3"]
    triples = Gr.section_steps(views).where("before_previous is not null").withColumnsRenamed(
        {"before_previous": "section_1", "previous": "section_2", "section": "section_3"}
    )
    per_session = triples.groupBy(*path, "user_id", "device", "session_number").agg(F.count("*").alias("n"))
    counts = per_session.groupBy(*path).agg(F.sum("n").alias("occurrences"), F.count("*").alias("sessions")).transform(checkpoint)
    # Ranks come from the numbers of paths per count, which are few, not from sorting a day's paths.
    tally = counts.groupBy("dt", "occurrences").agg(F.count("*").alias("_n"))
    above = Window.partitionBy("dt").orderBy(F.desc("occurrences")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = tally.withColumn("rank", 1 + F.coalesce(F.sum("_n").over(above), F.lit(0))).drop("_n")
    return counts.join(ranks, ["dt", "occurrences"]).select(*path, "occurrences", "sessions", F.col("rank").cast("long").alias("rank"))


def frequent_section_sequences(spark: SparkSession, folder: str, days=None, share: float = 0.002) -> DataFrame:
    """Section sequences that at least ``share`` of the device sessions follow, detours allowed."""
    kept = traffic_views(read_days(spark, folder, "page_views", days=days)).select(
        *S.DEVICE_SESSION_KEYS, "event_ts", "service", "log_id", "url", Gr.section().alias("section")
    )
    numbered = S.device_sessions(kept.dropDuplicates(["log_id"]).transform(checkpoint))
    session = [*S.DEVICE_SESSION_KEYS, "session_number"]
    return frequent_sequences(numbered, session, ["event_ts", "service", "log_id"], "section", share).toDF("sections", "sessions", "share")


def campaign_session_bounce(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Bounce rate of sessions that land through a campaign touch, per day and raw UTM triple."""
    s = S.device_session_summary(traffic_views(read_days(spark, folder, "page_views", days=days)))
    url, query = F.col("landing_url"), W.url_query("landing_url")
    landed = s.select(
        "dt", "user_id", F.col("start_ts").alias("event_ts"), "views", W.url_host(url).alias("host"),
        *[W.query_param(query, k).alias(k) for k in UTM_KEYS],
    )
    return S.bounce_report(A.campaign_touches(landed), by=("dt", *UTM_KEYS))


def visitor_retention(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """How many of each day's first-seen visitors come back, by recency segment and days later."""
    seen = traffic_views(read_days(spark, folder, "page_views", days=days)).select("user_id", "dt").distinct().transform(checkpoint)
    first = A.with_segment(seen.groupBy("user_id").agg(F.min("dt").alias("dt")), read_table(spark, folder, "visitor_history"))
    cohort = first.select("user_id", F.col("dt").alias("cohort_dt"), "user_segment")
    returns = seen.join(cohort, "user_id").groupBy("cohort_dt", "user_segment", F.date_diff("dt", "cohort_dt").alias("days_later"))
    counts = returns.agg(F.count("*").alias("users"))
    of_cohort = Window.partitionBy("cohort_dt", "user_segment")
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(of_cohort)
    return counts.withColumn("cohort_users", size).withColumn("retention", F.col("users") / F.col("cohort_users"))


def campaign_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, buyers and revenue per day and the campaign touch that each purchase is credited to.

    A purchase goes to the user's latest touch before it, on whatever day; touches of the same
    moment are decided by the greatest UTM values.  Touches and purchases are stacked and the
    latest touch is carried forward, so nothing is joined per user.
    """
    touches = A.with_segment(
        A.campaign_touches(page_view_fields(read_table(spark, folder, "page_views"))), read_table(spark, folder, "visitor_history")
    )
    credit = ("user_segment", *UTM_KEYS)
    purchases = distinct_purchases(spark, folder).select("user_id", F.col("purchased_at").alias("ts"), "purchase_id", "amount")
    known = purchases.where("user_id is not null")
    stacked = touches.select("user_id", F.col("event_ts").alias("ts"), F.struct("event_ts", *UTM_KEYS, "user_segment").alias("touch")).unionByName(
        known, allowMissingColumns=True
    ).withColumn("_bought", F.col("purchase_id").isNotNull().cast("int")).transform(checkpoint)
    credited = running(stacked, ["user_id"], "ts", ["ts", "_bought"], F.col("touch"), "_touch", how="max").where("_bought = 1")
    rows = credited.select("user_id", "ts", "amount", *[F.col(f"_touch.{c}").alias(c) for c in credit]).unionByName(
        purchases.where("user_id is null").select("user_id", "ts", "amount"), allowMissingColumns=True
    )
    return rows.groupBy(F.to_date("ts").alias("dt"), *credit).agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")
    )


def site_report(spark: SparkSession, folder: str, days=None, device_rules=W.DEVICE_RULES) -> DataFrame:
    """Daily traffic and bounces per service of every site that the ``site_rules`` table describes.

    A rule names a host and a first path segment, and either may be open; of a site's matching
    rules the lowest id gives the service.  Sites may share hosts, and each forms sessions from
    its own views.
    """
    fields = page_view_fields(
        read_days(spark, folder, "page_views", days=days), keep=("dt", "user_id", "access_host"), device_rules=device_rules
    )
    segment = F.coalesce(F.get(F.split("path", "/"), 1), F.lit(""))
    kept = keep_traffic(fields).select(*S.DEVICE_SESSION_KEYS, "event_ts", "host", segment.alias("_segment")).transform(checkpoint)
    # Rules are matched once per place of the log, not per view.
    places = kept.select("host", "_segment").distinct()
    rules = read_table(spark, folder, "site_rules")
    open_host, open_segment = F.col("_rule_host").isNull(), F.col("first_segment").isNull()
    named = rules.withColumnRenamed("host", "_rule_host")
    matches = (
        places.join(named.where(~open_host), F.col("host") == F.col("_rule_host"))
        .unionByName(places.join(named.where(open_host & ~open_segment), F.col("_segment") == F.col("first_segment")))
        .where(open_segment | (F.col("_segment") == F.col("first_segment")))
    )
    anywhere = named.where(open_host & open_segment).groupBy("site").agg(F.min(F.struct("rule_id", "service")).alias("r"))
    anywhere = anywhere.agg(F.collect_list(F.struct("site", "r")).alias("every"))  # one entry per site
    every = (anywhere.first() or {"every": []})["every"]
    services = matches.groupBy("host", "_segment", "site").agg(F.min(F.struct("rule_id", "service")).alias("r"))
    if every:
        listed = F.array(*[F.struct(F.lit(e["site"]).alias("site"), F.struct(F.lit(e["r"]["rule_id"]).alias("rule_id"), F.lit(e["r"]["service"]).alias("service")).alias("r")) for e in every])
        services = services.unionByName(places.select("host", "_segment", F.inline(listed))).groupBy("host", "_segment", "site").agg(F.min("r").alias("r"))
    views = kept.join(services.select("host", "_segment", "site", F.col("r.service").alias("service")), ["host", "_segment"])
    key = ["site", "dt", "service"]
    traffic = views.groupBy(*key, "user_id").agg(F.count("*").alias("n")).groupBy(*key).agg(F.sum("n").alias("views"), F.count("*").alias("visitors"))
    landings = S.device_session_summary(views, by=("site",)).withColumnRenamed("first_service", "service")
    bounces = S.bounce_report(landings, by=key)
    return traffic.join(bounces, key, "left").select(
        *key, "views", "visitors", F.coalesce("sessions", F.lit(0)).alias("sessions"), F.coalesce("bounces", F.lit(0)).alias("bounces"), "bounce_rate"
    )
