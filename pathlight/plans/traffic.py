"""Page-view jobs: parsed fields, sessions, landing pages, bounce rates and traffic reports.

All jobs read ``page_views`` from ``folder`` and accept ``days`` (a list of
report days, default all) so that a scheduled run reads only the partitions
it reports on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.functions import weblog as W
from pathlight.operators import sessions as S
from pathlight.operators.weblog import page_view_fields as parse_fields
from pathlight.operators.weblog import SITE, Site, traffic_views
from pathlight.sources.tables import read_days, read_table
from pathlight.session import checkpoint

PAGE_VIEW_COLUMNS = (
    "log_id", "dt", "user_id", "url", "access_host", "access_time", "user_agent", "raw_json", "received_at",
)


def _views(spark: SparkSession, folder: str, days=None) -> DataFrame:
    return read_days(spark, folder, "page_views", days=days)


def _sessions(spark, folder, days=None, site: Site = SITE) -> DataFrame:
    return S.device_session_summary(traffic_views(_views(spark, folder, days), site=site))


def page_view_fields(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Every raw view parsed into host, path, UTM tags, event time, device class and refresh flag."""
    d = parse_fields(_views(spark, folder, days))
    return d.select(
        "log_id", "dt", "user_id", "host", "path", "utm_source", "utm_medium", "utm_campaign",
        "event_ts", "device", "is_refresh",
    )


def view_sessions(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Each kept view with its gap to the previous view and its session number per day,
    user and device, plus the session id used downstream (which omits the device)."""
    d = S.with_session_id(S.device_sessions(traffic_views(_views(spark, folder, days), site=site), with_gap=True))
    return d.select("log_id", "dt", "user_id", "device", "event_ts", "gap_s", "session_number", "session_id")


def bounce_rate(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Sessions, bounces and bounce rate per day and landing service.

    Sessions are numbered per device but identified by user and number only,
    so a user's n-th sessions on different devices merge into one session
    (this is how the production report has always counted).  The landing
    view is the earliest of the merged session (ties: lowest service).
    """
    merged = _sessions(spark, folder, days, site).groupBy("dt", "user_id", "session_number").agg(
        F.min(F.struct("start_ts", "first_service")).alias("_first"), F.sum("views").alias("views")
    )
    return _bounce_report(merged.select("dt", F.col("_first.first_service").alias("service"), "views"))


def bounce_rate_device_sessions(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Bounce rate per day and landing service with sessions kept apart per device."""
    return device_bounce_rate(_views(spark, folder, days), site)


def device_bounce_rate(views: DataFrame, site: Site = SITE) -> DataFrame:
    """Bounce rate per day and landing service of device-separated sessions of raw ``views``."""
    return session_bounce_rate(traffic_views(views, site=site).drop("url"))


def session_bounce_rate(kept: DataFrame) -> DataFrame:
    """Bounce rate per day and landing service of device-separated sessions of parsed, ``kept`` views."""
    s = S.device_session_summary(kept)
    return _bounce_report(s.select("dt", F.col("first_service").alias("service"), "views"))


def _bounce_report(landings: DataFrame) -> DataFrame:
    report = S.bounce_report(landings).select("dt", "service", "sessions", "bounces", "bounce_rate")
    return report.orderBy("dt", "service")


def landing_pages(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """One row per device session: landing time, service and URL, and the number of views."""
    r = _sessions(spark, folder, days, site)
    return r.select(
        "dt", "user_id", "device", "session_number",
        F.col("start_ts").alias("landing_ts"),
        F.col("first_service").alias("landing_service"),
        "landing_url",
        "views",
    )


def session_summary(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Per device session: start, end, length, views, distinct services, first and last service."""
    r = _sessions(spark, folder, days, site)
    return r.select(
        "dt", "user_id", "device", "session_number", "start_ts", "end_ts",
        W.seconds_between("start_ts", "end_ts").alias("duration_s"),
        "views", "distinct_services", "first_service", "last_service",
    )


def user_daily_activity(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Per visitor and day: views, device sessions, devices, services, first and last view time."""
    return _sessions(spark, folder, days, site).groupBy("dt", "user_id").agg(
        F.sum("views").cast("long").alias("views"),
        F.count(F.lit(1)).alias("sessions"),
        F.size(F.collect_set("device")).cast("long").alias("devices"),
        F.size(F.array_distinct(F.flatten(F.collect_list("services")))).cast("long").alias("services"),
        F.min("start_ts").alias("first_ts"),
        F.max("end_ts").alias("last_ts"),
    )


def cross_device_users(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Per day: visitors, visitors on several device classes, device sessions and the
    smaller number of session ids that merge devices."""
    per_user = _sessions(spark, folder, days, site).groupBy("dt", "user_id").agg(
        F.size(F.collect_set("device")).alias("_devices"),
        F.count(F.lit(1)).alias("_device_sessions"),
        (F.max("session_number") + 1).alias("_merged"),  # every device numbers its sessions from 0
    )
    return per_user.groupBy("dt").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_devices") >= 2).alias("multi_device_users"),
        F.sum("_device_sessions").cast("long").alias("device_sessions"),
        F.sum("_merged").cast("long").alias("merged_sessions"),
    )


def session_length_histogram(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Per day, device sessions and their views by session length bucket."""
    per_session = _sessions(spark, folder, days, site).withColumnRenamed("views", "v")
    bucket = (
        F.when(F.col("v") == 1, "1").when(F.col("v") == 2, "2").when(F.col("v") <= 5, "3-5")
        .when(F.col("v") <= 10, "6-10").otherwise("11+")
    )
    return per_session.groupBy("dt", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("v").cast("long").alias("views")
    )


def traffic_anomalies(
    spark: SparkSession, folder: str, site: Site = SITE, weeks: int = 8, min_weeks: int = 3, tolerance: float = 4.0
) -> DataFrame:
    """Days on which a service has unusually many or few sessions for that weekday.

    A day is held against the service's sessions on up to ``weeks`` earlier days of the same
    weekday.  Their median is expected, and a difference of more than ``tolerance`` times
    their spread is unusual.  A day on which a service has no session counts as 0.  The
    rows are those of a daily report, so ordering them per service is cheap.
    """
    daily = bounce_rate_device_sessions(spark, folder, site=site).select("dt", "service", "sessions").transform(checkpoint)
    services = daily.groupBy().agg(F.sort_array(F.collect_set("service")).alias("services")).first()["services"]
    grid = daily.select("dt").distinct().withColumn("service", F.explode(F.array(*[F.lit(s) for s in services]))) if services else daily.select("dt", "service")
    filled = grid.join(daily, ["dt", "service"], "left").fillna(0, ["sessions"])
    earlier = Window.partitionBy("service", F.weekday("dt")).orderBy("dt").rowsBetween(-weeks, -1)
    known = filled.withColumn("_base", F.collect_list("sessions").over(earlier))
    expected = F.when(F.size("_base") >= min_weeks, _median(F.col("_base")))
    distances = F.transform("_base", lambda n: F.abs(n - F.col("expected")))
    spread = F.when(F.col("expected").isNotNull(), F.greatest(F.lit(1.0), F.sqrt("expected"), _median(distances)))
    judged = known.withColumn("expected", expected).withColumn("spread", spread)
    unusual = F.coalesce(F.abs(F.col("sessions") - F.col("expected")) > tolerance * F.col("spread"), F.lit(False))
    return judged.select("dt", "service", "sessions", "expected", "spread", unusual.alias("unusual"))


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two; NULL if it is empty."""
    ordered, half = F.sort_array(values), (F.size(values) - 1) / 2
    return (F.get(ordered, F.floor(half).cast("int")) + F.get(ordered, F.ceil(half).cast("int"))) / 2


def service_transitions(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Counts of consecutive service-to-service moves in device sessions, with entries and exits.

    Replayed deliveries are dropped first, so each logged view counts once.
    The numbered session rows are read three times (previous view, its block
    summary, exits), so they are checkpointed once into the shared work
    folder instead of parsing the log three times.
    """
    kept = traffic_views(_views(spark, folder, days), site=site).select(*S.DEVICE_SESSION_KEYS, "event_ts", "service", "log_id", "url")
    s = S.device_sessions(kept.dropDuplicates(["log_id"]).transform(checkpoint)).transform(checkpoint)
    moves = S.session_transitions(s)
    return moves.groupBy("dt", "from_service", "to_service").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("user_id", "device", "session_number").alias("sessions"),
    )


def device_mix(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Daily views, visitors and anonymous views per device class, with the class's share."""
    d = _views(spark, folder, days).select(
        "dt", "user_id", W.device_class("user_agent").alias("device")
    )
    g = d.groupBy("dt", "device").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_views"),
    )
    return g.withColumn("share", F.col("views") / F.sum("views").over(Window.partitionBy("dt")))


def daily_host_traffic(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Daily views, visitors, reloads and timed views per parsed host, malformed ones included."""
    f = parse_fields(_views(spark, folder, days))
    return f.groupBy("dt", "host").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count_if("is_refresh").alias("refreshes"),
        F.count("event_ts").alias("timed_views"),
    )


def hourly_service_profile(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Views and visitors per service label and hour of day over the whole span."""
    k = traffic_views(_views(spark, folder, days), site=site)
    g = k.groupBy("service", F.hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("dt").alias("days"),
    )
    return g.withColumn("views_per_day", F.col("views") / F.col("days"))


def heavy_users(spark: SparkSession, folder: str, days=None, min_share_pct: int = 5) -> DataFrame:
    """Visitor ids holding at least ``min_share_pct`` percent of a day's rows (crawlers, shared ids)."""
    v = _views(spark, folder, days)
    bot = F.count_if(W.device_class("user_agent") == "bot")
    per_user = v.groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("views"), bot.alias("bot_views"))
    per_day = per_user.groupBy("dt").agg(F.sum("views").alias("_total"))
    # At most 100 / min_share_pct users a day pass; only their URLs are counted.
    heavy = per_user.join(per_day, "dt").where(
        F.col("user_id").isNotNull() & (F.col("views") * 100 >= F.col("_total") * min_share_pct)
    ).transform(checkpoint)
    urls = (
        v.join(heavy.select("dt", "user_id"), ["dt", "user_id"], "left_semi")
        .select("dt", "user_id", "url").distinct()
        .groupBy("dt", "user_id").agg(F.count("url").alias("distinct_urls"))
    )
    return heavy.join(urls, ["dt", "user_id"]).select(
        "dt", "user_id", "views", (F.col("views") / F.col("_total")).alias("share"), "bot_views", "distinct_urls"
    )


def page_view_dedup(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """One row per log id, valid or not, with the number of copies the collector received.

    Views are dealt out by log id first.  Few have copies, so combining them before
    would only sort whole files of long rows in memory.
    """
    v = _views(spark, folder, days).repartition("log_id")
    rest = [c for c in PAGE_VIEW_COLUMNS if c != "log_id"]
    return v.groupBy("log_id").agg(
        *[F.any_value(c).alias(c) for c in rest], F.count(F.lit(1)).alias("copies")
    ).select(*PAGE_VIEW_COLUMNS, "copies")


def late_page_views(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Views filed under another day than their stamp's date, with days late and delivery delay."""
    v = _views(spark, folder, days).select(
        "log_id", "dt", W.stamp_time("access_time").alias("stamp_ts"), "received_at"
    )
    late = v.where(F.col("stamp_ts").isNotNull() & (F.to_date("stamp_ts") != F.col("dt")))
    late = late.dropDuplicates(["log_id"])
    return late.select(
        "log_id", "dt", "stamp_ts",
        F.date_diff("dt", F.to_date("stamp_ts")).alias("days_late"),
        "received_at",
        W.seconds_between("stamp_ts", "received_at").alias("delay_s"),
    )


def page_view_quality_report(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Daily data-quality counts: replays, missing users, bad URLs and stamps, internal hosts,
    late rows, reloads and very long URLs (counted once per log id)."""
    # Copies are equal, so each row is reduced to its flags before copies are brought together.
    f = _views(spark, folder, days).select(
        "log_id", "dt", F.col("user_id").isNull().alias("null_user"),
        W.url_host("url").alias("host"),
        W.event_time("dt", "access_time").isNull().alias("bad_stamp"),
        (F.to_date(W.stamp_time("access_time")) != F.col("dt")).alias("late"),
        W.is_refresh("raw_json").alias("is_refresh"),
        (F.length("url") > 2000).alias("long_url"),
    ).withColumns({"bad_url": F.col("host").isNull(), "internal": W.is_internal_host("host")}).drop("host")
    flags = ("dt", "null_user", "bad_url", "bad_stamp", "internal", "late", "is_refresh", "long_url")
    f = f.groupBy("log_id").agg(*[F.any_value(c).alias(c) for c in flags], F.count(F.lit(1)).alias("_copies"))
    return f.groupBy("dt").agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("log_ids"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("replays"),
        F.count_if("null_user").alias("null_users"),
        F.count_if("bad_url").alias("bad_urls"),
        F.count_if("bad_stamp").alias("bad_stamps"),
        F.count_if("internal").alias("internal_hosts"),
        F.count_if("late").alias("late"),
        F.count_if("is_refresh").alias("refreshes"),
        F.count_if("long_url").alias("long_urls"),
    )
