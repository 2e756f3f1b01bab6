"""Campaign jobs: touches, recency segments, last-touch attribution and dwell time.

Every reported day ``dt`` is evaluated as of ``dt + 1``: the visitor's
recency segment compares the last recorded visit with that date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.functions.tags import normalized_tag
from pathlight.operators import attribution as A
from pathlight.operators.weblog import SITE, UTM_KEYS, Site
from pathlight.operators.weblog import page_view_fields as parse_fields
from pathlight.session import checkpoint, run_dir
from pathlight.sources.tables import read_days, read_table


def _fields(spark, folder, days=None) -> DataFrame:
    views = read_days(spark, folder, "page_views", days=days)
    return parse_fields(views)


def _days_for(as_of):
    if as_of is None:
        return None
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return [as_of - _dt.timedelta(days=1)]


def _touches(spark, folder, days=None, site=SITE) -> DataFrame:
    t = A.campaign_touches(_fields(spark, folder, days), site.main_hosts)
    return A.with_segment(t, read_table(spark, folder, "visitor_history"))


def _attributed(spark, folder, days=None, site=SITE) -> DataFrame:
    views = read_days(spark, folder, "page_views", days=days)
    return attributed_views(views, read_table(spark, folder, "visitor_history"), site=site)


def attributed_views(views: DataFrame, history: DataFrame, per_medium: bool = True, site: Site = SITE) -> DataFrame:
    """Main-host views of raw ``views`` credited to the latest earlier touch of the day.

    Touches are a subset of the main-host views, and the attribution reads both; the
    parsed main-host views are therefore checkpointed once into the shared
    work folder rather than parsed from the raw log on every read.
    """
    return attributed_landings(landings(views, site).transform(checkpoint), history, per_medium, site)


def landings(views: DataFrame, site: Site = SITE) -> DataFrame:
    """The main-host views of raw ``views``, parsed to what attribution needs."""
    return A.landing_views(parse_fields(views), site.main_hosts).select("dt", "user_id", "host", "event_ts", *UTM_KEYS)


def attributed_landings(f: DataFrame, history: DataFrame, per_medium: bool = True, site: Site = SITE) -> DataFrame:
    """Parsed main-host views credited to the latest earlier touch of the day."""
    touches = A.with_segment(A.campaign_touches(f, site.main_hosts), history).withColumnRenamed("event_ts", "touch_ts")
    landed = f.withColumnRenamed("event_ts", "view_ts")
    return A.attribute_last_touch(touches, landed, per_medium=per_medium)


def dwell_from_views(views: DataFrame, history: DataFrame, per_medium: bool = True,
                     per_session: bool = False, site: Site = SITE) -> DataFrame:
    """Campaign dwell-time report of the days present in raw ``views``."""
    return dwell_from_attributed(attributed_views(views, history, per_medium, site), per_session)


def dwell_from_attributed(attributed: DataFrame, per_session: bool = False) -> DataFrame:
    """Campaign dwell-time report of the days present in attributed views."""
    gaps = A.campaign_gaps(attributed)
    report = A.dwell_report(A.user_minutes(gaps, per_session=per_session))
    return report.select(
        "dt", "user_segment", "utm_source", "utm_medium", "utm_campaign", "users", "total_minutes", "avg_minutes"
    )


def campaign_touches(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Every UTM-tagged view on the main hosts with the visitor's recency segment."""
    t = _touches(spark, folder, days, site)
    return t.select(
        "log_id", "dt", "user_id", "host", "utm_source", "utm_medium", "utm_campaign",
        F.col("event_ts").alias("touch_ts"), "last_visit", "user_segment",
    )


def visitor_segments(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Each day's visitors as new, active or returning, with days since the last recorded visit."""
    v = read_days(spark, folder, "page_views", days=days).where(F.col("user_id").isNotNull())
    per_day = v.groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("views"))
    s = A.with_segment(per_day, read_table(spark, folder, "visitor_history"))
    return s.select(
        "dt", "user_id", "last_visit",
        F.date_diff(F.date_add("dt", 1), F.col("last_visit")).alias("days_since"),
        "user_segment", "views",
    )


def touch_attribution(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Each main-host view credited to the latest earlier touch of the day, once per medium."""
    return _attributed(spark, folder, days, site)


def touch_view_pairs(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Size of the touch-to-view range join per day, user and host (for capacity planning)."""
    f = _fields(spark, folder, days)
    touches = A.campaign_touches(f, site.main_hosts).withColumnRenamed("event_ts", "touch_ts")
    views = A.landing_views(f, site.main_hosts).withColumnRenamed("event_ts", "view_ts")
    return A.touch_view_pairs(touches, views).select("dt", "user_id", "host", "touches", "views", "pairs")


def campaign_user_minutes(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Seconds and rounded minutes each visitor spent after a touch, per day and campaign."""
    m = A.user_minutes(A.campaign_gaps(_attributed(spark, folder, days, site)))
    return m.select("dt", "user_id", "user_segment", "utm_source", "utm_medium", "utm_campaign",
                    "seconds", "minutes")


def _dwell(spark, folder, as_of=None, days=None, site=SITE, per_medium=True, per_session=False) -> DataFrame:
    if as_of is not None:
        days = _days_for(as_of)
    views = read_days(spark, folder, "page_views", days=days)
    report = dwell_from_views(views, read_table(spark, folder, "visitor_history"), per_medium, per_session, site)
    return report.orderBy("dt", "utm_source", "utm_medium")


def campaign_dwell_time(spark: SparkSession, folder: str, as_of=None, days=None,
                        site: Site = SITE) -> DataFrame:
    """Visitors and minutes after the touch per day, segment and campaign.

    ``as_of`` reports the single day before it; without it every day is
    reported (a backfill).  A view counts under every medium touched before
    it that day, and minutes are rounded once per user, day and campaign.
    """
    return _dwell(spark, folder, as_of, days, site)


def campaign_dwell_time_single_touch(spark: SparkSession, folder: str, as_of=None, days=None,
                                     site: Site = SITE) -> DataFrame:
    """Campaign dwell time with each view credited to one touch only, the latest over all media."""
    return _dwell(spark, folder, as_of, days, site, per_medium=False)


def campaign_dwell_time_per_session(spark: SparkSession, folder: str, as_of=None, days=None,
                                    site: Site = SITE) -> DataFrame:
    """Campaign dwell time with minutes rounded per 30-minute session."""
    return _dwell(spark, folder, as_of, days, site, per_session=True)


def campaign_daily_reach(spark: SparkSession, folder: str, days=None, site: Site = SITE) -> DataFrame:
    """Per day and raw UTM triple: touches, visitors reached and visitors per recency segment."""
    t = _touches(spark, folder, days, site)

    def seg(name):
        return F.count_distinct(F.when(F.col("user_segment") == name, F.col("user_id")))

    return t.groupBy("dt", "utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_distinct("user_id").alias("users"),
        seg("new").alias("new_users"),
        seg("active").alias("active_users"),
        seg("return").alias("return_users"),
    )


def visitor_history_refresh(spark: SparkSession, folder: str, days=None, history: str | None = None,
                            target: str | None = None) -> DataFrame:
    """Merge the page-view days into the visitor history, write it to ``target`` and read it back.

    ``history`` is the table to go on from: the target of the run before, or by default the
    one in ``folder``.  Existing users are updated and new ones inserted, and a last visit
    never moves back.  ``target`` must be another folder, by default a new one, so a run that
    fails leaves the history whole and can be repeated.
    """
    if target is not None and target == history:
        raise ValueError("target must not be the history that is read")
    target = target or run_dir(spark, "visitor_history")
    before = spark.read.parquet(history) if history else read_table(spark, folder, "visitor_history")
    views = read_days(spark, folder, "page_views", days=days).select("user_id", "dt")
    A.refresh_history(before, views).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def utm_value_audit(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Every raw UTM value per tag key with its views, visitors and normalized form.

    Rows are unpivoted to (key, raw value) and aggregated first; the
    normalization (a pandas UDF) then runs once per distinct value.
    """
    f = _fields(spark, folder, days)
    pairs = F.array(*[F.struct(F.lit(k).alias("utm_key"), F.col(k).alias("raw_value")) for k in UTM_KEYS])
    tags = f.select("user_id", F.inline(pairs)).where(F.col("raw_value").isNotNull())
    g = tags.groupBy("utm_key", "raw_value").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")
    )
    return g.select("utm_key", "raw_value", normalized_tag("raw_value").alias("normalized"), "views", "users")
