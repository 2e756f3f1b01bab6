"""Campaign touches, visitor recency segments and last-touch attribution of views.

A *touch* is a UTM-tagged view on a main host.  Each later view of the same
day, user and host is credited to the latest touch at or before it.  Instead
of a range join (touches x views per user, quadratic for a heavy user) the
touches and views are stacked and the latest touch is carried forward with a
running max, so the work grows with views x media.

Views count once per second, and a day has 86,400 seconds.  That bounds what a
single visitor, however busy, brings to one day, so a visitor's day is kept
together: attribution and gaps are windows over rows that cross the network once
to drop copies and once to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlight.functions.weblog import seconds_between
from pathlight.operators.ordered import DEFAULT_BLOCK_S, running
from pathlight.operators.weblog import MAIN_HOSTS, UTM_KEYS, is_main_host

RECENCY_DAYS = 31


def recency_segment(dt: Column | str = "dt", last_visit: Column | str = "last_visit",
                    days: int = RECENCY_DAYS) -> Column:
    """'new' without a last visit, 'return' if it is before (dt + 1) - days, else 'active'."""
    dt = F.col(dt) if isinstance(dt, str) else dt
    lv = F.col(last_visit) if isinstance(last_visit, str) else last_visit
    as_of = F.date_add(dt, 1)
    return (
        F.when(lv.isNull(), F.lit("new"))
        .when(lv < F.date_sub(as_of, days), F.lit("return"))
        .otherwise(F.lit("active"))
    )


def with_segment(df: DataFrame, history: DataFrame, days: int = RECENCY_DAYS) -> DataFrame:
    """Left-join the visitor history (one row per user) and add ``last_visit`` and ``user_segment``."""
    h = history.select("user_id", "last_visit")
    return df.join(h, "user_id", "left").withColumn("user_segment", recency_segment(days=days))


def campaign_touches(fields: DataFrame, hosts=MAIN_HOSTS) -> DataFrame:
    """UTM-tagged views on the main hosts with a user and a valid time (raw, case-sensitive values)."""
    cond = F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & is_main_host("host", hosts)
    for k in UTM_KEYS:
        cond = cond & F.col(k).isNotNull() & (F.col(k) != "")
    return fields.where(cond)


def landing_views(fields: DataFrame, hosts=MAIN_HOSTS) -> DataFrame:
    """Views on the main hosts with a user and a valid time; reloads and edge hosts are not filtered."""
    return fields.where(F.col("user_id").isNotNull() & is_main_host("host", hosts) & F.col("event_ts").isNotNull())


def attribute_last_touch(touches: DataFrame, views: DataFrame, per_medium: bool = True) -> DataFrame:
    """Credit each view to the latest touch of the same day, user and host at or before it.

    ``touches`` needs dt, user_id, host, the UTM columns, ``touch_ts`` and
    ``user_segment``; ``views`` needs dt, user_id, host and ``view_ts``.

    With ``per_medium`` one pair is kept per (dt, user_id, utm_medium,
    view_ts): the latest touch, ties by greatest utm_source then
    utm_campaign; a view is then credited once per medium touched earlier
    that day.  Without it one pair is kept per (dt, user_id, view_ts) over all
    media, ties by greatest medium, source, campaign.  Views at the same
    second on both hosts collapse into one.
    """
    # The user comes first: sorts are fastest if the first key tells most rows apart.
    base = ["user_id", "dt", "host"]
    touch = ["touch_ts", *([] if per_medium else ["utm_medium"]), "utm_source", "utm_campaign", "user_segment"]
    t = touches.select(*base, "utm_medium", F.col("touch_ts").alias("view_ts"), F.struct(*touch).alias("_touch"))
    v = views.select(*base, F.lit(None).cast("string").alias("utm_medium"), "view_ts",
                     F.lit(None).cast(t.schema["_touch"].dataType).alias("_touch"))
    rows = t.unionByName(v).distinct().repartition("user_id", "dt")
    is_view = F.col("_touch").isNull()
    keys = base
    if per_medium:
        # Each view once for every medium that its visitor touches on the host that day.
        keys = [*base, "utm_medium"]
        media = F.collect_set("utm_medium").over(Window.partitionBy(*base))
        rows = rows.withColumn("_media", F.when(is_view, media).otherwise(F.array("utm_medium")))
        rows = rows.select(*base, F.explode("_media").alias("utm_medium"), "view_ts", "_touch")
    # Rows of the same second are peers, so a touch counts for the view that it came with.
    latest = F.max("_touch").over(Window.partitionBy(*keys).orderBy("view_ts"))
    pairs = rows.withColumn("_last", latest).where(is_view & F.col("_last").isNotNull())
    # The two hosts' touches compete for a view, ties by the greatest host before the segment.
    best = F.struct(*[F.col(f"_last.{c}").alias(c) for c in touch[:-1]], "host", F.col("_last.user_segment").alias("user_segment"))
    out_keys = ["user_id", "dt", *(["utm_medium"] if per_medium else []), "view_ts"]
    g = pairs.groupBy(*out_keys).agg(F.max(best).alias("b"))
    return g.select(
        "dt", "user_id", "b.user_segment", "utm_medium" if per_medium else "b.utm_medium", "view_ts",
        "b.utm_source", "b.utm_campaign", "b.touch_ts", "b.host",
    )


def touch_view_pairs(touches: DataFrame, views: DataFrame, block_s: int = DEFAULT_BLOCK_S) -> DataFrame:
    """Touches, views and (touch, view) pairs with touch at or before view, per day, user and host.

    Pairs are counted as a running count of touches over the stacked rows,
    weighted by the number of views at each second, so no pair is built.
    """
    keys = ["dt", "user_id", "host"]
    t = touches.groupBy(*keys, F.col("touch_ts").alias("_ts")).agg(F.count(F.lit(1)).alias("_n"))
    touched = t.select(*keys).distinct()
    v = views.join(touched, keys, "left_semi").groupBy(*keys, F.col("view_ts").alias("_ts")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    stacked = t.withColumn("_kind", F.lit(0)).unionByName(v.withColumn("_kind", F.lit(1)))
    run = running(stacked, keys, "_ts", ["_ts", "_kind"], F.when(F.col("_kind") == 0, F.col("_n")).otherwise(0),
                  "_touches_so_far", how="sum", block_s=block_s)
    return run.groupBy(*keys).agg(
        F.sum(F.when(F.col("_kind") == 0, F.col("_n")).otherwise(0)).cast("long").alias("touches"),
        F.sum(F.when(F.col("_kind") == 1, F.col("_n")).otherwise(0)).cast("long").alias("views"),
        F.sum(F.when(F.col("_kind") == 1, F.col("_n") * F.col("_touches_so_far")).otherwise(0))
        .cast("long").alias("pairs"),
    )


CAMPAIGN_KEYS = ("utm_source", "utm_medium", "utm_campaign")


def campaign_gaps(attributed: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Seconds since the previous attributed view within (dt, user, campaign), 0 for the first,
    with 0-based session numbers on the same ordering: longer gaps than ``max_gap_s`` start a session."""
    w = Window.partitionBy("user_id", "dt", *CAMPAIGN_KEYS).orderBy("view_ts")
    gap = F.coalesce(seconds_between(F.lag("view_ts").over(w), F.col("view_ts")), F.lit(0)).cast("long")
    gaps = attributed.withColumn("gap_s", gap)
    return gaps.withColumn("session_number", F.sum((F.col("gap_s") > max_gap_s).cast("long")).over(w))


def user_minutes(gaps: DataFrame, max_gap_s: int = 1800, per_session: bool = False) -> DataFrame:
    """Minutes per user, day and campaign from gaps above 0 and up to ``max_gap_s``.

    By default the kept seconds are summed per user, day and campaign and
    rounded half-up to whole minutes once.  With ``per_session`` they are
    rounded per 30-minute session and the session minutes summed.  Users or
    sessions without a kept gap get no row.
    """
    keys = ["dt", "user_id", "user_segment", *CAMPAIGN_KEYS]
    kept = gaps.where((F.col("gap_s") > 0) & (F.col("gap_s") <= max_gap_s))
    if not per_session:
        g = kept.groupBy(*keys).agg(F.sum("gap_s").cast("long").alias("seconds"))
        return g.withColumn("minutes", F.round(F.col("seconds") / F.lit(60.0), 0).cast("long"))
    s = kept.groupBy(*keys, "session_number").agg(F.sum("gap_s").alias("_s"))
    s = s.withColumn("_m", F.round(F.col("_s") / F.lit(60.0), 0).cast("long"))
    return s.groupBy(*keys).agg(
        F.sum("_s").cast("long").alias("seconds"), F.sum("_m").cast("long").alias("minutes")
    )


def dwell_report(minutes: DataFrame) -> DataFrame:
    """Visitors, total and average minutes per day, segment and campaign."""
    return (
        minutes.groupBy("dt", "user_segment", *CAMPAIGN_KEYS)
        .agg(F.count_distinct("user_id").alias("users"), F.sum("minutes").cast("long").alias("total_minutes"))
        .withColumn("avg_minutes", F.col("total_minutes") / F.col("users"))
    )


def refresh_history(history: DataFrame, views: DataFrame) -> DataFrame:
    """Visitor history upserted with the latest viewed day of each user.

    Existing users keep the later of their last visit and their latest view
    day; new users are inserted.  Running it again on its own output with
    the same views gives the same table.
    """
    latest = views.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("dt").alias("_seen"))
    merged = history.select("user_id", "last_visit").join(latest, "user_id", "full_outer")
    return merged.select("user_id", F.greatest("last_visit", "_seen").alias("last_visit"))
