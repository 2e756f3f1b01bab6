"""Interest-signal jobs: per-source signals, the combined feature table and taxonomy lookups.

Signals are computed over the whole window of each source given by
``start``/``end`` (default: everything in the tables).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.operators import signals as G
from pathlight.session import checkpoint
from pathlight.sources.tables import read_days, read_table, table_path


def _shop_logs(spark, folder, start=None, end=None) -> DataFrame:
    s = read_table(spark, folder, "shop_logs")
    if start is not None or end is not None:
        # The text itself is compared, so that days outside the window are never read.
        if start is not None:
            s = s.where(F.col("dt") >= str(start).replace("-", ""))
        if end is not None:
            s = s.where(F.col("dt") <= str(end).replace("-", ""))
        s = s.where(F.try_to_date(F.col("dt"), "yyyyMMdd").isNotNull())
    return s


def _clicks(spark, folder, start=None, end=None) -> DataFrame:
    return G.valid_ad_clicks(read_days(spark, folder, "ad_events", start, end))


def _mapping(spark, folder):
    return read_table(spark, folder, "category_mapping")


def service_signal(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Summed sub-service usage per user and unified category."""
    return G.service_signal(read_days(spark, folder, "service_usage", start, end), _mapping(spark, folder))


def valid_ad_clicks(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Display-ad clicks that feed interest scoring, with the ad id as an integer."""
    return _clicks(spark, folder, start, end).select("dt", "event_ts", "user_id", "ad_id", "position", "ad_key")


def ad_campaign_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Banner and widget ads with the campaign token cut from the ad name."""
    return G.ad_campaign_catalog(read_table(spark, folder, "ads"))


def campaign_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-name to business-category pairs, deduplicated, then with spaces removed."""
    return G.campaign_dimension(read_table(spark, folder, "campaigns"))


def ad_signal(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Distinct clicked ad-campaign combinations per user and category, with taxonomy fan-out."""
    return G.ad_signal(
        _clicks(spark, folder, start, end),
        G.ad_campaign_catalog(read_table(spark, folder, "ads")),
        G.campaign_dimension(read_table(spark, folder, "campaigns")),
        read_table(spark, folder, "taxonomy"),
    )


def ad_signal_events(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Clicks per user and taxonomy category, without fan-out."""
    return G.ad_signal_events(
        _clicks(spark, folder, start, end),
        G.ad_campaign_catalog(read_table(spark, folder, "ads")),
        read_table(spark, folder, "campaigns"),
        read_table(spark, folder, "taxonomy"),
    )


def shop_log_load(spark: SparkSession, folder: str, placements: Mapping[str, str] | None = None) -> DataFrame:
    """The shopping placement logs as one typed table tagged with the placement.

    ``placements`` names the table of each placement in ``folder``; its rows are tagged and
    stacked by column name.  Without it the logs are already stacked in ``shop_logs``.
    """
    if placements:
        logs = G.stack_placements({name: spark.read.parquet(table_path(folder, table)) for name, table in placements.items()})
    else:
        logs = read_table(spark, folder, "shop_logs")
    return G.shop_log_table(logs)


def shopping_signal(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Distinct shopping (level 2, level 3) pairs per user and unified category."""
    return G.shopping_signal(_shop_logs(spark, folder, start, end), _mapping(spark, folder))


def features(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return G.interest_features(
        service_signal(spark, folder, start, end),
        ad_signal(spark, folder, start, end),
        shopping_signal(spark, folder, start, end),
    )


def interest_features(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Long-form interest signals summed per user, category and signal type."""
    return features(spark, folder, start, end)


def interest_feature_matrix(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Wide user-by-feature matrix for export, one column per 'category&signal_type'."""
    f = features(spark, folder, start, end).transform(checkpoint)
    kinds = f.select("category", "signal_type").distinct().orderBy("category", "signal_type").collect()
    return G.feature_matrix(f, [tuple(k) for k in kinds])


def interest_matrix_import(spark: SparkSession, folder: str, matrix: DataFrame | None = None) -> DataFrame:
    """Long interest signals from the wide matrix, so that scores computed on it get their codes.

    ``matrix`` has a user per row and a 'category&signal_type' per column; by default it is
    the exported feature matrix of the tables.
    """
    return G.matrix_features(interest_feature_matrix(spark, folder) if matrix is None else matrix)


def taxonomy_first_codes(spark: SparkSession, folder: str) -> DataFrame:
    """First taxonomy row in file order for each (depth3, depth4) name pair."""
    return G.taxonomy_first_codes(read_table(spark, folder, "taxonomy"))


def user_top_interests(spark: SparkSession, folder: str, start=None, end=None, top: int = 3) -> DataFrame:
    """Each user's strongest interest categories by total value over signal types.

    The window is per user; users are the finest key the features have, and
    a user holds at most one row per category, so no partition outgrows the
    category list.
    """
    from pyspark.sql import Window

    f = features(spark, folder, start, end)
    t = f.groupBy("user_id", "category").agg(
        F.sum("value").cast("long").alias("total"), F.count_distinct("signal_type").alias("types")
    )
    w = Window.partitionBy("user_id").orderBy(F.col("total").desc(), F.col("category").asc())
    return t.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= top).select(
        "user_id", "position", "category", "total", "types"
    )


def category_reach(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Users, summed and largest value per category and signal type, and whether the
    category is in the taxonomy."""
    f = features(spark, folder, start, end)
    g = f.groupBy("category", "signal_type").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("value").cast("long").alias("total"),
        F.max("value").alias("max_value"),
    )
    d4 = read_table(spark, folder, "taxonomy").select(F.col("depth4").alias("_d4")).distinct()
    j = g.join(d4, F.col("category") == F.col("_d4"), "left")
    return j.select("category", "signal_type", "users", "total", "max_value",
                    F.col("_d4").isNotNull().alias("in_taxonomy"))


def taxonomy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Category names listed under several codes, the source of score fan-out."""
    t = read_table(spark, folder, "taxonomy")
    g = t.groupBy("depth4").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("depth3").alias("depth3_values"),
        F.sort_array(F.collect_list("code")).alias("codes"),
        F.min_by("code", "row_pos").alias("first_code"),
    )
    return g.where(F.col("row_count") > 1)


def unknown_category_names(spark: SparkSession, folder: str) -> DataFrame:
    """Category names that get no code, each with the most similar known name, to mend the mapping.

    Names are compared without outer spaces and case, by the number of characters to
    change.  Known names come from the taxonomy and the mapping, two fixed catalogues, so
    every distinct unknown name is held against a short constant list.
    """
    mapping, taxonomy = _mapping(spark, folder), read_table(spark, folder, "taxonomy").select(F.col("depth4").alias("category"))
    listed = taxonomy.distinct()
    names = listed.select(F.col("category").alias("name")).union(mapping.select("source_category"))
    known = G.map_category(names, mapping, "name").join(listed, "category", "left_semi").distinct().orderBy("name").collect()
    tables = [
        G.map_category(read_table(spark, folder, "service_usage"), mapping).select(F.lit("service_usage").alias("source"), "category"),
        G.map_category(read_table(spark, folder, "shop_logs"), mapping, "category_2").select(F.lit("shop_logs").alias("source"), "category"),
        read_table(spark, folder, "campaigns").select(F.lit("campaigns").alias("source"), "category"),
    ]
    used = tables[0].unionByName(tables[1]).unionByName(tables[2]).where("category is not null")
    unknown = used.groupBy("source", "category").agg(F.count("*").alias("row_count")).join(listed, "category", "left_anti")
    plain = lambda name: F.lower(F.trim(name))
    choices = F.array(*[F.struct(F.lit(k["name"]).alias("name"), F.lit(k["category"]).alias("category")) for k in known])
    nearest = F.array_min(F.transform(choices, lambda k: F.struct(
        F.levenshtein(plain(F.col("category")), plain(k["name"])).alias("distance"), k["name"].alias("name"), k["category"].alias("category")
    )))
    return unknown.withColumn("_near", nearest).select(
        "source", "category", "row_count", F.col("_near.name").alias("suggestion"), "_near.distance", F.col("_near.category").alias("suggested_category")
    )


def ad_delivery_report(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Daily ad volumes per position and event, with visitors, ads and events on unknown ads."""
    e = read_days(spark, folder, "ad_events", start, end).withColumn("ad_key", G.ad_key())
    ads = read_table(spark, folder, "ads").select(F.col("ad_id").alias("_known"))
    j = e.join(ads, F.col("ad_key") == F.col("_known"), "left")
    return j.groupBy("dt", "position", "event").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ad_key").alias("ads"),
        F.count_if(F.col("_known").isNull()).alias("unknown_ad_events"),
    )


def ad_click_mapping_funnel(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per day, valid clicks that reach an ad, a campaign token, a campaign category and a
    taxonomy category: the gaps in the ad catalogues.

    The campaign flags are first reduced to one row per campaign name, so the
    joins never multiply click rows.
    """
    clicks = _clicks(spark, folder, start, end)
    catalog = G.ad_campaign_catalog(read_table(spark, folder, "ads")).select(
        F.col("ad_id").alias("_ad_id"), F.col("campaign_token").alias("_token")
    )
    dim = G.campaign_dimension(read_table(spark, folder, "campaigns"), dedupe_after=True).where(
        F.col("category").isNotNull()
    )
    d4 = read_table(spark, folder, "taxonomy").select(F.col("depth4").alias("_d4")).distinct()
    names = dim.join(d4, F.col("category") == F.col("_d4"), "left").groupBy(
        F.col("campaign_name").alias("_name")
    ).agg(F.max(F.col("_d4").isNotNull().cast("int")).alias("_x"))
    c = clicks.join(catalog, F.col("ad_key") == F.col("_ad_id"), "left")
    c = c.join(names, F.col("_token") == F.col("_name"), "left")
    return c.groupBy("dt").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count("_ad_id").alias("with_ad"),
        F.count("_token").alias("with_token"),
        F.count("_name").alias("with_category"),
        F.count_if(F.col("_x") == 1).alias("in_taxonomy"),
    )


def late_ad_events(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per partition day, ad events whose event time falls on another date."""
    e = read_days(spark, folder, "ad_events", start, end).withColumn("event_date", F.to_date("event_ts"))
    return e.where(F.col("event_date") != F.col("dt")).groupBy("dt", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event") == "click").alias("clicks")
    )


def interest_drift(spark: SparkSession, folder: str, first="2031-05-01", days: int = 7) -> DataFrame:
    """Change in users and summed value per category and signal type from each window to the next.

    Windows of ``days`` days follow and precede the one that starts on ``first``.  Every window's
    signals are computed from its own rows only, so distinct counts start afresh.
    """
    first = _dt.date.fromisoformat(str(first))
    logs = [read_table(spark, folder, t).select("dt") for t in ("service_usage", "ad_events")]
    logs.append(read_table(spark, folder, "shop_logs").select(F.try_to_date("dt", "yyyyMMdd").alias("dt")))
    number = F.floor(F.date_diff("dt", F.lit(first)) / days)
    numbers = sorted(r[0] for r in logs[0].unionByName(logs[1]).unionByName(logs[2]).where("dt is not null").select(number).distinct().collect())
    key, figures = ["window_start", "category", "signal_type"], None
    for n in numbers:
        start = first + _dt.timedelta(days=days * n)
        f = features(spark, folder, start, start + _dt.timedelta(days=days - 1))
        window = f.groupBy("category", "signal_type").agg(F.count("user_id").alias("users"), F.sum("value").alias("total"))
        window = window.select(F.lit(start).alias("window_start"), "category", "signal_type", "users", "total")
        figures = window if figures is None else figures.unionByName(window)
    if figures is None:
        figures = spark.createDataFrame([], "window_start date, category string, signal_type string, users long, total long")
    figures = checkpoint(figures)
    low, high = figures.agg(F.min("window_start"), F.max("window_start")).first()
    before = figures.select(
        F.date_add("window_start", days).alias("window_start"), "category", "signal_type",
        F.col("users").alias("prev_users"), F.col("total").alias("prev_total"),
    )
    both = figures.join(before, key, "full").where((F.col("window_start") > F.lit(low)) & (F.col("window_start") <= F.lit(high)))
    both = both.na.fill(0, ["users", "prev_users", "total", "prev_total"])
    change = lambda c: (F.col(c) - F.col(f"prev_{c}")).alias(f"{c}_change")
    return both.select(*key, "users", "prev_users", change("users"), "total", "prev_total", change("total"))
