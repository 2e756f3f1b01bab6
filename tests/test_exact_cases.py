"""Small hand-written cases for numbers, flags, ranks and written tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from pathlight.functions import numbers as N
from pathlight.functions import weblog as W
from pathlight.operators import audiences as U
from pathlight.operators import signals as G
from pathlight.operators.ordered import position
from pathlight.operators.weblog import Site
from pathlight.plans import audiences, campaigns, interests, traffic


@pytest.mark.parametrize(("texts", "total"), [
    (["0.12345678", "1"], 1.12345678), (["-0.5", "0.25", "x"], -0.25), ([None, "NA"], None), (["junk"], 0.0),
    (["12345678901234567890", "0.5"], 1.2345678901234567e19), ([" 7", "1,204", "3.0"], 10.0), (["5\n"], 0.0),
    (["0.1"] * 10, 1.0), (["0.0000000001"], 1e-10), (["1" * 29, "5"], float("1" * 29)), (["-" + "1" * 40], -float("1" * 40)),
])
def test_text_numbers_are_summed_exactly(spark, texts, total):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.select(N.number_parts("t").alias("t")).agg(N.sum_number_parts("t")).first()[0] == total


@pytest.mark.parametrize(("text", "flag"), [
    ('{"properties":{"refresh":true}}', True), ('{"properties":{"refresh":"true"}}', True),
    ('{"properties":{"\\u0072efresh":true}}', True), ('{"properties":{"refresh":"TRUE"}}', False),
    ('{"properties":{"refresh":true}} tail', False), ('{"properties":{"refresh":true}}]', False),
    ('{"properties":{"refresh":true}},"x":1', False), ('{"properties":{"refresh":true', False), (None, False), ("", False),
])
def test_reload_flag(spark, text, flag):
    assert spark.createDataFrame([(text,)], "j string").select(W.is_refresh("j")).first()[0] is flag


def test_ad_keys_are_digits_only(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("١٢",), ("",)], "ad_id string").select(G.ad_key()).collect()
    assert [r[0] for r in rows] == [123, None, None, None]


def test_a_popular_group_is_ranked_in_parts(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") < 19_000, "hot").otherwise("cold").alias("code"), (F.col("id") % 7).alias("score"), F.format_string("user%06d", "id").alias("user")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows end in one partition
    try:
        rows = position(df, ["code"], [("score", True)], "user").withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for code in ("hot", "cold"):
        group = sorted((r for r in rows if r["code"] == code), key=lambda r: (-r["score"], r["user"]))
        assert [r["rank"] for r in group] == list(range(len(group)))
    assert len({r["part"] for r in rows if r["code"] == "hot"}) > 1


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_score_quintiles_per_code(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = audiences.approx_score_quintiles(spark, folder).toPandas()
    for _, g in rows.groupby("code"):
        ordered = sorted(g["score"], reverse=True)
        for q in (1, 2, 3, 4):
            inside = g.loc[g["quintile"] <= q, "score"]
            edge, reach = q / 5 * len(g), len(g) * 0.01 + 1
            low = inside.min() if len(inside) else ordered[0]
            first, last = ordered.index(low), len(ordered) - 1 - ordered[::-1].index(low)
            assert first - reach <= edge <= last + 1 + reach


def test_typed_feeds_can_be_ranked(spark, sf001):
    assert spark.createDataFrame([(5e-4,)], "x double").select(N.plain_text("x").cast("double")).first()[0] == 5e-4
    exported = audiences.score_feed_export(spark, sf001)
    second = spark.createDataFrame([], "user_id string, category_key string, signal_type string, score string, band string, clicks string, pageviews string")
    merged = U.merge_scores(U.union_feeds(exported, second))
    expected = exported.agg(F.sum("score")).first()[0]
    assert merged.agg(F.sum("score")).first()[0] == pytest.approx(expected, rel=1e-12)
    assert audiences.interest_to_audience(spark, sf001).agg(F.sum("users")).first()[0] > 0


def test_an_empty_rerun_clears_its_day(spark, sf001, tmp_path):
    target = f"{tmp_path}/feed"
    assert audiences.score_feed_export(spark, sf001, target=target).count() > 0
    assert audiences.score_feed_export(spark, sf001, start="2040-01-01", end="2040-01-02", target=target).count() == 0
    assert spark.read.schema("user_id string").parquet(f"{target}/dt=2031-05-22").count() == 0


def test_history_goes_on_from_the_run_before(spark, sf001, tmp_path):
    days = [datetime.date(2031, 5, 12), datetime.date(2031, 5, 5)]
    campaigns.visitor_history_refresh(spark, sf001, days=days[:1], target=f"{tmp_path}/1")
    step = campaigns.visitor_history_refresh(spark, sf001, days=days[1:], history=f"{tmp_path}/1", target=f"{tmp_path}/2")
    both = campaigns.visitor_history_refresh(spark, sf001, days=days)
    assert step.exceptAll(both).isEmpty() and both.exceptAll(step).isEmpty()


def test_feature_names_that_differ_in_case(spark):
    rows = [("u", "News", "Display AD", 1), ("u", "news", "Display AD", 2), ("v", "a`b", "Display AD", 3)]
    f = spark.createDataFrame(rows, "user_id string, category string, signal_type string, value long")
    got = G.feature_matrix(f, [("News", "Display AD"), ("a`b", "Display AD"), ("news", "Display AD")])
    assert got.columns == ["user_id", "News&Display AD", "a`b&Display AD", "news&Display AD (2)"]
    assert sorted(map(tuple, got.collect())) == [("u", 1, 0, 2), ("v", 0, 3, 0)]


def test_drift_between_windows(spark, sf001):
    rows = interests.interest_drift(spark, sf001).collect()
    by_key = {(r.window_start, r.category, r.signal_type): r for r in rows}
    week = datetime.timedelta(7)
    for (start, category, signal), r in by_key.items():
        assert (r.users_change, r.total_change) == (r.users - r.prev_users, r.total - r.prev_total)
        if (start - week, category, signal) in by_key:
            earlier = by_key[start - week, category, signal]
            assert (r.prev_users, r.prev_total) == (earlier.users, earlier.total)
    reach = interests.category_reach(spark, sf001, start="2031-05-08", end="2031-05-14").collect()
    assert {(c.category, c.signal_type): (c.users, c.total) for c in reach} == {
        k[1:]: (r.users, r.total) for k, r in by_key.items() if k[0] == datetime.date(2031, 5, 8) and r.users
    }


def test_jobs_serve_another_site(spark, sf001):
    news = Site(service_hosts=(("news.hanul.example", "daily"),), path_rules=(), default_service="rest", main_hosts=("shop.hanul.example",),
                device_rules=(("any", ("",)),))
    rows = traffic.bounce_rate_device_sessions(spark, sf001, site=news).select("service").distinct().collect()
    assert {r.service for r in rows} == {"daily", "rest"}
    assert {r.device for r in traffic.landing_pages(spark, sf001, site=news).select("device").distinct().collect()} <= {"any", "unknown"}
    assert {r.host for r in campaigns.campaign_touches(spark, sf001, site=news).select("host").distinct().collect()} <= {"shop.hanul.example"}
    assert campaigns.campaign_dwell_time(spark, sf001, days=["2031-05-08"], site=news).columns[0] == "dt"


def test_internal_hosts_are_found_with_one_search(spark):
    hosts = {"dev-a.example": True, "xdev-a.example": False, "a.preview.example": True, "www.example": False, None: None}
    df = spark.createDataFrame([(h,) for h in hosts], "host string").withColumn("internal", W.is_internal_host("host"))
    assert {r.host: r.internal for r in df.collect()} == hosts
    assert df._jdf.queryExecution().analyzed().toString().count("RLIKE") == 1
