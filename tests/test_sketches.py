"""Approximate reports against exact brute-force answers, within their stated bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pathlight.functions.tags import decode_escapes, normalize_tag
from pathlight.operators.weblog import traffic_views
from pathlight.plans import audiences, campaigns, sketches, traffic
from pathlight.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_visitors_within_five_percent(spark, folder):
    exact = {
        (r.dt, r.service): (r.views, r.users)
        for r in traffic_views(read_table(spark, folder, "page_views")).groupBy("dt", "service").agg(
            F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")
        ).collect()
    }
    got = {(r.dt, r.service): (r.views, r.users_estimate) for r in sketches.approx_daily_visitors(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (views, users) in exact.items():
        assert got[k][0] == views
        assert abs(got[k][1] - users) <= 0.05 * users


def _rank_ok(values, q, answer, slack):
    values = sorted(values)
    n = len(values)
    exact = next(v for v in values if sum(1 for x in values if x <= v) >= q * n)

    def rank(v):
        return sum(1 for x in values if x <= v)

    return abs(rank(answer) - rank(exact)) <= slack * n + 1


def test_session_duration_quantiles_rank_error(spark, folder):
    s = traffic.session_summary(spark, folder).select("dt", "first_service", "duration_s").collect()
    groups = defaultdict(list)
    for r in s:
        groups[(r.dt, r.first_service)].append(r.duration_s)
    got = sketches.approx_session_duration_quantiles(spark, folder).collect()
    assert {(r.dt, r.landing_service) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.dt, r.landing_service)]
        assert r.sessions == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_s, 0.01)
        assert _rank_ok(vals, 0.9, r.p90_s, 0.01)


def test_top_urls_are_the_heaviest(spark, folder):
    rows = read_table(spark, folder, "page_views").where(F.col("url").isNotNull()).groupBy("dt", "url").count()
    per_day = defaultdict(dict)
    for r in rows.collect():
        per_day[r.dt][r.url] = r["count"]
    got = defaultdict(list)
    for r in sketches.approx_top_urls(spark, folder).collect():
        got[r.dt].append(r)
    assert set(got) == set(per_day)
    for dt, counts in per_day.items():
        n = sum(counts.values())
        top = sorted(counts.values(), reverse=True)
        kth = top[min(20, len(top)) - 1]
        listed = {r.url for r in got[dt]}
        assert len(got[dt]) == min(20, len(counts))
        assert sorted(r.rank for r in got[dt]) == list(range(1, len(got[dt]) + 1))
        for url, c in counts.items():
            if c > 0.001 * n + kth:
                assert url in listed
        for r in got[dt]:
            assert counts[r.url] >= kth - 0.001 * n
            assert abs(r.views_estimate - counts[r.url]) <= 0.001 * n


def test_campaign_reach_within_three_percent(spark, folder):
    t = campaigns.campaign_touches(spark, folder)
    keys = ("utm_source", "utm_medium", "utm_campaign")
    exact = {
        tuple(r[k] for k in keys): (r.touches, r.users)
        for r in t.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("touches"), F.count_distinct("user_id").alias("users")
        ).collect()
    }
    got = {tuple(r[k] for k in keys): (r.touches, r.users_estimate)
           for r in sketches.approx_campaign_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (touches, users) in exact.items():
        assert got[k][0] == touches
        assert abs(got[k][1] - users) <= 0.03 * users


def test_audience_overlap_estimates(spark, folder):
    exact = {(r.code_a, r.code_b): r.jaccard for r in audiences.audience_overlap(spark, folder).collect()}
    got = {(r.code_a, r.code_b): r.jaccard_estimate for r in sketches.approx_audience_overlap(spark, folder).collect()}
    for pair, j in exact.items():
        if j >= 0.1:
            assert pair in got
    for pair, est in got.items():
        assert pair[0] < pair[1]
        assert abs(est - exact.get(pair, 0.0)) <= 0.05


def test_decode_keeps_invalid_escapes():
    assert decode_escapes("a%20b") == "a b"
    assert decode_escapes("%ED%95%9C") == "한"
    assert decode_escapes("%zz%2") == "%zz%2"
    assert decode_escapes("%E4%B8x") == "%E4%B8x"
    assert decode_escapes("%ff%41") == "%ffA"
    assert normalize_tag("  Spring+Sale%21 ") == "spring sale!"
    assert normalize_tag("%2B") == "+"
    assert normalize_tag("") == ""


def test_utm_value_audit_matches_brute_force(spark, folder):
    f = traffic.page_view_fields(spark, folder).select("user_id", "utm_source", "utm_medium", "utm_campaign")
    views = defaultdict(int)
    users = defaultdict(set)
    for r in f.collect():
        for key in ("utm_source", "utm_medium", "utm_campaign"):
            v = r[key]
            if v is None:
                continue
            views[(key, v)] += 1
            if r.user_id is not None:
                users[(key, v)].add(r.user_id)
    got = campaigns.utm_value_audit(spark, folder).collect()
    assert len(got) == len(views)
    for r in got:
        k = (r.utm_key, r.raw_value)
        assert r.views == views[k]
        assert r.users == len(users[k])
        assert r.normalized == normalize_tag(r.raw_value)


def test_similarity_is_the_same_however_sketches_are_packed(spark):
    members = {"a": range(0, 100), "b": range(50, 150), "c": range(90, 100), "d": range(140, 300)}
    rows = spark.createDataFrame([(c, f"u{i}") for c, ids in members.items() for i in ids], "code string, user_id string")
    sketched = rows.groupBy("code").agg(F.theta_sketch_agg("user_id", 12).alias("_s"))
    pairs = [(a, b) for a in members for b in members if a < b]
    exact = {(a, b): len({*members[a]} & {*members[b]}) / len({*members[a]} | {*members[b]}) for a, b in pairs}
    for size in (1, 2, 64):
        got = sketches._similarity(spark.createDataFrame(pairs, "code_a string, code_b string"), sketched, 12, size)
        assert {(r.code_a, r.code_b): r.jaccard_estimate for r in got.collect()} == pytest.approx(exact)
