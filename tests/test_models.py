"""Graph and model jobs: PageRank against an independent solver, forecast quality on the
held-out week, and the invariants of clusters, lookalikes and the learned scorer."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pathlight.plans import models, reference_sql
from tests.compare import duckdb_rows

# Section moves stated in SQL: consecutive kept views (replays dropped) inside device sessions.
SECTION_MOVES_SQL = """
WITH v AS (
    SELECT *, host || '/' || coalesce(split_part(path, '/', 2), '') AS section FROM pv_sess
),
o AS (
    SELECT *, lag(section) OVER w AS prev_section, lag(session_number) OVER w AS prev_session
    FROM v WINDOW w AS (PARTITION BY dt, user_id, device ORDER BY event_ts, service, log_id, url)
)
SELECT section, prev_section, prev_session = session_number AS same FROM o
"""


def brute_pagerank(folder, damping=0.85):
    # Build the statement on the shared fragments used by the page-view checks.
    frag = reference_sql("view_sessions")
    with_part = frag[: frag.index("SELECT log_id, dt, user_id, device")].rstrip()
    sql = with_part.replace("FROM page_views p", "FROM (SELECT DISTINCT * FROM page_views) p") + ",\n" + \
        SECTION_MOVES_SQL.strip()[len("WITH "):]
    _, rows = duckdb_rows(folder, sql)
    nodes = sorted({r[0] for r in rows})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for section, prev, same in rows:
        if prev is not None and same:
            w[idx[prev], idx[section]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += r[a] * w[a] / out[a]
        new = (1 - damping) / n + damping * (flow + r[out == 0].sum() / n)
        if np.max(np.abs(new - r)) <= 1e-12:
            r = new
            break
        r = new
    return {s: (r[i], int(out[i]), int(w[:, i].sum())) for s, i in idx.items()}


def test_page_flow_rank_matches_power_iteration(spark, sf001):
    expected = brute_pagerank(sf001)
    got = {r.section: (r.rank, r.out_moves, r.in_moves) for r in models.page_flow_rank(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for s, (rank, out_m, in_m) in expected.items():
        assert got[s][1:] == (out_m, in_m)
        assert abs(got[s][0] - rank) < 1e-9


def test_ad_click_forecast_ranks_next_week_clicks(spark, sf001):
    p = models.ad_click_propensity(spark, sf001)
    labelled = p.join(models.click_labels(spark, sf001), ["user_id", "category"], "left").fillna({"label": 0.0})
    assert p.count() == p.select("user_id", "category").distinct().count()
    assert p.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.6


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_clusters_lookalikes_and_scores(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    c = models.interest_clusters(spark, folder, k=4)
    assert c.count() == c.select("user_id").distinct().count()
    assert c.where((F.col("cluster") < 0) | (F.col("cluster") >= 4)).count() == 0

    look = models.lookalike_audience(spark, folder, size=50).collect()
    sims = [r.similarity for r in look]
    assert sims == sorted(sims, reverse=True)
    assert [r.position for r in look] == list(range(1, len(look) + 1))

    s = models.interest_score_model(spark, folder)
    assert s.where((F.col("score") <= 0) | (F.col("score") > 100)).count() == 0
    bad = s.alias("a").join(s.alias("b"), ["category", "signal_type"]).where(
        (F.col("a.value") < F.col("b.value")) & (F.col("a.score") > F.col("b.score"))
    )
    assert bad.limit(1).count() == 0
