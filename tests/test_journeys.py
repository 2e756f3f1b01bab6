"""Credit along journeys, frequent sequences and unknown category names against plain versions."""

import collections
import datetime
import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathlight.operators import chains, sequences
from pathlight.operators.graph import section_steps
from pathlight.operators.sessions import device_session_summary
from pathlight.plans import conversions, interests, journeys, traffic
from pathlight.sources.tables import read_table


def test_removal_effects_of_a_small_chain():
    # Start goes to A and B alike; A sells half the time and else goes on to B; B sells one time in three.
    moves, sales = {(None, "A"): 2, (None, "B"): 2, ("A", "B"): 1, ("B", None): 2}, {"A": 1, "B": 1}
    # p = 1/2 * (1/2 + 1/2 * 1/3) + 1/2 * 1/3 = 1/2; without A 1/6, without B 1/4.
    assert chains.removal_effects(moves, sales) == {"A": pytest.approx(2 / 3), "B": pytest.approx(1 / 2)}
    assert chains.removal_effects({(None, "A"): 1, ("A", None): 1}, {}) == {"A": 0.0}


def _plain_credit(touches, sales):
    """Walks every user's events and solves the chain anew for each medium that is taken out."""
    events = collections.defaultdict(list)
    for user, ts, medium, n in touches:
        events[user].append((ts, 0, medium, n))
    for user, ts, n in sales:
        events[user].append((ts, 1, "", n))
    walks = []
    for its in events.values():
        path = []
        for _, sale, medium, _ in sorted(its):
            if not sale:
                path.append(medium)
            elif path:
                walks.append((path, True))
                path = []
        if path:
            walks.append((path, False))
    media = sorted({m for path, _ in walks for m in path})
    states = ["start", *media, "sale", "none"]
    counts = np.zeros((len(states), len(states)))
    for path, sold in walks:
        way = ["start", *path, "sale" if sold else "none"]
        for a, b in itertools.pairwise(way):
            counts[states.index(a), states.index(b)] += 1

    def chance(without=None):
        step = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        if without:
            step[:, -1] += step[:, states.index(without)]
            step[:, states.index(without)] = 0
        inner = np.eye(len(media) + 1) - step[:-2, :-2]
        return np.linalg.solve(inner, step[:-2, -2])[0]

    effects = {m: 1 - chance(m) / chance() for m in media}
    sold = sum(s for _, s in walks)
    return {
        m: (sum(m in p for p, _ in walks), sum(m in p and s for p, s in walks), effects[m], sold * effects[m] / sum(effects.values())) for m in media
    }, sold


def test_channels_share_all_sales(spark, odd, sf001):
    for folder in (odd, sf001):
        touches = [tuple(r) for r in conversions._touches(spark, folder).select("user_id", "ts", "utm_medium", "log_id").collect()]
        sales = [tuple(r) for r in conversions._purchases(spark, folder).select("user_id", "ts", "purchase_id").collect()]
        expected, sold = _plain_credit(touches, sales)
        got = {r[0]: tuple(r)[1:] for r in conversions.channel_attribution(spark, folder).collect()}
        assert got.keys() == expected.keys()
        for medium, row in got.items():
            assert row == pytest.approx(expected[medium], rel=1e-9, abs=1e-12)
        assert sum(r[3] for r in got.values()) == pytest.approx(sold)


def _plain_sequences(sessions, enough):
    """Grows sequences step by step and tests each against every session."""
    def holds(session, wanted):
        steps = iter(session)
        return all(s in steps for s in wanted)

    single = sorted({s for session in sessions for s in session})
    found, grown = {}, [()]
    while grown:
        longer = [g + (s,) for g in grown for s in single]
        counts = {w: sum(holds(s, w) for s in sessions) for w in longer}
        grown = [w for w, n in counts.items() if n >= enough]
        found |= {w: counts[w] for w in grown if len(w) > 1}
    return found


def test_frequent_sequences_allow_detours(spark):
    sessions = ["ABCAB", "ACB", "B", "AAAAAAAAB", "XABY", "BBA", "AAAAC", "ABABABAB", "Q"]
    rows = [(n, i, s) for n, session in enumerate(sessions) for i, s in enumerate(session)]
    steps = spark.createDataFrame(rows, "session int, at int, step string")
    for share in (0.2, 0.3, 0.5):
        got = sequences.frequent_sequences(steps, ["session"], ["at"], "step", share).collect()
        enough = next(n for n in range(2, 10) if n >= share * len(sessions) - 1e-9)
        assert {tuple(r["steps"]): r["groups"] for r in got} == _plain_sequences(sessions, enough)
        assert all(r["share"] == r["groups"] / len(sessions) for r in got)
    assert sequences.frequent_sequences(steps.where("false"), ["session"], ["at"], "step", 0.1).count() == 0
    assert sequences.frequent_sequences(steps, ["session"], ["at"], "step", 1.0).count() == 0


def test_very_long_sessions_take_time_in_proportion(spark):
    long = spark.range(100_000).select(F.lit(0).alias("session"), F.col("id").alias("at"), F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("step"))
    short = spark.createDataFrame([(n, i, s) for n in (1, 2) for i, s in enumerate("AB")], "session int, at long, step string")
    began = time.monotonic()
    got = sequences.frequent_sequences(long.unionByName(short), ["session"], ["at"], "step", 1.0).collect()
    assert [(r["steps"], r["groups"]) for r in got] == [(["A", "B"], 3)]
    assert time.monotonic() - began < 60


def test_section_sequences_hold_all_shorter_ones(spark, odd):
    got = {tuple(r["sections"]): r["sessions"] for r in journeys.frequent_section_sequences(spark, odd, share=0.01).collect()}
    assert got
    for found, n in got.items():
        for i in range(len(found)):
            shorter = found[:i] + found[i + 1 :]
            assert len(shorter) < 2 or got[shorter] >= n


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_unknown_names_get_the_nearest_known_one(spark, odd):
    names = {r[0] for r in read_table(spark, odd, "taxonomy").select("depth4").collect()}
    mapping = dict(map(tuple, read_table(spark, odd, "category_mapping").select("source_category", "category").collect()))
    known = [n for n in names | set(mapping) if mapping.get(n, n) in names]
    counts = collections.Counter()
    for table, column, mapped in (("service_usage", "category", True), ("shop_logs", "category_2", True), ("campaigns", "category", False)):
        for (name,) in read_table(spark, odd, table).select(column).where(F.col(column).isNotNull()).collect():
            name = mapping.get(name, name) if mapped else name
            if name not in names:
                counts[table, name] += 1
    plain = lambda n: n.strip(" ").lower()
    expected = set()
    for (table, name), n in counts.items():
        distance, near = min((_distance(plain(name), plain(k)), k.encode()) for k in known)
        expected.add((table, name, n, near.decode(), distance, mapping.get(near.decode(), near.decode())))
    assert {tuple(r) for r in interests.unknown_category_names(spark, odd).collect()} == expected


def test_each_view_knows_the_two_sections_before_it(spark):
    start, rng = datetime.datetime(2031, 5, 6), random.Random(3)
    views, expected = [], []
    for user in ("u1", "u2", "u3"):
        at, number, past = 0, 0, []
        for i in range(80):
            step = rng.choice((0, 1, 400, 900, 1800, 1801))
            at, new = at + step, step > 1800
            number, past = number + new, [] if new else past
            section = f"s{rng.randrange(5)}"
            views.append((start.date(), user, "mobile", start + datetime.timedelta(seconds=at), "www", i, section))
            expected.append((user, number, section, *([None, None] + past)[:-3:-1]))
            past = [*past, section]
    kept = spark.createDataFrame(views + views[::4], "dt date, user_id string, device string, event_ts timestamp_ntz, service string, log_id long, section string")
    got = section_steps(kept).select("user_id", "session_number", "section", "previous", "before_previous")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    plan = section_steps(kept)._jdf.queryExecution().optimizedPlan().toString()
    assert "url" not in plan


def test_sessions_of_views_without_addresses(spark):
    row = (datetime.date(2031, 5, 6), "u1", "mobile", datetime.datetime(2031, 5, 6, 1), "www")
    kept = spark.createDataFrame([row], "dt date, user_id string, device string, event_ts timestamp_ntz, service string")
    found = device_session_summary(kept)
    assert "landing_url" not in found.columns and found.first()["first_service"] == "www"


def test_views_are_sorted_once_to_count_their_copies(spark, sf001):
    plan = traffic.page_view_dedup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
