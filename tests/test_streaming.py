"""Streaming jobs over rows made up for the tests."""

import datetime
import uuid

from pathlight.operators.attribution import attribute_last_touch
from pathlight.plans import campaigns
from pathlight.session import job_dir
from pathlight.sources.tables import SCHEMAS

DAY = datetime.date(2031, 5, 6)
UTM = "?utm_source=sns&utm_medium=social&utm_campaign=c1"


def _views(spark, minutes, user="u1", day=DAY):
    """Made-up views of one user at the given minutes of a day, each received two hours later."""
    at = [datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(minutes=m) for m in minutes]
    rows = [
        (m, day, user, f"https://www.hanul.example/{m}{UTM}", "www", f"[{t:%d/%b/%Y:%H:%M:%S} +0900]", "Windows", "{}", t + datetime.timedelta(hours=2))
        for m, t in zip(minutes, at)
    ]
    return spark.createDataFrame(rows, SCHEMAS["page_views"])


def _folder(spark):
    return job_dir(spark, "tests", uuid.uuid4().hex)


def _stored_columns(spark, root):
    return set(spark.read.parquet(f"{root}/rows").columns)


def test_dwell_report_deals_out_views_twice(spark):
    """Once to drop copies and once to meet; the other exchanges are those of the history and the report's few rows."""
    views = campaigns.landings(_views(spark, [0, 10]))
    history = spark.createDataFrame([], SCHEMAS["visitor_history"])
    attributed = campaigns.attributed_landings(views, history)
    before, whole = (
        d._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")
        for d in (attributed, campaigns.dwell_from_attributed(attributed))
    )
    assert before <= 4 and whole <= before + 2


def test_each_view_counts_for_the_latest_touch_of_every_medium(spark):
    """Made-up touches and views of one user, on two hosts that share a second."""
    t = [datetime.datetime(2031, 5, 6, 1, 0, s) for s in range(5)]
    touches = spark.createDataFrame(
        [(DAY, "u1", "m", "a", "mail", "c1", t[0], "new"), (DAY, "u1", "m", "b", "mail", "c1", t[2], "new"),
         (DAY, "u1", "m", "a", "mail", "c2", t[2], "new"), (DAY, "u1", "www", "a", "ad", "c3", t[1], "new"),
         (DAY, "u1", "www", "z", "mail", "c4", t[3], "new")],
        "dt date, user_id string, host string, utm_source string, utm_medium string, utm_campaign string, "
        "touch_ts timestamp_ntz, user_segment string",
    )
    views = spark.createDataFrame(
        [(DAY, "u1", h, t[i]) for h, i in [("m", 0), ("m", 2), ("m", 2), ("m", 4), ("www", 0), ("www", 4)]] + [(DAY, "u2", "m", t[4])],
        "dt date, user_id string, host string, view_ts timestamp_ntz",
    )

    def found(per_medium):
        rows = attribute_last_touch(touches, views, per_medium).collect()
        return sorted((r.view_ts.second, r.utm_medium, r.utm_source, r.utm_campaign, r.touch_ts.second, r.host) for r in rows)

    first = [(0, "mail", "a", "c1", 0, "m"), (2, "mail", "b", "c1", 2, "m")]
    assert found(True) == [*first, (4, "ad", "a", "c3", 1, "www"), (4, "mail", "z", "c4", 3, "www")]
    assert found(False) == [*first, (4, "mail", "z", "c4", 3, "www")]
