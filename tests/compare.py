"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "page_views", "visitor_history", "service_usage", "ad_events", "ads", "campaigns", "shop_logs",
    "taxonomy", "category_mapping", "excluded_users", "score_feed_a", "score_feed_b",
    "score_feed_past", "purchases", "site_rules",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else (x if x is not None else 0)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, check_columns: bool = True):
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if check_columns:
        assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = []
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e)):
            bad.append((g, e))
            if len(bad) >= 5:
                break
    assert not bad, "first differing rows (spark, duckdb):\n" + "\n".join(map(str, bad))
