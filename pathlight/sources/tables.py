"""Declared schemas of the input tables and readers that never infer types.

Every reader takes the folder that holds the tables as an argument; a table
``name`` lives at ``{folder}/{name}.parquet`` (a file or a directory of
part files).  Reading with a declared schema keeps codes as text and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "page_views": (
        "log_id BIGINT, dt DATE, user_id STRING, url STRING, access_host STRING, "
        "access_time STRING, user_agent STRING, raw_json STRING, received_at TIMESTAMP_NTZ"
    ),
    "visitor_history": "user_id STRING, last_visit DATE",
    "service_usage": "dt DATE, user_id STRING, category STRING, value BIGINT",
    "ad_events": (
        "dt DATE, event_ts TIMESTAMP_NTZ, user_id STRING, event STRING, ad_id STRING, position STRING"
    ),
    "ads": "ad_id BIGINT, ad_name STRING, company STRING",
    "campaigns": "campaign_name STRING, category STRING",
    "shop_logs": (
        "dt STRING, user_id STRING, category_1 STRING, category_2 STRING, category_3 STRING, log_name STRING"
    ),
    "taxonomy": (
        "code STRING, depth1 STRING, depth2 STRING, depth3 STRING, depth4 STRING, "
        "depth1_num_code STRING, depth2_num_code STRING, depth3_num_code STRING, "
        "depth4_num_code STRING, row_pos BIGINT"
    ),
    "category_mapping": "source_category STRING, category STRING",
    "excluded_users": "user_id STRING",
    "score_feed_a": (
        "user_id STRING, code STRING, score STRING, grade STRING, signal_type STRING, "
        "clicks STRING, pageviews STRING, dt STRING"
    ),
    "score_feed_past": (
        "user_id STRING, code STRING, score STRING, grade STRING, signal_type STRING, "
        "clicks STRING, pageviews STRING, dt STRING"
    ),
    "purchases": "purchase_id BIGINT, purchased_at TIMESTAMP_NTZ, user_id STRING, amount BIGINT",
    "site_rules": "rule_id BIGINT, site STRING, host STRING, first_segment STRING, service STRING",
    "score_feed_b": (
        "user_id STRING, category_key STRING, signal_type STRING, score STRING, band STRING, "
        "clicks STRING, pageviews STRING"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def scan_days(df: DataFrame, start=None, end=None, column: str = "dt") -> DataFrame:
    """Keep rows whose day column lies in [start, end]; either bound may be open.

    The predicate is on the bare partition column, so it prunes partitions of
    a ``dt``-partitioned table and is pushed into the Parquet scan.
    """
    def as_date(v):
        if isinstance(v, str):
            return _dt.date.fromisoformat(v)
        return v

    if start is not None:
        df = df.where(F.col(column) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(as_date(end)))
    return df


def read_days(spark: SparkSession, folder: str, name: str, start=None, end=None, days=None) -> DataFrame:
    """Read a day-partitioned table for a window [start, end] or an explicit list of days."""
    df = read_table(spark, folder, name)
    if days is not None:
        df = df.where(F.col("dt").isin([_dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]))
    return scan_days(df, start, end)
