"""Erasure of users from all tables."""

from pyspark.sql import functions as F

from pathlight.plans import privacy
from pathlight.sources.tables import table_path


def test_erased_tables_keep_everything_else(spark, odd, tmp_path):
    users = spark.read.parquet(table_path(odd, "page_views")).select("user_id").distinct().orderBy("user_id").limit(9)
    users = users.union(users).union(spark.createDataFrame([(None,), ("nobody",)], "user_id string")).cache()
    gone = [r[0] for r in users.collect() if r[0] is not None]
    target = str(tmp_path / "first")
    report = {r["table_name"]: r for r in privacy.user_data_erasure(spark, odd, users, target).collect()}
    assert set(report) == set(privacy.USER_TABLES) and report["page_views"]["rows_removed"] > 0
    for name, r in report.items():
        before, after = (spark.read.parquet(table_path(f, name)) for f in (odd, target))
        rest = before.where(F.col("user_id").isNull() | ~F.col("user_id").isin(gone))
        assert after.dtypes == before.dtypes
        assert after.exceptAll(rest).count() == rest.exceptAll(after).count() == 0
        assert r["rows_before"] == before.count() == r["rows_removed"] + r["rows_after"]
    again = privacy.user_data_erasure(spark, target, users).collect()
    assert sum(r["rows_removed"] + r["users_removed"] for r in again) == 0
