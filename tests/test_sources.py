"""External stores, separate placement logs and the way back from the wide matrix."""

import collections
import datetime
import tempfile

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from pathlight.operators import signals
from pathlight.plans import interests
from pathlight.sources import dbapi
from pathlight.sources.external import SourceSpec, read_source
from pathlight.sources.tables import SCHEMAS, read_table, table_path


def _rows(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def shop_store(odd):
    return SourceSpec(
        fmt="dbapi", location="duckdb", table=f"read_parquet('{table_path(odd, 'shop_logs')}')",
        split_column="TRY_CAST(dt AS BIGINT)", num_partitions=6, schema=SCHEMAS["shop_logs"],
    )


def test_store_is_read_in_parts_that_hold_every_row_once(spark, odd, shop_store):
    got = read_source(spark, shop_store)
    assert got.rdd.getNumPartitions() == 6
    assert _rows(got) == _rows(read_table(spark, odd, "shop_logs"))


def test_filters_reach_the_store(spark, odd):
    path = table_path(odd, "ads")
    ads = read_source(spark, SourceSpec("dbapi", "duckdb", f"read_parquet('{path}')", schema="ad_id BIGINT, company STRING"))
    wanted = (F.col("ad_id") > 100) & F.col("company").isNotNull() & (F.col("company") != "x")
    plan = ads.where(wanted)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("BatchScan")]
    assert "company" in above and "100" not in above  # Spark is left with the text comparison only
    assert _rows(ads.where(wanted)) == _rows(read_table(spark, odd, "ads").select("ad_id", "company").where(wanted))


def test_conditions_bind_values():
    day = datetime.date(2031, 5, 1)
    assert dbapi.condition(ds.GreaterThanOrEqual(("dt",), day)) == ('"dt" >= ?', [day])
    assert dbapi.condition(ds.In(('a"b',), (1, 2))) == ('"a""b" IN (?, ?)', [1, 2])
    assert dbapi.condition(ds.IsNull(("a",))) == ('"a" IS NULL', [])
    assert dbapi.condition(ds.EqualTo(("a",), "text")) is None
    assert dbapi.condition(ds.EqualTo(("a", "nested"), 1)) is None


def test_empty_store_and_few_split_values(spark, odd):
    table = f"(SELECT * FROM read_parquet('{table_path(odd, 'ads')}') WHERE ad_id {{}})"
    spec = lambda which: SourceSpec("dbapi", "duckdb", table.format(which), "ad_id", 8, schema="ad_id BIGINT")
    assert read_source(spark, spec("< 0")).count() == 0
    one = read_table(spark, odd, "ads").first()["ad_id"]
    assert [r[0] for r in read_source(spark, spec(f"= {one}")).collect()] == [one]


def test_separate_logs_with_their_own_columns(spark, odd):
    folder = tempfile.mkdtemp(prefix="placements-")
    stacked = read_table(spark, odd, "shop_logs").withColumn(
        "category_3", F.when(F.col("log_name") != "shop_textlink", F.col("category_3"))
    )
    names = [r[0] for r in stacked.select("log_name").distinct().collect()]
    for n, name in enumerate(names):
        log = stacked.where(F.col("log_name") == name).drop("log_name").withColumn(f"extra_{n}", F.lit(n))
        log = log.drop("category_3") if name == "shop_textlink" else log.select(*reversed(log.columns))
        log.write.parquet(table_path(folder, f"log_{n}"))
    got = interests.shop_log_load(spark, folder, {name: f"log_{n}" for n, name in enumerate(names)})
    assert len(names) == 5 and _rows(got) == _rows(signals.shop_log_table(stacked))


def test_matrix_gives_back_any_category_name(spark):
    names = ["a&b", "A&B", "x.y `z`", "", "여행 ", "plain", "w&Sub service"]
    rows = [(f"u{i % 4}", name, kind, i - 3) for i, name in enumerate(names) for kind in ("Sub service", "Display AD")]
    long = spark.createDataFrame(rows, "user_id string, category string, signal_type string, value long")
    matrix = signals.feature_matrix(long, [(n, k) for n in names for k in ("Sub service", "Display AD")])
    folder = tempfile.mkdtemp(prefix="matrix-")
    matrix.write.parquet(f"{folder}/m")
    for wide in (matrix, spark.read.parquet(f"{folder}/m")):
        assert _rows(signals.matrix_features(wide)) == _rows(long.where("value != 0"))
    foreign = spark.createDataFrame([("u", 2, 0)], "user_id string, `a&b&Display AD` long, other long")
    assert _rows(signals.matrix_features(foreign)) == {("u", "a&b", "Display AD", 2): 1}
