"""Graph and model jobs: section PageRank, interest clusters, lookalike audiences,
propensity models and a learned interest scorer.

Models are fitted with Spark ML on DataFrames built by the batch operators;
features are assembled JVM-side and nothing is collected to the driver
beyond fitted parameters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.operators import graph as Gr
from pathlight.operators import scoring as C
from pathlight.operators import sessions as S
from pathlight.operators import signals as G
from pathlight.operators.ordered import running
from pathlight.operators.weblog import traffic_views
from pathlight.plans import audiences, interests
from pathlight.plans.audiences import RUN_DATE
from pathlight.sources.tables import read_days, read_table
from pathlight.session import checkpoint

DAY = _dt.timedelta(days=1)


def _date(d):
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


# --- page flow --------------------------------------------------------------


def page_flow_rank(spark: SparkSession, folder: str, days=None, damping: float = 0.85,
                   tol: float = 1e-12) -> DataFrame:
    """PageRank of site sections over consecutive views inside device sessions.

    Edge weights count moves between sections (self-moves included) over
    all days; replays are dropped first.  Sections without outgoing moves
    spread their rank evenly over all sections.  The counted moves feed the
    node list and the edges, so they are checkpointed once.
    """
    views = traffic_views(read_days(spark, folder, "page_views", days=days)).withColumn("section", Gr.section())
    moves = Gr.section_steps(views).groupBy(F.col("previous").alias("src"), F.col("section").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    ).transform(checkpoint)
    nodes = moves.select(F.col("dst").alias("node")).distinct()
    edges = moves.where("src is not null")
    ranks = Gr.pagerank(nodes, edges, damping=damping, tol=tol)
    out_m = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_moves"))
    in_m = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_moves"))
    return ranks.join(out_m, "node", "left").join(in_m, "node", "left").select(
        F.col("node").alias("section"), "rank",
        F.coalesce("out_moves", F.lit(0)).cast("long").alias("out_moves"),
        F.coalesce("in_moves", F.lit(0)).cast("long").alias("in_moves"),
    )


# --- feature vectors --------------------------------------------------------


def user_vectors(features: DataFrame) -> DataFrame:
    """One L2-normalized sparse feature vector per user (``user_id``, ``vector``).

    Features are numbered by category and signal type, so a vector holds only what its
    user has, however many categories there are.
    """
    kinds = features.select("category", "signal_type").distinct()
    kinds = kinds.withColumn("at", F.row_number().over(Window.orderBy("category", "signal_type")) - 1).transform(checkpoint)
    size = kinds.count()
    cells = features.join(kinds, ["category", "signal_type"]).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("at", F.col("value").cast("double").alias("value")))).alias("cells")
    )
    sparse = F.udf(lambda at, values: Vectors.sparse(size, at, values), VectorUDT())
    raw = cells.select("user_id", sparse("cells.at", "cells.value").alias("_raw"))
    return Normalizer(inputCol="_raw", outputCol="vector", p=2.0).transform(raw).select("user_id", "vector")


def interest_clusters(spark: SparkSession, folder: str, start=None, end=None, k: int = 8,
                      seed: int = 7) -> DataFrame:
    """K-means segments of users' normalized interest vectors.

    Returns each user's cluster, the squared distance to its centre and the
    cluster's size, so small or loose segments are visible.
    """
    vec = user_vectors(interests.features(spark, folder, start, end)).persist()
    model = KMeans(k=k, seed=seed, featuresCol="vector", predictionCol="cluster", maxIter=40).fit(vec)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster INT, centre ARRAY<DOUBLE>"
    )
    out = model.transform(vec).join(F.broadcast(centres), "cluster")
    diff = F.zip_with(vector_to_array("vector"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    out = out.select("user_id", F.col("cluster").cast("int").alias("cluster"),
                     F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x).alias("distance"))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(F.broadcast(sizes), "cluster").select("user_id", "cluster", "distance", "cluster_size")


# --- lookalike audience -----------------------------------------------------


def lookalike_audience(spark: SparkSession, folder: str, code: str | None = None, size: int | None = None,
                       dt=RUN_DATE, start=None, end=None) -> DataFrame:
    """Users outside a code's first active audience that are most similar to it.

    The seed is the code's rank-group-1 audience (by default the code with
    the largest one).  Its centroid is the mean of the seed's normalized
    long-form feature rows, one row per feature; each other user's cosine
    similarity to it is a join on the feature and a sum per user.  The
    ``size`` most similar users (default: as many as the seed) are returned.
    """
    ranks = audiences.ranks(spark, folder, dt)
    g1 = ranks.where(F.col("rank_group") == 1).select("user_id", "code")
    if code is None:
        top = g1.groupBy("code").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "code").first()
        if top is None:
            return spark.createDataFrame([], "code STRING, user_id STRING, similarity DOUBLE, position INT")
        code = top["code"]
    seed = g1.where(F.col("code") == code).select("user_id")
    f = interests.features(spark, folder, start, end).where(F.col("value") > 0)
    f = f.withColumn("feature", F.concat("category", F.lit("&"), "signal_type"))
    norm = f.groupBy("user_id").agg(F.sqrt(F.sum(F.col("value").cast("double") ** 2)).alias("_len"))
    unit = f.join(norm, "user_id").select("user_id", "feature", (F.col("value") / F.col("_len")).alias("u"))
    n_seed = seed.count()
    if size is None:
        size = n_seed
    centroid = unit.join(seed, "user_id", "left_semi").groupBy("feature").agg(
        (F.sum("u") / F.lit(float(max(n_seed, 1)))).alias("c")
    )
    c_len = centroid.agg(F.sqrt(F.sum(F.col("c") ** 2))).first()[0] or 1.0
    cand = unit.join(seed, "user_id", "left_anti")
    sim = cand.join(centroid, "feature").groupBy("user_id").agg(F.sum(F.col("u") * F.col("c")).alias("_dot"))
    sim = sim.select("user_id", (F.col("_dot") / c_len).alias("similarity"))
    top_users = sim.orderBy(F.desc("similarity"), "user_id").limit(size)
    w = Window.orderBy(F.desc("similarity"), "user_id")
    return top_users.select(F.lit(code).alias("code"), "user_id", "similarity",
                            F.row_number().over(w).cast("int").alias("position"))


# --- propensity models ------------------------------------------------------


def _auc_ready(df: DataFrame) -> DataFrame:
    return df.withColumn("probability", vector_to_array("probability")[1])


def landing_sessions(views: DataFrame, history: DataFrame) -> DataFrame:
    """One row per device session with landing service, device, hour, bounce flag and the
    visitor's history: earlier sessions in the log and days since the last recorded visit."""
    r = S.device_session_summary(traffic_views(views)).transform(checkpoint)
    r = r.withColumn("_one", F.lit(1).cast("long"))
    r = running(r, ["user_id"], "start_ts", ["start_ts", "device", "session_number"], F.col("_one"),
                "earlier_sessions", how="sum", inclusive=False)
    h = history.select("user_id", "last_visit")
    r = r.join(h, "user_id", "left")
    return r.select(
        "dt", "user_id", "device", "session_number",
        F.col("first_service").alias("landing_service"),
        F.hour("start_ts").alias("hour"),
        F.col("earlier_sessions").cast("double").alias("earlier_sessions"),
        F.coalesce(F.date_diff("dt", "last_visit").cast("double"), F.lit(-1.0)).alias("days_since_visit"),
        F.col("last_visit").isNull().cast("double").alias("new_visitor"),
        (F.col("views") == 1).cast("double").alias("label"),
    )


def bounce_propensity(spark: SparkSession, folder: str, train_end=None) -> DataFrame:
    """Probability that each landing session bounces, from a logistic regression on
    landing service, device, hour and the visitor's earlier sessions.

    The model is fitted on sessions up to ``train_end`` (default: all but the
    last week of the log) and applied to every session; ``in_training``
    marks the rows it saw.
    """
    sessions = landing_sessions(read_table(spark, folder, "page_views"), read_table(spark, folder, "visitor_history"))
    sessions = sessions.persist()
    if train_end is None:
        last = sessions.agg(F.max("dt")).first()[0]
        train_end = last - DAY * 7 if last is not None else _dt.date.min
    train_end = _date(train_end)
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["landing_service", "device"], outputCols=["_svc", "_dev"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_svc", "_dev", "hour"], outputCols=["_svc_v", "_dev_v", "_hour_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["_svc_v", "_dev_v", "_hour_v", "earlier_sessions", "days_since_visit",
                                   "new_visitor"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])
    train = sessions.where(F.col("dt") <= F.lit(train_end))
    model = pipe.fit(train)
    scored = _auc_ready(model.transform(sessions))
    return scored.select(
        "dt", "user_id", "device", "session_number", "landing_service", "probability",
        F.col("label").cast("boolean").alias("bounced"),
        (F.col("dt") <= F.lit(train_end)).alias("in_training"),
    )


# Signal types of the interest features, in a fixed order for the model columns.
SIGNAL_TYPES = (G.SERVICE, G.DISPLAY_AD, G.SHOPPING)


def _candidate_features(spark: SparkSession, folder: str, start, end) -> DataFrame:
    """Per (user, depth4 category) with a feature row: the pair's value per signal type, the
    user's totals per signal type and the category's reach in the window."""
    f = interests.features(spark, folder, start, end)
    depth4 = read_table(spark, folder, "taxonomy").select(F.col("depth4").alias("category")).distinct()
    f = f.join(depth4, "category", "left_semi")
    pair = f.groupBy("user_id", "category").pivot("signal_type", list(SIGNAL_TYPES)).agg(F.sum("value"))
    user = f.groupBy("user_id").pivot("signal_type", list(SIGNAL_TYPES)).agg(F.sum("value"))
    reach = f.groupBy("category").agg(F.count_distinct("user_id").alias("reach"))
    pair = pair.select("user_id", "category", *[F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("double").alias(f"p{i}")
                                               for i, t in enumerate(SIGNAL_TYPES)])
    user = user.select("user_id", *[F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("double").alias(f"u{i}")
                                    for i, t in enumerate(SIGNAL_TYPES)])
    out = pair.join(user, "user_id").join(reach, "category")
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"l_{c}") for c in (*[f"p{i}" for i in range(3)], *[f"u{i}" for i in range(3)])]
    return out.select("user_id", "category", *logs, F.log1p(F.col("reach").cast("double")).alias("l_reach"))


def _click_labels(spark: SparkSession, folder: str, start, end) -> DataFrame:
    return interests.ad_signal_events(spark, folder, start, end).select(
        "user_id", "category", F.lit(1.0).alias("label")
    )


def ad_click_propensity(spark: SparkSession, folder: str, feature_start="2031-05-01",
                        feature_end="2031-05-21", horizon_days: int = 7) -> DataFrame:
    """Probability that each (user, category) candidate clicks an ad of the category in the
    week after ``feature_end``.

    Training uses only earlier days: features up to ``feature_end`` minus
    ``horizon_days`` labelled by the following ``horizon_days``; the fitted
    logistic regression is then applied to features up to ``feature_end``.
    """
    fs, fe = _date(feature_start), _date(feature_end)
    train_end = fe - DAY * horizon_days
    cols = [f"l_p{i}" for i in range(3)] + [f"l_u{i}" for i in range(3)] + ["l_reach"]
    train = _candidate_features(spark, folder, fs, train_end).join(
        _click_labels(spark, folder, train_end + DAY, fe), ["user_id", "category"], "left"
    ).fillna({"label": 0.0})
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001),
    ])
    model = pipe.fit(train)
    cand = _candidate_features(spark, folder, fs, fe)
    return _auc_ready(model.transform(cand)).select("user_id", "category", "probability")


def click_labels(spark: SparkSession, folder: str, start="2031-05-22", end="2031-05-28") -> DataFrame:
    """Users and categories with a matched click in [start, end] (for scoring a forecast)."""
    return _click_labels(spark, folder, _date(start), _date(end))


# --- learned interest scorer ------------------------------------------------


def fit_percentile_scorer(features: DataFrame, points: int = 100, accuracy: int = 10000) -> DataFrame:
    """Fit per-feature score boundaries: the value at each percentile of positive values.

    The fitted table has one row per (category, signal type), so it can be
    stored and applied to later weeks.
    """
    probs = [i / points for i in range(1, points + 1)]
    return features.where(F.col("value") > 0).groupBy("category", "signal_type").agg(
        F.percentile_approx(F.col("value").cast("double"), probs, accuracy).alias("bounds"),
        F.count(F.lit(1)).alias("fitted_rows"),
    )


def percentile_scorer(model: DataFrame):
    """A scorer for :func:`pathlight.operators.scoring.interest_scores`: 100 x the share of
    fitted percentile boundaries at or below the value (1-100 for fitted features)."""
    def score(features: DataFrame) -> DataFrame:
        j = features.join(model.select("category", "signal_type", "bounds"), ["category", "signal_type"], "left")
        below = F.size(F.filter("bounds", lambda b: b <= F.col("value").cast("double")))
        s = F.when(F.col("bounds").isNull(), F.lit(None)).otherwise(
            F.lit(100.0) * F.greatest(below, F.lit(1)) / F.size("bounds")
        )
        return j.withColumn("score", s.cast("double")).drop("bounds")
    return score


def interest_score_model(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Fit the percentile scorer on the window's features and score every positive feature.

    Unlike the default relative scorer (value over the feature's maximum),
    one heavy user does not push everyone else's score toward 0.  Returns the
    scored rows with the default score beside the learned one.
    """
    f = interests.features(spark, folder, start, end).where(F.col("value") > 0)
    model = fit_percentile_scorer(f)
    learned = percentile_scorer(model)(f)
    relative = C.relative_scorer(f).select("user_id", "category", "signal_type",
                                           F.col("score").alias("relative_score"))
    return learned.join(relative, ["user_id", "category", "signal_type"]).select(
        "user_id", "category", "signal_type", "value", "score", "relative_score"
    )
