"""Interest signals from sub-service usage, display-ad clicks and shopping logs.

Each signal is a long table (user_id, category, signal_type, value).  The
dimension tables (category mapping, ads, campaigns, taxonomy) are small and
fixed; Spark broadcasts them when its size check allows and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERVICE = "Sub service"
DISPLAY_AD = "Display AD"
SHOPPING = "Shopping MKTS"

# Characters of which a user id must hold at least one for a click to count:
# ASCII letters and digits, Hangul Jamo U+1100-U+1112, U+1161-U+3163, and
# Hangul syllables U+AC00-U+D7A3.
VALID_USER_RE = r"[A-Za-z0-9\u1100-\u1112\u1161-\u3163\uAC00-\uD7A3]"
CLICK_EVENT = "click"
CLICK_POSITIONS = ("top_banner", "brand_widget")
# Ad kinds that carry an interest signal (case-sensitive substrings of the name).
AD_NAME_PATTERNS = ("banner", "widget")
DIGITS_RE = r"^[0-9]+\z"


def map_category(df: DataFrame, mapping: DataFrame, column: str = "category", out: str = "category") -> DataFrame:
    """Replace source categories by their unified name; unmapped values pass through."""
    m = mapping.select(F.col("source_category").alias("_src"), F.col("category").alias("_unified"))
    j = df.join(m, F.col(column) == F.col("_src"), "left")
    return j.withColumn(out, F.coalesce(F.col("_unified"), F.col(column))).drop("_src", "_unified")


def service_signal(usage: DataFrame, mapping: DataFrame) -> DataFrame:
    """Summed usage per user and unified category, typed 'Sub service'.

    Users that are NULL or empty are dropped (a blank of spaces is a user);
    rows without a category are dropped; NULL values add nothing.
    """
    u = usage.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    u = map_category(u, mapping).where(F.col("category").isNotNull())
    return u.groupBy("user_id", "category").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value")
    ).select("user_id", "category", F.lit(SERVICE).alias("signal_type"), "value")


def ad_key(ad_id: Column | str = "ad_id") -> Column:
    """The ad id read as a decimal integer when it is only ASCII digits and fits a BIGINT."""
    a = F.col(ad_id) if isinstance(ad_id, str) else ad_id
    return F.when(a.rlike(DIGITS_RE), a.try_cast("long"))


def valid_ad_clicks(events: DataFrame, positions=CLICK_POSITIONS, user_pattern: str = VALID_USER_RE) -> DataFrame:
    """Clicks in the signal positions with an ad id and a plausible user id, plus ``ad_key``."""
    return events.where(
        (F.col("event") == CLICK_EVENT)
        & F.col("position").isin(*positions)
        & F.col("ad_id").isNotNull() & (F.col("ad_id") != "")
        & F.col("user_id").isNotNull() & F.col("user_id").rlike(user_pattern)
    ).withColumn("ad_key", ad_key())


def ad_campaign_catalog(ads: DataFrame, patterns=AD_NAME_PATTERNS) -> DataFrame:
    """Banner and widget ads with the campaign token (third '_'-separated part of the name)."""
    cond = None
    for p in patterns:
        c = F.col("ad_name").contains(p)
        cond = c if cond is None else (cond | c)
    return ads.where(cond).select(
        "ad_id", "company", F.get(F.split(F.col("ad_name"), "_"), 2).alias("campaign_token")
    )


def campaign_dimension(campaigns: DataFrame, dedupe_after: bool = False) -> DataFrame:
    """Distinct (name, category) pairs with U+0020 spaces removed from the name afterwards.

    Names that differ only by spaces then repeat; ``dedupe_after`` removes
    those repeats as well.
    """
    d = campaigns.select("campaign_name", "category").distinct().select(
        F.regexp_replace("campaign_name", " ", "").alias("campaign_name"), "category"
    )
    return d.distinct() if dedupe_after else d


def _clicks_with_campaigns(clicks, catalog, dimension, match_nulls: bool) -> DataFrame:
    cat = catalog.select(F.col("ad_id").alias("_ad_id"), F.col("campaign_token").alias("_token"))
    c = clicks.join(cat, F.col("ad_key") == F.col("_ad_id"), "left")
    dim = dimension.select(F.col("campaign_name").alias("_name"), F.col("category").alias("_category"))
    cond = F.col("_token").eqNullSafe(F.col("_name")) if match_nulls else (F.col("_token") == F.col("_name"))
    return c.join(dim, cond, "left")


def ad_signal(clicks: DataFrame, catalog: DataFrame, dimension: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct clicked (ad, campaign, category) combinations per user and category, 'Display AD'.

    Clicks keep the catalogue's ad id (NULL on a miss); a missing campaign
    token matches campaigns without a name.  Each taxonomy row whose depth4
    equals the category yields one output row, so a name listed k times in
    the taxonomy gives k identical rows.
    """
    m = _clicks_with_campaigns(clicks, catalog, dimension, match_nulls=True)
    combos = m.select("user_id", "_ad_id", "_name", "_category").distinct().where(F.col("_category").isNotNull())
    counts = combos.groupBy("user_id", F.col("_category").alias("category")).agg(
        F.count(F.lit(1)).alias("value")
    )
    depth4 = taxonomy.select(F.col("depth4").alias("_d4"))
    return counts.join(depth4, F.col("category") == F.col("_d4")).select(
        "user_id", "category", F.lit(DISPLAY_AD).alias("signal_type"), "value"
    )


def ad_signal_events(clicks: DataFrame, catalog: DataFrame, campaigns: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Clicks per user and taxonomy category, 'Display AD': every click row counts once per
    distinct category it reaches, unknown ads and names match nothing, no taxonomy fan-out."""
    m = _clicks_with_campaigns(clicks, catalog, campaign_dimension(campaigns, dedupe_after=True), match_nulls=False)
    m = m.where(F.col("_category").isNotNull())
    depth4 = taxonomy.select(F.col("depth4").alias("_d4")).distinct()
    m = m.join(depth4, F.col("_category") == F.col("_d4"), "left_semi")
    return m.groupBy("user_id", F.col("_category").alias("category")).agg(
        F.count(F.lit(1)).alias("value")
    ).select("user_id", "category", F.lit(DISPLAY_AD).alias("signal_type"), "value")


def shop_log_table(shop_logs: DataFrame) -> DataFrame:
    """Typed shopping rows: ``day`` from the yyyyMMdd text, ``placement`` from the log name."""
    return shop_logs.select(
        F.try_to_date(F.col("dt"), "yyyyMMdd").alias("day"),
        "user_id", "category_1", "category_2", "category_3",
        F.col("log_name").alias("placement"),
    )


def stack_placements(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Stack per-placement logs by column name, tagging each row with its placement.

    A column that only some logs have is NULL in the others.
    """
    frames = [df.withColumn("log_name", F.lit(name)) for name, df in logs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def shopping_signal(shop_logs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct (level 2, level 3) pairs per user and unified category, 'Shopping MKTS'.

    Repeated rows and repeat visits do not raise the value; a NULL level
    counts as a value of its own.
    """
    s = map_category(shop_logs, mapping, column="category_2", out="category")
    s = s.where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    return s.groupBy("user_id", "category").agg(
        F.count_distinct(F.struct("category_2", "category_3")).alias("value")
    ).select("user_id", "category", F.lit(SHOPPING).alias("signal_type"), "value")


def interest_features(*signals: DataFrame) -> DataFrame:
    """Stack signals and sum the value per user, category and signal type."""
    out = signals[0]
    for s in signals[1:]:
        out = out.unionByName(s)
    out = out.where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    return out.groupBy("user_id", "category", "signal_type").agg(F.sum("value").cast("long").alias("value"))


def feature_matrix(features: DataFrame, kinds: Sequence[tuple[str, str]]) -> DataFrame:
    """Wide user-by-feature matrix with one column per 'category&signal_type', missing cells 0.

    ``kinds`` lists the (category, signal type) pairs.  Column names that Spark could not
    tell apart, because they differ only in case, get a number.  Each column's metadata
    keeps its pair, also through Parquet files.
    """
    columns, taken = [], {"user_id": 1}
    for category, signal in kinds:
        name = f"{category}&{signal}"
        taken[name.lower()] = taken.get(name.lower(), 0) + 1
        n = taken[name.lower()]
        here = (F.col("category") == category) & (F.col("signal_type") == signal)
        columns.append(F.coalesce(F.sum(F.when(here, F.col("value"))), F.lit(0)).alias(
            name if n == 1 else f"{name} ({n})", metadata={"category": category, "signal_type": signal}
        ))
    if not columns:
        return features.select("user_id").distinct()
    return features.groupBy("user_id").agg(*columns)


def matrix_features(matrix: DataFrame) -> DataFrame:
    """Long signals from a wide matrix: one row per user and column whose cell is not 0.

    The inverse of :func:`feature_matrix`.  A column made elsewhere, without metadata, is
    split at its last '&'.  The cells are unpivoted under the columns' numbers, and the
    numbers are joined to their pairs, so any text may stand in a category.
    """
    kinds = []
    for number, column in enumerate(matrix.schema.fields[1:]):
        category, _, signal = column.name.rpartition("&")
        kinds.append((str(number), column.metadata.get("category", category), column.metadata.get("signal_type", signal)))
    pairs = matrix.sparkSession.createDataFrame(kinds, "_column string, category string, signal_type string")
    if not kinds:
        return pairs.select(F.lit(None).cast("string").alias("user_id"), "category", "signal_type", F.lit(None).cast("long").alias("value"))
    numbers = [k[0] for k in kinds]
    cells = matrix.toDF("user_id", *numbers).unpivot("user_id", numbers, "_column", "value").where("value != 0")
    return cells.join(F.broadcast(pairs), "_column").select("user_id", "category", "signal_type", "value")


def taxonomy_first_codes(taxonomy: DataFrame) -> DataFrame:
    """The first row in file order of each (depth3, depth4) pair."""
    first = taxonomy.groupBy("depth3", "depth4").agg(
        F.min_by(F.struct("code", "depth1", "depth2", "row_pos"), F.col("row_pos")).alias("r")
    )
    return first.select("depth3", "depth4", "r.code", "r.depth1", "r.depth2", "r.row_pos")
