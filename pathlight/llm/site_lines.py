"""Drop lines that a site repeats on many of its pages.

Navigation, notices and slogans recur on a large share of a site's pages; content
does not.  For every site and line the pages that hold the line are divided by the
site's pages, and lines above a ratio go.

A page that stands at many addresses would make its own content look like
boilerplate.  Pages are therefore told apart by their whole text: only equal pages
count once.  A single line never tells, since a long notice can be the longest
line of every page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.text import BLANK_CLASS, read
from pathlight.session import checkpoint

#: Up to this many lines are broadcast; more are joined by site.
BROADCAST_LINES = 500_000


def _key(line: Column) -> Column:
    """Identity of a line without the blanks around it; null for a line without a word."""
    bare = F.regexp_replace(line, f"^[{BLANK_CLASS}]+|[{BLANK_CLASS}]+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, site: str = "source", ratio: float = 0.08) -> DataFrame:
    """``site, line`` keys of lines on more than ``ratio`` of a site's pages, and on two pages at least.

    A site's list is short by definition: it cannot be longer than the mean number
    of lines of a page divided by ``ratio``.
    """
    lines = F.split("text", "\n")
    pages = (
        docs.where("text is not null")
        .select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.array_distinct(F.transform(lines, _key)).alias("lines"))
        .select("site", "page", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line"))
        .distinct()
    )
    counts = checkpoint(pages.groupBy("site", "line").agg(F.count("*").alias("n")).where("n > 1"))
    # Every page has the null line, so its count is the site's number of pages.
    totals = counts.where("line is null").select(F.col("site").alias("of"), F.col("n").alias("total"))
    return (
        counts.where("line is not null")
        .join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("n") > F.col("total") * ratio)
        .select("site", "line")
    )


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = 0.08) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``lines_dropped`` added.

    Other columns stay as they are.  Every row stays, even if it loses all its
    lines and its text becomes empty.  A null text stays null with 0 lines
    dropped; rows without a site form one site; lines of blanks always stay.
    """
    found = checkpoint(
        boilerplate_lines(docs, site, ratio)
        .groupBy("site").agg(F.sort_array(F.collect_set("line")).alias("lines"))
        .select(F.struct("site", "lines").alias("__boilerplate"))
    )
    if (found.agg(F.sum(F.size("__boilerplate.lines"))).first()[0] or 0) <= BROADCAST_LINES:
        found = F.broadcast(found)
    lines = F.split("text", "\n")
    listed = F.coalesce("__boilerplate.lines", F.array().cast("array<bigint>"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(listed, _key(x)), F.lit(False)))
    joined = docs.join(found, docs[site].eqNullSafe(F.col("__boilerplate.site")), "left")
    changed = joined.withColumn("__kept", F.when(F.size(listed) > 0, kept).otherwise(lines))
    return changed.select(
        *[F.array_join("__kept", "\n").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "lines_dropped"],
        F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)).alias("lines_dropped"),
    )


def site_deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` without the lines that their source repeats."""
    return drop_boilerplate(read(spark, folder, "documents")).select("doc_id", "source", "text", "lines_dropped")
