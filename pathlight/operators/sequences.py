"""Frequent sequences with gaps."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlight.session import checkpoint

#: What follows a prefix is mined within one task up to this many steps, and across all tasks beyond.
MAX_LOCAL_STEPS = 2_000_000


def frequent_sequences(steps: DataFrame, by: Sequence[str], order: Sequence[str], step: str, share: float, least: int = 2) -> DataFrame:
    """Sequences of two or more steps that many groups follow, other steps allowed between: ``steps, groups, share``.

    ``steps`` has one row per step; the columns ``by`` name its group and ``order`` sorts
    it there.  A sequence counts if at least ``least`` groups and ``share`` of all hold it.

    Mining grows prefixes over the whole table (PrefixSpan).  Beforehand, steps that cannot
    be part of a frequent sequence go: those rare in themselves, and in a run of equal
    steps all beyond the greatest number that enough groups have anywhere.  What is left
    of a crawler's session is short, and no count changes.
    """
    rows = steps.select(*by, *order, F.col(step).alias("_step")).transform(checkpoint)
    total = rows.select(*by).distinct().count()
    if not total:
        return rows.select(F.array("_step").alias("steps"), F.lit(0).cast("long").alias("groups"), F.lit(0.0).alias("share")).limit(0)
    enough = max(least, ceil(share * total - 1e-9))
    times = rows.groupBy(*by, "_step").count().groupBy("_step", "count").agg(F.count("*").alias("_n"))
    at_least = F.sum("_n").over(Window.partitionBy("_step").orderBy(F.desc("count")))
    most = times.withColumn("_groups", at_least).where(F.col("_groups") >= enough).groupBy("_step").agg(F.max("count").alias("_most"))
    kept = rows.join(F.broadcast(most) if most.count() <= 100_000 else most, "_step")
    # Runs of equal steps are found row by row, so a session takes time in proportion to its length.
    session = Window.partitionBy(*by).orderBy(*order, "_step")
    changed = F.coalesce((F.lag("_step").over(session) != F.col("_step")).cast("long"), F.lit(0))
    runs = kept.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(session.rowsBetween(Window.unboundedPreceding, 0)))
    nth = F.row_number().over(Window.partitionBy(*by, "_run").orderBy(*order, "_step"))
    useful = runs.withColumn("_nth", nth).where(F.col("_nth") <= F.col("_most"))
    sorted_steps = useful.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(*order, "_step"))).alias("_all"))
    sequences = sorted_steps.select(F.transform("_all", lambda s: F.array(s["_step"])).alias("sequence")).transform(checkpoint)
    held = sequences.count()
    if held < enough:
        return rows.select(F.array("_step").alias("steps"), F.lit(0).cast("long").alias("groups"), F.lit(0.0).alias("share")).limit(0)
    # Half a group less than needed, so that rounding cannot raise the threshold.
    miner = PrefixSpan(minSupport=(enough - 0.5) / held, maxPatternLength=1 << 30, maxLocalProjDBSize=MAX_LOCAL_STEPS)
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("steps"), F.col("freq").alias("groups"), (F.col("freq") / total).alias("share")
    )
