"""Navigation graph of site sections and PageRank over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlight.functions.weblog import epoch_seconds, seconds_between
from pathlight.operators.ordered import DEFAULT_BLOCK_S
from pathlight.operators.sessions import DEVICE_SESSION_KEYS
from pathlight.session import checkpoint


def section(host: Column | str = "host", path: Column | str = "path") -> Column:
    """host + '/' + the path's first segment ('' when there is none), exact text."""
    host = F.col(host) if isinstance(host, str) else host
    path = F.col(path) if isinstance(path, str) else path
    first = F.coalesce(F.get(F.split(F.coalesce(path, F.lit("")), "/"), 1), F.lit(""))
    return F.concat(host, F.lit("/"), first)


def section_steps(kept: DataFrame, max_gap_s: int = 1800, block_s: int = DEFAULT_BLOCK_S) -> DataFrame:
    """Each view's section with the two sections before it in its device session.

    ``kept`` needs the session keys, ``event_ts``, ``service``, ``log_id`` and ``section``;
    equal rows are replays and count once.  Views are ordered by (event_ts, service, log_id)
    within day, user and device.  Returns the keys, ``session_number``, ``section``,
    ``previous`` and ``before_previous`` (NULL where the session has no such view).

    No session can begin inside a block of time that is shorter than the allowed gap.  So
    the views cross the network once, dealt by key and block, and each block is scanned by
    itself, which spreads a crawler's day over many tasks.  Sessions are numbered over the
    blocks, of which each hands its last two sections on.
    """
    if block_s > max_gap_s:
        raise ValueError("block_s must not exceed max_gap_s")
    keys, order = list(DEVICE_SESSION_KEYS), ["event_ts", "service", "log_id"]
    block = [*keys, "_block"]
    views = kept.select(*keys, *order, "section", F.floor(epoch_seconds("event_ts") / block_s).alias("_block"))
    inside = Window.partitionBy(*block).orderBy(*order)
    # Both readings below ask for filled keys; asking before the exchange lets them share it.
    rows = views.dropna(subset=block).repartition(*block).distinct().withColumns({
        "_row": F.row_number().over(inside), "_one": F.lag("section").over(inside), "_two": F.lag("section", 2).over(inside)
    })
    blocks = rows.groupBy(*block).agg(
        F.min("event_ts").alias("_start"), F.max(F.struct(*order, "section", "_one")).alias("_last")
    )
    along = Window.partitionBy(*keys).orderBy("_block")
    gap = seconds_between(F.lag("_last.event_ts").over(along), F.col("_start"))
    goes_on = blocks.withColumn("_goes_on", F.coalesce(gap <= max_gap_s, F.lit(False)))
    # A block of one view hands on the last section of the block before it as well.
    earlier = F.coalesce(F.lag("_last._one").over(along), F.when(F.lag("_goes_on").over(along), F.lag("_last.section", 2).over(along)))
    carried = goes_on.select(
        *block, (F.count_if(~F.col("_goes_on")).over(along) - 1).alias("session_number"),
        F.when(F.col("_goes_on"), F.lag("_last.section").over(along)).alias("_carried"),
        F.when(F.col("_goes_on"), earlier).alias("_earlier"),
    )
    first, second = F.col("_row") == 1, F.col("_row") == 2
    return rows.join(carried, block).select(
        *keys, "session_number", "section", F.when(first, F.col("_carried")).otherwise(F.col("_one")).alias("previous"),
        F.when(first, F.col("_earlier")).when(second, F.col("_carried")).otherwise(F.col("_two")).alias("before_previous"),
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, per_check: int = 5) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly over all nodes.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and weight ``w``.  Mass that is
    spread evenly only rescales the result, so it is left out on the way and the ranks are
    brought to a sum of 1 at the end.  A step is one join with the edges and one sum per
    node.  After every ``per_check`` steps the ranks are checkpointed; iteration ends once
    no rank moves by more than ``tol``.  Returns ``node`` and ``rank``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    totals = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    shares = edges.join(totals, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")).transform(checkpoint)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).transform(checkpoint)
    given = nodes.select("node", F.lit((1.0 - damping) / n).alias("_r")).transform(checkpoint)
    moved = None
    while moved is None or moved > tol:
        for _ in range(per_check):
            before = ranks
            flows = ranks.join(shares, F.col("node") == F.col("src")).select(F.col("dst").alias("node"), (damping * F.col("rank") * F.col("p")).alias("_r"))
            ranks = given.unionByName(flows).groupBy("node").agg(F.sum("_r").alias("rank"))
        change = ranks.join(before.withColumnRenamed("rank", "_old"), "node").transform(checkpoint)
        ranks = change.select("node", "rank")
        moved = change.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.withColumn("rank", F.col("rank") / total)
