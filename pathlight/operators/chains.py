"""Credit for conversions along whole journeys, from a Markov chain over their touches.

A journey starts, moves from touch to touch and ends in a sale or in nothing.  The
chain's moves are as likely as they were among all journeys.  A channel's removal
effect is the share of sales that would be lost if every move into it led to nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlight.operators.ordered import running
from pathlight.session import checkpoint

#: Channels are campaign tags, a small vocabulary.  The chain is solved as one matrix of this size at most.
MAX_CHANNELS = 5000


def removal_effects(moves: dict[tuple[str | None, str | None], int], sales: dict[str | None, int]) -> dict[str, float]:
    """Removal effect of each channel.

    ``moves`` counts moves (from, to) between channels, where None as origin is the start
    and None as target the end without a sale; ``sales`` counts moves into a sale.  With
    the expected visits V of a chain, a journey reaches channel m with probability
    V(start, m) / V(m, m), and only those journeys are lost.
    """
    channels = sorted({c for move in moves for c in move if c is not None} | {c for c in sales if c is not None})
    if len(channels) > MAX_CHANNELS:
        raise ValueError(f"{len(channels)} channels; at most {MAX_CHANNELS} can be told apart")
    place = {None: 0} | {c: i + 1 for i, c in enumerate(channels)}
    step, sold, leaving = np.zeros((len(place), len(place))), np.zeros(len(place)), np.zeros(len(place))
    for (origin, target), n in moves.items():
        leaving[place[origin]] += n
        if target is not None:
            step[place[origin], place[target]] += n
    for origin, n in sales.items():
        leaving[place[origin]] += n
        sold[place[origin]] += n
    leaving[leaving == 0] = 1
    visits = np.linalg.inv(np.eye(len(place)) - step / leaving[:, None])
    chance = visits @ (sold / leaving)
    if chance[0] <= 0:
        return dict.fromkeys(channels, 0.0)
    return {c: float(visits[0, i] / visits[i, i] * chance[i] / chance[0]) for c, i in place.items() if c is not None}


def channel_credit(touches: DataFrame, sales: DataFrame) -> DataFrame:
    """Shares the sales among the channels on the way to them.

    ``touches`` has ``user_id, ts, channel, touch_id`` and ``sales`` ``user_id, ts,
    sale_id``, ids unique.  A sale ends the journey of all the user's touches since the
    sale before; touches of the same moment come first, in the order of their channels.
    Sales without touches are nobody's.  Returns ``channel, journeys, sales,
    removal_effect, credit``; the credits add up to the sold journeys.

    Both tables are stacked, and every event learns of the one before it and of the
    number of earlier sales from running aggregates over blocks of time, so the events
    of a busy user are spread over many tasks.
    """
    spark = touches.sparkSession
    events = touches.select("user_id", "ts", F.lit(0).alias("sale"), "channel", F.col("touch_id").alias("id")).unionByName(
        sales.select("user_id", "ts", F.lit(1).alias("sale"), F.lit(None).cast("string").alias("channel"), F.col("sale_id").alias("id"))
    ).where("user_id is not null").transform(checkpoint)
    order = ["ts", "sale", "channel", "id"]
    before = running(events, ["user_id"], "ts", order, F.struct(*order), "_previous", how="max", inclusive=False)
    placed = running(before, ["user_id"], "ts", order, F.col("sale"), "_journey", how="sum", inclusive=False).transform(checkpoint)

    origin = F.when(F.col("_previous.sale") == 0, F.col("_previous.channel"))
    into = placed.where("sale = 0 or _previous.sale = 0").groupBy(origin.alias("origin"), F.col("channel").alias("target"), "sale").count()
    last = events.groupBy("user_id").agg(F.max(F.struct(*order)).alias("last")).where("last.sale = 0")
    moves, sold = {}, {}
    for r in into.collect():
        if r["sale"]:
            sold[r["origin"]] = r["count"]
        else:
            moves[r["origin"], r["target"]] = r["count"]
    for r in last.groupBy("last.channel").count().collect():
        moves[r["channel"], None] = r["count"]
    effects = removal_effects(moves, sold)

    ended = events.where("sale = 1").groupBy("user_id").agg(F.count("*").alias("_ended"))
    held = placed.where("sale = 0").select("user_id", "_journey", "channel").distinct().join(ended, "user_id", "left")
    counts = held.groupBy("channel").agg(
        F.count("*").alias("journeys"), F.count_if(F.col("_journey") < F.coalesce("_ended", F.lit(0))).alias("sales")
    )
    whole = sum(effects.values()) or 1.0
    credit = [(c, e, sum(sold.values()) * e / whole) for c, e in effects.items()]
    shares = spark.createDataFrame(credit, "channel string, removal_effect double, credit double")
    return counts.join(shares, "channel").select("channel", "journeys", "sales", "removal_effect", "credit")
