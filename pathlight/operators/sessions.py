"""Sessions, landing pages and bounce rates built on the block-parallel session scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlight.functions.weblog import EPOCH, epoch_seconds, seconds_between
from pathlight.operators.ordered import DEFAULT_BLOCK_S, running, sessionize

DEVICE_SESSION_KEYS = ("dt", "user_id", "device")


def device_sessions(
    kept: DataFrame, max_gap_s: int = 1800, block_s: int = DEFAULT_BLOCK_S, with_gap: bool = False
) -> DataFrame:
    """Number sessions per day, user and device (``session_number``); ``with_gap`` adds ``gap_s``."""
    return sessionize(
        kept, DEVICE_SESSION_KEYS, "event_ts", max_gap_s=max_gap_s, block_s=block_s,
        gap_col="gap_s" if with_gap else None, tiebreak=("log_id",),
    )


def with_session_id(sessions: DataFrame) -> DataFrame:
    """Session id as logged downstream: user, '_', number.  It omits the device, so a
    user's n-th sessions on different devices share one id."""
    return sessions.withColumn(
        "session_id", F.concat(F.col("user_id"), F.lit("_"), F.col("session_number").cast("string"))
    )


def _neg_micros(ts: str):
    return -F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))


def device_session_summary(
    kept: DataFrame, max_gap_s: int = 1800, block_s: int = DEFAULT_BLOCK_S, by: Sequence[str] = ()
) -> DataFrame:
    """One row per device session: start/end, views, services, landing and exit view.

    No session can begin inside a block of time that is shorter than the allowed gap.
    So the views are first combined per day, user, device and block, map-side, and
    sessions are numbered and put together from these few rows.  The log is read once,
    and no view crosses the network.  The landing view is the earliest (ties: lowest
    service, then lowest url); the exit view is the latest (ties: lowest service).
    Views without a ``url`` column give sessions without ``landing_url``: long addresses
    fill most of the memory here, so reports that don't name them leave them out.
    ``by`` names further columns whose values have sessions of their own.
    """
    if block_s > max_gap_s:
        raise ValueError("block_s must not exceed max_gap_s")
    keys = [*by, *DEVICE_SESSION_KEYS]
    url = [c for c in kept.columns if c == "url"]
    blocks = kept.groupBy(*keys, F.floor(epoch_seconds("event_ts") / block_s).alias("_block")).agg(
        F.min(F.struct("event_ts", "service", *url)).alias("_first"),
        F.min(F.struct(_neg_micros("event_ts").alias("t"), "service")).alias("_last"),
        F.max("event_ts").alias("_end"),
        F.count(F.lit(1)).alias("_views"),
        F.collect_set("service").alias("_services"),
    )
    day = Window.partitionBy(*keys).orderBy("_block")
    gap = seconds_between(F.lag("_end").over(day), F.col("_first.event_ts"))
    numbered = blocks.withColumn("_new", F.coalesce((gap > max_gap_s).cast("long"), F.lit(0))).withColumn(
        "session_number", F.sum("_new").over(day.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    )
    return numbered.groupBy(*keys, "session_number").agg(
        F.min("_first").alias("_first"), F.min("_last").alias("_last"), F.max("_end").alias("end_ts"),
        F.sum("_views").cast("long").alias("views"), F.array_distinct(F.flatten(F.collect_list("_services"))).alias("services"),
    ).select(
        *keys, "session_number", F.col("_first.event_ts").alias("start_ts"), "end_ts", "views",
        F.size("services").cast("long").alias("distinct_services"), F.col("_first.service").alias("first_service"),
        *[F.col("_first.url").alias("landing_url") for _ in url], F.col("_last.service").alias("last_service"), "services",
    )


def bounce_report(landings: DataFrame, by: Sequence[str] = ("dt", "service")) -> DataFrame:
    """Sessions, one-view sessions and their share (percent, 2 places, half-up) per group."""
    return (
        landings.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("views") == 1).alias("bounces"),
        )
        .withColumn(
            "bounce_rate", F.round(F.lit(100.0) * F.col("bounces") / F.col("sessions"), 2)
        )
    )


def session_transitions(sessions: DataFrame, block_s: int = DEFAULT_BLOCK_S) -> DataFrame:
    """Consecutive moves inside device sessions, plus entries and exits.

    Views are ordered by (event_ts, service, log_id, url) within day, user and
    device, so ``log_id`` must be unique (drop replays first).  The previous
    view comes from a block-parallel running max of the order columns, so a
    crawler's day is spread over many tasks; it is a move when it lies in the
    same session, else the view is an entry.  Exits are the latest view of
    each session, found with an aggregate.  Returns one row per move: dt,
    user_id, device, session_number, from_service, to_service.
    """
    keys = list(DEVICE_SESSION_KEYS)
    prev = running(
        sessions,
        keys,
        "event_ts",
        ["event_ts", "service", "log_id", "url"],
        F.struct(
            F.col("event_ts"), F.col("service"), F.col("log_id"), F.col("url"), F.col("session_number").alias("n")
        ),
        "_prev",
        how="max",
        inclusive=False,
        block_s=block_s,
    )
    same = F.col("_prev").isNotNull() & (F.col("_prev.n") == F.col("session_number"))
    moves = prev.select(
        *keys,
        "session_number",
        F.when(same, F.col("_prev.service")).otherwise(F.lit("entry")).alias("from_service"),
        F.col("service").alias("to_service"),
    )
    exits = (
        sessions.groupBy(*keys, "session_number")
        .agg(F.max(F.struct("event_ts", "service", "log_id", "url")).alias("_last"))
        .select(*keys, "session_number", F.col("_last.service").alias("from_service"),
                F.lit("exit").alias("to_service"))
    )
    return moves.unionByName(exits)
