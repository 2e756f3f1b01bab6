"""Shop visits that end without a purchase, followed view by view in keyed state.

The state of a user holds the shop views in blocks of time as long as the gap that ends
a visit.  Neighbouring views of a visit therefore lie in the same block or the next one.
A new view or purchase touches only the blocks around it, however late it comes, and the
days' logs are never read again.  What changes is passed on: a visit that is now
abandoned, or the withdrawal of one that no longer is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from pathlight.functions.weblog import EPOCH
from pathlight.operators.weblog import traffic_views
from pathlight.streaming.staging import read_staged, stage_batch

GAP_S = 1800
_GAP = GAP_S * 1_000_000

CHANGE_SCHEMA = (
    "user_id STRING, visit_start BIGINT, visit_end BIGINT, views BIGINT, last_url STRING, seen_view BIGINT, seen_purchase BIGINT"
)
_Change = Row(*[column.split()[0] for column in CHANGE_SCHEMA.split(", ")])
#: A block of views: time and log id of each, and the lowest url among the latest ones.
Block = tuple[list[int], list[int], str]


def merge_block(block: Block | None, views: Iterable[tuple[int, int, str]]) -> Block:
    """Adds views (time, log id, url) to a block; replays change nothing."""
    times, ids, url = block or ([], [], "")
    known = dict(zip(ids, times))
    latest = max(times, default=-1 << 62)
    for at, log_id, its_url in views:
        if log_id not in known:
            known[log_id] = at
            if at > latest or (at == latest and its_url.encode() < url.encode()):
                latest, url = at, its_url
    return list(known.values()), list(known), url


def abandoned(blocks: dict[int, Block], purchases: set[int]) -> dict[int, tuple[int, int, str]]:
    """Visits without a purchase, by their start: end, number of views and last url."""
    visits: list[list] = []
    for _, (times, _, url) in sorted(blocks.items()):
        times = sorted(times)
        for at in times:
            if visits and at - visits[-1][1] <= _GAP:
                visits[-1][1] = at
                visits[-1][2] += 1
            else:
                visits.append([at, at, 1, None])
        visits[-1][3] = url
    return {start: (end, n, url) for start, end, n, url in visits if not any(start <= p <= end + _GAP for p in purchases)}


class VisitTracker(StatefulProcessor):
    """Keeps a user's shop views and purchase times, and passes on which abandoned visits change.

    Each call to the state store costs more than the work on a block.  So the blocks that
    exist are listed once per user and batch, and each is read and written at most once.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.views = handle.getMapState("views", "block BIGINT", "times ARRAY<BIGINT>, ids ARRAY<BIGINT>, url STRING")
        self.purchases = handle.getMapState("purchases", "block BIGINT", "times ARRAY<BIGINT>")

    def _around(self, touched: Iterable[int]) -> dict[int, Block]:
        """The blocks given and all that a visit may reach from them."""
        held, found = {b for (b,) in self.views.keys()}, {}
        for start in touched:
            for step in (-1, 1):
                block = start
                while block in found or block == start or block in held:
                    if block not in found and block in held:
                        times, ids, url = self.views.getValue((block,))
                        found[block] = (list(times), list(ids), url)
                    block += step
        return found

    def _sales(self, blocks: Iterable[int]) -> dict[int, set[int]]:
        """Purchase times in the blocks given and the ones after them, by block."""
        wanted = {b + near for b in blocks for near in (0, 1)}
        return {b: set(self.purchases.getValue((b,))[0]) for (b,) in list(self.purchases.keys()) if b in wanted}

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new, sold, seen = defaultdict(list), defaultdict(set), [None, None]
        for r in rows:
            if r["log_id"] is None:
                sold[r["at"] // _GAP].add(r["at"])
            else:
                new[r["at"] // _GAP].append((r["at"], r["log_id"], r["url"] or ""))
            which = int(r["log_id"] is None)
            seen[which] = max(r["at"], seen[which] if seen[which] is not None else r["at"])
        # A purchase can cancel a visit that ended up to one gap, so at most one block, before it.
        touched = {b - near for b in sold for near in (0, 1)} | set(new)
        blocks = self._around(touched)
        sales = self._sales({*blocks, *new, *sold})
        before = abandoned(blocks, set().union(*sales.values()))
        for b, views in new.items():
            blocks[b] = merge_block(blocks.get(b), views)
            self.views.updateValue((b,), blocks[b])
        for b, times in sold.items():
            sales[b] = times | sales.get(b, set())
            self.purchases.updateValue((b,), (sorted(sales[b]),))
        after = abandoned(blocks, set().union(*sales.values()))
        for start in before.keys() - after.keys():
            yield _Change(key[0], start, None, None, None, *seen)
        for start, visit in after.items():
            if before.get(start) != visit:
                yield _Change(key[0], start, *visit, *seen)
        yield _Change(key[0], None, None, None, None, *seen)

    def close(self) -> None:
        pass


def _micros(ts: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))


def start_abandoned_visits(
    views: DataFrame, purchases: DataFrame, root: str, checkpoint: str, service: str = "shop", trigger: dict | None = None
) -> StreamingQuery:
    """Follows both streams and writes every change of an abandoned visit below ``root``.

    Neither stream has a watermark: rows are never too late.  The state needs the RocksDB
    store, which is set for the session.  Each batch has its own folder, so a batch that
    runs again after a failure replaces its own changes.
    """
    views.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    shop = traffic_views(views).where(F.col("service") == service).select("user_id", _micros("event_ts").alias("at"), "log_id", "url")
    sold = purchases.where("user_id is not null").select(
        "user_id", _micros("purchased_at").alias("at"), F.lit(None).cast("long").alias("log_id"), F.lit(None).cast("string").alias("url")
    )
    changes = shop.unionByName(sold).groupBy("user_id").transformWithState(VisitTracker(), CHANGE_SCHEMA, "Update", "None")
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch: stage_batch(df, root, batch))
    return (writer.trigger(**trigger) if trigger else writer).start()


def abandoned_visits(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """The visits reported so far: ``user_id, visit_start, visit_end, views, last_url``.

    A visit is reported once both streams have moved more than the gap past its last view,
    or once they have ``ended``.
    """
    changes = read_staged(spark, root, CHANGE_SCHEMA)
    last = changes.where("visit_start is not null").groupBy("user_id", "visit_start").agg(
        F.max_by(F.struct("visit_end", "views", "last_url"), "batch").alias("v")
    )
    open_visits = last.select("user_id", "visit_start", "v.*").where("views is not null")
    if not ended:
        seen = changes.agg(F.max("seen_view"), F.max("seen_purchase")).first()
        reached = min(seen) if None not in seen else -1 << 62
        open_visits = open_visits.where(F.col("visit_end") + _GAP < reached)
    time = lambda c: F.timestamp_add("MICROSECOND", F.col(c), F.lit(EPOCH).cast("timestamp_ntz")).alias(c)
    return open_visits.select("user_id", time("visit_start"), time("visit_end"), "views", "last_url")
