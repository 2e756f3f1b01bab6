"""Mix sources to target weights by weighted fair queueing.

Every document waits in its source's queue, in a shuffled but repeatable order.
Its virtual finish time is the number of words the source has sent once the
document is through, divided by the source's target.  All queues therefore reach
time 1 when they reach their targets.  Documents leave in the order of their
finish times until the word budget is spent; a source whose target exceeds its
size queues again for another pass.

Running totals never need one task for a whole source: the order is cut into
fixed slices of the hash range, slice totals give each slice its start, and only
the rows of one slice are summed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.llm.repeated_spans import content_key
from pathlight.llm.text import read, word_count
from pathlight.session import checkpoint

#: The shuffled order of a source is cut into 2**SLICE_BITS slices.
SLICE_BITS = 12
#: Cells into which a stretch of virtual time is cut when looking for the moment the budget is spent.
TIME_CELLS = 4096
#: Documents of a cell that are ordered one by one; a cell with more is cut again.
CELL_DOCUMENTS = 50_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_passes: int = 2
) -> DataFrame:
    """Word targets per source: ``source, source_size, target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``max_passes`` times its
    source; what is cut off goes to the others by weight.  That fill level is the
    first one in the order of cap per weight that leaves every later source
    below its cap.  One row per source is ordered in one task.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    caps = (
        per_source.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_passes))
        .withColumn("level", F.col("cap") / F.col("weight"))
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    filled = caps.withColumn("fill", left / F.sum("weight").over(onward))
    fill = F.min(F.when(F.col("fill") <= F.col("level"), F.struct("level", "fill"))).over(everything)["fill"]
    target = F.least(F.col("cap"), F.coalesce(fill * F.col("weight"), F.col("cap")))
    return filled.withColumn("target", target).select("source", "source_size", "target")


def _row_key() -> dict[str, Column]:
    """What tells a row from others: its id, source and text.  Rows that agree in all three share their fate."""
    return content_key(F.to_json(F.struct("doc_id", "source", F.md5(F.col("text").cast("binary")).alias("text"))))


def _queue(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``sent``: the source's words up to and with this document in shuffled order."""
    rows = sizes.withColumn("slice", F.shiftright("k1", 64 - SLICE_BITS))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
        .select(F.col("source").alias("s"), F.col("slice").alias("c"), "start", "source_size", "target")
    )
    within = Window.partitionBy("source", "slice").orderBy("k1", "k2").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("inner", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("c")))
        .withColumn("sent", F.col("start") + F.col("inner"))
        .drop("s", "c", "start", "inner", "slice")
    )


def _finish(turns: Column | int) -> Column:
    """Virtual finish time, bent so that it stays below 2 however late a document is."""
    time = (F.col("source_size") * turns + F.col("sent")) / F.col("target")
    return F.when(time <= 1, time).otherwise(2 - 1 / time)


def _edge(entries: DataFrame, budget: float) -> tuple[float, int] | None:
    """Time and key of the first entry with which the words sent exceed ``budget``; None if they never do.

    Cells of time are counted, and the cell in which the budget is spent is cut again
    until it holds few entries, so none of many documents are ever ordered in one task.
    """
    low, high, spent = 0.0, 2.0, 0
    while True:
        here = entries.where((F.col("time") >= low) & (F.col("time") <= high))
        cell = F.least(F.floor((F.col("time") - low) / (high - low) * TIME_CELLS), F.lit(TIME_CELLS - 1))
        cells = here.groupBy(cell.alias("cell")).agg(
            F.sum("size").alias("words"), F.count("*").alias("n"), F.min("time").alias("low"), F.max("time").alias("high")
        )
        for c in cells.orderBy("cell").collect():
            if spent + c["words"] > budget:
                break
            spent += c["words"]
        else:
            return None
        low, high = c["low"], c["high"]
        if c["n"] <= CELL_DOCUMENTS or low == high:
            break
    one_by_one = Window.orderBy("time", "k1").rowsBetween(Window.unboundedPreceding, 0)
    last = entries.where((F.col("time") >= low) & (F.col("time") <= high)).withColumn("total", F.sum("size").over(one_by_one) + F.lit(spent))
    first_out = last.where(F.col("total") > budget).orderBy("time", "k1").first()
    return first_out["time"], first_out["k1"]


def _mix(docs: DataFrame, weights: Sequence[float], share: float, max_passes: int) -> DataFrame:
    """``mix_sources`` with the rows' keys."""
    sizes = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *[c.alias(k) for k, c in _row_key().items()]))
    queue = checkpoint(_queue(sizes, source_targets(sizes, weights, share, max_passes)))
    budget = float(sizes.agg(F.sum("size")).first()[0] or 0) * share
    entries = queue.where("size > 0").withColumn("time", F.explode(F.array(*[_finish(n) for n in range(max_passes)]))).select("time", "k1", "size")
    edge = _edge(entries, budget)
    copies = F.lit(max_passes)
    if edge is not None:
        last = F.struct(F.lit(edge[0]).alias("time"), F.lit(edge[1]).alias("k1"))
        copies = sum((F.struct(_finish(n).alias("time"), F.col("k1").alias("k1")) < last).cast("int") for n in range(max_passes))
    return queue.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_passes: int = 2
) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per input
    row: ``doc_id, size, source_size, target, taken``, where ``taken`` is a multiple
    of ``size`` up to ``max_passes``.  A null text and a text of blanks have size 0
    and add nothing; null sources form one source, and ids may be null or repeated.
    The order depends only on the rows, so reruns agree.  An empty table gives no rows.
    """
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return _mix(docs, weights, share, max_passes).select("doc_id", "size", "source_size", "target", taken)


def mixed_rows(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with ``copies``: how many times.

    Rows find their copies by their content, so ids may be null or repeated.
    """
    used = _mix(docs, weights, share, max_passes).where("copies > 0").select(
        F.col("k1").alias("__k1"), F.col("k2").alias("__k2"), F.col("copies").alias("__copies")
    ).distinct()
    key = _row_key()
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "copies"]
    return docs.join(used, (key["k1"] == F.col("__k1")) & (key["k2"] == F.col("__k2"))).select(*kept, F.col("__copies").alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all of ``documents``."""
    return mix_sources(read(spark, folder, "documents"))
