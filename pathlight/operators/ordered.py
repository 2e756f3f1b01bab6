"""Ordered scans that stay parallel when one key holds a large share of the rows.

A plain window partitioned by a key puts every row of that key into one
task.  With a crawler or a popular category holding a third of a table, that
single task becomes the whole job.  The operators here split each key into
*blocks* that follow the sort order (time buckets, or ranges of the sorted
table), scan every block in its own window partition,
summarise each block in a small table, prefix-scan the summaries and join the
carried values back.  Results are exact; only the degree of parallelism
changes.  The block summary and the rows are read separately, so callers with a
costly input should checkpoint it first.  Reports that need no single rows use
:func:`pathlight.operators.sessions.device_session_summary` instead, which reads once.

All keys given to these operators must be non-NULL unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlight.functions.weblog import epoch_seconds, seconds_between
from pathlight.session import checkpoint

DEFAULT_BLOCK_S = 900


def _block(ts: str, block_s: int) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(block_s)).cast("long")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    max_gap_s: int = 1800,
    block_s: int = DEFAULT_BLOCK_S,
    gap_col: str | None = "gap_s",
    session_col: str = "session_number",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based session number (and the gap to the previous row) within ``keys`` by ``ts``.

    A new session starts at a time that comes more than ``max_gap_s`` after
    the preceding distinct time, so a gap of exactly ``max_gap_s`` stays in
    the session and tied rows always share one.  ``ts`` must be non-NULL.

    Time blocks are at most ``max_gap_s`` wide, so no session can start
    inside a block except at its first row.  Session numbers therefore come
    from a per-block min/max aggregate (combined map-side), a window over
    the small block table and a join back; no window runs over the rows of a
    whole key.  ``gap_col`` (whole seconds since the previous row, 0 for the
    first row and for tied times; ``None`` to skip it) needs one window per
    block, ordered by ``ts`` and then ``tiebreak``.
    """
    if block_s > max_gap_s:
        raise ValueError("block_s must not exceed max_gap_s")
    keys = list(keys)
    blk = "_blk"
    d = df.withColumn(blk, _block(ts, block_s)).repartition(*keys, blk)
    blocks = d.groupBy(*keys, blk).agg(F.min(ts).alias("_bmin"), F.max(ts).alias("_bmax"))
    wk = Window.partitionBy(*keys).orderBy(blk)
    first_gap = seconds_between(F.lag("_bmax").over(wk), F.col("_bmin"))
    blocks = blocks.withColumn("_first_gap", first_gap).withColumn(
        session_col,
        F.sum(F.coalesce((F.col("_first_gap") > max_gap_s).cast("long"), F.lit(0).cast("long"))).over(
            wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).select(*keys, blk, "_first_gap", session_col)
    out = d.join(blocks, on=[*keys, blk], how="inner")
    if gap_col is not None:
        wb = Window.partitionBy(*keys, blk).orderBy(ts, *tiebreak)
        gap_in = seconds_between(F.lag(ts).over(wb), F.col(ts))
        out = out.withColumn(gap_col, F.coalesce(gap_in, F.col("_first_gap"), F.lit(0)).cast("long"))
    return out.drop(blk, "_first_gap")


def running(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    order: Sequence[Column | str],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    block_s: int = DEFAULT_BLOCK_S,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` within ``keys`` in ``order``.

    ``order`` must start with the timestamp column ``ts`` so that time blocks
    are contiguous in the order.  With ``inclusive=False`` the current row is
    left out, which turns ``max`` of a struct of the order columns into the
    previous row.  Rows before the first contribution get NULL for ``max`` and
    0 for ``sum``.
    """
    keys = list(keys)
    agg = {"sum": F.sum, "max": F.max}[how]
    blk = "_blk"
    d = df.withColumn(blk, _block(ts, block_s)).withColumn("_val", value)
    upper = Window.currentRow if inclusive else -1
    wb = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    d = d.withColumn("_in", agg("_val").over(wb))
    blocks = d.groupBy(*keys, blk).agg(agg("_val").alias("_btot"))
    wk = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", agg("_btot").over(wk)).select(*keys, blk, "_before")
    joined = d.join(blocks, on=[*keys, blk], how="inner")
    if how == "sum":
        combined = F.coalesce("_in", F.lit(0)) + F.coalesce("_before", F.lit(0))
    else:
        combined = F.greatest("_in", "_before")
    return joined.withColumn(out, combined).drop(blk, "_val", "_in", "_before")


def position(df: DataFrame, group: Sequence[str], sort: Sequence[tuple[str, bool]], tiebreak: str, out: str = "rank") -> DataFrame:
    """0-based position of each row within ``group``.

    Rows are ordered by ``sort`` (pairs of column and *descending* flag, NULLs last)
    and then by ``tiebreak`` ascending.  The whole table is range-partitioned in that
    order and stored with its partition numbers.  Each partition numbers its own rows,
    and the counts of the partitions before it, a few per group, are added.  A popular
    group is thus spread over as many tasks as its rows need.
    """
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in (*sort, (tiebreak, False))]
    placed = checkpoint(df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in group], *order).withColumn("_part", F.spark_partition_id()))
    counts = placed.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.struct(*group, "_part").alias("_key"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(*group, "_part").orderBy(*order)
    numbered = placed.withColumn("_row", F.row_number().over(within) - 1)
    joined = numbered.join(offsets, F.struct(*group, "_part").eqNullSafe(F.col("_key")))
    return joined.withColumn(out, (F.col("_before") + F.col("_row")).cast("long")).drop("_part", "_key", "_before", "_row")
