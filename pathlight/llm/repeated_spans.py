"""Remove long byte strings that occur more than once in a corpus.

A suffix array would bring equal strings together by sorting every suffix.  The
same order can be reached by refining buckets: positions start in buckets of equal
short strings, and two positions stay together at twice the length if the bucket
identifiers found that much later agree too.  Identifiers here depend only on the
bytes, so each refinement reads the previous one's identifiers a few bytes further
on (``bucket_ids``) and needs no exchange.

Only a few positions then have to meet across the cluster:

1. Every window of the wanted length takes its lowest-ordered bucket of ``ANCHOR``
   bytes as anchor.  Equal windows have equal anchors, and neighbouring windows share
   theirs, so one row stands for a stretch of windows.
2. Stretches whose anchor occurs once are unique.  Stretches that are equal as a
   whole are repeated.
3. What is left shares an anchor but differs somewhere, which happens at the ends of
   repeated passages.  Such stretches are cut into short ones, which are judged in the
   same way by the bytes that all their windows have in common, and last of all into
   single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.text import read
from pathlight.session import StepTables, checkpoint

#: Bytes of text that are worked on at once, whatever the length of the documents.
BLOCK = 1 << 16
#: Windows in a stretch at each step of the comparison after the anchors.
STEPS = (16, 1)
#: Odd multipliers of the two independent identifiers that together tell strings apart.
_LANES = (
    (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)),
    (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)),
)
_POSITION = np.uint64((1 << 24) - 1)


def _refine(near: np.ndarray, later: np.ndarray, lane: int) -> np.ndarray:
    """Identifiers of longer strings from those of their beginnings and of what stands later in them."""
    first, second = _LANES[lane]
    ids = near * first
    ids += later * second
    ids ^= ids >> np.uint64(29)
    ids *= first
    ids ^= ids >> np.uint64(32)
    return ids


def _pair(ids: np.ndarray, size: int, length: int, lane: int) -> np.ndarray:
    """Identifiers at every position for ``length``, between ``size`` and twice that."""
    gap = length - size
    return _refine(ids[: len(ids) - gap], ids[gap:], lane) if gap else ids


def bucket_ids(ids: np.ndarray, length: int, lane: int, size: int = 1) -> tuple[np.ndarray, int]:
    """Identifiers of the longest power-of-two strings up to ``length`` bytes, and their size.

    Starts from the bytes themselves or from identifiers for a smaller ``size``.
    """
    ids = ids.astype(np.uint64, copy=False)
    while size < 8 and size * 2 <= length:  # up to eight bytes fit into an identifier as they are
        ids = ids[:-size] | (ids[size:] << np.uint64(8 * size))
        size *= 2
    while size * 2 <= length:
        ids = _refine(ids[:-size], ids[size:], lane)
        size *= 2
    return ids, size


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    gap = width - size
    return np.minimum(values[: len(values) - gap], values[gap:]) if gap else values


def _signed(ids: np.ndarray) -> pa.Array:
    return pa.array(ids.view(np.int64))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` integers from ``starts[i]`` on, for all i one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _rows(batch: pa.RecordBatch, owner: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per stretch with the key of the text that it is from."""
    owner = pa.array(owner)
    keys = {k: batch.column(k).take(owner) for k in ("k1", "k2")}
    return pa.record_batch({k: _signed(v) if v.dtype == np.uint64 else pa.array(v.astype(np.int64)) for k, v in columns.items()} | keys)


def _scopes(batch: pa.RecordBatch, owner: np.ndarray) -> np.ndarray:
    """What keeps the stretches of different scopes apart."""
    return batch.column("scope").to_numpy().view(np.uint64)[owner]


_KEYS = "k1 long, k2 long"
_STRETCH = f"c1 long, c2 long, s1 long, s2 long, low long, windows long, lead long, {_KEYS}"


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cuts a column of texts into blocks: bytes, window starts in them, row and offset in the row's text of each start."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        begin = ends[row]
        if ends[row + 1] - begin > BLOCK:
            for at in range(begin, ends[row + 1] - length + 1, BLOCK):
                starts = np.arange(min(BLOCK, ends[row + 1] - length + 1 - at))
                yield data[at : at + len(starts) + length - 1], starts, np.full(len(starts), row), starts + (at - begin)
            row += 1
            continue
        last = max(row + 1, int(np.searchsorted(ends, begin + BLOCK, "right")) - 1)
        windows = np.maximum(np.diff(ends[row : last + 1]) - (length - 1), 0)
        if windows.any():
            rows = np.repeat(np.arange(row, last), windows)
            offsets = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)
            yield data[begin : ends[last]], offsets + (ends[rows] - begin), rows, offsets
        row = last


def _anchored(length: int, anchor: int, only_anchors: bool):
    """Task that gives a row for each stretch of windows that share their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, rows, offsets in _pieces(batch.column("text"), length):
                ids, size = bucket_ids(data, anchor, 0)
                anchors = _pair(ids, size, anchor, 0)
                order = (anchors & ~_POSITION) | np.arange(len(anchors), dtype=np.uint64)
                at = (_least(order, length - anchor + 1)[starts] & _POSITION).astype(np.int64)
                first = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(rows, prepend=-1))
                chosen = anchors[at[first]] ^ _scopes(batch, rows[first])
                if only_anchors:
                    yield pa.record_batch({"c1": _signed(chosen)})
                    continue
                counts = np.diff(first, append=len(at))
                whole = []
                for lane, (ids, size) in enumerate((bucket_ids(ids, length, 0, size), bucket_ids(data, length, 1))):
                    low = starts[first]
                    high = low + counts - 1 + length - size
                    whole.append(_refine(_refine(ids[low], ids[(low + high) // 2], lane), ids[high], lane))
                yield _rows(
                    batch, rows[first], c1=chosen, c2=np.zeros(len(first)), s1=whole[0], s2=whole[1],
                    low=offsets[first], windows=counts, lead=at[first] - starts[first],
                )

    return run


def _shorter(length: int, step: int):
    """Task that cuts the stretches in ``parts`` at every ``step`` windows, counted from the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = batch.column("text").cast(pa.large_binary()), batch.column("parts")
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
            data = np.frombuffer(texts.buffers()[2], np.uint8)
            every = np.repeat(np.arange(len(batch)), np.diff(parts.offsets.to_numpy()))
            fields = [c.to_numpy() for c in parts.flatten().flatten()]
            taken = np.cumsum(fields[1] + length - 1) // BLOCK
            for block in np.unique(taken):
                owner, (low, windows, lead) = every[taken == block], (f[taken == block] for f in fields)
                sizes = windows + length - 1
                piece = data[_spread(ends[owner] + low, sizes)]
                base = np.cumsum(sizes) - sizes  # where each part begins in the piece
                # Windows are numbered by their distance from the anchor, which equal windows agree on.
                groups = lead // step - (lead - windows + 1) // step + 1
                part = np.repeat(np.arange(len(low)), groups)
                group = _spread((lead - windows + 1) // step, groups)
                near = np.maximum(group * step, (lead - windows + 1)[part])
                far = np.minimum(group * step + step - 1, lead[part])
                at = (base + lead)[part]  # the anchor
                columns: dict[str, np.ndarray] = {}
                for lane, (core, whole) in enumerate((("c1", "s1"), ("c2", "s2"))):
                    ids, size = bucket_ids(piece, length - step + 1, lane)
                    columns[core] = _refine(ids[at - group * step], ids[at - group * step - step + 1 + length - size], lane)
                    columns[whole] = _refine(ids[at - far], ids[at - near + length - size], lane)
                columns |= {"low": low[part] + lead[part] - far, "windows": far - near + 1, "lead": far}
                columns["c1"] ^= _scopes(batch, owner[part])
                yield _rows(batch, owner[part], **{c: columns[c] for c in ("c1", "c2", "s1", "s2", "low", "windows", "lead")})

    return run


def _cut(length: int):
    """Task that takes the repeated windows out of texts and describes what is left."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, out = batch.column("text").cast(pa.large_binary()), batch.column("spans"), []
            for row in range(len(batch)):
                data = np.frombuffer(texts[row].as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                low, count, _ = (c.to_numpy() for c in found[row].values.flatten())
                np.add.at(edges, low, 1)
                np.add.at(edges, low + count - 1 + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept = data[~gone].tobytes()
                out.append((batch.column("k1")[row].as_py(), batch.column("k2")[row].as_py(), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
            yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=["k1", "k2", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def content_key(text: Column) -> dict[str, Column]:
    """128 bits that stand for a text; copies share theirs, and so their spans."""
    digest = F.md5(text.cast("binary"))
    return {k: F.conv(F.substring(digest, at, 16), 16, -10).cast("long") for k, at in (("k1", 1), ("k2", 17))}


def _judge(stretches: DataFrame, tables: StepTables, elsewhere: bool) -> DataFrame:
    """Per text, ``spans``: stretches that occur again as a whole; ``parts``: those to be compared more closely.

    A stretch can hold repeated windows only if its common bytes, ``c1`` and ``c2``,
    occur again.  Of equal stretches one stands for all in the closer comparison.
    With ``elsewhere`` only what occurs in different texts counts as repeated.
    """
    core, whole = ["c1", "c2"], ["c1", "c2", "s1", "s2", "windows"]
    place = F.struct("k1", "k2", "low")
    text = F.struct("k1", "k2")
    times = F.when(F.min(text) != F.max(text), 2).otherwise(1) if elsewhere else F.count("*")
    kinds = tables.store(stretches.groupBy(*whole).agg(times.alias("times"), F.min(place).alias("sample")))
    # Stored, so that Spark can split the joins below where one string is very common.
    mixed = tables.store(kinds.groupBy(*core).count().where("count > 1").select(*core, F.lit(True).alias("mixed")))
    telling = tables.store(kinds.join(mixed, core, "left").where("times > 1 or mixed"))
    span = F.struct("low", "windows", "lead")
    return (
        stretches.join(telling, whole)
        .groupBy("k1", "k2")
        .agg(
            F.collect_set(F.when(F.col("times") > 1, span)).alias("spans"),
            F.collect_set(F.when(F.col("mixed") & ((F.col("times") == 1) | (place == F.col("sample"))), span)).alias("parts"),
        )
    )


def repeated_spans(
    texts: DataFrame, tables: StepTables, length: int = 400, anchor: int = 128, within: str | None = None
) -> DataFrame:
    """Texts that hold a repeated window, with the windows: ``k1, k2, text, spans``.

    ``texts`` holds ``k1, k2, text`` with one row per occurrence, so copies count.
    ``spans`` lists stretches of ``windows`` repeated windows from byte ``low`` on.
    With ``within``, an integer column of ``texts``, a window must occur in another
    text with the same value, and further copies of a text do not count.
    """
    texts = texts.select("k1", "k2", "text", (F.col(within) if within else F.lit(0)).cast("long").alias("scope"))
    shared = texts.mapInArrow(_anchored(length, anchor, True), "c1 long").groupBy("c1").count().where("count > 1").select("c1")
    stretches = texts.mapInArrow(_anchored(length, anchor, False), _STRETCH).join(tables.store(shared), "c1", "left_semi")
    judged = tables.store(_judge(tables.store(stretches), tables, within is not None))
    found = tables.store(texts.join(judged.select("k1", "k2", "parts"), ["k1", "k2"]).dropDuplicates(["k1", "k2"]))
    spans, parts = judged, found
    for step in STEPS:
        cut = parts.where("size(parts) > 0").select("k1", "k2", "text", "scope", "parts").mapInArrow(_shorter(length, step), _STRETCH)
        judged = tables.store(_judge(tables.store(cut), tables, within is not None))
        spans = spans.unionByName(judged)
        parts = found.drop("parts").join(judged.where("size(parts) > 0").select("k1", "k2", "parts"), ["k1", "k2"])
    per_text = spans.where("size(spans) > 0").groupBy("k1", "k2").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return found.drop("parts").join(per_text, ["k1", "k2"])


def remove_repeats(docs: DataFrame, length: int = 400, anchor: int = 128, keep_text: bool = False) -> DataFrame:
    """Documents without the bytes of strings that occur elsewhere too.

    A byte goes if a string of ``length`` bytes that covers it also starts at any
    other position of ``docs``, in the same document or another.  ``docs`` needs
    ``doc_id`` and ``text``.  Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256`` for every row, and what is left as ``kept_text`` on request.  A null text counts as empty.  Repeated rows
    are copies of each other and lose what is long enough.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumns(content_key(F.col("text")))
    with StepTables(docs.sparkSession) as tables:
        spans = repeated_spans(keyed.select("k1", "k2", "text"), tables, length, anchor)
        schema = f"{_KEYS}, n_removed long, n_spans long, kept_sha256 string, kept string"
        cut = checkpoint(spans.mapInArrow(_cut(length), schema).drop(*([] if keep_text else ["kept"])))
    whole = keyed.select(
        "doc_id", "k1", "k2", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"),
        *(["text"] if keep_text else []),
    )
    return whole.join(cut, ["k1", "k2"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "sha").alias("kept_sha256"), *([F.coalesce("kept", "text").alias("kept_text")] if keep_text else []),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` without strings of 400 bytes that occur more than once.

    ``kept_text`` is the text that is left.  Where a cut went through a character, the
    rest of it shows as a replacement character there, while ``kept_sha256`` is that of
    the exact bytes.
    """
    docs = read(spark, folder, "documents")
    return remove_repeats(docs, keep_text=True)
