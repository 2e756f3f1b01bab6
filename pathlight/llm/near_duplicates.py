"""Group documents that are copies of each other, exactly or nearly.

Documents are weighted sets of five-word shingles.  Improved consistent weighted
sampling draws shingles so that two documents draw the same one with a probability
equal to their weighted Jaccard similarity.  Documents that agree on all draws of a
band meet in a bucket and are compared exactly.

A shingle weighs its number of occurrences times its inverse document frequency.
The frequency factor is 1 for all but shingles in over ``COMMON`` of the documents,
and never below ``LEAST_FACTOR``: a text that was copied very often makes its own
shingles common, and its copies must still find each other.

Copies with equal sets are one node from the start.  In each bucket the node with the
most company is compared with all others, which settles dense groups in a number of
comparisons that grows with their size, not its square.  Nodes of a bucket that are
then still in different groups are compared across them, unless rough outlines of
their sets, or how far each is from the centre, rule the link out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pathlight.llm.components import components
from pathlight.llm.text import read
from pathlight.session import StepTables, checkpoint

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Two documents with similarity 0.8 meet in some band with probability 0.9998.
BANDS, ROWS = 16, 4
#: Documents are counted by this many groups of shingles; rare shingles hardly add to a group's share.
FREQUENCY_GROUPS = 1 << 16
COMMON, LEAST_FACTOR = 0.05, 0.75

_P = 0x9E3779B97F4A7C15
_PIECE = 1 << 18
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


_UP, _DOWN = _powers(_P, _PIECE), _powers(pow(_P, -1, 1 << 64), _PIECE)
_PLACES = _powers(0xC2B2AE3D27D4EB4F, SHINGLE)


def _mix(codes: np.ndarray) -> np.ndarray:
    codes = codes ^ (codes >> np.uint64(31))
    codes *= np.uint64(_P)
    return codes ^ (codes >> np.uint64(29))


def word_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for every word, from sums over the whole text instead of word by word."""
    out = []
    while len(data):
        end = len(data)
        if end > _PIECE:  # cut after the last blank that fits, or after a word that is longer than a piece
            blanks = np.flatnonzero(_BLANK[data[:_PIECE]])
            end = int(blanks[-1]) + 1 if len(blanks) else next((i for i in range(_PIECE, len(data)) if _BLANK[data[i]]), len(data))
        piece, data = data[:end], data[end:]
        up, down = (_UP, _DOWN) if end <= _PIECE else (_powers(_P, end), _powers(pow(_P, -1, 1 << 64), end))
        edges = np.flatnonzero(np.diff(_BLANK[piece], prepend=True, append=True))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:end])])
        out.append(_mix((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs; a shorter text is one shingle."""
    words = word_codes(data)
    if not len(words):
        return words, np.zeros(0)
    width = min(SHINGLE, len(words))
    runs = sum((words[n : len(words) - width + 1 + n] * _PLACES[n] for n in range(1, width)), words[: len(words) - width + 1] * _PLACES[0])
    return np.unique(_mix(runs), return_counts=True)


class Sampler:
    """Draws ``BANDS * ROWS`` shingles of a weighted set consistently.

    The random numbers of a shingle come from tables, by other bits of its code for
    each draw.  Nearly all shingles weigh 1, where one number decides.
    """

    _SIZE = 1 << 16

    def __init__(self) -> None:
        rng = np.random.default_rng(5)
        self.rate = rng.gamma(2, 1, self._SIZE).astype(np.float32)
        self.shift = rng.random(self._SIZE, np.float32)
        self.cost = np.log(rng.gamma(2, 1, self._SIZE)).astype(np.float32)
        self.at_one = self.cost - self.rate * (1 - self.shift)
        self.turns = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at = ((codes[:, None] * self.turns) >> np.uint64(48)).astype(np.int64)
        costs = self.at_one[at]
        other = np.flatnonzero(weights != 1)
        steps = np.zeros_like(costs[other])
        if len(other):
            rate, shift = self.rate[at[other]], self.shift[at[other]]
            steps = np.floor(np.log(weights[other])[:, None] / rate + shift)
            costs[other] = self.cost[at[other]] - rate * (steps - shift + 1)
        drawn = costs.argmin(0)
        signs = codes[drawn] * self.turns
        if len(other):
            place = np.full(len(codes), -1)
            place[other] = np.arange(len(other))
            step = np.where(place[drawn] >= 0, steps[place[drawn], np.arange(len(drawn))], 0)
            signs += step.astype(np.int64).view(np.uint64)
        return _mix((_mix(signs).reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64))


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)


def _group(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(20)).astype(np.int64) % FREQUENCY_GROUPS


def frequency_factors(texts: DataFrame) -> np.ndarray:
    """A factor for each group of shingles, from counts over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FREQUENCY_GROUPS + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for data in _texts(batch):
                held[np.unique(_group(shingles(data)[0]))] += 1
                held[-1] += 1
        at = np.flatnonzero(held)
        yield pa.record_batch({"at": pa.array(at), "n": pa.array(held[at])})

    counts = checkpoint(texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")))
    total = (counts.where(F.col("at") == FREQUENCY_GROUPS).first() or {"n": 0})["n"]
    factors = np.ones(FREQUENCY_GROUPS, np.float32)
    for row in counts.where((F.col("n") > total * COMMON) & (F.col("at") < FREQUENCY_GROUPS)).collect():
        factors[row["at"]] = max(LEAST_FACTOR, np.log(total / row["n"]) / -np.log(COMMON))
    return factors


def _signatures(factors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            sets, bands = np.zeros((len(batch), 2), np.uint64), []
            for row, data in enumerate(_texts(batch)):
                codes, counts = shingles(data)
                if not len(codes):
                    bands.append(None)
                    continue
                sets[row] = (_mix(codes) * counts.view(np.uint64)).sum(), (_mix(codes * _PLACES[1]) * counts.view(np.uint64)).sum()
                bands.append(sampler.bands(codes, counts * factors[_group(codes)]).view(np.int64))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "f1": pa.array(sets[:, 0].view(np.int64)), "f2": pa.array(sets[:, 1].view(np.int64)),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            })

    return run


def _vectors(factors: np.ndarray):
    """Task that turns texts into the sorted codes of their shingles and, where any is not 1, weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, weights = [], []
            for data in _texts(batch):
                found, counts = shingles(data)
                codes.append(found.tobytes())
                w = (counts * factors[_group(found)]).astype(np.float32)
                weights.append(w.tobytes() if (w != 1).any() else None)
            yield pa.record_batch({"node": batch.column("node"), "codes": pa.array(codes, pa.binary()), "weights": pa.array(weights, pa.binary())})

    return run


@F.arrow_udf(DoubleType())
def weighted_jaccard(codes_a: pa.Array, weights_a: pa.Array, codes_b: pa.Array, weights_b: pa.Array) -> pa.Array:
    """Shared weight of two weighted sets over their joint weight."""
    out = []
    for ca, wa, cb, wb in zip(codes_a, weights_a, codes_b, weights_b, strict=True):
        a, b = (np.frombuffer(c.as_buffer(), np.uint64) for c in (ca, cb))
        va, vb = (np.frombuffer(w.as_buffer(), np.float32) if w.is_valid else np.ones(len(c), np.float32) for w, c in ((wa, a), (wb, b)))
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        shared = np.minimum(va, np.where(b[at] == a, vb[at], 0)).sum()
        out.append(float(shared / (va.sum() + vb.sum() - shared)))
    return pa.array(out, pa.float64())


def _compared(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) with their similarity, ``alike``."""
    side = lambda n: vectors.select(F.col("node").alias(n), F.col("codes").alias(f"codes_{n}"), F.col("weights").alias(f"weights_{n}"))
    alike = weighted_jaccard("codes_a", "weights_a", "codes_b", "weights_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", alike.alias("alike"))


#: Bits that outline a set: each tells whether its group has an odd number of shingles in the set.  Common
#: shingles, whose factor is below 1, have an outline of their own.
OUTLINE = 2048


def _outlines(factors: np.ndarray):
    """Task that gives the total weight and the outlines of each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, outlines = [], []
            for held, weights in zip(batch.column("codes"), batch.column("weights"), strict=True):
                codes = np.frombuffer(held.as_buffer(), np.uint64)
                totals.append(float(np.frombuffer(weights.as_buffer(), np.float32).sum()) if weights.is_valid else float(len(codes)))
                group, common = (codes >> np.uint64(11)).astype(np.int64) % OUTLINE, factors[_group(codes)] < 1
                odd = [np.bincount(group[part], minlength=OUTLINE) & 1 for part in (~common, common)]
                outlines.append(np.packbits(np.concatenate(odd).astype(bool)).view(np.int64))
            yield pa.record_batch({"node": batch.column("node"), "total": pa.array(totals), "outline": pa.array(outlines, pa.list_(pa.int64()))})

    return run


def _could_be_alike() -> Column:
    """False only if the outlines of a node and its counterpart prove that they are not similar enough.

    Every bit in which they differ stands for a shingle that only one of them has, with a weight of
    1 at least, or ``LEAST_FACTOR`` in the outline of common shingles.
    """
    differ = F.zip_with("outline", "its_outline", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    count = lambda start: F.aggregate(F.slice(differ, start, OUTLINE // 64), F.lit(0), lambda total, x: total + x)
    apart = count(1) + LEAST_FACTOR * count(OUTLINE // 64 + 1)
    return apart <= (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) * (F.col("total") + F.col("its_total")) + 1e-3


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row; a class's name is its least ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``.  Classes join all documents that a chain
    of pairs with weighted similarity 0.8 or more connects.  Texts without a word,
    null ones included, are alone in their class.  Rows without an id have none.
    """
    with StepTables(docs.sparkSession) as tables:
        texts = docs.select("doc_id", "text")
        factors = frequency_factors(texts)
        signed = tables.store(texts.mapInArrow(_signatures(factors), "doc_id long, f1 long, f2 long, bands array<long>"))
        same = ["f1", "f2"]
        nodes = tables.store(
            signed.where("bands is not null and doc_id is not null").groupBy(*same)
            .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
        )
        places = nodes.select("node", F.explode("bands").alias("bucket"))
        full = tables.store(places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
        members = tables.store(places.join(full, "bucket"))
        company = members.groupBy("node").agg(F.sum("size").alias("company"))
        members = tables.store(members.join(company, "node"))
        centres = tables.store(members.groupBy("bucket").agg(F.max_by("node", F.struct("company", -F.col("node"))).alias("centre")))

        # The wanted texts grow with the corpus, so they are never broadcast.
        wanted = members.select("node").distinct().hint("merge")
        vectors = tables.store(
            texts.withColumnRenamed("doc_id", "node").join(wanted, "node").mapInArrow(_vectors(factors), "node long, codes binary, weights binary")
            .dropDuplicates(["node"])
        )
        pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        centred = members.join(centres, "bucket").where("node != centre").select("bucket", "node", *pair("node", "centre"))
        around = tables.store(_compared(centred.select("a", "b").distinct(), vectors))
        similar = F.col("alike") >= MIN_SIMILARITY
        links = around.where(similar).select("a", "b")

        # What a bucket holds of different groups is compared across them; the centre has met everyone.
        groups = components(links)
        placed = tables.store(
            centred.join(around, ["a", "b"]).join(groups, "node", "left")
            .select("bucket", "node", "alike", F.coalesce("component", "node").alias("group"))
        )
        split = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("bucket")
        apart = placed.join(split, "bucket")
        apart = apart.join(vectors.mapInArrow(_outlines(factors), "node long, total double, outline array<long>"), "node")
        apart = tables.store(apart.join(nodes.select("node", "bands"), "node"))
        # The largest group of a bucket need not be compared with itself.
        main = apart.groupBy("bucket").agg(F.mode("group", True).alias("main"))
        others = apart.join(main, "bucket").where("group != main").drop("main")
        facing = apart.select("bucket", *[F.col(c).alias(f"its_{c}") for c in ("node", "group", "total", "outline", "alike", "bands")])
        # One minus the similarity is a distance: what is close is about as far from the centre.
        possible = F.abs(F.col("alike") - F.col("its_alike")) <= 1 - MIN_SIMILARITY + 1e-6
        # Nodes that share several buckets are looked at in one of them.
        possible &= F.array_min(F.array_intersect("bands", "its_bands")) == F.col("bucket")
        possible &= _could_be_alike()
        across = (
            others.join(facing, "bucket").where((F.col("group") != F.col("its_group")) & possible)
            .select(*pair("node", "its_node")).distinct()
        )
        more = tables.store(_compared(across, vectors).where(similar).select("a", "b"))
        groups = components(links.unionByName(more)) if not more.isEmpty() else groups
        return checkpoint(
            signed.join(nodes.select(*same, "node"), same, "left").join(groups, "node", "left")
            .select("doc_id", F.when(F.col("bands").isNull(), F.col("doc_id")).otherwise(F.coalesce("component", "node")).alias("class_id"))
        )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per class, the one with the least ``doc_id``; columns stay as they are.

    Rows that share an id count as one document.  Rows without an id all stay.
    """
    firsts = duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("__first")).distinct()
    named = docs.join(firsts, docs["doc_id"] == F.col("__first"), "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate classes of all ``documents``."""
    return duplicate_classes(read(spark, folder, "documents"))
