"""Find benchmark items that leaked into documents, also with a few words changed.

Windows of a document that are as long as a benchmark item get a 64-bit similarity
hash, and so do the items.  A fingerprint within ``RADIUS`` bits of an item's differs
by at most ``RADIUS // BLOCKS`` bits in one of its blocks, so looking up every block
with that many bits changed misses none.  What is found is then compared exactly:
shared weighted shingles over all of both.

Only windows that share a shingle with an item can be similar to it, so no others
are fingerprinted.  Items too short for a shingle are found word for word.

Documents never move: the items travel to the tasks, a bounded number per pass over
the documents.  Texts are worked through in overlapping pieces, so that memory does
not depend on their length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pathlight.llm.text import read
from pathlight.session import checkpoint

SHINGLE = 5
MIN_SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8
#: Items that are compared in one pass over the documents; larger benchmarks take several.
ITEMS_AT_ONCE = 20_000
#: Characters of a text that are searched together, and windows that are fingerprinted together.
PIECE = 1_000_000
WINDOWS_AT_ONCE = 10_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_POWERS = np.array([0x9E3779B97F4A7C15 ** n % 2**64 for n in range(1, SHINGLE + 1)], np.uint64)
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
_SPACE = re.compile(r"[ \t\n\r\v\f]")


def plain_words(text: str) -> list[bytes]:
    """Words without case and ASCII punctuation."""
    return text.lower().encode().translate(_LOWER, _PUNCTUATION).split()


def _shingles(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of all runs of ``SHINGLE`` words."""
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    codes = np.array([zlib.crc32(w) | zlib.crc32(w, 1) << 32 for w in words], np.uint64)
    runs = sum((codes[n : len(codes) - SHINGLE + 1 + n] * _POWERS[n] for n in range(1, SHINGLE)), codes[: len(codes) - SHINGLE + 1] * _POWERS[0])
    runs ^= runs >> np.uint64(31)
    runs *= _POWERS[0]
    return runs ^ (runs >> np.uint64(29))


def _fingerprints(shingles: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Similarity hashes of the shingles ``low`` to ``high`` (exclusive)."""
    votes = np.where(shingles[:, None] & _BIT, weights[:, None], -weights[:, None])
    total = np.vstack([np.zeros((1, 64)), np.cumsum(votes, 0)])
    return ((total[high] - total[low] > 1e-9) * _BIT).sum(1, dtype=np.uint64)


def similarity(a: np.ndarray, b: np.ndarray, weight) -> float:
    """Weight of the distinct shingles in both over that of those in either."""
    a, b = np.unique(a), np.unique(b)
    both = weight(np.intersect1d(a, b, assume_unique=True)).sum()
    return float(both / (weight(a).sum() + weight(b).sum() - both))


@dataclass
class Weights:
    """Weights of shingles; one that fewer than two benchmark items hold weighs 1."""

    common: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
        return np.where(self.common[at] == shingles, self.values[at], 1.0)


@dataclass
class Items:
    """Benchmark items, ready to be looked up in tasks."""

    ids: list[int]
    shingles: list[np.ndarray]
    sizes: np.ndarray  # in shingles
    known: np.ndarray  # all shingles, sorted
    owners: list[np.ndarray]  # items that hold each known shingle
    weight: Weights
    vocabulary: set[bytes]
    prints: np.ndarray
    near: np.ndarray  # block x value x item: does the item's block differ by few enough bits?
    short: dict[int, dict[tuple[bytes, ...], list[int]]]  # ids of items without a shingle, by length and words
    longest: int  # words


def prepare(rows: list[tuple[int, str]], weight: Weights | None = None) -> Items | None:
    """Indexes items for the search; None if there is no word to look for."""
    split = [(i, plain_words(text)) for i, text in rows if i is not None and text]
    split = [(i, words) for i, words in split if words]
    if not split:
        return None
    weight = weight or Weights()
    short: dict[int, dict[tuple[bytes, ...], list[int]]] = {}
    for i, words in split:
        if len(words) < SHINGLE:
            short.setdefault(len(words), {}).setdefault(tuple(words), []).append(i)
    long = [(i, words) for i, words in split if len(words) >= SHINGLE]
    shingles = [_shingles(words) for _, words in long]
    pairs = np.array(sorted({(int(s), i) for i, found in enumerate(shingles) for s in found}), np.uint64).reshape(-1, 2)
    known, first = np.unique(pairs[:, 0], return_index=True)
    prints = [_fingerprints(s, weight(s), np.array([0]), np.array([len(s)])) for s in shingles]
    prints = np.concatenate([np.zeros(0, np.uint64), *prints])
    parts = prints.view(np.uint8).reshape(-1, BLOCKS)
    differ = np.bitwise_count(np.arange(256, dtype=np.uint8)[None, :, None] ^ parts.T[:, None, :])
    return Items(
        ids=[i for i, _ in long], shingles=shingles, sizes=np.array([len(s) for s in shingles]), known=known,
        owners=np.split(pairs[:, 1].astype(np.int64), first[1:]), weight=weight, vocabulary={w for _, words in long for w in words},
        prints=prints, near=differ <= RADIUS // BLOCKS, short=short, longest=max(len(words) for _, words in split),
    )


def _pieces(text: str, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in pieces that share ``overlap`` words, each with the position of its first word."""
    first, words, start = 0, [], 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE)
        end = space.start() if space else len(text)
        words += plain_words(text[start:end])
        start = end
        if len(words) >= overlap or end == len(text):
            yield first, words
            first += max(0, len(words) - overlap)
            words = words[-overlap:]


def leaks_in(text: str, items: Items) -> list[tuple[int, float, int, int]]:
    """Items found in a text: item, similarity, first word and number of words of the best window."""
    best: dict[int, tuple[float, int, int]] = {}
    for offset, words in _pieces(text, items.longest):
        for item, (alike, start, size) in (*_similar(words, items), *_equal(words, items)):
            best[item] = max(best.get(item, (0.0, 0, 0)), (alike, -(offset + start), size))
    return [(item, alike, -start, size) for item, (alike, start, size) in sorted(best.items())]


def _equal(words: list[bytes], items: Items) -> Iterator[tuple[int, tuple[float, int, int]]]:
    """Where short items stand word for word."""
    for size, known in items.short.items():
        for start, run in enumerate(zip(*(words[n:] for n in range(size)), strict=False)):
            for item in known.get(run, ()):
                yield item, (1.0, start, size)


def _similar(words: list[bytes], items: Items) -> Iterator[tuple[int, tuple[float, int, int]]]:
    """The best window for each item of at least ``SHINGLE`` words."""
    if len(words) < SHINGLE or not items.ids:
        return
    vocabulary = items.vocabulary
    familiar = np.array([w in vocabulary for w in words])
    places = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(familiar, SHINGLE).all(1))
    if not len(places):
        return
    shingles = _shingles(words)
    at = np.minimum(np.searchsorted(items.known, shingles[places]), len(items.known) - 1)
    hit = items.known[at] == shingles[places]
    places, at = places[hit], at[hit]
    owners = np.array([len(items.owners[k]) for k in at], np.int64)
    held = np.concatenate([np.zeros(0, np.int64), *(items.owners[k] for k in at)])
    places, sizes = np.repeat(places, owners), np.minimum(items.sizes[held], len(shingles))
    best: dict[int, tuple[float, int, int]] = {}
    for size in np.unique(sizes).tolist():
        chosen = np.unique(held[sizes == size])
        # Windows that hold a known shingle start at most size - 1 shingles before it.
        edges = np.zeros(len(shingles) + 1, np.int64)
        around = np.unique(places[sizes == size])
        np.add.at(edges, np.maximum(0, around - size + 1), 1)
        np.add.at(edges, np.minimum(around, len(shingles) - size) + 1, -1)
        starts = np.flatnonzero(np.cumsum(edges[:-1]))
        for n in range(0, len(starts), WINDOWS_AT_ONCE):
            _compare(shingles, starts[n : n + WINDOWS_AT_ONCE], size, chosen, items, best)
    for which, (alike, start, size) in best.items():
        yield items.ids[which], (alike, -start, size)


def _compare(shingles: np.ndarray, low: np.ndarray, size: int, chosen: np.ndarray, items: Items, best: dict) -> None:
    """Adds to ``best`` what the windows of ``size`` shingles that start at ``low`` have in common with the chosen items."""
    used = np.unique((low[:, None] + np.arange(size)).ravel())
    inner = np.searchsorted(used, low)
    prints = _fingerprints(shingles[used], items.weight(shingles[used]), inner, inner + size)
    blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
    found = np.zeros((len(low), len(chosen)), bool)
    for n in range(BLOCKS):
        found |= items.near[n][:, chosen][blocks[:, n]]
    window, item = np.nonzero(found)
    distance = np.bitwise_count(prints[window] ^ items.prints[chosen[item]])
    for k in np.flatnonzero(distance <= RADIUS)[np.argsort(distance[distance <= RADIUS], kind="stable")]:
        start, which = int(low[window[k]]), int(chosen[item[k]])
        if best.get(which, (0.0,))[0] == 1.0:
            continue
        alike = similarity(shingles[start : start + size], items.shingles[which], items.weight)
        if alike >= MIN_SIMILARITY:
            best[which] = max(best.get(which, (0.0, 0, 0)), (alike, -start, size + SHINGLE - 1))


@F.arrow_udf(ArrayType(LongType()))
def _item_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(_shingles(plain_words(t.as_py() or ""))).view(np.int64) for t in texts], pa.list_(pa.int64()))


def shingle_weights(benchmark: DataFrame) -> Weights:
    """Weights from the whole benchmark.

    A shingle weighs less the more items hold it, so that phrases common to many
    questions do not decide.
    """
    held = benchmark.where("item_id is not null").select(F.explode(_item_shingles("text")).alias("shingle"))
    common = held.groupBy("shingle").count().where("count > 1").toPandas()
    order = np.argsort(common["shingle"].to_numpy(np.int64).view(np.uint64))
    return Weights(common["shingle"].to_numpy(np.int64).view(np.uint64)[order], 1 / (1 + np.log(common["count"].to_numpy(float)[order])))


_FOUND = "array<struct<item_id:bigint,similarity:double,first_word:bigint,n_words:bigint>>"


def _finder(items: Items):
    names = ("item_id", "similarity", "first_word", "n_words")
    kind = pa.list_(pa.struct([(n, pa.float64() if n == "similarity" else pa.int64()) for n in names]))

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, x, strict=True)) for x in leaks_in(t.as_py() or "", items)] for t in texts], kind)

    return find.asNondeterministic()


def _finders(benchmark: DataFrame) -> Iterator:
    """Functions that find the items of a text, each for another part of the benchmark."""
    passes = -(-benchmark.count() // ITEMS_AT_ONCE)
    weight = shingle_weights(benchmark)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1)))
    for n in range(passes):
        items = prepare([tuple(r) for r in benchmark.where(part == n).select("item_id", "text").collect()], weight)
        if items is not None:
            yield _finder(items)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All pairs of a document and an item of ``benchmark`` (``item_id, text``) in its ``text``.

    Returns ``doc_id, item_id, similarity, first_word, n_words``.  An item that stands in
    a text several times is given once, where it is most alike.  Items of fewer than five
    words are found word for word, so a single common word as an item is found in many
    documents.  Null and empty texts and items hold nothing, repeated rows are found
    each on their own, and an empty table gives no pair.  Other columns are not read.
    """
    found = [docs.where("false").select("doc_id", F.inline(F.array().cast(_FOUND)))]
    for find in _finders(benchmark):
        if len(found) > 1:
            found[-1] = checkpoint(found[-1])
        found.append(docs.select("doc_id", F.inline(find("text"))))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, unchanged, with all their columns."""
    for n, find in enumerate(_finders(benchmark)):
        docs = (docs if n == 0 else checkpoint(docs)).where(F.size(find("text")) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item in it: ``doc_id, item_id, similarity, first_word, n_words``."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
