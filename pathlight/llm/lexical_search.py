"""Rank documents for queries by the terms they share, with a K2-treap per document range.

Documents are indexed in ranges.  The terms and documents of a range span a grid
that holds each term's impact on each document.  The K2-treap cuts this grid into
quarters again and again; every cell that is not empty knows which of its quarters
are not, and the greatest impact below it.

A query follows the rows of all its terms down the tree at once.  Its bound for a
stretch of documents is the weighted sum of what its cells still promise.  The best
stretches are opened first, and those that promise less than the best documents
found so far are never opened.  Each task keeps its best documents from range to
range, and Spark merges what the tasks found.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from pathlight.llm.text import blocks, lower_ascii, read
from pathlight.session import StepTables, checkpoint

#: A range is closed once it holds this many documents or entries of its grid.
RANGE_DOCUMENTS = 1 << 14
RANGE_ENTRIES = 1 << 20
#: Documents of a range are grouped by which of this many common terms they hold.
KIND_TERMS = 12
#: Terms of the queries that are sought in one pass over the index.
PASS_TERMS = 500_000
#: Stretches of documents that a query opens at a time.
OPEN_AT_ONCE = 1024

#: Bytes that no term holds: ASCII characters other than letters and digits.
_GAPS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Number of set bits of a four-bit mask.
_BITS_SET = np.array([bin(m).count("1") for m in range(16)], np.int64)


def term_counts(text: str) -> Counter[bytes]:
    """How often each term stands in a text."""
    counts: Counter[bytes] = Counter()
    for block in blocks(text.encode().translate(_FOLD)):
        counts.update(block.split())
    return counts


def distinct_terms(text: Column) -> Column:
    """The terms of a text, once each; an empty array for null."""
    terms = F.filter(F.split(lower_ascii(text), f"[{_GAPS}]+"), lambda t: t != "")
    return F.coalesce(F.array_distinct(terms), F.array().cast("array<string>"))


class _Range:
    """Documents gathered for one range, and their entries in the grid."""

    def __init__(self) -> None:
        self.terms: dict[bytes, int] = defaultdict(count().__next__)
        self.ids: list = []
        self.lengths: list[int] = []
        self.rows: list[int] = []
        self.times: list[int] = []
        self.sizes: list[int] = []

    def add(self, doc_id, text: str) -> None:
        counts = term_counts(text)
        if counts:
            self.ids.append(doc_id)
            self.lengths.append(counts.total())
            self.sizes.append(len(counts))
            self.rows += map(self.terms.__getitem__, counts)
            self.times += counts.values()

    def full(self) -> bool:
        return len(self.ids) >= RANGE_DOCUMENTS or len(self.rows) >= RANGE_ENTRIES

    def record(self, id_type: pa.DataType) -> pa.RecordBatch:
        """The range as one row.

        Neighbours in the grid should be alike, so that few quarters of a cell hold
        anything.  Documents go by the commonest terms they hold, then by length.
        Terms go by how common they are, to a power of two, then by their first document.
        """
        ids, lengths = pa.array(self.ids, id_type), np.array(self.lengths, np.int64)
        row, column = np.array(self.rows, np.int64), np.repeat(np.arange(len(ids)), self.sizes)
        holders = np.bincount(row, minlength=len(self.terms))
        by_id = np.empty(len(ids), np.int64)
        by_id[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        kind = np.zeros(len(ids), np.int64)
        for term in np.argsort(-holders, kind="stable")[:KIND_TERMS]:
            kind *= 2
            kind[column[row == term]] += 1
        documents = np.lexsort((by_id, lengths, kind))
        place = np.empty(len(ids), np.int64)
        place[documents] = np.arange(len(ids))
        column = place[column]
        start = np.full(len(holders), len(ids))
        np.minimum.at(start, row, column)
        common = np.lexsort((start, -np.ceil(np.log2(holders))))
        rank = np.empty(len(common), np.int64)
        rank[common] = np.arange(len(common))
        row = rank[row]
        order = np.lexsort((column, row))
        terms = pa.array(list(self.terms), pa.string()).take(pa.array(common))
        one = lambda values, kind: pa.array([values], kind)
        return pa.RecordBatch.from_arrays(
            [
                one(ids.take(pa.array(documents)), pa.list_(id_type)),
                one(lengths[documents], pa.list_(pa.int64())),
                one(terms, pa.list_(pa.string())),
                one(holders[common].astype(np.int32), pa.list_(pa.int32())),
                one(column[order].astype(np.uint16).tobytes(), pa.binary()),
                one(np.array(self.times, np.uint32)[order].tobytes(), pa.binary()),
            ],
            names=["doc_id", "length", "term", "holders", "entry_doc", "entry_times"],
        )


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of all ``docs`` (``doc_id, text``), one row per range of documents.

    A range holds documents that lie together in the table, so that no text is
    shuffled.  Documents without a term, null texts among them, are left out.
    Repeated rows are documents of their own.
    """
    schema = StructType([
        StructField("doc_id", ArrayType(docs.schema["doc_id"].dataType)), StructField("length", ArrayType(LongType())),
        StructField("term", ArrayType(StringType())), StructField("holders", ArrayType(IntegerType())),
        StructField("entry_doc", BinaryType()), StructField("entry_times", BinaryType()),
    ])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, id_type = _Range(), None
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                part.add(doc_id, text.as_py())
                if part.full():
                    yield part.record(id_type)
                    part = _Range()
        if part.ids:
            yield part.record(id_type)

    return docs.where("text is not null").select("doc_id", "text").mapInArrow(gather, schema)


@dataclass(frozen=True)
class Treap:
    """A K2-treap.  The last node stands for all empty cells.

    ``top`` is the greatest value in a cell, ``quarters`` a mask of its quarters that
    are not empty, and ``first`` the node of the first of these.  ``roots`` names the
    tree of each band of rows that is as high as the grid is wide.
    """

    levels: int
    top: np.ndarray
    quarters: np.ndarray
    first: np.ndarray
    roots: np.ndarray


def build_treap(row: np.ndarray, column: np.ndarray, value: np.ndarray, width: int) -> Treap:
    """The treap over the entries of a grid with ``width`` columns."""
    levels = max(int(width - 1).bit_length(), 1)
    code = (row >> levels) << (2 * levels)
    for bit in range(levels):
        code |= ((row >> bit & 1) << (2 * bit + 1)) | ((column >> bit & 1) << (2 * bit))
    order = np.argsort(code)
    code, top = code[order], value[order]
    tops, masks, firsts, below = [top], [np.zeros(len(top), np.int64)], [np.zeros(len(top), np.int64)], 0
    for _ in range(levels):
        parent = code >> 2
        start = np.flatnonzero(np.diff(parent, prepend=-1))
        masks.append(np.bitwise_or.reduceat(1 << (code & 3), start))
        firsts.append(start + below)
        below += len(code)
        top, code = np.maximum.reduceat(top, start), parent[start]
        tops.append(top)
    nodes = below + len(code)
    roots = np.full(int(row.max() >> levels) + 1, nodes)
    roots[code] = below + np.arange(len(code))
    joined = lambda parts: np.append(np.concatenate(parts), 0)
    return Treap(levels, joined(tops), joined(masks).astype(np.uint8), joined(firsts), roots)


def best_columns(
    treap: Treap, rows: np.ndarray, weights: np.ndarray, turn: np.ndarray, wanted: int, floor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` columns with the greatest weighted sums over ``rows``, and these sums.

    Equal sums go by the columns' ``turn``.  Sums below ``floor`` are left out.
    """
    level, start, node = np.array([treap.levels]), np.array([0]), treap.roots[rows >> treap.levels][None, :]
    bound = treap.top[node] @ weights
    columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = max(OPEN_AT_ONCE * 16 // max(len(rows), 16), 1)
    while len(bound):
        order = np.lexsort((start, -bound))
        chosen, rest = order[:width], order[width:]
        down, cell = level[chosen] - 1, node[chosen]
        quarters, first = treap.quarters[cell], treap.first[cell]
        lower_half = rows[None, :] >> down[:, None] & 1
        opened = []
        for right in (0, 1):
            quarter = 2 * lower_half + right
            child = first + _BITS_SET[quarters & ((1 << quarter) - 1)]
            opened.append(np.where(quarters >> quarter & 1, child, len(treap.top) - 1))
        child = np.concatenate(opened)
        promised = treap.top[child] @ weights
        begins = np.concatenate([start[chosen], start[chosen] + (1 << down)])
        down = np.concatenate([down, down])
        single = (down == 0) & (promised >= floor)
        if single.any():
            columns, sums = np.concatenate([columns, begins[single]]), np.concatenate([sums, promised[single]])
            best = np.lexsort((turn[columns], -sums))[:wanted]
            columns, sums = columns[best], sums[best]
            if len(sums) == wanted:
                floor = sums[-1]
        level, start = np.concatenate([level[rest], down]), np.concatenate([start[rest], begins])
        node, bound = np.concatenate([node[rest], child]), np.concatenate([bound[rest], promised])
        keep = (level > 0) & (bound >= floor)
        level, start, node, bound = level[keep], start[keep], node[keep], bound[keep]
    return columns, sums


def _impacts(column: np.ndarray, times: np.ndarray, lengths: list[int], documents: int, terms: int) -> np.ndarray:
    """What each entry adds to a score per unit of its term's weight."""
    damping = np.array([10 + 90 * n * documents // terms for n in lengths], np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * damping[column])


def _search(index: DataFrame, queries: list[Row], wanted: int, documents: int, terms: int) -> DataFrame:
    """The best documents of every task for each of ``queries``: ``query, doc_id, score``."""
    words = sorted({t["term"] for q in queries for t in q["terms"]})
    number = {w: i for i, w in enumerate(words)}
    sought = [
        (q["query"], np.array([number[t["term"]] for t in q["terms"]]), np.array([t["weight"] for t in q["terms"]], np.int64)) for q in queries
    ]
    id_type = index.schema["doc_id"].dataType.elementType
    schema = StructType([StructField("query", LongType()), StructField("doc_id", id_type), StructField("score", LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {}
        kind = None
        for batch in batches:
            kind = batch.column("doc_id").type.value_type
            for i in range(batch.num_rows):
                part = {name: batch.column(name)[i] for name in batch.schema.names}
                rows = pc.index_in(pa.array(words, pa.string()), part["term"].values.cast(pa.string())).fill_null(-1).to_numpy()
                column = np.frombuffer(part["entry_doc"].as_py(), np.uint16).astype(np.int64)
                times = np.frombuffer(part["entry_times"].as_py(), np.uint32).astype(np.int64)
                row = np.repeat(np.arange(len(part["holders"])), part["holders"].values.to_numpy())
                ids = part["doc_id"].values
                turn = np.empty(len(ids), np.int64)
                turn[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
                treap = build_treap(row, column, _impacts(column, times, part["length"].as_py(), documents, terms), len(ids))
                for query, its_words, weights in sought:
                    there = rows[its_words] >= 0
                    if there.any():
                        known = best.get(query, [])
                        floor = known[-1][0] if len(known) == wanted else 1
                        columns, sums = best_columns(treap, rows[its_words][there], weights[there], turn, wanted, floor)
                        if len(columns):
                            found = list(zip(sums.tolist(), ids.take(pa.array(columns)).to_pylist()))
                            best[query] = sorted(known + found, key=lambda f: (-f[0], f[1] is None, f[1]))[:wanted]
        if best:
            flat = [(q, doc_id, score) for q, found in best.items() for score, doc_id in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in flat], pa.int64()), pa.array([f[1] for f in flat], kind), pa.array([f[2] for f in flat], pa.int64())],
                names=["query", "doc_id", "score"],
            )

    return index.mapInArrow(find, schema)


def _passes(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries in groups of about ``PASS_TERMS`` terms, so that the driver never holds more."""
    group, terms = [], 0
    for query in queries.toLocalIterator():
        group.append(query)
        terms += len(query["terms"])
        if terms >= PASS_TERMS:
            yield group
            group, terms = [], 0
    if group:
        yield group


def rank_documents(docs: DataFrame, items: DataFrame, wanted: int = 10) -> DataFrame:
    """The ``wanted`` best documents for each of ``items`` (``item_id, text``): ``item_id, rank, doc_id, score``.

    A term's weight falls with the number of documents that hold it.  Its impact on a
    document grows with its occurrences there, ever more slowly, and shrinks with the
    document's length.  Only scores above 0 count; equal ones go by ``doc_id``, null
    last.  Items without a known term, null texts among them, give no rows.  An item
    that stands in the table twice is ranked twice.
    """
    spark = docs.sparkSession
    with StepTables(spark) as steps:
        index = steps.store(index_documents(docs))
        queries = steps.store(items.select(
            F.monotonically_increasing_id().alias("query"), "item_id", distinct_terms(F.col("text")).alias("terms")
        ))
        totals = index.agg(
            F.sum(F.size("doc_id")).alias("documents"), F.sum(F.aggregate("length", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms")
        ).first()
        documents, terms = totals["documents"] or 0, totals["terms"] or 0
        wordlist = queries.select("query", F.explode("terms").alias("term"))
        holders = (
            index.select(F.explode(F.arrays_zip("term", "holders")).alias("t")).select("t.*")
            .join(wordlist.select("term").distinct(), "term").groupBy("term").agg(F.sum("holders").alias("holders"))
        )
        weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("holders") + 1)))
        weighted = (
            wordlist.join(holders, "term").withColumn("weight", weight).where("weight > 0")
            .groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
        )
        found = [steps.store(_search(index, group, wanted, documents, terms)) for group in _passes(steps.store(weighted))]
        if not found:
            found = [_search(index.limit(0), [], wanted, documents, terms)]
        merged = found[0]
        for more in found[1:]:
            merged = merged.unionByName(more)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
        return checkpoint(ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``documents`` closest to each item of ``benchmark``."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
