"""Manifest of a dataset: Merkle trees whose root stands for every document, with proofs for many documents at once.

Each source is a tree over its documents, and one more tree over the sources' roots
gives the root of the dataset.  A document is proved by the siblings on its way up.

Proofs are made for whole stretches of documents together, as an octopus multiproof:
a stretch works out the least set of nodes that it cannot derive from its own
documents, and fetches those once.  Every node its documents share is derived once on
the spot, and each document's own proof is then read off these nodes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.text import held_out, lower_ascii, read
from pathlight.operators.ordered import position
from pathlight.session import StepTables, checkpoint

#: Children of a node.
FAN = 16
#: Documents of one stretch.
STRETCH = 4096
#: Number of the tree over the sources' roots; sources count from 0.
TOP = -1

Node = tuple[int, int, int]


def document_digest(*fields: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the fields, each as its length in bytes, a colon and its text; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for f in fields for t in [f.cast("string")]]
    return F.sha2(F.concat(*parts), 256)


def _digest(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all trees that still have several nodes; of ``tree, size, place, digest``."""
    run = F.array_sort(F.collect_list(F.struct("place", "digest")))
    return (
        nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("place"))
        .agg(F.sha2(F.array_join(F.transform(run, lambda n: n["digest"]), ""), 256).alias("digest"))
        .withColumn("size", F.ceil(F.col("size") / FAN))
    )


def _levels(steps: StepTables, leaves: DataFrame) -> list[DataFrame]:
    """All levels from ``leaves`` up to the roots, each stored."""
    levels = [leaves]
    while not (above := steps.store(_parents(levels[-1]))).isEmpty():
        levels.append(above)
    return levels


def _union(tables: list[DataFrame]) -> DataFrame:
    joined = tables[0]
    for table in tables[1:]:
        joined = joined.unionByName(table)
    return joined


def _run(place: int, size: int) -> range:
    """The places of all children of the same node."""
    first = place - place % FAN
    return range(first, min(first + FAN, size))


def missing_nodes(sizes: dict[int, int], places: dict[int, Iterable[int]], sources: int) -> list[Node]:
    """The fewest nodes (tree, level, place) from which, with the given leaves, the root follows.

    ``places`` holds the known leaves of each tree, ``sizes`` all leaves of that tree,
    and ``sources`` the number of trees.
    """
    missing = []

    def climb(tree: int, size: int, known: set[int]) -> None:
        level = 0
        while size > 1:
            runs = {p // FAN for p in known}
            missing.extend((tree, level, p) for r in runs for p in _run(r * FAN, size) if p not in known)
            known, size, level = runs, -(-size // FAN), level + 1

    for tree, leaves in places.items():
        climb(tree, sizes[tree], set(leaves))
    climb(TOP, sources, set(places))
    return missing


def derive_nodes(nodes: dict[Node, str], sizes: dict[int, int], places: dict[int, Iterable[int]], sources: int) -> str:
    """Adds all nodes above the given leaves to ``nodes``, which holds them and what they miss; gives the root."""

    def climb(tree: int, size: int, known: set[int]) -> str:
        level = 0
        while size > 1:
            known = {p // FAN for p in known}
            for r in known:
                nodes[tree, level + 1, r] = _digest(nodes[tree, level, p] for p in _run(r * FAN, size))
            size, level = -(-size // FAN), level + 1
        return nodes[tree, level, 0]

    for tree, leaves in places.items():
        nodes[TOP, 0, tree] = climb(tree, sizes[tree], set(leaves))
    return climb(TOP, sources, set(places))


def proof(nodes: dict[Node, str], tree: int, place: int, size: int, sources: int) -> Iterator[tuple[list[str], list[str]]]:
    """The siblings before and behind a leaf's way to the root, level by level."""
    for of, at, wide in ((tree, place, size), (TOP, tree, sources)):
        level = 0
        while wide > 1:
            run = _run(at, wide)
            yield [nodes[of, level, p] for p in run if p < at], [nodes[of, level, p] for p in run if p > at]
            at, wide, level = at // FAN, -(-wide // FAN), level + 1


def fold(leaf: str, siblings: Iterable[tuple[list[str], list[str]]]) -> str:
    """The root that follows from a leaf and its proof."""
    for before, behind in siblings:
        leaf = _digest([*before, leaf, *behind])
    return leaf


def _missing(leaves: Column, sources: int) -> Column:
    """The nodes that a stretch of leaves must fetch."""
    coordinates = ("tree", "level", "place")

    @F.arrow_udf("array<struct<tree: long, level: long, place: long>>")
    def run(stretches: pa.Array) -> pa.Array:
        found = []
        for stretch in stretches.to_pylist():
            sizes, places = {n["tree"]: n["size"] for n in stretch}, defaultdict(list)
            for n in stretch:
                places[n["tree"]].append(n["place"])
            found.append([dict(zip(coordinates, n)) for n in missing_nodes(sizes, places, sources)])
        return pa.array(found, pa.list_(pa.struct([(c, pa.int64()) for c in coordinates])))

    return run(leaves)


def _prove(leaves: pa.Table, fetched: pa.Table, sources: int) -> pa.Table:
    """Folds what a stretch's documents claim to be into roots."""
    rows = leaves.select(["tree", "size", "place", "digest", "claimed"]).to_pylist()
    nodes = {(n["tree"], n["level"], n["place"]): n["digest"] for n in fetched.to_pylist()}
    sizes, places = {r["tree"]: r["size"] for r in rows}, defaultdict(list)
    for r in rows:
        places[r["tree"]].append(r["place"])
        nodes[r["tree"], 0, r["place"]] = r["digest"]
    root = derive_nodes(nodes, sizes, places, sources)
    proofs, folded = [], []
    for r in rows:
        siblings = list(proof(nodes, r["tree"], r["place"], r["size"], sources))
        proofs.append(_digest(n for before, behind in siblings for n in (*before, *behind)))
        folded.append(fold(r["claimed"], siblings))
    columns = {
        "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": [nodes[TOP, 0, r["tree"]] for r in rows],
        "root": [root] * len(rows), "proof_sha256": proofs, "folded_root": folded,
    }
    return pa.table(columns)


def audit(docs: DataFrame, digest: Column, claimed: Column) -> DataFrame:
    """Proves every row of ``docs`` (``doc_id``, ``source``) against the root of them all.

    ``digest`` is a row's digest in the manifest and ``claimed`` that of the copy to be
    checked.  Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``.  ``subroot`` is the root of the source, ``proof_sha256`` the digest of
    all siblings from the leaf up to the root, and ``folded_root`` what they make of the
    claimed digest; the copy is ``verified`` if that is the root.

    Sources go by UTF-8 bytes and their documents by ``doc_id``, null first in both; rows
    with the same id go by digest.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    columns = docs.select("doc_id", "source", digest.alias("digest"), claimed.alias("claimed"))
    # A flag that puts nulls first, as positions put them last.
    keyed = columns.withColumns({"named": F.col("source").isNotNull(), "numbered": F.col("doc_id").isNotNull()})
    placed = position(keyed, [], [("named", False), ("source", False), ("numbered", False), ("doc_id", False)], "digest", "number")
    with StepTables(spark) as steps:
        placed = steps.store(placed)
        trees = placed.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size"))
        trees = steps.store(position(trees, [], [], "first", "tree").withColumnRenamed("source", "of"))
        leaves = steps.store(
            placed.join(trees, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "tree", "size", (F.col("number") - F.col("first")).alias("place"), "digest", "claimed",
                    F.floor(F.col("number") / STRETCH).alias("stretch"))
        )
        sources = trees.count()
        shape = ["tree", "size", "place", "digest"]
        levels = _levels(steps, leaves.select(shape))
        roots = _union([level.where("size = 1") for level in levels])
        tops = _levels(steps, roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(sources).cast("long").alias("size"), F.col("tree").alias("place"), "digest"))
        nodes = _union([t.select("tree", F.lit(n).cast("long").alias("level"), "place", "digest") for tower in (levels, tops) for n, t in enumerate(tower)])
        wanted = (
            leaves.groupBy("stretch").agg(F.collect_list(F.struct("tree", "size", "place")).alias("leaves"))
            .select("stretch", F.explode(_missing(F.col("leaves"), sources)).alias("node")).select("stretch", "node.*")
        )
        fetched = steps.store(wanted.join(nodes, ["tree", "level", "place"])).groupBy("stretch")
        result = "doc_id {}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
        proved = leaves.groupBy("stretch").cogroup(fetched).applyInArrow(
            lambda documents, others: _prove(documents, others, sources), result.format(docs.schema["doc_id"].dataType.simpleString())
        )
        return checkpoint(proved.withColumn("verified", F.col("folded_root") == F.col("root")))


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checks a copy of ``documents`` in which a fifth of the texts lost their capital letters."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(held_out(F.col("doc_id")), lower_ascii(F.col("text"))).otherwise(F.col("text"))
    return audit(read(spark, folder, "documents"), document_digest(*fields, F.col("text")), document_digest(*fields, changed))
