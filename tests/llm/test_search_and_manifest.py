"""Quality scores, ranked search and the dataset manifest against plain versions of themselves."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathlight.llm import lexical_search, manifest, quality_score
from tests.llm.helpers import CLASHING, SCHEMA, documents, prose


def _tower(nodes):
    """Root over ``nodes``, and each one's siblings before and behind its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, places):
            path.append((nodes[p // 16 * 16 : p], nodes[p + 1 : p // 16 * 16 + 16]))
        places = [p // 16 for p in places]
        nodes = [_sha(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [7, 4096])
def test_manifest_equals_a_plain_one(spark, monkeypatch, stretch):
    monkeypatch.setattr(manifest, "STRETCH", stretch)
    sources = [None, "a", "b", "é", "z", *[f"s{i:02}" for i in range(20)]]
    rows = [(i, None if i % 50 == 9 else f"Text {i} é", "en", sources[i % 7 % 5] if i < 400 else sources[5 + i % 20]) for i in range(440)]
    rows += [(900, "", None, "only"), (901, "x" * 300_000, "en", "b"), (None, "No id", "en", "a"), (5, "Same id", "en", sources[0])]
    claimed = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    fields = F.col("doc_id"), F.col("source")
    got = manifest.audit(
        documents(spark, rows, digest="clash", **CLASHING), manifest.document_digest(*fields, F.col("text")), manifest.document_digest(*fields, claimed)
    ).collect()

    digest = lambda *fields: _sha("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    shelves = collections.defaultdict(list)
    for i, text, _, source in rows:
        shelves[source].append((i, digest(i, source, text), digest(i, source, text.upper() if text and i is not None and i % 3 == 0 else text)))
    shelves = sorted(shelves.items(), key=lambda s: (s[0] is not None, (s[0] or "").encode()))
    for _, shelf in shelves:
        shelf.sort(key=lambda d: (d[0] is not None, d[0] or 0, d[1]))
    towers = [_tower([leaf for _, leaf, _ in shelf]) for _, shelf in shelves]
    root, tops = _tower([subroot for subroot, _ in towers])
    expected = []
    for (_, shelf), (subroot, paths), top in zip(shelves, towers, tops):
        for (i, leaf, seen), path in zip(shelf, paths):
            for before, behind in path + top:
                seen = _sha([*before, seen, *behind])
            expected.append((i, leaf, subroot, root, _sha(n for a, b in path + top for n in a + b), seen, seen == root))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_stretches_fetch_the_fewest_nodes():
    # Leaves 0 to 15 give their own parent, of which only the sibling is missing.
    assert manifest.missing_nodes({0: 20}, {0: range(16)}, 1) == [(0, 1, 1)]
    assert manifest.missing_nodes({0: 20}, {0: range(20)}, 1) == []
    assert sorted(manifest.missing_nodes({3: 2}, {3: [1]}, 5)) == [(-1, 0, 0), (-1, 0, 1), (-1, 0, 2), (-1, 0, 4), (3, 0, 0)]


def test_empty_manifest(spark):
    digest = manifest.document_digest(F.col("text"))
    assert manifest.audit(spark.createDataFrame([], SCHEMA), digest, digest).count() == 0


def _plain_ranking(rows, items, wanted=10):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold)))
    docs = [(i, c) for i, c in ((r[0], terms(r[1])) for r in rows) if c]
    length = sum(c.total() for _, c in docs)
    holders = collections.Counter(t for _, c in docs for t in c)
    for item, text in items:
        scores = []
        for i, c in docs:
            damping = 10 + 90 * c.total() * len(docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                for t in terms(text) if t in c
            )
            if score:
                scores.append((-score, i is None, i))
        for place, (score, _, i) in enumerate(sorted(scores)[:wanted]):
            yield item, place + 1, i, -score


@pytest.mark.parametrize("entries", [300, 1 << 20])
def test_search_equals_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(lexical_search, "RANGE_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 40)
    rows = [(i, " ".join(prose(k % 60, 1) for k in range(i * 7, i * 7 + 5 + i % 50)), "en", "a") for i in range(300)]
    rows += [(1000 + i, "Copied Text, of many!", "en", "a") for i in range(30)]
    rows += [(2000, None, None, None), (2001, "", None, None), (2002, "-- !", None, None), (2003, f"{prose(3, 1)}É " * 40_000, None, None), (3, rows[3][1], "en", "a")]
    items = [(i, " ".join(prose(k, 1).upper() for k in range(i, i + 9))) for i in range(30)]
    items += [(50, "many COPIED texts of"), (51, None), (52, ""), (53, "unknownword"), (None, rows[7][1])]
    got = lexical_search.rank_documents(documents(spark, rows, **CLASHING), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _plain_ranking(rows, items)))


def test_search_in_empty_tables(spark):
    empty, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(empty, items).count() == 0
    assert lexical_search.rank_documents(documents(spark, [(1, "a b", "en", "a")]), items.where("false")).count() == 0


def test_long_texts_have_the_same_strings_in_blocks(monkeypatch):
    text = " ".join([prose(5, 300), "echo echo  echo\necho", prose(6, 300)])
    whole = quality_score.distinct_strings(text)
    monkeypatch.setattr(quality_score, "blocks", _short_blocks)
    assert np.array_equal(whole, quality_score.distinct_strings(text))


def _short_blocks(data):
    ends = [i + 1 for i, b in enumerate(data) if b == 32][::7] + [len(data)]
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def test_dual_coordinate_descent_meets_the_optimality_conditions():
    rng = np.random.default_rng(3)
    good = np.arange(60) % 2 == 0
    texts = [np.unique(np.concatenate([rng.integers(0, 40, 12), [50 + int(g ^ (rng.random() < 0.1))]])) for g in good]
    model = quality_score.fit_plane(texts, good, rounds=400)
    values = np.zeros((60, 60))
    for i, t in enumerate(texts):
        values[i, t] = model.ratio[t] / np.linalg.norm(model.ratio[t])
    sign = np.where(good, 1, -1)

    def loss(w, b):
        return (w @ w + b * b) / 2 + np.maximum(0, 1 - sign * (values @ w + b)).sum()

    best = loss(model.weight[:60], model.bias)
    for _ in range(200):
        assert best <= loss(model.weight[:60] + rng.normal(size=60) * 0.01, model.bias + rng.normal() * 0.01) + 1e-4


def test_quality_of_held_out_documents(spark, sf001):
    got = quality_score.document_scores(spark, sf001).toPandas()
    assert len(got) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert got["score"].between(0, 1).all()
    assert ((got["score"] >= 0.3) == (got["predicted"] == 1)).all()
    known = got.merge(spark.read.parquet(f"{sf001}/labels.parquet").toPandas(), on="doc_id")
    unseen = known[known["held_out"]]
    assert (unseen["predicted"] == unseen["quality"]).mean() > 0.97


def test_quality_of_odd_rows(spark):
    rows = [(i, prose(i, 40) if i % 2 else "@@ ## " * 9 + prose(i, 9), "en", "a") for i in range(20)]
    rows += [(30, None, None, None), (31, "", None, None), (3, prose(3, 40), "en", "a")]
    docs = documents(spark, rows, **CLASHING)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(30, 1), (None, 0), (5, None)], "doc_id long, quality int")
    model = quality_score.train(docs, labels)
    scores = {r["doc_id"]: r["p"] for r in docs.select("doc_id", quality_score.quality_score(F.col("text"), model).alias("p")).collect()}
    assert scores[30] == scores[31]
    assert min(scores[i] for i in range(1, 20, 2)) > max(scores[i] for i in range(0, 20, 2))
    assert quality_score.train(docs, labels.where("quality = 1")) is None
    assert {r[0] for r in docs.select(quality_score.quality_score(F.col("text"), None)).collect()} == {0.5}
