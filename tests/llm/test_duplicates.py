"""Repeated strings, duplicate classes and the pipeline, against plain versions that compare everything."""

import collections
import hashlib
import random

import pytest

import corpus_pipeline
from pathlight.llm import components, near_duplicates, repeated_spans
from tests.llm.helpers import CLASHING, SCHEMA, documents, prose


def _cut_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[s : s + length] for d in data for s in range(len(d) - length + 1))
    for d in data:
        gone = {k for s in range(len(d) - length + 1) if seen[d[s : s + length]] > 1 for k in range(s, s + length)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        yield len(d), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")


@pytest.mark.parametrize(("length", "anchor"), [(40, 12), (61, 20)])
def test_repeats_go_byte_for_byte(spark, length, anchor):
    rng = random.Random(length)
    passages = ["".join(rng.choice(["a", "b", "the", "é", "zz", "\n"]) for _ in range(60)) for _ in range(6)]
    texts = [None, "", "x" * 300, "ab" * 90, "ß" * 40_000]
    texts += ["".join(rng.choice(passages)[: rng.randint(5, 80)] for _ in range(rng.randint(1, 9))) + str(rng.random()) for _ in range(80)]
    texts += texts[5:8]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)], k1=1, scope=2, **CLASHING)
    got = [tuple(r)[1:] for r in repeated_spans.remove_repeats(docs, length, anchor, keep_text=True).orderBy("doc_id").collect()]
    assert got == list(_cut_by_hand(texts, length))


def test_repeats_in_an_empty_table(spark):
    assert repeated_spans.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7)] + [(640, n) for n in range(600, 680) if n != 640]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {400: 400, 500: 400} | {n: 600 for n in range(600, 680)}


def _classes_by_hand(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().split()
        sets.append(collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else None)
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and (a & b).total() >= 0.8 * (a | b).total():
                group = [group[j] if g == group[i] else g for g in group]
    classes = collections.defaultdict(set)
    for (i, _), g in zip(rows, group, strict=True):
        classes[g].add(i)
    return {min(c): c for c in classes.values()}


def _found(df):
    classes = collections.defaultdict(set)
    for r in df.collect():
        classes[r["class_id"]].add(r["doc_id"])
    return classes


def test_classes_match_comparing_all_pairs(spark):
    rng, rows = random.Random(4), []
    for base in range(60):
        words = prose(base, rng.randint(3, 250)).split()
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03]) else "edited" for w in words]
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "")]
    docs = documents(spark, [(i, t, None, None) for i, t in rows], **CLASHING)
    assert _found(near_duplicates.duplicate_classes(docs)) == _classes_by_hand(rows)


def test_large_groups_of_copies_hold_together(spark):
    """Hundreds of copies with their own edits, which are like the original but not all like each other."""
    words, rng = prose(1, 300).split(), random.Random(8)
    rows = [(0, " ".join(words))]
    for i in range(1, 300):
        copy = list(words)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    rows += [(1000 + i, prose(i + 50, 100)) for i in range(50)]
    docs = documents(spark, [(i, t, None, None) for i, t in rows])
    got = _found(near_duplicates.duplicate_classes(docs))
    assert got[0] == set(range(300))
    assert len(got) == 51


def test_one_document_of_a_class_stays(spark):
    rows = [(3, prose(1, 50), "en", "a"), (2, prose(1, 50), "en", "b"), (2, prose(1, 50), "en", "b"), (None, "x", None, None), (9, None, None, None)]
    docs = documents(spark, rows, **CLASHING)
    kept = near_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["source"]) for r in kept.collect()) == [(0, None), (2, "b"), (9, None)]
    assert near_duplicates.drop_duplicates(docs.where("false")).count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns + (["copies"] if n == len(corpus_pipeline.STAGES) - 1 else [])
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
