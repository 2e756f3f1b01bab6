"""Score how likely a document is a good one, with naive Bayes features in a support vector machine.

A document is the set of its strings of one to four bytes.  Before the strings are
taken, a word that repeats the word before it becomes a mark, so that stuttering
text has strings of its own.  Each string weighs the logarithm of how much more
common it is in good than in bad documents, and a document's weights have length 1.
Dual coordinate descent fits a linear hinge-loss model on them.

Margins become probabilities through a logistic curve.  It is fitted on margins of
documents that the model behind them has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.text import blocks, held_out, read

#: Labelled documents of each kind in the training sample.
SAMPLE_DOCUMENTS = 1500
#: Strings of up to four bytes are told apart by this many bits.
BITS = 18
LONGEST = 4
#: Score from which a document counts as good.
GOOD_FROM = 0.3
#: Parts of the training sample that take turns in fitting the logistic curve.
FOLDS = 3

_REPEATED = b"\x01"


@dataclass(frozen=True)
class QualityModel:
    """``ratio`` weighs a string, ``weight`` is the fitted plane; ``slope`` and ``shift`` turn margins into log-odds."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, strings: np.ndarray) -> float:
        values = self.ratio[strings]
        length = float(np.sqrt(values @ values)) or 1.0
        return float(self.weight[strings] @ values) / length + self.bias

    def score(self, strings: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(strings) + self.shift, -700, 700))))


def _codes(data: bytes) -> np.ndarray:
    """A code for every string of ``data``, repeats included."""
    single = np.frombuffer(data, np.uint8).astype(np.uint32)
    found, longer = [single], single
    for n in range(1, LONGEST):
        longer = longer[:-1] * np.uint32(257) + single[n:]
        found.append((longer * np.uint32(2654435761)) >> np.uint32(32 - BITS))
    return np.concatenate(found)


def distinct_strings(text: str | None) -> np.ndarray:
    """Codes of the strings in a text, each once and in order.

    The text is read in blocks, so that a very long one needs no more memory than its
    own bytes.
    """
    seen = np.zeros(1 << BITS, bool)
    before, tail = b"", b" "
    for block in blocks((text or "").encode()):
        words = block.split()
        marked = b" ".join(_REPEATED if word == last else word for last, word in zip([before, *words], words))
        if words:
            before = words[-1]
            marked = tail + marked + b" "
            for start in range(0, len(marked), 1 << 20):
                seen[_codes(marked[start : start + (1 << 20) + LONGEST - 1])] = True
            tail = marked[1 - LONGEST :]
    return np.flatnonzero(seen)


def fit_plane(documents: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 10) -> QualityModel:
    """Log-count ratios of the strings, then dual coordinate descent, one document at a time."""
    sign = np.where(good, 1.0, -1.0)
    counts = np.ones((2, 1 << BITS))
    for strings, kind in zip(documents, good, strict=True):
        counts[int(kind), strings] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[strings] / (np.linalg.norm(ratio[strings]) or 1.0) for strings in documents]
    square = np.array([v @ v + 1 for v in values])
    weight, bias, pull = np.zeros(1 << BITS), 0.0, np.zeros(len(documents))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(documents)):
            strings, value = documents[i], values[i]
            slack = sign[i] * (weight[strings] @ value + bias) - 1
            now = min(max(pull[i] - slack / square[i], 0.0), cost)
            step = (now - pull[i]) * sign[i]
            if step:
                weight[strings] += step * value
                bias += step
                pull[i] = now
    return QualityModel(ratio, weight, float(bias))


def fit_curve(margins: np.ndarray, good: np.ndarray, share_good: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton's method.

    Documents weigh so that good ones make up ``share_good`` of all.
    """
    importance = np.where(good, share_good / good.mean(), (1 - share_good) / (1 - good.mean())) / len(good)
    x = np.column_stack([margins, np.ones(len(margins))])
    line, ridge = np.array([1.0, 0.0]), 1e-6 * np.eye(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        slope = x.T @ (importance * (chance - good)) + ridge @ line
        curve = (x * (importance * chance * (1 - chance))[:, None]).T @ x + ridge
        line = line - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(line[0]), float(line[1])


def fit(documents: list[np.ndarray], good: np.ndarray, share_good: float) -> QualityModel:
    """The plane over all documents, and the curve over margins of planes fitted without them."""
    part = np.arange(len(documents)) % FOLDS
    margins = np.zeros(len(documents))
    for fold in range(FOLDS):
        rest = np.flatnonzero(part != fold)
        plane = fit_plane([documents[i] for i in rest], good[rest])
        for i in np.flatnonzero(part == fold):
            margins[i] = plane.margin(documents[i])
    plane = fit_plane(documents, good)
    return QualityModel(plane.ratio, plane.weight, plane.bias, *fit_curve(margins, good, share_good))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fits a model on up to ``SAMPLE_DOCUMENTS`` good and as many bad documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null in
    either are left out, and so are null texts.  A document labelled more than once
    counts that often.  None unless each kind has at least ``FOLDS`` documents.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").alias("__good"))
    counts = {r["__good"]: r["count"] for r in known.groupBy("__good").count().collect()}
    samples = [known.where(F.col("__good") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for q in (0, 1)]
    chosen = F.broadcast(samples[0].unionByName(samples[1]))

    @F.arrow_udf("binary")
    def packed_strings(text: pa.Array) -> pa.Array:
        return pa.array([distinct_strings(t.as_py()).astype(np.int32).tobytes() for t in text], pa.binary())

    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    found = rows.select(F.xxhash64("doc_id").alias("turn"), "__good", packed_strings("text").alias("strings")).collect()
    found.sort(key=lambda r: (r["turn"], r["__good"], r["strings"]))
    good = np.array([r["__good"] == 1 for r in found], bool)
    if min(good.sum(), (~good).sum()) < FOLDS:
        return None
    return fit([np.frombuffer(r["strings"], np.int32) for r in found], good, counts[1] / (counts[0] + counts[1]))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is a good one.

    A null text counts as empty.  An empty text has no strings, so only the model's
    bias speaks.  Without a model every text scores 0.5.
    """

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([0.5 if model is None else model.score(distinct_strings(t.as_py())) for t in texts], pa.float64())

    return run(text)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for all of ``documents``, learned from the labels of four fifths of them.

    Repeated rows are scored each by itself, and an empty table gives no rows.
    """
    docs = read(spark, folder, "documents")
    model = train(docs, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
