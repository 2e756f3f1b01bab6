"""Keep documents that are mostly content, judged line by line.

A linear-chain conditional random field marks every line of a document as content
or boilerplate.  It weighs what a line looks like and which label its neighbours
have, and Viterbi decoding picks the best labels for all lines together.  A
document stays if content lines hold at least half of its words and it passes two
plain rules: it must not be very short or repeat itself.

The model is fitted on a bounded sample of documents labelled good or bad, whose
lines take the label of their document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.text import read

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
#: Labelled documents of each kind in the training sample, and lines taken from each.
SAMPLE_DOCUMENTS = 1500
SAMPLE_LINES = 60

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BYTES = np.arange(256)
#: Kinds of bytes whose share in a line is a feature.
_KINDS = np.stack([
    _SYMBOLS,
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b".,;:")),
])
FEATURES = len(_KINDS) + 6


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: features by label, and label by following label.  Label 1 is content."""

    emit: np.ndarray
    move: np.ndarray


def line_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and the lines' numbers of words."""
    lines = [(line, len(words)) for line in data.split(b"\n") if (words := line.split())]
    if not lines:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0)
    joined = np.frombuffer(b"".join(line for line, _ in lines), np.uint8)
    sizes = np.array([len(line) for line, _ in lines])
    words = np.array([n for _, n in lines])
    starts = np.cumsum(sizes) - sizes
    seen: set[bytes] = set()
    again = [line in seen or seen.add(line) is not None for line, _ in lines]
    columns = [np.add.reduceat(kind[joined], starts, dtype=np.int64) / sizes for kind in _KINDS]
    columns += [np.minimum(sizes / words, 20) / 10, np.log1p(words) / 4, words < 4, np.array(again), np.ones(len(lines))]
    columns.append([line.rstrip().endswith((b".", b"!", b"?")) for line, _ in lines])
    return np.column_stack(columns).astype(np.float32), words


def _repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a run of ``width`` words found at least twice."""
    if len(words) <= width:
        return 0
    codes: dict[bytes, int] = {}
    runs = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    single, known = runs, len(codes)
    for n in range(1, width):
        if known * len(codes) >= 1 << 62:  # number the runs anew before they outgrow an integer
            runs = np.unique(runs, return_inverse=True)[1]
            known = len(runs)
        runs = runs[:-1] * len(codes) + single[n:]
        known *= len(codes)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    twice = times[which] > 1
    covered = np.zeros(len(words), bool)
    for n in range(width):
        covered[n : n + len(twice)] |= twice
    return int(covered.sum())


def basic_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    words, kinds = data.split(), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    characters = len(data) - int(kinds[128:192].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), characters - int(kinds[_BLANK].sum()), int(kinds[_SYMBOLS].sum()), len(lines) - len(set(lines)), _repeated_words(words)
    )


def decode(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The most probable labels of all lines of a document together."""
    scores = features @ model.emit
    (m00, m01), (m10, m11) = model.move.tolist()
    bad, good = scores[0].tolist()
    back = []
    for s0, s1 in scores[1:].tolist():
        from_good = (bad + m00 < good + m10, bad + m01 < good + m11)
        bad, good = max(bad + m00, good + m10) + s0, max(bad + m01, good + m11) + s1
        back.append(from_good)
    labels = [good >= bad]
    for from_good in reversed(back):
        labels.append(from_good[labels[-1]])
    return np.array(labels[::-1])


def fit_line_model(sequences: list[np.ndarray], labels: list[int], steps: int = 200, rate: float = 0.2, decay: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient ascent; every line of a sequence has the sequence's label."""
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, FEATURES))
    there = np.zeros((len(sequences), longest))
    for i, s in enumerate(sequences):
        x[i, : len(s)], there[i, : len(s)] = s, 1
    y = np.eye(2)[labels][:, None, :] * there[..., None]
    pairs = np.einsum("ntk,ntl->kl", y[:, :-1], y[:, 1:])
    weights = np.zeros((FEATURES + 2, 2))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores, move = x @ weights[:FEATURES], weights[FEATURES:]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            reached = np.logaddexp(ahead[:, t - 1, :1] + move[0], ahead[:, t - 1, 1:] + move[1]) + scores[:, t]
            ahead[:, t] = np.where(there[:, t, None] > 0, reached, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            later = behind[:, t + 1] + scores[:, t + 1]
            left = np.logaddexp(later[:, :1] + move[:, 0], later[:, 1:] + move[:, 1])
            behind[:, t] = np.where(there[:, t + 1, None] > 0, left, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
        single = np.exp(ahead + behind - total) * there[..., None]
        joint = ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - total[..., None]
        joint = np.where(there[:, 1:, None, None] > 0, np.exp(np.minimum(joint, 0)), 0)
        gradient = np.vstack([np.einsum("ntf,ntk->fk", x, y - single), pairs - joint.sum((0, 1))]) / there.sum() - decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights[:FEATURES], weights[FEATURES:])


def train(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fits the model on up to ``SAMPLE_DOCUMENTS`` good and as many bad documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  None unless both
    kinds are there.
    """
    kinds = [
        labels.where(F.col("quality") == q).select("doc_id", F.col("quality").alias("__good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        for q in (0, 1)
    ]
    chosen = F.broadcast(kinds[0].unionByName(kinds[1]))

    @F.arrow_udf("array<array<float>>")
    def features(text: pa.Array) -> pa.Array:
        return pa.array([line_features(t.encode())[0][:SAMPLE_LINES].tolist() for t in text.to_pylist()], pa.list_(pa.list_(pa.float32())))

    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    found = [(np.array(r["x"]), int(r["__good"])) for r in rows.select("__good", features("text").alias("x")).limit(2 * SAMPLE_DOCUMENTS).collect() if r["x"]]
    if len({good for _, good in found}) < 2:
        return None
    return fit_line_model([x for x, _ in found], [good for _, good in found])


_RESULT = pa.struct([
    *((n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("content_share", pa.float64()),
])


def judge(data: bytes, model: LineModel | None) -> tuple:
    """Everything that ``quality`` returns for one text."""
    counts = basic_counts(data)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
    features, words = line_features(data)
    share = 0.0 if not len(words) else 1.0 if model is None else float(words[decode(model, features)].sum() / words.sum())
    return (*counts, failed, not failed and share >= MIN_CONTENT_SHARE, share)


def quality(text: Column, model: LineModel | None) -> Column:
    """Counts and verdict of a text as a struct.

    A null text counts as empty; texts without a word have a content share of 0 and
    fail.  Without a model every line is content, and only the plain rules decide.
    """
    names = [f.name for f in _RESULT]

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double")
    def run(texts: pa.Array) -> pa.Array:
        rows = (judge((t.as_py() or "").encode(), model) for t in texts)
        return pa.array([dict(zip(names, r, strict=True)) for r in rows], _RESULT)

    return run.asNondeterministic()(text)  # else Spark may run it once for each field that is read


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are mostly content, unchanged."""
    return docs.where(quality(F.col("text"), train(docs, labels))["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all of ``documents``."""
    docs = read(spark, folder, "documents")
    model = train(docs, read(spark, folder, "labels"))
    return docs.select("doc_id", quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")
