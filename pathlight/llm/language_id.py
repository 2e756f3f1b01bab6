"""Name the language of a text with a recurrent network that reads its bytes.

Two gated recurrent units read each stretch of ``SPAN`` bytes, one forwards and one
backwards.  Their states label every byte with language probabilities, and the mean
over all bytes of a document gives its language.  The network is trained by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.llm.text import read

SPAN = 64
#: Units of each direction.
STATE = 8
#: Stretches that are read side by side.
ABREAST = 4096
#: Training sample: documents per language, stretches per document.
SAMPLE_DOCUMENTS = 400
SAMPLE_STRETCHES = 6


@dataclass
class Network:
    """Weights; index 0 of the first two is the forward unit and 1 the backward one.

    Gates stand in the order keep, reset, new.
    """

    languages: list[str]
    by_byte: np.ndarray  # 2 x 256 x 3 STATE: what each byte adds to the gates
    by_state: np.ndarray  # 2 x STATE x 3 STATE
    label: np.ndarray  # 2 STATE x languages
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.by_byte, self.by_state, self.label, self.bias]


def new_network(languages: list[str], seed: int = 7) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return Network(languages, draw(2, 256, 3 * STATE), draw(2, STATE, 3 * STATE), draw(2 * STATE, len(languages)), np.zeros(len(languages), np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _read(net: Network, spans: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
    """States of one unit at every byte (bytes x stretches x STATE)."""
    spans = spans.T if way == 0 else spans.T[::-1]
    state = np.zeros((spans.shape[1], STATE), np.float32)
    states = np.empty((len(spans), spans.shape[1], STATE), np.float32)
    with np.errstate(over="ignore"):
        for t, column in enumerate(spans):
            seen, held = net.by_byte[way][column], state @ net.by_state[way]
            gates = _sigmoid(seen[:, : 2 * STATE] + held[:, : 2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(seen[:, 2 * STATE :] + reset * held[:, 2 * STATE :])
            if trace is not None:
                trace.append((column, state, keep, reset, new, held[:, 2 * STATE :]))
            state = new + keep * (state - new)
            states[t] = state
    return states if way == 0 else states[::-1]


def label_bytes(net: Network, spans: np.ndarray, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Language probabilities of every byte (bytes x stretches x languages)."""
    odds = ahead @ net.label[:STATE] + behind @ net.label[STATE:] + net.bias
    odds -= odds.max(-1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(-1, keepdims=True)
    return odds


def gradients(net: Network, spans: np.ndarray, there: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss per byte and its gradient by each weight; ``there`` marks real bytes."""
    traces: tuple[list, list] = ([], [])
    states = [_read(net, spans, way, traces[way]) for way in (0, 1)]
    odds = label_bytes(net, spans, *states)
    share = (there.T / there.sum())[..., None].astype(np.float32)
    loss = -float((np.log(np.take_along_axis(odds, truth[None, :, None], 2) + 1e-9) * share).sum())
    wrong = (odds - np.eye(len(net.languages), dtype=np.float32)[truth]) * share
    out = [np.zeros_like(w) for w in net.weights]
    out[2][:] = np.concatenate([np.einsum("tns,tnl->sl", s, wrong) for s in states])
    out[3][:] = wrong.sum((0, 1))
    for way in (0, 1):
        pull = wrong @ net.label[way * STATE : (way + 1) * STATE].T
        pull = pull if way == 0 else pull[::-1]
        carried = np.zeros_like(pull[0])
        for t in range(len(pull) - 1, -1, -1):
            column, before, keep, reset, new, held = traces[way][t]
            total = pull[t] + carried
            d_keep = total * (before - new) * keep * (1 - keep)
            d_new = total * (1 - keep) * (1 - new * new)
            d_reset = d_new * held * reset * (1 - reset)
            np.add.at(out[0][way], column, np.concatenate([d_keep, d_reset, d_new], 1))
            d_held = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            out[1][way] += before.T @ d_held
            carried = total * keep + d_held @ net.by_state[way].T
    return loss, out


def fit(spans: np.ndarray, there: np.ndarray, truth: np.ndarray, languages: list[str], steps: int = 300, batch: int = 384, rate: float = 0.02) -> Network:
    """Trains a network on stretches of bytes whose language is known."""
    net, rng = new_network(languages), np.random.default_rng(11)
    mean, square = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    by_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        # Every language is drawn equally often, however many documents it has.
        rows = np.array([rng.choice(by_language[k]) for k in rng.integers(len(languages), size=batch)])
        _, change = gradients(net, spans[rows], there[rows], truth[rows])
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(net.weights, change, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into rows of ``SPAN`` bytes, the marks of real bytes, and each text's number of rows."""
    rows = np.array([-(-len(t) // SPAN) for t in texts])
    spans, there = (np.zeros((int(rows.sum()), SPAN), np.uint8) for _ in range(2))
    flat, marks, at = spans.reshape(-1), there.reshape(-1), 0
    for text, n in zip(texts, rows, strict=True):
        flat[at : at + len(text)] = np.frombuffer(text, np.uint8)
        marks[at : at + len(text)] = 1
        at += n * SPAN
    return spans, there, rows


def language_odds(net: Network, texts: list[bytes]) -> np.ndarray:
    """Language probabilities of each text: the mean over all of its bytes."""
    spans, there, rows = _stretches(texts)
    sums = np.zeros((len(spans) + 1, len(net.languages)))
    for at in range(0, len(spans), ABREAST):
        part = spans[at : at + ABREAST]
        odds = label_bytes(net, part, _read(net, part, 0), _read(net, part, 1))
        sums[at : at + len(part)] = np.einsum("tnl,nt->nl", odds, there[at : at + ABREAST].astype(np.float32))
    ends = np.cumsum(rows)
    total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[:-1], 0)])
    return (total[ends] - total[ends - rows]) / np.maximum([len(t) for t in texts], 1)[:, None]


def train(examples: DataFrame) -> Network | None:
    """A network for the languages in ``examples`` (``doc_id, text, lang``); None without any.

    Learns from up to ``SAMPLE_DOCUMENTS`` documents of each language.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        examples.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_DOCUMENTS).select("doc_id", "lang").distinct()
    )

    @F.arrow_udf("binary")
    def sample(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            data = text.encode()
            step = max(SPAN, len(data) // SAMPLE_STRETCHES)
            out.append(b"".join(data[at : at + SPAN].ljust(SPAN, b"\0") for at in range(0, len(data), step)[:SAMPLE_STRETCHES]))
        return pa.array(out, pa.binary())

    rows = examples.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", sample("text").alias("bytes")).collect()
    rows = sorted((r["lang"], bytes(r["bytes"])) for r in rows if r["bytes"])
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    truth = np.concatenate([np.full(len(b) // SPAN, languages.index(lang)) for lang, b in rows])
    spans = np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(-1, SPAN)
    return fit(spans, (spans > 0).astype(np.uint8), truth, languages)


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A null text, one without a letter, and every text if there is no network, is
    ``und`` with score 0.  Only ``text`` is read.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, part, size = [], [], [], 0
        rows = texts.to_pylist()
        for i, text in enumerate(rows):
            part.append((text or "").encode())
            size += len(part[-1])
            if size >= ABREAST * SPAN or i == len(rows) - 1:
                odds = language_odds(net, part)
                names += [net.languages[k] for k in odds.argmax(1)]
                scores += np.minimum(odds.max(1), 1).tolist()
                part, size = [], 0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        found = unknown
    else:
        found = F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), predict.asNondeterministic()("text")).otherwise(unknown)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, found.alias("__found")).select(*kept, "__found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all ``documents``, learned from four fifths of them.

    ``held_out`` marks the rest, whose languages the network has never seen.
    """
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    net = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")
