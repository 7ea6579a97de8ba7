"""Scores the quality of texts with a small convolutional network over their bytes.

Learned filters run over the bytes of the whole text.  Their responses are averaged in
overlapping chunks, a hidden layer looks at every chunk, and the strongest answer of each
hidden unit over all chunks goes into one probability.  Training and scoring are plain
numpy; the network has a few thousand weights, so it travels with the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.bytes_of import byte_groups
from starforge.llm.language import passage

WIDTH, STRIDE, STEPS = 12, 6, 32
"""Bytes that a filter sees, bytes between its places, places in half a chunk."""
HALF = STRIDE * STEPS
LAGS = range(2, 33)
"""Distances at which the input marks bytes that repeat earlier ones."""


@dataclass
class Spread:
    """Texts laid out in half chunks: byte windows, which of them repeat what stands up to
    32 bytes before, which lie in the text, and each text's first chunk and number of chunks."""

    windows: np.ndarray
    repeats: np.ndarray
    inside: np.ndarray
    first: np.ndarray
    chunks: np.ndarray


def spread_out(data: np.ndarray, offsets: np.ndarray) -> Spread:
    lengths = np.diff(offsets)
    halves = np.maximum(2, -(-(lengths + WIDTH) // HALF))
    begins = np.concatenate([[0], np.cumsum(halves)]) * HALF
    laid = np.zeros(begins[-1] + WIDTH, np.uint8)
    for start, lo, hi in zip(begins.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        laid[start:start + hi - lo] = data[lo:hi]
    windows = np.lib.stride_tricks.sliding_window_view(laid, WIDTH)[:begins[-1]:STRIDE]
    places = np.arange(0, begins[-1], STRIDE)
    into = places - np.repeat(begins[:-1], halves * STEPS)
    four = np.lib.stride_tricks.sliding_window_view(laid, 4)[:begins[-1]].copy().view("<u4")[:, 0]
    here, repeats = four[places], np.zeros(len(places), bool)
    for lag in LAGS:
        repeats |= (here == four[places - lag]) & (into >= lag)
    chunks = halves - 1
    return Spread(windows, repeats, laid[:begins[-1]:STRIDE] != 0, np.cumsum(chunks) - chunks, chunks)


class ByteNetwork:
    def __init__(self, filters: int = 24, hidden: int = 24, depth: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"bytes": rng.standard_normal((256, depth)).astype(np.float32) * 0.5, "filters": normal(WIDTH * depth, filters),
                  "filter_bias": np.zeros(filters, np.float32), "hidden": normal(filters + 1, hidden) * 3,
                  "hidden_bias": np.zeros(hidden, np.float32), "out": normal(hidden, 1)[:, 0], "out_bias": np.zeros(1, np.float32)}

    def _forward(self, s: Spread) -> dict:
        w = self.w
        seen = w["bytes"][s.windows].reshape(len(s.windows), -1)
        response = np.maximum(seen @ w["filters"] + w["filter_bias"], 0)
        response = np.column_stack([response, s.repeats]).astype(np.float32) * s.inside[:, None]
        total = response.reshape(-1, STEPS, response.shape[1]).sum(1)
        count = s.inside.reshape(-1, STEPS).sum(1)
        # chunk i joins half chunks i and i + 1 of one text; the last half of a text begins none
        begins = np.ones(len(total), bool)
        begins[np.cumsum(s.chunks + 1) - 1] = False
        at = np.flatnonzero(begins)
        size = np.maximum(count[at] + count[at + 1], 1)[:, None]
        chunk = (total[at] + total[at + 1]) / size
        hidden = np.maximum(chunk @ w["hidden"] + w["hidden_bias"], 0)
        best = np.maximum.reduceat(hidden, s.first)
        score = 1 / (1 + np.exp(-(best @ w["out"] + w["out_bias"][0])))
        return {"seen": seen, "response": response, "at": at, "size": size, "chunk": chunk, "hidden": hidden, "best": best, "score": score}

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(spread_out(data, offsets))["score"]

    def _gradients(self, s: Spread, f: dict, label: np.ndarray, weight: np.ndarray) -> dict:
        w = self.w
        error = ((f["score"] - label) * weight / len(label)).astype(np.float32)
        g = {"out": f["best"].T @ error, "out_bias": error.sum(keepdims=True)}
        of = np.repeat(np.arange(len(label)), s.chunks)
        strongest = (f["hidden"] == f["best"][of]) & (f["hidden"] > 0)
        hidden = strongest * (error[:, None] * w["out"])[of]
        g |= {"hidden": f["chunk"].T @ hidden, "hidden_bias": hidden.sum(0)}
        chunk = hidden @ w["hidden"].T / f["size"]
        halves = np.zeros((len(s.windows) // STEPS, chunk.shape[1]), np.float32)
        halves[f["at"]] += chunk
        halves[f["at"] + 1] += chunk
        response = (np.repeat(halves, STEPS, axis=0) * (f["response"] > 0))[:, :-1]
        g |= {"filters": f["seen"].T @ response, "filter_bias": response.sum(0)}
        seen = (response @ w["filters"].T).reshape(-1, w["bytes"].shape[1])
        one_hot = s.windows.reshape(-1)
        g["bytes"] = np.stack([np.bincount(one_hot, seen[:, k], 256) for k in range(seen.shape[1])], 1).astype(np.float32)
        return g

    def learn(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 1) -> None:
        """Adam on cross-entropy; both labels weigh the same."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        step, steps = 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for some in (order[i:i + batch] for i in range(0, len(order), batch)):
                chosen = [texts[i] for i in some]
                offsets = np.concatenate([[0], np.cumsum([len(t) for t in chosen])])
                s = spread_out(np.frombuffer(b"".join(chosen), np.uint8), offsets)
                step += 1
                for k, g in self._gradients(s, self._forward(s), labels[some], weight[some]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    size = rate * (1 - step / (steps + 1))
                    self.w[k] -= size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)


def learn_quality(docs: DataFrame, labelled: DataFrame, sample: int = 2000, longest: int = 8000) -> ByteNetwork:
    """A network fitted on about ``sample`` rows of ``labelled`` (doc_id, label 0 or 1).

    The rows are drawn by a hash of doc_id.  Of texts of more than ``longest`` characters it sees a passage of that
    length, from a place chosen by the text's checksum, so what comes to the driver is bounded.  Without any
    labelled text the network is untrained.
    """
    fits = docs.where(F.octet_length("text") > 0).select("doc_id", passage(F.col("text"), F.lit(longest)).alias("text"))
    labelled = labelled.where("label IN (0, 1)").select("doc_id", "label")
    share = min(1.0, sample / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = sorted(drawn.join(fits, "doc_id").collect())
    network = ByteNetwork()
    if rows:
        network.learn([r["text"].encode() for r in rows], np.array([r["label"] for r in rows], np.float32))
    return network


def quality_of(text: Column, network: ByteNetwork) -> Column:
    """How likely label 1 is for the whole text, from 0 to 1.  Null counts as empty; empty texts
    all get the same score."""
    def score(texts: pa.Array) -> pa.Array:
        scores = [network.score(data, offsets) for _, _, data, offsets in byte_groups(texts, 1 << 18)]
        return pa.array(np.concatenate(scores).astype(np.float64) if scores else [], pa.float64())

    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, network: ByteNetwork, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, score`` of every row of ``docs``; see ``quality_of``."""
    return docs.select(F.col(id_col).alias("doc_id"), quality_of(F.col(text_col), network).alias("score"))
