"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a window of UTF-8 bytes; the strongest
response of each filter feeds a softmax over the languages. The network is
trained in numpy on labelled excerpts. To score a text, the filters are folded
into tables over pairs of neighbouring bytes, so a filter of width six costs
three look-ups, and every byte of the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navpulse.llm.shingles import utf8

WIDTHS = (2, 4, 6)
FILTERS = 8
WINDOW = 256
EXCERPTS = 1200
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters[w]`` has shape (width, 256, FILTERS); ``dense`` maps pooled responses to languages."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        return [[(f[i][:, None] + f[i + 1][None]).reshape(65536, FILTERS) for i in range(0, len(f), 2)] for f in self.filters]


def _windows(data: bytes) -> np.ndarray:
    """The text in windows of equal length; the last one is filled up with zeros."""
    n = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(n * WINDOW, b"\0"), dtype=np.uint8).reshape(n, WINDOW)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(texts: Sequence[str], labels: Sequence[str], epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit a network by Adam on random crops of the texts, short ones included."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    data = [utf8(text) for text in texts]
    values = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    values += [np.zeros(len(WIDTHS) * FILTERS, np.float32), rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            crops = []
            for i in chosen:
                size = int(rng.integers(12, WINDOW + 1))
                start = int(rng.integers(0, max(1, len(data[i]) - size + 1)))
                crops.append(_windows(data[i][start : start + size])[0])
            x = np.stack(crops)
            rows, pooled, best = np.arange(len(x))[:, None], [], []
            for width, filters in zip(WIDTHS, values, strict=False):
                response = sum(filters[j][x[:, j : WINDOW - width + 1 + j]] for j in range(width))
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
            raw = np.concatenate(pooled, axis=1) + values[-3]
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ values[-2] + values[-1])
            error[rows[:, 0], target[chosen]] -= 1
            error /= len(x)
            back = (error @ values[-2].T) * (raw > 0)
            slopes = []
            for k, width in enumerate(WIDTHS):
                slope = np.zeros_like(values[k])
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(width):
                    np.add.at(slope[j], (x[rows, best[k] + j], np.arange(FILTERS)[None]), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for value, slope, m, v in zip(values, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
    return ByteNetwork(languages, values[:-3], *values[-3:])


def classify(texts: Sequence[str | None], network: ByteNetwork, tables: list[list[np.ndarray]]) -> np.ndarray:
    """Mean probability of every language over each whole text."""
    total = np.zeros((len(texts), len(network.languages)))
    weight = np.zeros(len(texts))
    held, owner = [], []

    def score() -> None:
        x, rows = np.concatenate(held).T.astype(np.int32), np.concatenate(owner)
        pairs = x[:-1] * 256 + x[1:]
        pooled = []
        for width, parts in zip(WIDTHS, tables, strict=True):
            n = WINDOW - width + 1
            response = parts[0].take(pairs[:n], axis=0)
            for i, table in enumerate(parts[1:], 1):
                response += table.take(pairs[2 * i : 2 * i + n], axis=0)
            pooled.append(response.max(axis=0))
        chance = _softmax(np.maximum(np.concatenate(pooled, axis=1) + network.bias, 0) @ network.dense + network.offset)
        size = (x > 0).sum(axis=0)
        np.add.at(total, rows, chance * size[:, None])
        np.add.at(weight, rows, size)

    count = 0
    for i, text in enumerate(texts):
        windows = _windows(utf8(text))
        for at in range(0, len(windows), 128):
            held.append(windows[at : at + 128])
            owner.append(np.full(len(held[-1]), i))
            count += len(held[-1])
            if count >= 128:
                score()
                held, owner, count = [], [], 0
    if held:
        score()
    return total / np.maximum(weight, 1)[:, None]


def learn_languages(docs: DataFrame, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", excerpts: int = EXCERPTS) -> ByteNetwork | None:
    """Train on about ``excerpts`` labelled documents of each language, one excerpt from each.

    The sample is bounded by that parameter; which documents are in it depends on
    their ids alone. Returns None if no row has both a label and text.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    counts = {row.label: row.n for row in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for label, n in sorted(counts.items()) for x in (label, excerpts / n)])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    sample = labelled.where(draw < share[F.col("label")]).select("id", "label", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
    rows = sorted(sample.collect(), key=lambda row: (str(row.id), row.text))
    return train([row.text for row in rows], [row.label for row in rows]) if rows else None


def detect_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicted language and its probability for every whole text.

    Returns one row per input row: the id column, ``lang_pred`` and ``score``
    (0 to 1). Null, empty and letterless texts are ``und`` with score 0, as are
    all texts if there is no network. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), has_letter(text_col).alias("readable"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables() if network else []
        for batch in batches:
            readable = batch.column(2).to_pylist()
            names, scores = [UNKNOWN] * len(readable), [0.0] * len(readable)
            at = [i for i, letter in enumerate(readable) if letter and network]
            chances = classify(batch.column(1).take(pa.array(at, pa.int64())).to_pylist(), network, tables) if at else []
            for i, chance in zip(at, chances, strict=True):
                names[i], scores[i] = network.languages[int(chance.argmax())], min(1.0, float(chance.max()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))
