"""Language of texts from their bytes: a small convolutional network, trained here with numpy.

Filters of several widths slide over the bytes of a window, the strongest answer of each
filter feeds a softmax over the languages. Whole texts are read in windows of fixed length,
and the windows' log probabilities are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.storage import materialize, run_dir

WIDTHS = (2, 3, 4)
WINDOW = 256
UNKNOWN = "und"


@dataclass
class ByteConvNet:
    """``tables[w][k]`` holds what a byte at place k of width w adds to each filter: the
    product of a one-hot byte and the filter, so that convolution is lookup and sum."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], filters: int, seed: int = 7) -> ByteConvNet:
        random = np.random.default_rng(seed)
        tables = [random.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
        weights = random.normal(0, 0.3, (len(WIDTHS) * filters, len(languages))).astype(np.float32)
        return cls(languages, tables, weights, np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of each filter in each window, and where it was."""
        best, where = [], []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            answers = np.take(table[0], windows[:, :n], axis=0)
            for k in range(1, len(table)):
                answers += np.take(table[k], windows[:, k : k + n], axis=0)
            where.append(answers.argmax(axis=1))
            best.append(np.take_along_axis(answers, where[-1][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), where

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = [_strongest(table, windows) for table in self.tables]
        return _log_softmax(np.maximum(np.concatenate(best, axis=1), 0) @ self.weights + self.bias)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, rate: float = 0.01) -> None:
        """Adam over shuffled batches; gradients reach only the bytes where a filter was strongest."""
        random = np.random.default_rng(11)
        values = [*self.tables, self.weights, self.bias]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for part in np.array_split(order, max(1, len(order) // 64)):
                x, step = windows[part], step + 1
                best, where = self.pooled(x)
                active = np.maximum(best, 0)
                error = np.exp(_log_softmax(active @ self.weights + self.bias))
                error[np.arange(len(part)), labels[part]] -= 1
                error /= len(part)
                back = np.split((error @ self.weights.T) * (best > 0), len(self.tables), axis=1)
                grads = [np.zeros_like(t) for t in self.tables]
                rows = np.arange(len(part))[:, None]
                for grad, at, flow in zip(grads, where, back):
                    for k in range(len(grad)):
                        np.add.at(grad[k], (x[rows, at + k], np.arange(flow.shape[1])[None, :]), flow)
                for v, g, m, s in zip(values, [*grads, active.T @ error, error.sum(axis=0)], means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _strongest(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Max-pooled answers of one filter width."""
    n = windows.shape[1] - len(table) + 1
    answers = np.take(table[0], windows[:, :n], axis=0)
    for k in range(1, len(table)):
        answers += np.take(table[k], windows[:, k : k + n], axis=0)
    return answers.max(axis=1)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def windows_of(text: bytes, length: int = WINDOW) -> np.ndarray:
    """The whole text in rows of ``length`` bytes; the last is filled up from the text's start."""
    data = np.frombuffer(text, np.uint8)
    return np.resize(data, -(-len(data) // length) * length).reshape(-1, length)


def fit(examples: DataFrame, per_language: int, filters: int = 6, epochs: int = 12) -> ByteConvNet | None:
    """Trains on ``text`` and ``lang`` of at most ``per_language`` rows of each language.

    The rows are chosen by a hash of their text, and one window of each, chosen the same way,
    is used: the driver gets ``per_language`` windows a language. None without examples.
    """
    rows = examples.filter("text is not null and lang is not null and text rlike '\\\\p{L}'")
    bytes_ = F.col("text").cast("binary")
    start = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.octet_length("text") - WINDOW))
    rows = rows.select(
        F.col("lang").cast("string").alias("lang"),
        F.xxhash64("text").alias("order"),
        F.substring(bytes_, start.cast("int"), F.lit(WINDOW)).alias("window"),
    )
    # A share of the hash range holds about twice the rows wanted of a language, however many it
    # has; copies of a text count once.
    totals = rows.groupBy("lang").agg(F.count_distinct("order").alias("n"))
    # Written first: Spark then sends these few rows to the texts, not all texts to a task a language.
    totals = materialize(examples.sparkSession, totals, run_dir(examples.sparkSession, "languages"))
    place = F.col("order") / float(1 << 64) + 0.5
    picked = rows.join(totals, "lang").filter(place * F.col("n") < 2 * per_language)
    picked = picked.groupBy("lang", "order").agg(F.min("window").alias("window"))
    ranked = picked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
    found = ranked.filter(F.col("rank") <= per_language).select("lang", "window").orderBy("lang", "window").toArrow()
    if not found.num_rows:
        return None
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    net = ByteConvNet.fresh(languages, filters)
    windows = np.concatenate([windows_of(w)[:1] for w in found["window"].to_pylist()])
    net.train(windows, np.array([languages.index(n) for n in names]), epochs)
    return net


def predicted(text: Column, net: ByteConvNet | None) -> Column:
    """``lang_pred`` and ``score`` of each text; ``und`` and 0 for texts without a letter."""

    @F.arrow_udf("lang_pred string, score double")
    def of_batch(texts: pa.Array) -> pa.Array:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows, windows = [], []

        def settle() -> None:
            if rows:
                logs = np.concatenate([net.log_probabilities(w) for w in _batches(windows)])
                starts = np.concatenate([[0], np.cumsum([len(w) for w in windows])[:-1]])
                mean = np.add.reduceat(logs, starts, axis=0) / np.array([len(w) for w in windows])[:, None]
                chance = np.exp(_log_softmax(mean))
                for k, best, p in zip(rows, chance.argmax(axis=1), chance.max(axis=1)):
                    names[k], scores[k] = net.languages[best], min(1.0, float(p))
                rows.clear()
                windows.clear()

        for k, text in enumerate(texts):
            text = text.as_py() or ""
            if net and any(map(str.isalpha, text)):
                rows.append(k)
                windows.append(windows_of(text.encode()))
                if sum(map(len, windows[-64:])) > 4096 or len(rows) >= 512:
                    settle()
        settle()
        return pa.StructArray.from_arrays([pa.array(names), pa.array(scores)], names=["lang_pred", "score"])

    return of_batch(text)


def _batches(windows: list[np.ndarray], rows: int = 64) -> list[np.ndarray]:
    """The windows in runs small enough for the processor's cache."""
    every = np.concatenate(windows)
    return [every[i : i + rows] for i in range(0, len(every), rows)]


def identify_languages(
    docs: DataFrame,
    examples: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_language: int = 1000,
) -> DataFrame:
    """The language of every text: ``id``, ``lang_pred``, ``score`` (probability, 0 to 1).

    ``examples`` has ``text`` and ``lang``; a bounded sample of ``per_language`` rows a language
    trains the network. Ids and other columns have no part in a prediction, so equal texts get
    equal answers. NULL texts and texts without a letter are ``und`` with score 0; so is every
    text if there are no examples. NULL ids and repeated rows stay.
    """
    net = fit(examples, per_language)
    rows = docs.select(docs[id_col].alias("id"), predicted(docs[text_col], net).alias("p"))
    return rows.select("id", "p.*")
