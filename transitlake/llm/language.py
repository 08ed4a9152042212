"""Language identification with a byte-level convolutional network trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.text import hash_spans, mix, utf8_chunks

WIDTHS = (2, 3, 4)
WINDOW = 128
#: Windows handled together; bounds the memory of the convolutions.
BLOCK = 256


@dataclass
class ByteNetwork:
    """Byte embeddings, one filter bank per width, max pooling over a window, softmax over languages."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Largest response of each filter in each window, and what training needs to go back."""
        across = np.ascontiguousarray(windows.T)
        length, n, depth = *across.shape, self.embedding.shape[1]
        embedded = np.empty((length, depth, n), np.float32)  # windows last, so that every step runs over long rows
        for k in range(depth):
            embedded[:, k] = self.embedding[:, k][across]
        parts, trace = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            shape = (length - width + 1, width * depth, n)
            response = weights.T @ np.lib.stride_tricks.as_strided(embedded, shape, embedded.strides, writeable=False)
            parts.append(np.maximum(response.max(0).T + bias, 0))
            trace.append(response)
        return np.concatenate(parts, 1), trace

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = self.pooled(windows)[0] @ self.output + self.output_bias
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-length windows over every byte of every row, zero-padded, and the row of each window."""
    step = WINDOW - max(WIDTHS) + 1
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - max(WIDTHS) + 1) // step))
    rows = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[rows] + nth * step)[:, None] + np.arange(WINDOW)
    inside = at < offsets[rows + 1][:, None]
    return np.where(inside, np.append(data, 0)[np.where(inside, at, len(data))], 0).astype(np.uint8), rows


def train_network(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], depth: int = 4, filters: int = 12, steps: int = 1500, seed: int = 7
) -> ByteNetwork:
    """Fit the network by Adam on labelled windows; every language weighs the same."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) * np.sqrt(2 / np.prod(shape[:-1]))).astype(np.float32)
    net = ByteNetwork(
        languages,
        rng.normal(size=(256, depth)).astype(np.float32) * 0.5,
        [draw(w * depth, filters) for w in WIDTHS],
        [np.zeros(filters, np.float32) for _ in WIDTHS],
        draw(filters * len(WIDTHS), len(languages)),
        np.zeros(len(languages), np.float32),
    )
    params = [net.embedding, *net.filters, *net.biases, net.output, net.output_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    members = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(m, max(1, 64 // len(members))) for m in members])
        grads = gradients(net, windows[chosen], labels[chosen])
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy, in the order of the parameters."""
    pooled, trace = net.pooled(windows)
    n, depth = len(windows), net.embedding.shape[1]
    logits = pooled @ net.output + net.output_bias
    delta = np.exp(logits - logits.max(1, keepdims=True))
    delta /= delta.sum(1, keepdims=True)
    delta[np.arange(n), labels] -= 1
    delta /= n
    back = (delta @ net.output.T) * (pooled > 0)
    embedding, filters, biases, first = np.zeros_like(net.embedding), [], [], 0
    for width, weights, response in zip(WIDTHS, net.filters, trace, strict=True):
        part = back[:, first : first + weights.shape[1]]
        first += weights.shape[1]
        at = response.argmax(0).T  # only the position of the largest response learns
        read = windows[np.arange(n)[:, None, None], at[:, :, None] + np.arange(width)]
        inputs = net.embedding[read].reshape(n, weights.shape[1], width * depth)
        filters.append(np.einsum("nf,nfi->if", part, inputs))
        biases.append(part.sum(0))
        np.add.at(embedding, read, (part[:, :, None] * weights.T[None]).reshape(n, -1, width, depth))
    return [embedding, *filters, *biases, pooled.T @ delta, delta.sum(0)]


def training_windows(labelled: DataFrame, per_language: int, windows_per_text: int, seed: int, most_languages: int = 1000) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows at seeded places of about ``per_language`` different texts of each language.

    Only the cut windows come to the driver: at most ``most_languages`` times
    ``per_language`` times ``windows_per_text`` times 128 bytes. More languages
    raise ``ValueError``; none is left out. Which windows are drawn depends on their bytes alone.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    different = usable.select("lang", F.xxhash64("text")).distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().limit(most_languages + 1).collect()}
    if len(counts) > most_languages:
        raise ValueError(f"more than {most_languages} languages in the labels: is this the right column?")
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), []
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    picked = usable.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_chunks(batch.column("text")):
                windows, rows = cut_windows(data, offsets)
                places = np.arange(len(rows)) * WINDOW
                drawn = mix(hash_spans(np.ascontiguousarray(windows).ravel(), places, np.full(len(rows), WINDOW)) ^ np.uint64(seed))
                order = np.lexsort((drawn, rows))
                nth = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                kept = order[nth < windows_per_text]
                names = batch.column("lang").take(pa.array(rows[kept] + first))
                yield pa.RecordBatch.from_arrays([names, pa.array([w.tobytes() for w in windows[kept]], pa.binary())], ["lang", "window"])

    table = picked.select("lang", "text").distinct().mapInArrow(cut, "lang string, window binary").toArrow()
    windows = np.frombuffer(b"".join(table.column("window").to_pylist()), np.uint8).reshape(-1, WINDOW)
    names = np.array(table.column("lang").to_pylist(), dtype=object)
    order = np.lexsort((*windows.T, np.searchsorted(languages, names.astype(str))))  # the same however Spark split the rows
    return windows[order], np.searchsorted(languages, names.astype(str))[order], languages


def train_language_network(labelled: DataFrame, per_language: int = 1500, windows_per_text: int = 3, seed: int = 7) -> ByteNetwork:
    """Train on a bounded sample of rows with ``text`` and a non-null ``lang``.

    ``per_language`` bounds the texts read for each language. Rows without a
    letter are left out. With no usable row the network knows no language.
    """
    windows, labels, languages = training_windows(labelled, per_language, windows_per_text, seed)
    if not languages:
        return ByteNetwork([], np.zeros((256, 4), np.float32), [], [], np.zeros((0, 0)), np.zeros(0))
    return train_network(windows, labels, languages, seed=seed)


def identify_languages(texts: DataFrame, network: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, judged on all windows of the whole ``text``.

    ``score`` is the probability that the windows together give the language.
    A null text, one without a letter, or a network without languages gives
    ``und`` and 0. The columns ``keep`` (all by default) pass through, except
    any named ``lang_pred`` or ``score``, which are replaced.
    """
    others = [c for c in keep or texts.columns if c not in ("lang_pred", "score")]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    source = texts.select(*others, F.col("text").alias("__text"), has_letter.alias("__has_letter"))
    schema = texts.select(*others).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, "und"], dtype=object)
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            for first, data, offsets in utf8_chunks(batch.column("__text"), 1 << 18) if network.languages else ():
                total = np.zeros((len(offsets) - 1, len(network.languages)))
                windows, rows = cut_windows(data, offsets)
                for k in range(0, len(rows), BLOCK):
                    np.add.at(total, rows[k : k + BLOCK], network.log_probabilities(windows[k : k + BLOCK]))
                total /= np.bincount(rows, minlength=len(total))[:, None]
                odds = np.exp(total - total.max(1, keepdims=True))
                best[first : first + len(total)] = total.argmax(1)
                score[first : first + len(total)] = 1 / odds.sum(1)
            known = np.array(batch.column("__has_letter").to_pylist(), bool)
            best[~known], score[~known] = len(names) - 1, 0
            arrays = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(names[best], pa.string()), pa.array(score)], [*others, "lang_pred", "score"])

    return source.mapInArrow(predict, schema)
