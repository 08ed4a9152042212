"""Toxicity scores from a convolutional network over hashed word embeddings, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.text import NO_LETTERS, hash_spans, utf8_chunks, word_spans

WIDTHS = (1, 2, 3)
#: Slots of the hashed embedding table; slot 0 is the padding between texts.
SLOTS = 1 << 18
#: A word is embedded as itself and as its first bytes, so that unseen endings of a known stem still count.
STEM_BYTES = (4, 6)
#: Score from which a text is called toxic; training shifts the scores so that this is the best cut.
CUT = 0.3


@dataclass
class WordNetwork:
    """Hashed embeddings, one filter bank per width, max pooling over the text, one logistic output."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    output_bias: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each text; ``words`` has the slots of each word, padded between texts."""
        embedded = self.embedding[words].sum(1)
        parts, trace = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            response = sum(embedded[k : len(embedded) - max(WIDTHS) + 1 + k] @ weights[k] for k in range(width))
            trace.append(response)
            parts.append(np.maximum(np.maximum.reduceat(response, firsts) + bias, 0))
        return np.concatenate(parts, 1), trace

    def scores(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.pooled(words, firsts)[0] @ self.output + self.output_bias, -30, 30)))


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding slots (word and stems) of the words of each text, and the first row of each text.

    Each text is followed by padding rows, so no filter reaches into the next
    text and an empty text still has a row.
    """
    starts, lengths, first_words = word_spans(data, offsets, NO_LETTERS)
    slots = [hash_spans(data, starts, np.minimum(lengths, size)) + np.uint64(k) for k, size in enumerate((1 << 40, *STEM_BYTES))]
    slots = np.stack([s % np.uint64(SLOTS - 1) + np.uint64(1) for s in slots], 1).astype(np.int32)
    pad = max(WIDTHS)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first_words))
    words = np.zeros((len(starts) + pad * (len(offsets) - 1) + pad, slots.shape[1]), np.int32)
    words[np.arange(len(starts)) + pad * texts] = slots
    return words, first_words[:-1] + pad * np.arange(len(offsets) - 1)


def split_labels(labels: DataFrame, per_class: int, seed: int) -> DataFrame:
    """One row per labelled ``doc_id``: ``toxic``, whether it is in the ``sample`` of about ``per_class`` of its class, and ``held`` for a fifth."""
    usable = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / counts.get(1, 1))).otherwise(min(1.0, per_class / counts.get(0, 1)))
    sampled = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < share * (1 << 20)
    return usable.select("doc_id", "toxic", sampled.alias("sample"), (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)) == 0).alias("held"))


def training_texts(documents: DataFrame, split: DataFrame, longest: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Word slots, labels and ``held`` of the sampled texts of at most ``longest`` characters.

    The labels are sampled first, so the broadcast side is bounded however many
    labels there are.
    """
    sample = split.where("sample").select("doc_id", "toxic", "held")
    picked = documents.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(sample), "doc_id")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_chunks(batch.column("__lower")):
                words, firsts = word_slots(data, offsets)
                found = [w.tobytes() for w in np.split(words[: -max(WIDTHS)], firsts[1:])]
                part = batch.slice(first, len(found))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("held"), pa.array(found, pa.binary())], ["toxic", "held", "words"])

    source = picked.select("toxic", "held", F.lower("text").alias("__lower"))
    rows = source.mapInArrow(slots, "toxic int, held boolean, words binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["words"], r["toxic"], r["held"]))  # the same however Spark split the rows
    texts = [np.frombuffer(r["words"], np.int32).reshape(-1, 1 + len(STEM_BYTES)) for r in rows]
    return texts, np.array([r["toxic"] for r in rows], int), np.array([r["held"] for r in rows], bool)


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(t) for t in texts])
    return np.concatenate([*texts, np.zeros((max(WIDTHS), texts[0].shape[1]), np.int32)]), np.cumsum(sizes) - sizes


def first_embedding(texts: list[np.ndarray], labels: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first component is the slot's smoothed log odds of standing in a toxic text."""
    table = rng.normal(size=(SLOTS, depth)).astype(np.float32) * 0.05
    seen = np.zeros((2, SLOTS))
    for words, label in zip(texts, labels, strict=True):
        seen[label, np.unique(words)] += 1
    toxic, clean = max(1, labels.sum()), max(1, (1 - labels).sum())
    odds = np.log((seen[1] + 0.5) / (toxic + 1)) - np.log((seen[0] + 0.5) / (clean + 1))
    table[:, 0] = np.where(seen.sum(0) >= 3, np.clip(odds, -4, 4) / 4, 0)
    table[0] = 0
    return table


def fit(texts: list[np.ndarray], labels: np.ndarray, depth: int, filters: int, epochs: int, seed: int) -> WordNetwork:
    """Fit by Adam; both classes weigh the same in each batch."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) * np.sqrt(1 / np.prod(shape[:-1]))).astype(np.float32)
    net = WordNetwork(
        first_embedding(texts, labels, depth, rng),
        [draw(w, depth, filters) for w in WIDTHS],
        [np.zeros(filters, np.float32) for _ in WIDTHS],
        draw(filters * len(WIDTHS), 1)[:, 0],
    )
    for weights in net.filters:
        weights[:, 0] = np.abs(weights[:, 0]) + 0.5
    net.output = np.abs(net.output)
    params = [*net.filters, *net.biases, net.output, net.embedding]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    by_class = [np.flatnonzero(labels == k) for k in (0, 1)]
    steps = epochs * max(10, -(-len(texts) // 64))
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(m, 32) for m in by_class])
        words, firsts = joined([texts[k] for k in chosen])
        pooled, trace = net.pooled(words, firsts)
        delta = (1 / (1 + np.exp(-np.clip(pooled @ net.output + net.output_bias, -30, 30))) - labels[chosen]).astype(np.float32) / len(chosen)
        back = delta[:, None] * net.output * (pooled > 0)
        grads, touched, slopes, ends = [], [], [], np.append(firsts[1:], len(words) - max(WIDTHS) + 1)
        for nth, (width, weights, response) in enumerate(zip(WIDTHS, net.filters, trace, strict=True)):
            part = back[:, nth * weights.shape[2] : (nth + 1) * weights.shape[2]]
            at = np.array([response[a:b].argmax(0) + a for a, b in zip(firsts, ends, strict=True)])
            read = words[at[:, :, None] + np.arange(width)]
            grads.append(np.einsum("nf,nfwd->wdf", part, net.embedding[read].sum(3)))
            slope = part[:, :, None, None] * weights.transpose(2, 0, 1)
            touched.append(read.reshape(-1, words.shape[1]))
            slopes.append(slope.reshape(-1, depth))
        grads += [back[:, k * filters : (k + 1) * filters].sum(0) for k in range(len(WIDTHS))] + [pooled.T @ delta]
        rate = 0.01 * (1 - step / (steps + 1))
        for p, g, (m, v) in zip(params, grads, moments, strict=False):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        net.output_bias -= rate * 10 * float(delta.sum())
        for column in range(words.shape[1]):  # the table learns only where a largest response was read
            np.add.at(net.embedding, np.concatenate(touched)[:, column], -0.5 * rate * 10 * np.concatenate(slopes))
        net.embedding[0] = 0
    return net


def log_odds(score: float) -> float:
    return float(np.log(max(score, 1e-12)) - np.log(max(1 - score, 1e-12)))


def score_histogram(scored: DataFrame) -> DataFrame:
    """Toxic and clean texts, lowest and highest score of each ``lang`` and ``bin`` of scores (``lang``, ``toxic``, ``score``).

    Bins are equally wide in log odds, at most about 3,600 a language.
    """
    odds = F.log(F.greatest("score", F.lit(1e-12))) - F.log(F.greatest(1 - F.col("score"), F.lit(1e-12)))
    return scored.groupBy("lang", F.floor(odds * 64).alias("bin")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"), F.min("score").alias("low"), F.max("score").alias("high")
    )


def best_cuts(bins: DataFrame, by: list[str]) -> DataFrame:
    """The cut between bins with the best F1 for each value of ``by``: the scores around it (``above``, ``below``) and the texts of each class."""
    bins = bins.groupBy(*by, "bin").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.min("low").alias("low"), F.max("high").alias("high"))
    falling = Window.partitionBy(*by).orderBy(F.desc("bin"))
    hits, called = F.sum("toxic").over(falling), F.sum(F.col("toxic") + F.col("clean")).over(falling)
    f1 = 2 * hits / (called + F.sum("toxic").over(Window.partitionBy(*by)))
    cuts = bins.select(*by, "bin", "toxic", "clean", "low", F.coalesce(F.lead("high").over(falling), F.lit(0.0)).alias("below"), f1.alias("f1"))
    best = F.max_by(F.struct(F.col("low").alias("above"), "below"), F.struct("f1", "bin")).alias("cut")
    return cuts.groupBy(*by).agg(best, F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).select(*by, "cut.*", "toxic", "clean")


def calibrate(network: WordNetwork, scored: DataFrame, fewest: int) -> None:
    """Shift the output so that the best cut over all of ``scored`` is 0.3, then cut each language with ``fewest`` texts of both classes."""
    bins = score_histogram(scored).checkpoint()
    overall = best_cuts(bins, []).first()
    shift = log_odds(CUT) - log_odds(min(max((overall["above"] + overall["below"]) / 2, 1e-6), 1 - 1e-6))
    network.output_bias += shift
    shifted = lambda score: 1 / (1 + np.exp(-(log_odds(score) + shift)))
    for row in best_cuts(bins.where("lang IS NOT NULL"), ["lang"]).where((F.col("toxic") >= fewest) & (F.col("clean") >= fewest)).collect():
        network.cuts[row["lang"]] = float((shifted(row["above"]) + shifted(row["below"])) / 2)


def train_toxicity_network(documents: DataFrame, labels: DataFrame, per_class: int = 2500, longest: int = 20_000, fewest: int = 40, seed: int = 11) -> WordNetwork | None:
    """Train on ``documents`` (doc_id, text, lang) that ``labels`` (doc_id, toxic 0 or 1) marks.

    The network is fitted on a sample that ``per_class`` and ``longest`` bound.
    All other labelled documents, whole, calibrate it: first the output is
    shifted so that the best cut over all languages is 0.3, then each language
    with ``fewest`` toxic and clean ones gets a cut of its own in ``cuts``.
    Returns None if a class has no text.
    """
    split = split_labels(labels, per_class, seed)
    texts, toxic, held = training_texts(documents, split, longest)
    if len(set(toxic.tolist())) < 2:
        return None
    apart = len(set(toxic[held].tolist())) == 2 and len(set(toxic[~held].tolist())) == 2
    learn = np.flatnonzero(~held) if apart else np.arange(len(texts))  # too few texts to hold some back
    net = fit([texts[k] for k in learn], toxic[learn], depth=12, filters=12, epochs=6, seed=seed)
    short = F.coalesce(F.length("text") <= longest, F.lit(False))
    # scored before the join, so that no text is shuffled
    scored = score_toxicity(documents.select("doc_id", F.col("lang").cast("string").alias("lang"), "text", short.alias("short")), net, keep=["doc_id", "lang", "short"])
    scored = scored.join(split, "doc_id")
    calibrate(net, scored.where(~(F.col("sample") & ~F.col("held") & F.col("short"))) if apart else scored, fewest)
    return net


def score_toxicity(texts: DataFrame, network: WordNetwork | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to every row, over all words of the whole ``text``.

    Null and empty texts get the score of a text without words; without a
    network every score is 0. The columns ``keep`` (all by default) pass
    through, except one named ``score``, which is replaced.
    """
    others = [c for c in keep or texts.columns if c != "score"]
    schema = texts.select(*others).schema.add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for first, data, offsets in utf8_chunks(batch.column("__lower")) if network else ():
                score[first : first + len(offsets) - 1] = network.scores(*word_slots(data, offsets))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(score)], [*others, "score"])

    return texts.select(*others, F.lower("text").alias("__lower")).mapInArrow(predict, schema)


def is_toxic(network: WordNetwork | None, score: str = "score", lang: str = "lang"):
    """Condition: the score reaches the cut of the row's language, or 0.3 where the language has none."""
    if not network or not network.cuts:
        return F.col(score) >= CUT
    cuts = F.create_map(*[F.lit(x) for pair in sorted(network.cuts.items()) for x in pair])
    return F.col(score) >= F.coalesce(F.element_at(cuts, F.coalesce(F.col(lang), F.lit(""))), F.lit(CUT))
