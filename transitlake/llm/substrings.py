"""Removal of passages that repeat across documents, found by prefix-partitioned suffix trees over words.

A tree over every suffix would be many times the text. Here only some suffixes
enter: those that start at an anchor, the smallest hash of a few words within
each window. Equal windows have equal anchors, so every repeated window meets
its copies under the same prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.text import BLANKS, gram_hashes, hash_spans, utf8_chunks, word_spans

#: Words of a prefix, and of one edge of a subtree.
EDGE = 10
#: Suffixes that one subtree holds at most; a more frequent prefix is dealt to several subtrees.
SUBTREE = 50_000


def anchored_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor.

    Returns the word starts and lengths, the first word of each row and, for
    each run, its row, first window, last window and anchor (as word numbers)
    and the hash of the anchor's prefix.
    """
    starts, lengths, firsts = word_spans(data, offsets, BLANKS)
    grams = gram_hashes(hash_spans(data, starts, lengths), EDGE)
    span = window - EDGE + 1
    if len(grams) < span:
        none = np.zeros(0, np.int64)
        return starts, lengths, firsts, none, none, none, none, none
    anchors = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(1) + np.arange(len(grams) - span + 1)
    at = np.arange(len(anchors))
    rows = np.searchsorted(firsts, at, "right") - 1
    whole = at + window <= firsts[rows + 1]
    at, rows, anchors = at[whole], rows[whole], anchors[whole]
    new = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(rows) != 0))[: len(at)])
    last = np.append(new[1:], len(at)) - 1 if len(at) else new
    return starts, lengths, firsts, rows[new], at[new], at[last], anchors[new], grams[anchors[new]].view(np.int64)


def anchor_rows(documents: DataFrame, window: int) -> DataFrame:
    """``prefix``, ``doc_id`` and ``position`` of every anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_chunks(batch.column("text")):
                _, _, firsts, rows, _, _, anchors, prefixes = anchored_windows(data, offsets, window)
                names = batch.column("doc_id").take(pa.array(rows + first))
                yield pa.RecordBatch.from_arrays([pa.array(prefixes, pa.int64()), names, pa.array(anchors - firsts[rows], pa.int64())], ["prefix", "doc_id", "position"])

    return documents.mapInArrow(find, "prefix long, doc_id long, position long")


def suffix_rows(documents: DataFrame, window: int) -> DataFrame:
    """The words around each anchor in ``shared`` (position and number of subtrees), as far as its windows reach."""
    schema = "prefix long, subtree int, doc_id long, first long, windows long, words string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, data, offsets in utf8_chunks(batch.column("text")):
                starts, lengths, firsts, rows, begin, end, anchors, prefixes = anchored_windows(data, offsets, window)
                shared = batch.column("shared").slice(top, len(offsets) - 1)
                doc_ids = np.asarray(batch.column("doc_id").slice(top, len(offsets) - 1))
                known = shared.flatten()
                places = np.asarray(known.field("position")) + np.repeat(firsts[:-1], np.asarray(shared.value_lengths()))
                order = np.argsort(places)
                places, subtrees = places[order], np.asarray(known.field("subtrees"))[order]
                nth = np.minimum(np.searchsorted(places, anchors), len(places) - 1)
                kept = np.flatnonzero(places[nth] == anchors)
                rows, begin, end = rows[kept], begin[kept], end[kept]
                slices = [data[a:b].tobytes() for a, b in zip(starts[begin], (starts + lengths)[end + window - 1], strict=True)]
                subtree = doc_ids[rows] % subtrees[nth[kept]] + np.where(subtrees[nth[kept]] > 1, 1, 0)
                columns = [prefixes[kept], subtree.astype(np.int32), doc_ids[rows], begin - firsts[rows], end - begin + 1]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(slices, pa.binary()).cast(pa.string())], ["prefix", "subtree", "doc_id", "first", "windows", "words"])

    return documents.mapInArrow(cut, schema)


def repeated_leaves(edges: list[np.ndarray], doc_ids: np.ndarray) -> np.ndarray:
    """Which suffixes lie under a node as deep as the window that also holds a smaller document.

    The tree grows edge by edge from its root. Below a node with a single
    suffix nothing repeats, so only the others are followed down.
    """
    alive, node = np.arange(len(doc_ids)), np.zeros(len(doc_ids), np.int64)
    for edge in edges:
        order = np.lexsort((edge[alive], node))
        alive, node = alive[order], node[order]
        new = np.append(True, (np.diff(node) != 0) | (edge[alive][1:] != edge[alive][:-1]))[: len(alive)]
        node = np.cumsum(new)
        many = np.bincount(node, minlength=1)[node] > 1
        alive, node = alive[many], node[many]
    repeated = np.zeros(len(doc_ids), bool)
    if len(alive):
        smallest = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, node, doc_ids[alive])
        repeated[alive] = doc_ids[alive] > smallest[node]
    return repeated


def repeated_runs(suffixes: DataFrame, window: int) -> DataFrame:
    """Build the subtrees and return runs of repeated windows: ``doc_id``, ``first``, ``last``.

    Rows with a ``node`` are windows that are the first of their kind in one of
    several subtrees of a prefix; they have to be compared across these.
    """
    schema = "doc_id long, first long, last long, node long, prefix long"

    def resolve(table: pa.Table) -> pa.RecordBatch:
        doc_ids, first, windows, subtree, prefix = (np.asarray(table.column(c)) for c in ("doc_id", "first", "windows", "subtree", "prefix"))
        parts, base = [], 0
        for _, data, offsets in utf8_chunks(table.column("words").combine_chunks()):
            starts, lengths, firsts = word_spans(data, offsets, BLANKS)
            grams = gram_hashes(hash_spans(data, starts, lengths), EDGE)
            own = np.repeat(np.arange(base, base + len(offsets) - 1), windows[base : base + len(offsets) - 1])
            nth = np.arange(len(own)) - np.repeat(np.cumsum(windows[base : base + len(offsets) - 1]) - windows[base : base + len(offsets) - 1], windows[base : base + len(offsets) - 1])
            at = firsts[own - base] + nth
            depths = [*range(0, window - EDGE, EDGE), window - EDGE]
            parts.append((own, nth, *(grams[at + depth] for depth in depths)))
            base += len(offsets) - 1
        own, nth, *edges = (np.concatenate(x) for x in zip(*parts, strict=True))
        edges = [(subtree[own].astype(np.uint64) << np.uint64(40)) ^ prefix[own].view(np.uint64), *edges]
        repeated = repeated_leaves(edges, doc_ids[own])
        position = first[own] + nth
        hit = np.flatnonzero(repeated)
        new = np.append(True, (np.diff(own[hit]) != 0) | (np.diff(position[hit]) != 1))[: len(hit)]
        begin = hit[new]
        end = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        opened = np.flatnonzero(~repeated & (subtree[own] > 0))
        node = gram_hashes(np.stack(edges[1:], 1)[opened].ravel(), len(edges) - 1)[:: len(edges) - 1] if len(opened) else np.zeros(0, np.uint64)
        both = np.append(begin, opened)
        is_open = np.arange(len(both)) >= len(begin)
        nodes = np.append(np.zeros(len(begin), np.int64), node.view(np.int64))
        columns = [doc_ids[own[both]], position[both], np.append(position[end], position[opened])]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(nodes, mask=~is_open), pa.array(prefix[own[both]], mask=~is_open)], ["doc_id", "first", "last", "node", "prefix"]
        )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.asarray(batch.column("prefix")), np.asarray(batch.column("subtree"))
            same = (keys[0] == keys[0][-1]) & (keys[1] == keys[1][-1])
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0  # the last subtree may go on in the next batch
            if cut or (waiting and (waiting[-1].column("prefix")[-1].as_py(), waiting[-1].column("subtree")[-1].as_py()) != (keys[0][0], keys[1][0])):
                waiting.append(batch.slice(0, cut))
                yield resolve(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield resolve(pa.Table.from_batches(waiting))

    return suffixes.repartition("prefix", "subtree").sortWithinPartitions("prefix", "subtree").mapInArrow(grow, schema)


def repeated_windows(documents: DataFrame, window: int = 50) -> DataFrame:
    """Runs of window starts (``doc_id``, ``first``, ``last``) whose words also stand in a document with a smaller id.

    ``documents`` has ``doc_id`` and ``text``. A window is ``window`` (at least
    10) consecutive words of one document. Rows that repeat a doc_id count as
    one document.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = anchor_rows(documents, window)
    shared = anchors.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).where("low < high")
    # a table of its own, so that Spark can split the anchors of a frequent prefix in the join
    shared = shared.select("prefix", F.ceil(F.col("n") / SUBTREE).cast("long").alias("subtrees")).checkpoint()
    places = anchors.join(shared, "prefix").groupBy("doc_id").agg(F.collect_list(F.struct("position", "subtrees")).alias("shared"))
    runs = repeated_runs(suffix_rows(documents.join(places, "doc_id"), window), window).checkpoint()
    opened = runs.where("node IS NOT NULL")
    nodes = opened.groupBy("prefix", "node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    late = opened.join(nodes, ["prefix", "node"]).where("doc_id > low")
    # a later copy within one subtree was found there; here only the first of each subtree are left
    return runs.where("node IS NULL").select("doc_id", "first", "last").unionByName(late.select("doc_id", "first", "last"))


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word of a passage that a document with a smaller id has too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. Null texts have no words.
    """
    runs = repeated_windows(documents, window).groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, first, last in zip(*(batch.column(c) for c in ("text", "first", "last")), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if first.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.minimum(first.values.to_numpy(), len(words)), 1)
                    np.add.at(edges, np.minimum(last.values.to_numpy() + window, len(words)), -1)
                    stays = np.cumsum(edges)[:-1] == 0
                    words = [w for w, stay in zip(words, stays.tolist(), strict=True) if stay]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(runs, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )
