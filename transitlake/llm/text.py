"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FNV_OFFSET, FNV_PRIME = np.uint64(0xCBF29CE484222325), np.uint64(0x100000001B3)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Bytes that are no part of a whitespace-separated word.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII bytes other than letters and digits; bytes of other scripts always belong to a word.
NO_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def utf8_chunks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``limit`` bytes (or one longer row).

    Yields the first row's index, the run's bytes and the row offsets in them
    (one more than rows). Null rows have no bytes.
    """
    binary = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if not len(binary):
        return
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(binary):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the words in ``data``, and the first word of each row (one more than rows).

    ``gaps`` marks the bytes between words; a word never crosses a row's end.
    """
    inside = np.empty(len(data) + 1, bool)
    inside[:-1], inside[-1] = ~gaps[data], False
    before = np.concatenate(([False], inside[:-1]))
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit FNV-1a hash of each span of bytes, mixed."""
    order = np.argsort(-lengths, kind="stable")
    at, sizes = starts[order], lengths[order]
    hashes = np.full(len(starts), FNV_OFFSET)
    open_spans = len(starts) - np.cumsum(np.bincount(lengths))[:-1] if len(lengths) else []
    for k, n in enumerate(open_spans):  # the n longest spans have a byte at k
        hashes[:n] = (hashes[:n] ^ data[at[:n] + k]) * FNV_PRIME
    out = np.empty_like(hashes)
    out[order] = mix(hashes ^ sizes.astype(np.uint64))
    return out


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Running Karp-Rabin hash of every ``size`` consecutive word hashes; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * FNV_PRIME + words[k : k + n]
    return mix(total)


def lower_word_hashes(column: pa.Array, piece: int = 1 << 22) -> Iterator[np.ndarray]:
    """Hashes of the whitespace-separated words of each row, A-Z lower-cased; null rows have none.

    A long text is cut at blanks into pieces of about ``piece`` bytes, so that
    it takes little more memory than its word hashes.
    """
    for _, data, offsets in utf8_chunks(column):
        lower = data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5
        if len(data) <= piece:
            starts, lengths, first = word_spans(lower, offsets, BLANKS)
            hashes = hash_spans(lower, starts, lengths)
            yield from (hashes[first[k] : first[k + 1]] for k in range(len(first) - 1))
            continue
        found, start = [], 0
        while start < len(lower):
            end = start + piece
            while end < len(lower) and not BLANKS[lower[end]]:
                end += 1
            part = lower[start:end]
            starts, lengths, _ = word_spans(part, np.array([0, len(part)]), BLANKS)
            found.append(hash_spans(part, starts, lengths))
            start = end
        yield np.concatenate(found)
