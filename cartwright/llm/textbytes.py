"""Vectorised words, lines and hashes over batches of UTF-8 texts.

Texts arrive as Arrow string columns. The helpers work on the raw UTF-8 bytes of many
texts at once, so nothing here loops over characters or words in Python. White space
means the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return; everything else belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together until they hold this many bytes; a longer text comes alone.
CHUNK_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if size > 4 * CHUNK_BYTES:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


class TextChunk:
    """The bytes of consecutive texts; ``offsets[i]:offsets[i + 1]`` are those of text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def characters(self) -> np.ndarray:
        """Code points of each text."""
        heads = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))
        return heads[self.offsets[1:]] - heads[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes that stay within one text."""
        before = np.empty_like(inside)
        after = np.empty_like(inside)
        if len(inside):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
            cuts = self.offsets[1:-1]
            before[cuts[cuts < len(inside)]] = False
            after[cuts[cuts > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each text's first word (one more at the end)."""
        starts, ends = self.spans(~SPACE[self.data])
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes wherever they stand."""
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, TextChunk]]:
    """Cut a string column into chunks of about ``limit`` bytes, each with the row it starts at.

    Nulls count as empty texts. No text is cut.
    """
    base = 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = part.cast(pa.large_string())
        if part.null_count:
            part = part.fill_null("")
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1] if len(part) else np.zeros(1, np.int64)
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, "right")) - 1)
            yield base + i, TextChunk(data[ends[i] : ends[j]], ends[i : j + 1] - ends[i])
            i = j
        base += len(part)


def ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words of one text, and the index of each text's first run."""
    total = max(0, len(words) - n + 1)
    out = words[:total].copy()
    for k in range(1, n):
        out = mix(out * _BASE + words[k : k + total])
    last = np.repeat(first[1:], np.diff(first))[:total]
    keep = np.arange(total) + n <= last
    return out[keep], np.concatenate(([0], np.cumsum(np.maximum(0, np.diff(first) - n + 1))))


def lines(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines (an empty text has one), and the index of each text's first line."""
    breaks = np.flatnonzero(chunk.data == 0x0A)
    first = np.searchsorted(breaks, chunk.offsets) + np.arange(len(chunk) + 1)
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    after_break = np.ones(first[-1], bool)
    after_break[first[:-1]] = False
    starts[after_break], starts[first[:-1]] = breaks + 1, chunk.offsets[:-1]
    before_break = np.ones(first[-1], bool)
    before_break[first[1:] - 1] = False
    ends[before_break], ends[first[1:] - 1] = breaks, chunk.offsets[1:]
    return starts, ends, first


def kept_texts(
    chunk: TextChunk, spans: tuple[np.ndarray, np.ndarray, np.ndarray], keep: np.ndarray, separator: str
) -> pa.Array:
    """The kept spans (words or lines) of each text, joined by a one-byte separator."""
    starts, ends, first = spans
    kept = np.flatnonzero(keep)
    row = np.searchsorted(first, kept, "right") - 1
    edges = np.zeros(len(chunk.data) + 1, np.int8)
    filled = kept[ends[kept] > starts[kept]]
    edges[starts[filled]] += 1
    edges[ends[filled]] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    joints = ends[kept[:-1][row[:-1] == row[1:]]]
    taken[joints] = True
    data = chunk.data.copy()
    data[joints] = ord(separator)
    offsets = np.concatenate(([0], np.cumsum(taken)))[chunk.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(offsets), pa.py_buffer(data[taken]))
