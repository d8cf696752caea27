"""Remove passages that already occur earlier in the collection.

A passage counts as repeated when a window of consecutive words stands somewhere earlier.
Windows are found by doubling: runs of a few words that occur only once cannot be part of a
repeated window, so only runs that repeat are extended to twice their length, level by level,
until the window's length is reached.

Below the last level it is enough to look at a sparse choice of runs. Every window marks the
run with the smallest hash inside it, so equal windows mark equal runs wherever they stand,
and about one word in six has to be compared across the cluster.

Each task first settles what it can see: of equal runs in one batch, only the first is sent
on. A passage that a third of all documents share then reaches the shuffle once per batch.
Runs leave a task in the order of the texts: neighbours share all but their hash and the end of
their position, so the shuffle compresses them well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.staging import staged
from cartwright.llm.textbytes import TextChunk, chunks, kept_texts, mix, ngrams

WINDOW_WORDS = 20
FIRST_WORDS = 10

_RUNS = "hash long, place long, at long, sure boolean"


def _tags(chunk: TextChunk) -> np.ndarray:
    """16 bits of each text's hash above 32 free bits; they tell rows that share an id apart."""
    return ((chunk.hashes(chunk.offsets[:-1], chunk.offsets[1:]) & np.uint64(0xFFFF)) << np.uint64(32)).astype(np.int64)


def _anchors(runs: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``width`` runs: its index, and the index of the run with the smallest hash in it."""
    total = max(0, len(runs) - width + 1)
    least, where = runs[:total].copy(), np.zeros(total, np.int64)
    for k in range(1, width):
        smaller = runs[k : k + total] < least
        least[smaller] = runs[k : k + total][smaller]
        where[smaller] = k
    windows = np.flatnonzero(np.arange(total) + width <= np.repeat(first[1:], np.diff(first))[:total])
    return windows, windows + where[windows]


class _Level:
    """Runs of one length in a batch of texts, chosen by what the level before left over."""

    def __init__(self, length: int, window: int):
        self.length, self.window = length, window

    def runs(self, chunk: TextChunk, marks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text and word position of each run to compare.

        ``marks`` holds ``text << 32 | position`` of the repeated runs of half the length.
        """
        starts, ends, first = chunk.words()
        words = chunk.hashes(starts, ends)
        hashes, from_run = ngrams(words, first, self.length)
        width = self.window - self.length + 1
        if marks is None:
            chosen = np.arange(len(hashes))
        else:
            half, from_half = ngrams(words, first, self.length // 2)
            windows, anchors = _anchors(half, from_half, self.window - self.length // 2 + 1)
            text = np.searchsorted(from_half, windows, "right") - 1
            alive = np.isin((text << 32) + anchors - from_half[text], marks)
            text, at = text[alive], (windows - from_half[text])[alive]
            if width == 1:
                chosen = from_run[text] + at
            else:  # every run of this level inside a surviving window
                edges = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(edges, from_run[text] + at, 1)
                np.add.at(edges, from_run[text] + at + width, -1)
                chosen = np.flatnonzero(np.cumsum(edges[:-1]))
        if width > 1:
            chosen = np.intersect1d(chosen, _anchors(hashes, from_run, width)[1])
        text = np.searchsorted(from_run, chosen, "right") - 1
        return hashes[chosen], text, chosen - from_run[text]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["place"].to_numpy(zero_copy_only=False)
            marks = _Marks(batch) if "marks" in batch.schema.names else None
            parts = []
            for row, chunk in chunks(batch["text"]):
                tags = _tags(chunk)
                hashes, text, at = self.runs(chunk, marks and marks.of(row, tags))
                parts.append((hashes, places[row + text], tags[text] + at))
            hashes, place, at = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), places[:0], places[:0])
            order = np.lexsort((at & 0xFFFFFFFF, place, hashes))
            hashes, place, at = hashes[order], place[order], at[order]
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            group = np.cumsum(new) - 1
            lead = np.flatnonzero(new)[group] if len(new) else group
            if self.length == self.window:  # repeated: something stands earlier
                sure = (place != place[lead]) | ((at ^ at[lead]) & 0xFFFFFFFF != 0)
                alone = sure
            else:  # repeated: there is another one
                sure = np.bincount(group, minlength=1)[group] > 1 if len(group) else new
                alone = sure & ~new
            own = mix(hashes ^ mix(place.astype(np.uint64) + mix(at.astype(np.uint64))))
            hashes = np.where(alone, own, hashes).view(np.int64)
            in_texts = np.argsort(order)
            yield pa.RecordBatch.from_arrays([pa.array(x[in_texts]) for x in (hashes, place, at, sure)], ["hash", "place", "at", "sure"])


class _Marks:
    """Marked word positions per row of a batch, as left by the level before."""

    def __init__(self, batch: pa.RecordBatch):
        self.row = batch["marks"].value_parent_indices().to_numpy()
        self.at = batch["marks"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)

    def of(self, row: int, tags: np.ndarray) -> np.ndarray:
        """``text << 32 | position`` of the marks that belong to the chunk starting at ``row``."""
        begin, end = np.searchsorted(self.row, [row, row + len(tags)])
        text, at = self.row[begin:end] - row, self.at[begin:end]
        mine = at >> 32 == tags[text] >> 32
        return (text[mine] << 32) + (at[mine] & 0xFFFFFFFF)


def _marked(docs: DataFrame, runs: DataFrame, last: bool) -> DataFrame:
    """``docs`` with the positions of their repeated runs."""
    same = Window.partitionBy("hash")
    if last:
        repeated = F.rank().over(same.orderBy("place", F.col("at").bitwiseAND(0xFFFFFFFF))) > 1
    else:
        repeated = F.count(F.lit(1)).over(same) > 1
    found = runs.withColumn("repeated", F.col("sure") | repeated).where("repeated")
    marks = staged(found.groupBy("place").agg(F.collect_list("at").alias("marks")), "run-marks")
    none = F.array().cast("array<bigint>")
    return docs.join(marks, "place", "left").select("doc_id", "place", "text", F.coalesce("marks", none).alias("marks"))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, first: int = FIRST_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the words of passages that occur earlier.

    Words are separated by ASCII white space and compared as they are. A word goes when a
    window of ``window`` words that covers it also starts earlier: in a document with a
    smaller id, or further up in the same one. ``first`` is the run length to begin with;
    doubling it must lead to ``window``. Returns doc_id, text (the other words joined by one
    space), n_words (before removal) and n_removed.

    A null text has no words; a text of fewer than ``window`` words stays whole. Null ids
    come last. Rows that repeat an id are parts of one document: an equal start is not an
    earlier one, so repeated rows keep what the first of them keeps. Other columns are ignored.
    """
    lengths = [first]
    while lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    if first < 1 or lengths[-1] != window:
        raise ValueError(f"doubling {first} does not lead to {window}")
    plain = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("place"), "text")
    marked = plain.select("place", "text")
    for length in lengths:
        runs = marked.drop("doc_id").mapInArrow(_Level(length, window).__call__, _RUNS)
        marked = _marked(plain, runs, length == window)

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = _Marks(batch)
            for row, chunk in chunks(batch["text"]):
                starts, ends, first_word = chunk.words()
                found = marks.of(row, _tags(chunk))
                begin = first_word[found >> 32] + (found & 0xFFFFFFFF)
                edges = np.bincount(begin, minlength=len(starts) + 1) - np.bincount(begin + window, minlength=len(starts) + 1)
                removed = np.cumsum(edges)[: len(starts)] > 0
                lost = np.concatenate(([0], np.cumsum(removed)))[first_word]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(chunk)),
                        kept_texts(chunk, (starts, ends, first_word), ~removed, " ").cast(pa.string()),
                        pa.array(np.diff(first_word).astype(np.int64)),
                        pa.array(np.diff(lost).astype(np.int64)),
                    ],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return marked.select("doc_id", "text", "marks").mapInArrow(without, "doc_id long, text string, n_words long, n_removed long")
