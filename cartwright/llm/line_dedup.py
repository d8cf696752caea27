"""Drop lines that many documents repeat, keeping each in one document only.

Repeated lines are settled batch by batch, from the largest ids down. What earlier batches
have settled lies in sorted runs, arranged in levels: a batch joins its lines against the
runs, keeps those no run holds and adds them as a run of its own. When a level is full, its
runs are merged into one run of the next level, so a batch never meets more than a few runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.staging import staged
from cartwright.llm.textbytes import SPACE, TextChunk, chunks, kept_texts, lines, mix

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
KEY = ["key_a", "key_b"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_OTHER_BYTES = np.random.default_rng(5).permutation(256).astype(np.uint8)


class SortedRuns:
    """Keys seen so far, as sorted Parquet runs in levels of at most ``fan_out`` runs each."""

    def __init__(self, fan_out: int = 4):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` whose key is in no run."""
        for run in self.runs():
            batch = batch.join(run.hint("merge"), KEY, "left_anti")
        return batch

    def add(self, run: DataFrame) -> DataFrame:
        """Store ``run`` sorted by key and return it; merge levels that are full."""
        added = staged(run.repartition(*KEY).sortWithinPartitions(*KEY), "line-run")
        self._place(added.select(*KEY), 0)
        return added

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            merged, *others = self.levels[level]
            for other in others:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self._place(staged(merged.repartition(*KEY).sortWithinPartitions(*KEY), "line-run"), level + 1)


def line_keys(chunk: TextChunk, spans: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """128-bit key of each line, trimmed and with A-Z in lower case, and the key's code points."""
    starts, ends, _ = spans
    solid = np.flatnonzero(~SPACE[chunk.data])
    begin, end = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    blank = begin == end
    solid = np.append(solid, 0)
    begin = np.where(blank, 0, solid[begin])
    end = np.where(blank, 0, solid[end - 1] + 1)
    lower = TextChunk(_LOWER[chunk.data], chunk.offsets)
    other = TextChunk(_OTHER_BYTES[lower.data], chunk.offsets)
    heads = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
    return lower.hashes(begin, end), other.hashes(begin, end), heads[end] - heads[begin]


def _long_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["place"].to_numpy(zero_copy_only=False)
        for at, chunk in chunks(batch["text"]):
            spans = lines(chunk)
            a, b, size = line_keys(chunk, spans)
            row = np.repeat(np.arange(len(chunk)), np.diff(spans[2]))
            found = np.unique(np.stack((row.astype(np.uint64), a, b))[:, size >= least], axis=1)
            columns = [ids[at + found[0].astype(np.int64)], found[1].view(np.int64), found[2].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", *KEY])


def _in_row(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a + mix(b + mix(row.astype(np.uint64))))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        drops = batch["drops"]
        rows = drops.value_parent_indices().to_numpy()
        pairs = drops.flatten()
        a, b = (pairs.field(k).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for k in KEY)
        for at, chunk in chunks(batch["text"]):
            spans = lines(chunk)
            own_a, own_b, _ = line_keys(chunk, spans)
            counts = np.diff(spans[2])
            near = (rows >= at) & (rows < at + len(chunk))
            dropped = np.isin(_in_row(np.repeat(np.arange(len(chunk)), counts), own_a, own_b), _in_row(rows[near] - at, a[near], b[near]))
            lost = np.add.reduceat(np.append(dropped, False).astype(np.int64), spans[2][:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(at, len(chunk)),
                    kept_texts(chunk, spans, ~dropped, "\n").cast(pa.string()),
                    pa.array(counts.astype(np.int64)),
                    pa.array(lost),
                ],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )


def drop_repeated_lines(
    docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS, batches: int = 6
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines that many documents share.

    Lines compare without white space at their ends and without regard to A-Z or a-z. A line
    of at least ``least_characters`` code points that at least ``least_documents`` documents
    hold stays only in the document with the largest id. Returns doc_id, text (the other
    lines, joined by line feeds), n_lines (before dropping) and n_dropped.

    A null text is an empty text, which has one empty line. Rows that repeat an id count as
    one document; a null id is the smallest of all. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("place"))
    found = docs.select("place", "text").mapInArrow(
        lambda part: _long_lines(part, least_characters), "place long, key_a long, key_b long"
    )
    found = staged(found.distinct(), "long-lines")
    common = found.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"))
    common = staged(common.where(F.col("documents") >= least_documents), "common-lines")
    repeated = staged(found.join(common.select(*KEY), KEY), "repeated-lines")

    shares = [1 - i / batches for i in range(1, batches)]
    cuts = sorted(set((repeated.agg(F.percentile_approx("place", shares)).first()[0] if shares else None) or []), reverse=True)
    runs, keepers = SortedRuns(), []
    for upper, lower in zip([None, *cuts], [*cuts, None]):
        batch = repeated
        if upper is not None:
            batch = batch.where(F.col("place") <= upper)
        if lower is not None:
            batch = batch.where(F.col("place") > lower)
        batch = batch.groupBy(*KEY).agg(F.max("place").alias("place"))
        if keepers:
            # Stored first, or Spark would join every copy of a line with the runs and reduce them afterwards.
            batch = staged(batch, "line-batch")
        keepers.append(runs.add(runs.unseen(batch)))
    kept = keepers[0]
    for more in keepers[1:]:
        kept = kept.unionByName(more)

    drops = repeated.join(kept, ["place", *KEY], "left_anti").groupBy("place").agg(F.collect_list(F.struct(*KEY)).alias("drops"))
    none = F.array().cast("array<struct<key_a: bigint, key_b: bigint>>")
    # Texts are dealt out by id at every size, so the plan does not turn when the drops outgrow a broadcast.
    marked = docs.join(staged(drops, "line-drops").hint("merge"), "place", "left").select("doc_id", "text", F.coalesce("drops", none).alias("drops"))
    return marked.mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_dropped long")
