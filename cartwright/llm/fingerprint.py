"""Document fingerprints: which byte triplets a text uses, as quartile codes.

Every triplet of nearby bytes is hashed into one of 256 buckets. Each bucket is then coded
by the quarter of all buckets its count falls into, and the text's length is coded on a
logarithmic scale. A small edit moves few buckets across a quartile, so the digests of
similar texts differ in few places, whatever the texts' size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.textbytes import TextChunk, chunks

BUCKETS = 256
#: Places of the three bytes in a window of four.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: Unrelated digests differ by about 1.25 a bucket; from here on two texts count as unlike.
FAR_APART = 1.25 * BUCKETS
#: What one step of the length code (a factor of about 1.2) adds to a difference, and the most it can add.
LENGTH_STEP, LENGTH_MOST = 4, 64

_TABLES = np.random.default_rng(3).integers(0, BUCKETS, (len(TRIPLETS), 3, 256)).astype(np.uint8)


def bucket_counts(chunk: TextChunk) -> np.ndarray:
    """Triplets per text and bucket."""
    data, sizes = chunk.data, np.diff(chunk.offsets)
    row = np.repeat(np.arange(len(chunk), dtype=np.int64) * BUCKETS, sizes)
    left = np.repeat(chunk.offsets[1:], sizes) - np.arange(len(data))
    total = np.zeros(len(chunk) * BUCKETS, np.int64)
    for places, tables in zip(TRIPLETS, _TABLES):
        n = max(0, len(data) - places[-1])
        bucket = tables[0][data[:n]]
        for place, table in zip(places[1:], tables[1:]):
            bucket = bucket ^ table[data[place : place + n]]
        inside = left[:n] > places[-1]
        total += np.bincount((row[:n] + bucket)[inside], minlength=len(total))
    return total.reshape(-1, BUCKETS)


def digests(texts: pa.Array) -> np.ndarray:
    """One row of codes per text: the length code, then a code from 0 to 3 per bucket."""
    out = [np.zeros((0, BUCKETS + 1), np.uint8)]
    for _, chunk in chunks(texts):
        counts = bucket_counts(chunk)
        ordered = np.sort(counts, axis=1)
        codes = np.zeros((len(chunk), BUCKETS + 1), np.uint8)
        for quarter in (1, 2, 3):
            codes[:, 1:] += counts > ordered[:, quarter * BUCKETS // 4 - 1, None]
        codes[:, 0] = np.minimum(255, np.round(np.log1p(np.diff(chunk.offsets)) / np.log(1.2)))
        out.append(codes)
    return np.concatenate(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling to 0 for unrelated ones, row by row."""
    a, b = a.astype(np.int16), b.astype(np.int16)
    apart = np.abs(a[:, 1:] - b[:, 1:]).sum(axis=1) + np.minimum(LENGTH_MOST, LENGTH_STEP * np.abs(a[:, 0] - b[:, 0]))
    return np.maximum(0.0, 1.0 - apart / FAR_APART)


def as_text(codes: np.ndarray) -> list[str]:
    """Digests in hexadecimal: two digits for the length, one for every two buckets."""
    pairs = codes[:, 1::2] * 4 + codes[:, 2::2]
    packed = np.concatenate((codes[:, :1], pairs[:, ::2] * 16 + pairs[:, 1::2]), axis=1).astype(np.uint8)
    return [row.tobytes().hex() for row in packed]


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


OUTPUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and compare it with the row after it; rows that are ``ahead`` only serve as the latter."""
    names = [part.split()[0] for part in OUTPUT.split(", ")]
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        held = table.slice(len(table) - 1)
        if len(table) < 2:
            continue
        texts = table["text"].to_pylist()
        own = np.flatnonzero(~table["ahead"].to_numpy()[:-1])
        changed = [edited(texts[i], texts[i + 1]) for i in own]
        codes, new_codes = digests(table["text"].combine_chunks()), digests(pa.array(changed, pa.large_string()))
        columns = [
            table["doc_id"].take(pa.array(own)).combine_chunks(),
            pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed], pa.string()),
            pa.array(as_text(codes[own]), pa.string()),
            pa.array(as_text(new_codes), pa.string()),
            pa.array(likeness(codes[own], new_codes)),
            pa.array(likeness(codes[own], codes[own + 1])),
        ]
        yield pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], names)


def fingerprints(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint of each text and of an edited copy of it, and how alike they are.

    The edited copy ends in the start of the next document by ascending doc_id (see
    :func:`edited`); after the last document comes the first. Returns doc_id, n_chars (code
    points), edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (how
    alike the next document's fingerprint is), likeness running from 0 to 1.

    A null text is an empty text. Rows without an id come last; rows that repeat an id follow
    each other by text. Equal texts have equal fingerprints, and empty texts are fully alike.

    ``blocks`` ranges of ids (four per shuffle partition by default) are processed apart.
    The first row of each range is also sent to the range before it, so no task has to see
    another's rows.
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    last_id = F.lit(2**63 - 1)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", last_id).alias("place"))
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    cuts = np.unique(docs.agg(F.percentile_approx("place", shares, 20 * blocks)).first()[0] or []).astype(np.int64)

    @F.pandas_udf("int")
    def block_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), "right").astype(np.int32))

    firsts = docs.select("place").withColumn("block", block_of("place")).groupBy("block").agg(F.min("place")).collect()
    starts = np.sort(np.array([r[1] for r in firsts], np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(place: pd.Series) -> pd.Series:
        """The row's range and, for the first of a range, the one before it as -1 - range."""
        own = np.searchsorted(starts, place.to_numpy(), "right") - 1
        is_first = starts[own] == place.to_numpy()
        return pd.Series([[k, -1 - (k - 1) % len(starts)] if f else [k] for k, f in zip(own.tolist(), is_first)])

    placed = docs.withColumn("range", F.explode(ranges_of("place"))).withColumn("ahead", F.col("range") < 0)
    placed = placed.withColumn("range", F.when(F.col("ahead"), -1 - F.col("range")).otherwise(F.col("range")))
    parts = placed.repartition(max(1, blocks // 4), "range").sortWithinPartitions("range", "ahead", "place", "text")
    return parts.select("doc_id", "text", "ahead").mapInArrow(_compare, OUTPUT)
