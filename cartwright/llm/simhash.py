"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint has a bit for each bit of a 64-bit hash: 1 where more than half of the text's runs
of words have it. To find fingerprints that differ in at most four bits, they are cut into three
segments. One segment of such a pair then differs in one bit at most, so the two are equal once
the right bit of it is left out. The index therefore lists each fingerprint under 64 signatures,
one for each bit left out, and an equality join on the signature brings all candidates together.

Only distinct fingerprints are compared, so copies cost nothing. Fingerprints that share a signature
are searched outwards from one to the next, and each is linked once, which is enough to connect
them: a crowd of near copies gives as many links as it has members, not all pairs. A long list
is dealt into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwright.llm.components import connected
from cartwright.llm.staging import staged
from cartwright.llm.textbytes import chunks
from cartwright.operators.joins import skew_split_join

WORDS = 5
DISTANCE = 4
SEED = 42
#: Fingerprints of a list that one block holds.
BLOCK = 4096
#: Runs of words that are hashed at a time, so that a very long text needs little memory.
_AT_ONCE = 100_000

_SIGNATURE = ["left_out", "rest"]
_UNIT = [*_SIGNATURE, "block", "other_block"]


def fingerprint(hashes: Iterator[np.ndarray]) -> int:
    """The signed 64-bit fingerprint of hashes that come in several arrays; 0 without any."""
    ones, total = np.zeros(64, np.int64), 0
    for part in hashes:
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _run_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included; of the whole text if it has fewer words."""
    for i in range(0, max(1, len(starts) - size + 1) if len(starts) else 0, _AT_ONCE):
        words = text[starts[i] : ends[min(i + _AT_ONCE + size - 1, len(ends)) - 1]].lower().split()
        runs = range(max(1, len(words) - size + 1))
        yield np.fromiter((xxh64_intdigest(b" ".join(words[k : k + size]), SEED) for k in runs), np.uint64, len(runs))


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, chunk in chunks(batch["text"]):
            starts, ends, first = chunk.words()
            for i in range(len(chunk)):
                own, begin = slice(first[i], first[i + 1]), chunk.offsets[i]
                found.append(fingerprint(_run_hashes(chunk.text(i), starts[own] - begin, ends[own] - begin, words)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])


def signature_masks(distance: int) -> list[int]:
    """For each of the 64 bits, the other bits of its segment, as a signed number.

    The segments are as few as leave one of them with at most one of ``distance`` differing bits.
    """
    cuts = np.linspace(0, 64, distance // 2 + 2).round().astype(int)
    masks = [sum(1 << k for k in range(a, b) if k != bit) for a, b in zip(cuts, cuts[1:]) for bit in range(a, b)]
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def spanning_links(prints: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links between distinct ``prints`` at most ``distance`` bits apart that connect all that such links can."""
    ends, others = [], []
    while len(prints):
        queue, prints = [prints[0]], prints[1:]
        while queue and len(prints):
            one = queue.pop()
            near = np.bitwise_count(prints ^ one) <= distance
            if near.any():
                found, prints = prints[near], prints[~near]
                queue.extend(found)
                ends.append(np.repeat(one, len(found)))
                others.append(found)
    return ends, others


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside each unit; the units of a task come one after the other."""
    names = [*_UNIT, "fingerprint"]
    kept = np.zeros((len(names), 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            kept = np.concatenate((kept, np.stack([batch[c].to_numpy().astype(np.int64) for c in names])), axis=1)
        new = np.flatnonzero((kept[:-1, 1:] != kept[:-1, :-1]).any(axis=0)) + 1
        cuts = [0, *new, *([kept.shape[1]] if batch is None else [])]
        ends, others = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for a, b in zip(cuts, cuts[1:]):
            found = spanning_links(kept[-1, a:b].view(np.uint64), distance)
            ends += found[0]
            others += found[1]
        kept = kept[:, cuts[-1] :]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (ends, others)], ["a", "b"])


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` (``fingerprint``) which are ``distance`` bits apart or less."""
    own = F.col("fingerprint")
    signatures = F.array(*[own.bitwiseAND(F.lit(mask).cast("long")) for mask in signature_masks(distance)])
    entries = prints.select("fingerprint", F.posexplode(signatures).alias(*_SIGNATURE))
    listed = entries.withColumn("listed", F.count(F.lit(1)).over(Window.partitionBy(*_SIGNATURE))).where("listed > 1")
    blocks = F.ceil(F.col("listed") / BLOCK)
    dealt = listed.withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks)).withColumn("blocks", blocks)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.where("blocks = 1 OR other <> own")
    units = dealt.select(*_SIGNATURE, F.least("own", "other").alias("block"), F.greatest("own", "other").alias("other_block"), "fingerprint")
    units = units.repartition(*_UNIT).sortWithinPartitions(*_UNIT)
    return units.mapInArrow(lambda part: _links(part, distance), "a long, b long").distinct()


def simhash_components(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """The group of near copies each row of ``docs`` (``doc_id``, ``text``) belongs to.

    Runs of ``words`` words, with A-Z in lower case, joined by one space and with repeats, are hashed by
    XXH64; a shorter text is one run. Fingerprints that differ in at most ``distance`` bits are
    linked. Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links lead to, the document itself included.

    A null text, or one without words, has the fingerprint zero and is linked like any other. Repeated
    rows and ids keep a row each. Null ids count only if a group has no other; then its
    component_id is null. Other columns are ignored.
    """
    prints = docs.select("doc_id", "text").mapInArrow(lambda part: _fingerprints(part, words), "doc_id long, fingerprint long")
    prints = staged(prints, "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected(near_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    grouped = staged(grouped, "fingerprint-groups")
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = staged(grouped.select("fingerprint", "component").join(named, "component").drop("component"), "named-fingerprints")
    found = skew_split_join(prints, named, "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
