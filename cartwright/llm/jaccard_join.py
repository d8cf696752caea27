"""Link documents whose sets of word n-grams are alike, and name the groups that links form.

Two sets that are alike share a member among the first few of each, if both are sorted rarest
first. An index lists, for each such member, the sets that have it, ordered by size and with
the member's position. Sizes and positions rule out most pairs of a list before any set is read.
A sketch rules out most of the others: it holds the parity of the members that fall into each
of 1024 slots, and two sketches never differ in more slots than the sets do in members.

Answers of like sets are nearly the same, so they are not worked out one by one. First each
set is compared with its next few neighbours in a list, put in several orders so that a large
group does not fall into small ones. The links found join sets into groups,
and from then on a set takes over the answers of its group: only pairs from different groups
are still compared, and a list that one group fills is skipped. A list of thousands of near
copies thus costs a few comparisons a set instead of all pairs, and no link between groups is
lost.

Each list has two blocks, by position. Of two like sets the smaller has a shared member very early, since
hardly any of its members are missing from the other. Entries at later positions form the back
block, which serves as the larger side only, so two back blocks are never compared. Documents with a
long common boilerplate and some text of their own have it in their back blocks. Should
sets come closer to the threshold than that without reaching it, each such pair is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.components import connected
from cartwright.llm.staging import staged
from cartwright.llm.textbytes import TextChunk, chunks, mix, ngrams

WORDS = 5
PERCENT = 80
#: As many of the most common members are sorted last, most common at the end; all others count
#: as equally rare. This bounds what tasks receive (16 bytes a member), and only speed depends on it.
COMMON_MEMBERS = 1_000_000
NEIGHBOURS = 4
#: Orders of a list besides that by size; they mix sets of about the same size.
MIXED_ORDERS = 3
#: Longer lists are dealt into parts of about this size for the first comparison, twice over.
DEAL = 5000
SKETCH_BITS = 1024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingles(chunk: TextChunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and the text each belongs to.

    A text with fewer words has its whole word sequence as the only member.
    """
    lower = TextChunk(_LOWER[chunk.data], chunk.offsets)
    starts, ends, first = lower.words()
    hashes = lower.hashes(starts, ends)
    grams, from_gram = ngrams(hashes, first, words)
    members, texts = [grams], [np.repeat(np.arange(len(chunk)), np.diff(from_gram))]
    for size in range(1, words):
        short = np.flatnonzero(np.diff(first) == size)
        if len(short):
            grams, from_gram = ngrams(hashes, first, size)
            members.append(mix(grams[from_gram[short]] + np.uint64(size)))
            texts.append(short)
    members, texts = np.concatenate(members), np.concatenate(texts)
    order = np.lexsort((members, texts))
    members, texts = members[order], texts[order]
    new = np.ones(len(members), bool)
    new[1:] = (members[1:] != members[:-1]) | (texts[1:] != texts[:-1])
    return members[new], texts[new]


def _shared_in_batch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [np.zeros(0, np.uint64)] + [shingles(chunk, words)[0] for _, chunk in chunks(batch["text"])]
        members, counts = np.unique(np.concatenate(members), return_counts=True)
        shared = counts > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(members[shared].view(np.int64)), pa.array(counts[shared].astype(np.int64))], ["member", "n"]
        )


def _prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit key, sketch and first members of each text's set; of equal sets in a batch, the smallest id has the members."""
    for batch in batches:
        places = batch["place"].to_numpy(zero_copy_only=False)
        sizes, keys, sketches, firsts, lengths = [], [], [], [], []
        for _, chunk in chunks(batch["text"]):
            members, texts = shingles(chunk, words)
            size = np.bincount(texts, minlength=len(chunk))
            begin = np.cumsum(size) - size
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64))) for part in (members, mix(members ^ np.uint64(99)))]
            keys.append(np.stack([total[begin + size] - total[begin] for total in sums]))
            slots = texts * SKETCH_BITS + (members >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
            odd = np.bincount(slots, minlength=len(chunk) * SKETCH_BITS) & 1
            sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
            at = np.minimum(np.searchsorted(common[0], members), max(0, len(common[0]) - 1))
            rank = np.where(common[0][at] == members, common[1][at], 0) if len(common[0]) else np.zeros(len(members), np.int64)
            order = np.lexsort((members, rank, texts))
            prefix = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
            chosen = np.arange(len(members)) - begin[texts] < prefix[texts]
            sizes.append(size)
            firsts.append(members[order][chosen])
            lengths.append(prefix)
        sizes, keys, lengths = np.concatenate(sizes), np.concatenate(keys, axis=1), np.concatenate(lengths)
        order = np.lexsort((places, keys[1], keys[0]))
        repeats = order[1:][(keys[:, order[1:]] == keys[:, order[:-1]]).all(axis=0)]
        lengths_kept = lengths.copy()
        lengths_kept[repeats] = 0
        members = np.concatenate(firsts)[np.repeat(lengths_kept > 0, lengths)]
        offsets = pa.array(np.concatenate(([0], np.cumsum(lengths_kept))).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["place"],
                pa.array(sizes.astype(np.int64)),
                pa.array(keys[0].view(np.int64)),
                pa.array(keys[1].view(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(sketches)), SKETCH_BITS // 64).cast(pa.list_(pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(members.view(np.int64))),
            ],
            ["doc_id", "place", "size", "key_a", "key_b", "sketch", "members"],
        )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, chunk in chunks(batch["text"]):
            members, texts = shingles(chunk, words)
            offsets = pa.array(np.searchsorted(texts, np.arange(len(chunk) + 1)).astype(np.int32))
            members = pa.ListArray.from_arrays(offsets, pa.array(members.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["place"].slice(row, len(chunk)), members], ["place", "members"])


class _Joiner:
    """One run of the join over ``docs`` (doc_id, place, text)."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self.docs, self.words, self.percent = docs, words, percent
        spark = docs.sparkSession
        counted = docs.select("text").mapInArrow(lambda part: _shared_in_batch(part, words), "member long, n long")
        counted = staged(counted.groupBy("member").agg(F.sum("n").alias("n")), "gram-counts")
        # Whole powers of two keep the table of how many members are how common short.
        power = F.floor(F.log2("n"))
        least, found = 64, 0
        for row in counted.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
            found += row["count"]
            if found > COMMON_MEMBERS:
                break
            least = row["power"]
        common = counted.where(power >= least).toArrow()
        ids = common["member"].to_numpy().view(np.uint64)
        order = np.argsort(ids)
        table = spark.sparkContext.broadcast((ids[order], common["n"].to_numpy()[order]))
        schema = "doc_id long, place long, size long, key_a long, key_b long, sketch array<long>, members array<long>"
        self.texts = staged(docs.mapInArrow(lambda part: _prefixes(part, words, percent, table.value), schema), "gram-sets")
        same = self.texts.where("size > 0").groupBy("key_a", "key_b").agg(F.min("place").alias("node"))
        self.nodes = staged(same, "gram-nodes")

    def lists(self) -> DataFrame:
        """Entries (member, node, size, position, sharing) of the index lists that hold several sets."""
        own = self.texts.join(self.nodes.select(F.col("node").alias("place")), "place", "left_semi")
        entries = own.select(F.col("place").alias("node"), "size", F.posexplode("members").alias("position", "member"))
        entries = entries.withColumn("sharing", F.count(F.lit(1)).over(Window.partitionBy("member")))
        return staged(entries.where("sharing > 1"), "gram-lists")

    def possible(self, size: Column, position: Column, other_size: Column, other_position: Column) -> Column:
        """Whether two sets can be alike if this is the first member they share."""
        p = self.percent
        fits = (100 * size >= p * other_size) & (100 * other_size >= p * size)
        most = F.least(size - position, other_size - other_position)
        return fits & ((100 + p) * most >= p * (size + other_size))

    def in_front(self, size: Column, position: Column) -> Column:
        """Whether the first member shared with a like set that isn't smaller can stand here."""
        return (100 + self.percent) * (size - position) >= 2 * self.percent * size

    def neighbours(self, lists: DataFrame, deal: int) -> DataFrame:
        """Pairs of sets that stand close together in a list."""
        part = F.pmod(F.xxhash64("node", F.lit(deal)), F.ceil(F.col("sharing") / DEAL))
        band = F.floor(F.log("size") / max(math.log(100 / self.percent), 1e-9))
        mixed = [(band, F.xxhash64("node", F.lit(deal), F.lit(turn)), "node") for turn in range(MIXED_ORDERS)]
        orders = [Window.partitionBy("member", "part").orderBy(*order) for order in [("size", "node"), *mixed]]
        entry = F.struct("node", "size", "position")
        ahead = F.array(*[F.lead(entry, k).over(order) for order in orders for k in range(1, NEIGHBOURS + 1)])
        pairs = lists.withColumn("part", part).withColumn("ahead", ahead).withColumn("other", F.explode("ahead"))
        fits = self.possible(F.col("size"), F.col("position"), F.col("other.size"), F.col("other.position"))
        return self.near(pairs.where(fits).select("node", F.col("other.node").alias("other")))

    def across(self, lists: DataFrame, groups: DataFrame) -> DataFrame:
        """All pairs of a list that belong to different groups, lists of one group being skipped."""
        # A quarter of the sketch goes along, because a set that no neighbour was like meets its whole list here.
        parts = F.array(*[F.col("sketch")[i].bitwiseXOR(F.col("sketch")[i + 4]).bitwiseXOR(F.col("sketch")[i + 8]).bitwiseXOR(F.col("sketch")[i + 12]) for i in range(4)])
        small = self.texts.select(F.col("place").alias("node"), parts.alias("sketch"))
        grouped = lists.join(small, "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component", "sharing")
        grouped = staged(grouped, "gram-groups")
        counts = grouped.groupBy("member", "group").count().groupBy("member")
        main = counts.agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
        main = main.where("groups > 1").select("member", "main")
        rest = grouped.join(main, "member").where("group <> main").select(*[F.col(c).alias(f"other_{c}" if c != "member" else c) for c in grouped.columns])
        fits = self.possible(F.col("size"), F.col("position"), F.col("other_size"), F.col("other_position"))
        fits = fits & self.close(F.col("sketch"), F.col("other_sketch"), 4, F.col("size") + F.col("other_size"))
        front, other_front = self.in_front(F.col("size"), F.col("position")), self.in_front(F.col("other_size"), F.col("other_position"))
        larger = grouped.join(rest.where(other_front), "member").where("size >= other_size")
        smaller = grouped.where(front).join(rest, "member").where("size < other_size")
        pairs = larger.unionByName(smaller).where(F.col("group") != F.col("other_group")).where(fits)
        return self.near(pairs.select("node", F.col("other_node").alias("other")))

    def near(self, found: DataFrame) -> DataFrame:
        """The distinct pairs (a, b) of ``found`` whose sketches allow that the sets are alike."""
        pairs = found.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).where("a <> b").distinct()
        for end in ("a", "b"):
            own = self.texts.select(F.col("place").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}"))
            pairs = pairs.join(own, end)
        close = self.close(F.col("sketch_a"), F.col("sketch_b"), SKETCH_BITS // 64, F.col("size_a") + F.col("size_b"))
        return pairs.where(close).select("a", "b").distinct()

    def close(self, sketch: Column, other: Column, length: int, sizes: Column) -> Column:
        """Whether sketches of ``length`` numbers allow that two sets of ``sizes`` members together are alike."""
        apart = sum((F.bit_count(sketch[i].bitwiseXOR(other[i])) for i in range(length)), F.lit(0))
        return (100 + self.percent) * apart <= (100 - self.percent) * sizes

    def alike(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are alike, by comparing the whole sets."""
        ends = pairs.select(F.explode(F.array("a", "b")).alias("place")).distinct()
        texts = self.docs.select("place", "text").join(staged(ends, "gram-ends").hint("merge"), "place", "left_semi")
        words = self.words
        sets = staged(texts.mapInArrow(lambda part: _sets(part, words), "place long, members array<long>"), "gram-members")
        joined = pairs.join(sets.select(F.col("place").alias("a"), F.col("members").alias("of_a")), "a")
        joined = joined.join(sets.select(F.col("place").alias("b"), F.col("members").alias("of_b")), "b")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - shared
        return staged(joined.where(100 * shared >= self.percent * union).select("a", "b"), "gram-links")

    def groups(self) -> DataFrame:
        """(node, component) of all nodes that have a link."""
        lists = self.lists()
        tried = staged(self.neighbours(lists, 0), "gram-pairs")
        links = self.alike(tried)
        long_lists = lists.where(F.col("sharing") > DEAL)
        if not long_lists.isEmpty():
            again = staged(self.neighbours(long_lists, 1).join(tried, ["a", "b"], "left_anti"), "gram-pairs")
            links, tried = links.unionByName(self.alike(again)), tried.unionByName(again)
        groups = connected(links)
        rest = staged(self.across(lists, groups).join(tried, ["a", "b"], "left_anti"), "gram-pairs")
        if rest.isEmpty():
            return groups
        return connected(links.unionByName(self.alike(rest)))


def jaccard_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of alike documents each row of ``docs`` (``doc_id``, ``text``) belongs to.

    A document's set holds its distinct runs of ``words`` words, with A-Z in lower case; a
    shorter text is one run. Two documents are linked when their sets' intersection is at
    least ``percent`` per cent of the union. Returns doc_id, n_shingles (size of the set) and
    component_id, the smallest doc_id that links lead to, the document itself included.

    A text without words, or null, has an empty set and no links. Rows that repeat an id are
    one document with several texts. A null id comes after all others, and rows with null ids
    are one document too. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("place"), "text")
    join = _Joiner(docs, words, percent)
    groups = join.groups()
    own = join.texts.select("doc_id", "place", "size", "key_a", "key_b")
    named = own.join(join.nodes, ["key_a", "key_b"], "left").join(groups, "node", "left")
    component = F.least(F.coalesce("component", "node", "place"), F.col("place"))
    component = F.when(component < 2**63 - 1, component)
    return named.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
