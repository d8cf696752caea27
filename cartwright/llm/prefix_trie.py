"""The tree of turns that conversations share at their start, with figures for every subtree.

Conversations are sorted turn by turn, so those that begin alike stand together. A shard is a run of
sorted conversations; its tree is a row of parentheses, one pair around each subtree. The excess is the
number of pairs open at a place. Blocks of it, each with its least value, find where a pair
closes without reading what lies between. Everything about a subtree is then a difference of two
cumulative values: those at its closing and at its opening parenthesis.

Only the first and the last conversation of a shard can have turns in common with other shards. The nodes
on these two spines are merged by the turns that lead to them. All other nodes are final at once,
so the number of merged rows depends on the number of shards, not on how many conversations agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.source_mix import word_count
from cartwright.llm.staging import staged

#: Turns from which a shard is full. It holds whole conversations.
SHARD_TURNS = 200_000

_NODES = (
    "shard long, node long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, above long, words long, first_spine boolean, last_spine boolean, key string, parent_key string, ends string"
)


class Parentheses:
    """A tree as a row of 1 (opens) and -1 (closes), with the least excess of blocks of 2, 4, 8 ... places."""

    def __init__(self, steps: np.ndarray):
        self.opens = np.flatnonzero(steps > 0)
        self.excess = np.cumsum(steps, dtype=np.int64)
        self.least = [self.excess]
        while len(self.least[-1]) > 1:
            blocks = self.least[-1]
            if len(blocks) % 2:
                blocks = np.append(blocks, len(steps))
            self.least.append(blocks.reshape(-1, 2).min(axis=1))
        #: Leaves that begin up to each place: pairs with nothing inside.
        self.leaves = np.cumsum((steps > 0) & (np.append(steps[1:], 0) < 0))

    def findclose(self, opens: np.ndarray) -> np.ndarray:
        """Where the pairs opened at ``opens`` close: the next place with one open pair less."""
        aim = self.excess[opens] - 1
        at, level = opens + 1, np.full(len(opens), -1)
        for k, blocks in enumerate(self.least):
            # An odd block has no later part in the block above, so it is looked at here.
            ask = np.flatnonzero((level < 0) & (at % 2 == 1))
            hit = blocks[at[ask]] <= aim[ask]
            level[ask[hit]] = k
            at[ask[~hit]] += 1
            at[level < 0] //= 2
        for k in range(len(self.least) - 1, 0, -1):
            down = np.flatnonzero(level >= k)
            at[down] *= 2
            at[down] += self.least[k - 1][at[down]] > aim[down]
        return at


def _shared(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before, from its start."""
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(turns)) - first[row]
    other = first[np.maximum(row - 1, 0)] + depth
    same = (row > 0) & (depth < sizes[np.maximum(row - 1, 0)])
    same[same] = (turns[same] == turns[other[same]]).all(axis=1)
    shared = sizes.copy()
    np.minimum.at(shared, row[~same], depth[~same])
    return shared


def _keys(turns: np.ndarray) -> list[str]:
    """A name for each start of a conversation, the empty one first."""
    state, found = blake2b(digest_size=16), []
    for turn in [b"", *(t.tobytes() for t in turns)]:
        state.update(turn)
        found.append(state.hexdigest())
    return found


def _shard_nodes(shard: int, convs: np.ndarray, turns: np.ndarray, words: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Figures of all nodes in one shard of sorted conversations; ``first`` has the place of each one's first turn."""
    shared, sizes = _shared(turns, first), np.diff(first)
    opened = sizes - shared
    closed = np.append(0, sizes[:-1]) - shared
    runs = np.concatenate(([1], np.stack((closed, opened), axis=1).ravel(), [sizes[-1] + 1]))
    signs = np.concatenate(([1], np.tile([-1, 1], len(sizes)), [-1]))
    tree = Parentheses(np.repeat(signs, runs))
    close = tree.findclose(tree.opens)
    nodes = np.arange(len(tree.opens))
    after = nodes + (close - tree.opens + 1) // 2
    depth = tree.excess[tree.opens] - 1

    row = np.repeat(np.arange(len(sizes)), opened)
    own_words = np.append(0, words[first[row] + depth[1:] - 1]) if len(row) else np.zeros(1, np.int64)
    end = np.cumsum(opened)
    begin_row, end_row = np.searchsorted(end, nodes), np.searchsorted(end, after)
    members = end_row - begin_row
    least = np.minimum.reduceat(np.append(convs, np.iinfo(np.int64).max), np.stack((begin_row, end_row), axis=1).ravel())[::2]
    saved = np.concatenate(([0], np.cumsum((members - 1) * own_words)))
    order = np.lexsort((nodes, depth))
    place = depth[order] * len(nodes) + nodes[order]
    parent = order[np.searchsorted(place, (depth[1:] - 1) * len(nodes) + nodes[1:]) - 1]
    parent = np.append(-1, parent)
    leaves = tree.leaves[close] - tree.leaves[tree.opens] + (after == nodes + 1)

    on_first, on_last = nodes <= sizes[0], after > end[-1]
    keys, above = np.full(len(nodes), None, object), np.zeros(len(nodes), np.int64)
    for spine, i in ((on_first, 0), (on_last, len(sizes) - 1)):
        part = slice(first[i], first[i + 1])
        keys[spine] = _keys(turns[part])
        above[spine] = np.concatenate(([0, 0], np.cumsum(words[part])[:-1]))[: spine.sum()]
    ends = np.full(len(nodes), "", object)
    stops = np.flatnonzero(np.diff(end, append=-1)) + 1
    for a, b in zip([0, *stops], stops):
        ends[end[a]] = ",".join(map(str, convs[a:b].tolist()))
    inside = np.flatnonzero(~(on_first | on_last))
    ends[inside] = [sha256(text.encode()).hexdigest() for text in ends[inside]]

    columns = [np.full(len(nodes), shard), nodes, parent, depth, least, least[parent], members, np.bincount(parent[1:], minlength=len(nodes))]
    columns += [leaves, saved[after] - saved[nodes], above, own_words, on_first, on_last, keys, np.where(parent >= 0, keys[parent], None), ends]
    return pa.RecordBatch.from_arrays([pa.array(c.tolist() if c.dtype == object else c) for c in columns], [c.split()[0] for c in _NODES.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch], least_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard of a task's sorted conversations; the number of a shard grows with its place."""
    shard, held, total = TaskContext.get().partitionId() << 32, [], 0
    for batch in chain(batches, [None]):
        if batch is not None and len(batch):
            held.append(batch)
            total += len(batch["words"].flatten())
        if held and (batch is None or total >= least_turns):
            part = pa.Table.from_batches(held).combine_chunks()
            words = part["words"].combine_chunks()
            turns = np.frombuffer(b"".join(part["path"].to_pylist()), np.int64).reshape(-1, 2)
            first = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
            yield _shard_nodes(shard, part["conv_id"].to_numpy(), turns, words.flatten().to_numpy(), first)
            shard, held, total = shard + 1, [], 0


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each key from its parts, which come one after the other."""
    key, state = None, sha256()
    for batch in batches:
        done = []
        for own, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if own == key:
                state.update(b",")
            else:
                done.append((key, state.hexdigest()))
                key, state = own, sha256()
            state.update(ends.encode())
        yield _named(done)
    yield _named([(key, state.hexdigest())])


def _named(done: list[tuple]) -> pa.RecordBatch:
    done = [d for d in done if d[0]]
    return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "ends_sha256"])


def _merged(spines: DataFrame) -> DataFrame:
    """One row for each node on a spine, from its rows in several shards.

    Sums over shards count what two of them share twice: turns of a first conversation that an earlier shard
    has too, and the end of a last conversation that goes on in a later one.
    """
    by_key, by_shard = Window.partitionBy("key"), Window.partitionBy("shard")
    spines = spines.withColumn("seen", F.col("first_spine") & (F.min("shard").over(by_key) < F.col("shard")))
    spines = spines.withColumn("goes_on", F.col("last_spine") & (F.max("shard").over(by_key) > F.col("shard")))
    seen, last = F.col("seen"), F.col("last_spine")
    spines = spines.withColumns(
        {
            "seen_depth": F.coalesce(F.max(F.when(seen, F.col("depth"))).over(by_shard), F.lit(-1)),
            "seen_words": F.max(F.when(seen, F.col("above") + F.col("words"))).over(by_shard),
            "end_goes_on": F.max(F.when(last, F.struct("depth", "goes_on"))).over(by_shard)["goes_on"],
        }
    )
    twice = F.when(seen, F.col("seen_words") - F.col("above")).otherwise(0)
    own_child = F.col("first_spine") & (F.col("depth") < F.col("seen_depth"))
    merged = spines.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - own_child.cast("long")).alias("n_children"),
        F.sum(F.col("n_leaves") - (last & F.col("end_goes_on")).cast("long")).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + twice).alias("saved_tokens"),
    )
    ends = spines.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    hashed = ends.select("key", "ends").mapInArrow(_hashed_ends, "key string, ends_sha256 string")
    return merged.join(hashed, "key", "left").fillna(sha256().hexdigest(), ["ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct start of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with what sharing it saves.

    A node is a sequence of turns that a conversation begins with, from the empty one; its members are all
    conversations that begin so. Returns conv_id (the smallest member), depth (number of turns),
    parent_conv_id (null at the empty sequence), n_convs (members), n_children, n_leaves (childless nodes of the subtree),
    saved_tokens (words that members after the first repeat, over the subtree) and ends_sha256
    (SHA-256 of the conv_ids that end here, ascending and joined by commas).

    ``conversations`` (``conv_id``) may name further conversations, which then have no turns. A null
    role or text is an empty one, and null turns come first. Equal turn numbers are ordered by
    content. Rows without a conv_id belong to no conversation and are left out; without any
    conversation there are no nodes. Other columns are ignored.

    A task holds the hashes of one shard's turns, 24 bytes each, but never splits a conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    turn = F.struct("turn", F.md5(content).alias("hash"), word_count(text).alias("words"))
    found = turns.select("conv_id", turn.alias("step"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id", F.lit(None).cast(found.schema["step"].dataType).alias("step")))
    steps = F.sort_array(F.collect_list("step"))
    paths = found.where("conv_id IS NOT NULL").groupBy("conv_id").agg(steps.alias("steps"))
    paths = paths.select("conv_id", F.unhex(F.array_join("steps.hash", "")).alias("path"), F.col("steps.words").alias("words"))
    paths = staged(paths, "conversation-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = staged(ordered.mapInArrow(lambda part: _shards(part, shard_turns), _NODES), "trie-shards")

    on_spine = F.col("first_spine") | F.col("last_spine")
    spines = nodes.where(on_spine)
    merged = staged(_merged(spines), "trie-spines")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = merged.join(parents, "parent_key", "left").select(names)

    # A parent on a spine got its smallest member only now. The join is by shard, so no parent has too many rows.
    final = spines.select("shard", F.col("node").alias("parent"), "key").join(merged.select("key", F.col("conv_id").alias("merged_id")), "key")
    own = nodes.where(~on_spine).withColumnRenamed("ends", "ends_sha256").join(final.drop("key"), ["shard", "parent"], "left")
    own = own.withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id"))
    return own.select(names).unionByName(shared)
