"""The tree of shared conversation starts against a plain Python version, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cartwright.llm.prefix_trie import Parentheses, prefix_trie
from tests.llm.made_up import WORD

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words int, key int"


def _conversations(seed: int) -> dict[int, list[tuple]]:
    """Made-up chat turns of which many conversations share the first ones; some are copies, one has no turns."""
    draw = random.Random(seed)
    turns = [("user", "hello  there"), ("user", "One\ttwo three"), ("assistant", ""), (None, "hello  there"), ("user", None), ("é", "a b c d")]
    found = {}
    for i in range(160):
        found[i * 3 - 20] = [draw.choice(turns[: draw.choice([1, 2, 6])]) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))]
    for i in range(1000, 1060):
        found[i] = [("user", "copied"), ("assistant", "as it is")]
    return found


def _expected(found: dict[int, list[tuple]]) -> list[tuple]:
    clean = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in found.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(clean):
        for d in range(len(clean[c]) + 1):
            members[clean[c][:d]].append(c)
            if d:
                children[clean[c][: d - 1]].add(clean[c][:d])
    own = lambda node: (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(child) for child in children[node]]
        return sum(p[0] for p in parts) or 1, own(node) + sum(p[1] for p in parts)

    rows = []
    for node, ids in list(members.items()):
        leaves, saved = below(node)
        ends = hashlib.sha256(",".join(str(c) for c in ids if clean[c] == node).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children[node]), leaves, saved, ends))
    return sorted(rows, key=str)


@pytest.mark.parametrize("rows_a_batch", [1, 7, 10000])
def test_prefix_trie(spark, rows_a_batch):
    found = _conversations(rows_a_batch)
    rows = [(c, None if i == 0 else i, role, text, "x", 1, 2) for c, turns in found.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x", 1, 2))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_a_batch))
    try:
        got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids, shard_turns=10).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got), key=str) == _expected(found)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_close_where_a_stack_says():
    draw = random.Random(3)
    for size in (1, 2, 5, 300):
        steps, depth, left = [], 0, size
        while left or depth:
            if left and (depth == 0 or draw.random() < 0.5):
                steps, depth, left = steps + [1], depth + 1, left - 1
            else:
                steps, depth = steps + [-1], depth - 1
        stack, close = [], {}
        for i, step in enumerate(steps):
            if step > 0:
                stack.append(i)
            else:
                close[stack.pop()] = i
        tree = Parentheses(np.array(steps))
        assert tree.findclose(tree.opens).tolist() == [close[i] for i in sorted(close)]
