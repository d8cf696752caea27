"""Exact duplicate groups against a plain Python grouping, with odd rows made up for the test."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from cartwright.llm.exact_dedup import exact_groups

SCHEMA = "doc_id long, text string, hash string"
ROWS = [
    (5, "a b", "x"),
    (3, "a \t\n b", None),
    (9, "a b ", "x"),
    (7, None, None),
    (8, "", "y"),
    (2, "é" * 50_000, None),
    (1, "\x0ba\x1cb", None),
    (1, "\x0ba\x1cb", None),
    (None, "a\rb", None),
    (None, "only here", None),
]


def expected(rows):
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        kept = False
        for i in ids:
            out.append((i, keep, len(ids), i == keep and not kept, hashlib.sha256(text.encode()).hexdigest()))
            kept |= i == keep
    return sorted(out, key=str)


def test_groups_match_plain_grouping(spark):
    got = exact_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS)


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = exact_groups(docs, hashed=lambda text: F.unhex(F.lpad(F.hex(F.length(text) % 3), 2, "0"))).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []
