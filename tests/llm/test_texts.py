"""The text operators against plain Python on made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cartwright.llm.fingerprint import edited, fingerprints
from cartwright.llm.jaccard_join import jaccard_components
from cartwright.llm.line_dedup import SortedRuns, drop_repeated_lines
from cartwright.llm.packing import pack, plan
from cartwright.llm.passage_dedup import drop_repeated_passages
from cartwright.llm.tokens import token_pieces
from tests.llm.made_up import LOWER, SCHEMA, WORD, documents

ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints(docs, empty):
    got = fingerprints(docs, blocks=7).toPandas()
    order = sorted((i, t or "") for i, t, *_ in ROWS)
    want = [
        (i, len(t), hashlib.sha256(edited(t, order[(k + 1) % len(order)][1]).encode()).hexdigest()) for k, (i, t) in enumerate(order)
    ]
    assert sorted(zip(got.doc_id, got.n_chars, got.edited_sha256)) == sorted(want)
    assert got.near_edited.between(0, 1).all() and got.near_next.between(0, 1).all()
    long = got[got.n_chars > 800]
    assert long.near_edited.min() > 0.4
    assert got[got.n_chars == 0].fingerprint.nunique() == 1
    assert fingerprints(empty).count() == 0


def test_repeated_lines(docs, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    held = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    want = []
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 40 and len(held[k]) >= 5 and max(held[k]) != i
        kept = [line for line in lines if not gone(key(line))]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert any(row[3] for row in want)
    assert sorted(map(tuple, drop_repeated_lines(docs, batches=6).collect())) == sorted(want)
    assert drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("window, first", [(20, 10), (20, 5), (8, 8)])
def test_repeated_passages(docs, window, first):
    words = [(i, WORD.findall(text or "")) for i, text, *_ in ROWS]
    earliest = {}
    for i, text in words:
        for s in range(len(text) - window + 1):
            run = tuple(text[s : s + window])
            earliest[run] = min(earliest.get(run, (i, s)), (i, s))
    want = []
    for i, text in words:
        gone = set()
        for s in range(len(text) - window + 1):
            if earliest[tuple(text[s : s + window])] < (i, s):
                gone.update(range(s, s + window))
        want.append((i, " ".join(w for k, w in enumerate(text) if k not in gone), len(text), len(gone)))
    assert any(row[3] for row in want)
    assert sorted(map(tuple, drop_repeated_passages(docs, window, first).collect())) == sorted(want)


def test_passages_of_an_empty_table(empty):
    assert drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_jaccard_components(docs, words, percent):
    sets = []
    for i, text, *_ in ROWS:
        text = WORD.findall((text or "").translate(LOWER))
        sets.append((i, {tuple(text[k : k + words]) for k in range(max(1, len(text) - words + 1))} if text else set()))
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (i, one) in enumerate(sets):
        for j, other in sets[:a]:
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    want = sorted((i, len(members), find(i)) for i, members in sets)
    assert sorted(map(tuple, jaccard_components(docs, words, percent).collect())) == want


def test_jaccard_components_of_an_empty_table(empty):
    assert jaccard_components(empty).count() == 0


def test_tokens_and_packing(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(1, "It's the <|endoftext|>.", *"xyz"), (2, "<|ENDOFTEXT|>x, d'ACCORD!'s (l'été)…»", *"xyz"), (3, "x y Å", *"xyz")]
    rows = ROWS + odd
    tokenizer = Tokenizer.from_file(file)
    want = []
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(i, k // 300, k, len(ids[k : k + 300]), zlib.crc32(ids[k : k + 300].tobytes())) for k in range(0, len(ids), 300)]
    pieces = token_pieces(docs.unionByName(docs.sparkSession.createDataFrame(odd, SCHEMA)), file, most=300)
    got = pack(pieces, 300).toPandas()
    assert sorted((r.doc_id, r.piece, r.start, r.length, zlib.crc32(bytes(r.tokens))) for r in got.itertuples()) == sorted(want)
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 300
    assert got.sequence_id.nunique() <= got.length.sum() / 300 * 1.05 + 1
    assert pack(token_pieces(empty, file)).count() == 0


def test_a_plan_places_every_piece_once():
    histogram = {7: 40, 50: 13, 51: 12, 99: 3, 100: 5}
    placed = defaultdict(int)
    for pattern in plan(histogram, 100):
        assert sum(n * times for n, times in pattern.content) <= 100
        for n, times in pattern.content:
            placed[n] += times * pattern.copies
    assert placed == histogram


@pytest.mark.parametrize("percent", [80, 85])
def test_texts_with_a_common_part(spark, percent):
    """Made-up documents share 60 words and have 4 to 24 of their own, so many are alike but just not enough."""
    draw = random.Random(percent)
    common = [f"c{i}" for i in range(60)]
    rows = [(i, " ".join(common + [f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(4, 25))])) for i in range(150)]
    sets = [{tuple(words[k : k + 4]) for k in range(len(words) - 3)} for words in (text.split() for _, text in rows)]
    own = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if own[i] != own[j] and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((own[i], own[j]))
                own = [low if o == high else o for o in own]
    assert 1 < len(set(own)) < len(own)
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, percent)
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == list(enumerate(own))


def test_later_batches_read_merged_runs(spark):
    runs = SortedRuns(fan_out=2)
    keys = lambda *values: spark.createDataFrame([(v, -v) for v in values], "key_a long, key_b long")
    for values in ((1, 2), (3,)):
        runs.add(runs.unseen(keys(*values)))
    assert [len(level) for level in runs.levels] == [0, 1]
    assert runs.runs()[0].count() == 3
    assert [r.key_a for r in runs.unseen(keys(2, 3, 4)).collect()] == [4]
