"""SimHash groups against plain Python on made-up documents, and links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from cartwright.llm import simhash
from tests.llm.made_up import LOWER, SCHEMA, WORD, documents


def _fingerprint(text: str | None, size: int) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _components(prints: list[int], distance: int) -> list[int]:
    """For each print the place of the first one that links lead to."""
    own = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and own[i] != own[j]:
                low, high = sorted((own[i], own[j]))
                own = [low if o == high else o for o in own]
    return own


@pytest.mark.parametrize("size", [4, 5])
def test_simhash_groups(spark, size, monkeypatch):
    monkeypatch.setattr(simhash, "_AT_ONCE", 50)
    rows = sorted(documents(), key=lambda r: r[0])
    got = simhash.simhash_components(spark.createDataFrame([*rows, (None, "one", "x", None, "y")], SCHEMA).repartition(5), words=size)
    prints = [_fingerprint(text, size) for _, text, *_ in rows]
    own = _components(prints, 4)
    want = [(i, f"{p:016x}", rows[o][0]) for (i, *_), p, o in zip(rows, prints, own)]
    assert len(set(own)) < len({*prints}) < len(rows)
    want.append((None, f"{_fingerprint('one', size):016x}", 2003))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert simhash.simhash_components(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_links_connect_what_all_pairs_do(spark, distance, monkeypatch):
    """Crowds of prints a few bits apart; long lists are dealt into blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 8)
    draw = np.random.default_rng(distance)
    prints = set()
    for centre in draw.integers(0, 2**63, 12):
        for _ in range(25):
            flips = draw.choice(64, draw.integers(0, distance + 3), replace=False)
            prints.add(int(centre) ^ sum(1 << int(k) for k in flips))
    prints = sorted(prints)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()
    place = {p: i for i, p in enumerate(signed)}
    own = list(range(len(prints)))
    for a, b in links:
        assert (prints[place[a]] ^ prints[place[b]]).bit_count() <= distance
        low, high = sorted((own[place[a]], own[place[b]]))
        own = [low if o == high else o for o in own]
    assert own == _components(prints, distance)
