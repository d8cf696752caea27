"""Source budgets and draws, on small tables made up for the test."""

from __future__ import annotations

import pytest

from cartwright.llm.source_mix import mix_sources, source_targets


def refilled(sizes: dict, weights, most: int) -> dict:
    """Budgets by handing the excess on, round after round."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = float(most * sizes[s])
            left -= full[s]


def test_budgets_match_repeated_resharing(spark):
    sizes = {"a": 10, "b": 2000, "c": 300, "B": 5, None: 70, "é": 900, "z": 1}
    rows = [(s, n) for s, n in sizes.items()]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(refilled(sizes, (5, 2, 1), 3))


def test_each_source_meets_its_budget(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", i % 40, 1.0 + i % 3, "x") for i in range(3000)]
    rows += [(i, None, 9, 1.0, "x") for i in range(3000, 3050)] + [(7, "hot", 7, 2.0, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double, target string")
    got = mix_sources(docs).toPandas()
    assert len(got) == len(rows)
    assert (got.taken == got.times * got["size"]).all() and (got.times <= 3).all()
    for _, part in got.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 20
        assert part.times.where(part["size"] > 0).dropna().max() - part.times.where(part["size"] > 0).dropna().min() <= 1
    again = mix_sources(docs).toPandas()
    key = ["doc_id", "source", "size", "times"]
    assert sorted(map(str, got[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))


def test_higher_quality_is_drawn_more_often(spark):
    rows = [(i, "a" if i < 4000 else "b", 10, 3.0 if i % 2 else 1.0) for i in range(8000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")).toPandas()
    part = got[got.source == "b"]
    assert part[part.quality == 3.0].times.mean() > 1.5 * part[part.quality == 1.0].times.mean()


def test_empty_table_and_empty_texts(spark):
    schema = "doc_id long, source string, size long, quality double"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    got = mix_sources(spark.createDataFrame([(1, "a", 0, 1.0), (2, None, 0, 1.0)], schema)).collect()
    assert sorted((r.doc_id, r.times, r.taken) for r in got) == [(1, 1, 0), (2, 1, 0)]


def test_a_document_that_does_not_fit_is_passed_over(spark):
    rows = [(i, f"s{i % 20}", 2000 if i < 20 else 10 + i % 7, 1.0) for i in range(20000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")).toPandas()
    for _, part in got.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 10
