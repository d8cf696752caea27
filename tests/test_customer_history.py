"""The customer history against hand-worked extracts."""

from __future__ import annotations

from datetime import date

import pytest

from cartwright.plans import jobs

SCHEMA = jobs.CUSTOMER_COLUMNS
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


def _history(spark, location) -> list[tuple]:
    return sorted((tuple(r) for r in jobs.customer_history(spark, location).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[4]))


def test_versions_open_and_close(spark, scratch):
    extracts = {
        JAN: [(1, "A", 1, "X"), (2, "B", None, None), (3, "C", 1, "X"), (None, "no key", 1, "X")],
        FEB: [(1, "A", 1, "x"), (2, "B", None, None), (4, "D", 2, "Y"), (None, "no key", 1, "X")],
        MAR: [(1, "A", 1, "X"), (2, "B", 7, None), (3, "C", 1, "X"), (4, "D", 2, "Y"), (None, "no key", 1, "X")],
    }
    location = f"{scratch}/history"
    assert _history(spark, location) == []
    for day, rows in extracts.items():
        jobs.apply_customer_extract(spark, spark.createDataFrame(rows, SCHEMA), day, location)
    want = [
        (1, "A", 1, "X", JAN, FEB),
        (1, "A", 1, "x", FEB, MAR),
        (1, "A", 1, "X", MAR, None),
        (2, "B", None, None, JAN, MAR),
        (2, "B", 7, None, MAR, None),
        (3, "C", 1, "X", JAN, FEB),
        (3, "C", 1, "X", MAR, None),
        (4, "D", 2, "Y", FEB, None),
        (None, "no key", 1, "X", JAN, None),
    ]
    assert _history(spark, location) == want
    latest = spark.createDataFrame(extracts[MAR], SCHEMA)
    jobs.apply_customer_extract(spark, latest, MAR, location)
    assert _history(spark, location) == want
    with pytest.raises(ValueError, match="later"):
        jobs.apply_customer_extract(spark, latest, FEB, location)
    # A corrected extract replaces what the first one changed.
    jobs.apply_customer_extract(spark, spark.createDataFrame(extracts[FEB], SCHEMA), MAR, location)
    assert _history(spark, location) == [r[:5] + (None,) if r[5] == MAR else r for r in want if r[4] != MAR]
