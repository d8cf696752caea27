"""The month/day/year rule against a plain Python reading of it, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwright.functions.dates import parse_us_date

RULE = re.compile(r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)", re.ASCII)


def expected(text: str | None) -> dt.date | None:
    if text is None:
        return None
    m = RULE.match(text)
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


dates = st.builds(
    lambda lead, m, d, y, tail: f"{lead}{m}/{d}/{y}{tail}",
    st.sampled_from(["", " ", "  ", "\t", "x"]),
    st.one_of(st.integers(0, 13).map(str), st.integers(0, 13).map(lambda v: f"{v:02d}"), st.just("123")),
    st.one_of(st.integers(0, 32).map(str), st.integers(0, 32).map(lambda v: f"{v:02d}")),
    st.one_of(st.integers(1, 9999).map(lambda v: f"{v:04d}"), st.integers(0, 99).map(str), st.just("20201")),
    st.sampled_from(["", " 10:00", "junk", "5", "/"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(dates, st.text(max_size=12), st.none()), min_size=50, max_size=200))
def test_us_dates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_us_date("t").alias("d")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
