"""The quarterly revenue forecast against a least-squares fit computed by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartwright.operators import sales as s
from cartwright.operators.sales_analytics import quarterly_revenue_forecast
from cartwright.plans import sales_analytics as sa

SCHEMA = "Region string, Country string, year int, quarter int, Total_Revenue decimal(28,2)"


def test_linear_trend_with_seasons(spark):
    # Made-up history: revenue rises by 10 a quarter, with +5 in every fourth quarter; one NULL-date group.
    rows = []
    for t, (y, q) in enumerate([(2019, 1), (2019, 2), (2019, 3), (2019, 4), (2020, 1), (2020, 2), (2020, 3), (2020, 4)]):
        rows.append(("R", "C", y, q, Decimal(100 + 10 * t + (5 if q == 4 else 0))))
    rows.append(("R", "C", None, None, Decimal(999)))
    rows.append(("R", "Solo", 2020, 2, Decimal(40)))
    out = {r.Country: r for r in quarterly_revenue_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    c = out["C"]
    assert (c.year, c.quarter, c.quarters) == (2021, 1, 8)
    n = 8
    ts = [2019 * 4 + i for i in range(n)]
    ys = [100 + 10 * i + (5 if i % 4 == 3 else 0) for i in range(n)]
    mt, my = sum(ts) / n, sum(ys) / n
    slope = sum((t - mt) * (y - my) for t, y in zip(ts, ys)) / sum((t - mt) ** 2 for t in ts)
    intercept = my - slope * mt
    season = sum(y - (intercept + slope * t) for t, y in zip(ts, ys) if (t % 4) == 0) / 2
    assert c.trend_per_quarter == pytest.approx(slope)
    assert c.forecast_revenue == pytest.approx(intercept + slope * (ts[-1] + 1) + season)
    solo = out["Solo"]
    assert (solo.year, solo.quarter, solo.forecast_revenue) == (2021, 1, pytest.approx(40.0))


def test_forecast_covers_every_dated_group(spark, sf001):
    fc = sa.sales_forecast(spark, sf001)
    pairs = {(r.Region, r.Country) for r in fc.collect()}
    dated = s.quarterly_sales(spark.read.parquet(f"{sf001}/sales_records_csv.parquet")).where("year IS NOT NULL")
    assert pairs == {(r.Region, r.Country) for r in dated.select("Region", "Country").distinct().collect()}
    assert fc.where("forecast_revenue < 0 OR forecast_revenue IS NULL").count() == 0
