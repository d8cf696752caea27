"""Daily totals under changes, open shipments, return times and department sequences on small tables."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from cartwright.operators.durations import customer_return_curve, shipments_in_transit
from cartwright.plans import jobs
from cartwright.sources.tables import SalesSource


def test_order_changes_move_daily_totals(spark, scratch):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    order = "o_orderkey long, o_custkey long, o_totalprice decimal(18,2), o_orderdate string"
    source = SalesSource(
        regions=table([(0, "EAST")], "r_regionkey int, r_name string"),
        nations=table([(0, "A", 0)], "n_nationkey int, n_name string, n_regionkey int"),
        customers=table([(1, "c", 0, "X"), (2, "d", 9, "X")], "c_custkey long, c_name string, c_nationkey int, c_mktsegment string"),
        orders=None,
        records=None,
    )
    location = f"{scratch}/totals"

    def apply(batch: int, removed: list, added: list) -> dict:
        jobs.apply_order_changes(table(removed, order), table(added, order), source, batch, location)
        return {str(r.order_date): float(r.sales) for r in jobs.stored_daily_sales(spark, location).collect()}

    row = lambda key, price, day, customer=1: (key, customer, None if price is None else Decimal(price), day)
    assert jobs.stored_daily_sales(spark, location).count() == 0
    first = [row(1, "5", "2020-01-01"), row(2, "7", "2020-01-01"), row(3, "1", "2020-01-02"), row(4, "9", "n/a"), row(5, None, "2020-01-03"), row(6, "8", "2020-01-03", 2)]
    assert apply(0, [], first) == {"2020-01-01": 12, "2020-01-02": 1, "None": 9}
    # One order moves to another date, one is deleted, and one gets a price and so begins to count.
    second = [row(1, "5", "2020-01-01"), row(3, "1", "2020-01-02"), row(5, None, "2020-01-03")], [row(1, "5", "2020-01-04"), row(5, "2", "2020-01-03")]
    want = {"2020-01-01": 7, "2020-01-03": 2, "2020-01-04": 5, "None": 9}
    assert apply(1, *second) == want
    assert apply(1, *second) == want
    assert apply(2, [row(5, "2", "2020-01-03")], [row(5, "0", "2020-01-03")]) == {k: v for k, v in want.items() if k != "2020-01-03"}


def test_open_shipments(spark):
    rows = [(1, "A", "1/1/2020", "1/4/2020"), (1, "A", "1/1/2020", "1/4/2020"), (2, "A", "1/3/2020", "1/5/2020"), (3, "A", "1/9/2020", "1/10/2020")]
    rows += [(4, "a ", "1/1/2020", "1/2/2020"), (5, "A", "1/5/2020", "1/5/2020"), (6, "A", None, "1/5/2020"), (7, None, "2/28/2020", "3/1/2020")]
    records = spark.createDataFrame(rows, "order_id long, country string, order_date string, ship_date string")
    got = {(r.country, r.day.isoformat()[5:]): r.open_shipments for r in shipments_in_transit(records).collect()}
    assert got == {("A", "01-01"): 1, ("A", "01-02"): 1, ("A", "01-03"): 2, ("A", "01-04"): 1, ("A", "01-09"): 1, ("a ", "01-01"): 1, (None, "02-28"): 1, (None, "02-29"): 1}
    assert shipments_in_transit(records.limit(0)).count() == 0


def test_return_curve(spark):
    visits = {1: [0, 0, 5], 2: [0, 5, 9], 3: [2, 9], 4: [4], 5: [10], None: [0, 1]}
    rows = [(c, date(2020, 1, 1) + timedelta(d)) for c, days in visits.items() for d in days] + [(5, None)]
    orders = spark.createDataFrame(rows, "customer_key long, order_date date")
    got = [tuple(r) for r in customer_return_curve(orders).orderBy("days").collect()]
    # Customer 4 was observed for 6 days, customer 5 for none.
    assert [r[:3] for r in got] == [(5, 4, 2), (7, 1, 1)]
    assert [r[3] for r in got] == [0.5, 0.0]
    assert customer_return_curve(orders.limit(0)).count() == 0
