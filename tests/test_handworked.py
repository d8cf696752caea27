"""Small hand-worked cases, with odd rows, whose expected results are worked out by hand."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.functions.dates import parse_iso_date, parse_us_date
from cartwright.operators import baskets as b
from cartwright.operators import quality as q
from cartwright.operators import sales as s
from cartwright.plans.quality import BASKET_CHECKS

ORDERS = "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, " \
    "order_hour_of_day int, days_since_prior_order double"
LINES = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int"


@pytest.fixture()
def basket_tables(spark):
    # Made-up orders: a user with a train order, one with a test order, one with a single order.
    orders = spark.createDataFrame(
        [
            (1, 1, "prior", 1, 0, 8, None),
            (2, 1, "prior", 2, 0, 9, 7.0),
            (3, 1, "prior", 3, 3, 10, 3.0),
            (4, 1, "train", 4, 1, 11, 5.0),
            (5, 2, "prior", 1, 2, 12, None),
            (6, 2, "test", 2, 4, 13, 30.0),
            (7, 3, "prior", 1, 6, 14, None),
        ],
        ORDERS,
    )
    prior = spark.createDataFrame(
        [(1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 1, 1), (2, 30, 2, 0), (3, 20, 1, 1), (3, 10, 2, 1),
         (5, 10, 1, 0), (99, 10, 1, 0)],
        LINES,
    )
    train = spark.createDataFrame([(4, 10, 1, 1)], LINES)
    return orders, prior, train


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_basket_features_by_hand(basket_tables):
    orders, prior, train = basket_tables
    lines = b.order_products(prior, train)
    opp = b.order_products_prior(orders, lines)
    assert lines.count() == 9
    assert opp.count() == 7
    assert _rows(b.user_features_1(orders), "user_id", "max_order_number", "total_days_since_prior",
                 "avg_days_since_prior") == [(1, 4, 15.0, 5.0), (2, 2, 30.0, 30.0), (3, 1, None, None)]
    assert _rows(b.user_features_2(opp), "user_id", "total_number_products", "total_number_distinct_products",
                 "user_reorder_ratio") == [(1, 6, 3, 0.75), (2, 1, 1, None)]
    up = _rows(b.up_features(opp), "user_id", "product_id", "total_number_orders", "min_order_number",
               "max_order_number", "avg_add_to_cart_order")
    assert up[0][:5] == (1, 10, 3, 1, 3) and up[0][5] == pytest.approx(4 / 3)
    assert up[1:] == [(1, 20, 2, 1, 3, 1.5), (1, 30, 1, 2, 2, 2.0), (2, 10, 1, 1, 1, 1.0)]
    assert [tuple(r) for r in b.prd_features(opp).collect()] == [(10, 4, 2, 2, 1), (20, 2, 1, 1, 1), (30, 1, 0, 1, 0)]


def test_train_line_of_prior_order_is_kept(spark, basket_tables):
    orders, prior, train = basket_tables
    train = train.unionByName(spark.createDataFrame([(3, 40, 3, 0)], LINES))
    assert b.order_products_prior(orders, b.order_products(prior, train)).count() == 8


def test_declared_checks_by_hand(basket_tables):
    orders, prior, train = basket_tables
    lines = b.order_products(prior, train)
    opp = b.order_products_prior(orders, lines)
    stats = b.user_product_stats(opp)
    models = {
        "order_products": lines,
        "order_products_prior": opp,
        "user_features_1": b.user_features_1(orders),
        "user_features_2": b.user_features_2(opp, stats),
        "up_features": b.up_features(opp, stats),
        "prd_features": b.prd_features(opp, stats),
    }
    report = q.run_checks(models, BASKET_CHECKS).collect()
    assert len(report) == 28
    failing = {(r.model, r.column_name, r.check_name): r.failures for r in report if not r.passed}
    assert failing == {
        ("order_products_prior", "order_id", "unique"): 3,
        ("user_features_1", "total_days_since_prior", "not_null"): 1,
        ("user_features_1", "avg_days_since_prior", "not_null"): 1,
        ("user_features_2", "user_reorder_ratio", "not_null"): 1,
    }


def test_purchase_sequence_numbers_each_pair_from_one(spark, basket_tables):
    orders, prior, train = basket_tables
    opp = b.order_products_prior(orders, b.order_products(prior, train))
    seq = b.purchase_sequence(opp)
    got = _rows(seq.where((F.col("user_id") == 1) & (F.col("product_id") == 10)), "order_number", "product_seq_time")
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_sales_mart_by_hand(spark):
    regions = spark.createDataFrame([(0, "EAST"), (1, "WEST")], "r_regionkey int, r_name string")
    nations = spark.createDataFrame([(0, "A", 0), (1, "B", 1), (2, "C", 9)], "n_nationkey int, n_name string, n_regionkey int")
    customers = spark.createDataFrame(
        [(1, "c1", 0, "X"), (2, "c2", 1, "Y"), (3, "c3", 2, "X")],
        "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    )
    raw = spark.createDataFrame(
        [(1, 1, "100.50", "1996-01-02"), (2, 1, "0.50", "1996-01-02"), (3, 2, "40.00", "1996-01-03"),
         (4, 2, "0.00", "1996-01-03"), (5, 2, "-5.00", "1996-01-03"), (6, 2, "10.00", None),
         (7, 2, "7.00", "bad"), (8, 3, "9.00", "1996-01-04"), (9, 99, "9.00", "1996-01-04")],
        "o_orderkey bigint, o_custkey bigint, o_totalprice string, o_orderdate string",
    ).withColumn("o_totalprice", F.col("o_totalprice").cast("decimal(18,2)"))
    clean = s.clean_orders(raw)
    assert sorted(r.order_key for r in clean.collect()) == [1, 2, 3, 7, 8, 9]
    daily = s.daily_sales(clean, s.dim_customer(customers), s.dim_country(nations), s.dim_region(regions))
    assert {tuple(r) for r in daily.collect()} == {
        ("EAST", "A", dt.date(1996, 1, 2), Decimal("101.00")),
        ("WEST", "B", dt.date(1996, 1, 3), Decimal("40.00")),
        ("WEST", "B", None, Decimal("7.00")),
    }
    orphans = s.orphan_orders(clean, s.dim_customer(customers), s.dim_country(nations), s.dim_region(regions))
    assert _rows(orphans, "order_key", "reason") == [(8, "region"), (9, "customer")]


def test_quarterly_rollup_by_hand(spark):
    # Made-up sales records: an unpadded date, a padded one, an impossible day; notes is all NULL.
    records = spark.createDataFrame(
        [("EAST", "A", "1/5/2020", "1/9/2020", "100", "60", "40", None),
         ("EAST", "A", "03/31/2020", "4/2/2020", "50", "20", "30", None),
         ("EAST", "A", "4/1/2020", "4/3/2020", "10", "15", "-5", None),
         ("WEST", "B", "02/30/2020", None, "8", "3", "5", None)],
        "region string, country string, order_date string, ship_date string, total_revenue string, "
        "total_cost string, total_profit string, notes string",
    )
    records = records.select(
        *[F.col(c).cast("decimal(18,2)").alias(c) if c.startswith("total_") else F.col(c) for c in records.columns]
    )
    dropped = s.drop_null_columns(records)
    assert dropped.columns == [c for c in records.columns if c != "notes"]
    assert dropped.count() == 4
    got = [tuple(r) for r in s.quarterly_sales(records).collect()]
    assert got == [
        ("WEST", "B", None, None, Decimal("8.00"), Decimal("3.00"), Decimal("5.00")),
        ("EAST", "A", 2020, 1, Decimal("150.00"), Decimal("80.00"), Decimal("70.00")),
        ("EAST", "A", 2020, 2, Decimal("10.00"), Decimal("15.00"), Decimal("-5.00")),
    ]


def test_drop_null_columns_keeps_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert s.drop_null_columns(empty).columns == ["a", "b"]


US_CASES = [
    ("01/05/2020", dt.date(2020, 1, 5)), ("1/5/2020", dt.date(2020, 1, 5)), (" 1/5/2020", dt.date(2020, 1, 5)),
    ("01/05/2020 junk", dt.date(2020, 1, 5)), ("12/31/2019", dt.date(2019, 12, 31)), ("2/29/2020", dt.date(2020, 2, 29)),
    ("02/30/2020", None), ("13/01/2020", None), ("2020-01-05", None), ("", None), (None, None), ("1/5/20", None),
    ("1/5/20201", None), ("2/29/2019", None), ("0/5/2020", None),
]
ISO_CASES = [
    ("2020-01-05", dt.date(2020, 1, 5)), ("  2020-01-05  ", dt.date(2020, 1, 5)), ("2020-01-05 12:30:00", dt.date(2020, 1, 5)),
    ("2020-01-05T08:00", dt.date(2020, 1, 5)), ("2019-02-30", None), ("n/a", None), ("", None), (None, None), ("2020-1-5", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY"])
def test_date_rules_ignore_session_settings(spark, ansi, policy):
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.legacy.timeParserPolicy")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
        us = spark.createDataFrame([(t,) for t, _ in US_CASES], "t string").select("t", parse_us_date("t").alias("d"))
        assert {r.t: r.d for r in us.collect()} == dict(US_CASES)
        iso = spark.createDataFrame([(t,) for t, _ in ISO_CASES], "t string").select("t", parse_iso_date("t").alias("d"))
        assert {r.t: r.d for r in iso.collect()} == dict(ISO_CASES)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_skew_split_join_equals_plain_join(spark):
    from cartwright.operators.joins import skew_split_join

    # Made-up rows: key 1 holds most of the big side, key 2 repeats on the small side, NULL keys on both.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 2), (None, 3), (4, 4)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "n"), (5, "e")], "k int, w string")
    for how in ("inner", "left"):
        want = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
        got = sorted(map(tuple, skew_split_join(big, small, "k", how, share=0.1).collect()), key=str)
        assert got == want


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_broadcast_only_below_the_bound(spark):
    from cartwright.operators.joins import broadcast_if_small

    small = spark.range(10)
    big = spark.range(100)
    joined_small = spark.range(1000).join(broadcast_if_small(small, max_rows=50), "id")
    joined_big = spark.range(1000).join(broadcast_if_small(big, max_rows=50), "id")
    assert "strategy=broadcast" in _plan(joined_small)
    assert "strategy=broadcast" not in _plan(joined_big)
    assert joined_small.count() == 10 and joined_big.count() == 100


def test_quarterly_sales_with_an_empty_amount_column(spark):
    """Made-up records without any revenue: the sums are NULL, the other amounts stay."""
    from cartwright.operators.sales import quarterly_sales

    schema = "region string, country string, order_date string, total_revenue decimal(18,2), total_cost decimal(18,2), total_profit decimal(18,2)"
    rows = spark.createDataFrame([("R", "C", "1/5/2020", None, 2, 1), ("R", "C", "2/5/2020", None, 3, 1)], schema.replace("decimal(18,2)", "int"))
    got = quarterly_sales(rows).first()
    assert (got.Total_Revenue, got.Total_Cost, got.Total_Profit) == (None, 5, 2)


def test_aisle_switching(spark):
    """Made-up orders: the same choice, another choice, then a repeated line that changes nothing."""
    from cartwright.operators.basket_analytics import aisle_switching

    lines = [(1, 10, 1, 100), (1, 11, 2, 100), (1, 12, 3, 101), (1, 13, 4, 101), (1, 13, 4, 101), (1, 13, 4, 900), (2, 20, 1, 100)]
    opp = spark.createDataFrame(lines, "user_id long, order_id long, order_number int, product_id long")
    products = spark.createDataFrame([(100, 7), (101, 7), (900, None)], "product_id long, aisle_id int")
    got = {r.user_id: tuple(r)[1:] for r in aisle_switching(opp, products).collect()}
    assert got == {1: (7, 3, 1, 1 / 3), 2: (7, 0, 0, None)}
