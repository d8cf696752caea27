"""Laws that tie the basket features together, on the regular and the odd sample."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwright.operators import baskets as b
from cartwright.sources.tables import BasketSource
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def basket_models(request, spark):
    root = os.path.join(data_root(), request.param)
    src = BasketSource.load(spark, root)
    lines = b.order_products(src.prior, src.train)
    opp = b.order_products_prior(src.orders, lines)
    return src, lines, opp


def test_feature_sums_match_line_counts(basket_models):
    src, lines, opp = basket_models
    rows = opp.count()
    prd = b.prd_features(opp)
    up = b.up_features(opp)
    assert prd.agg(F.sum("total_purchases")).first()[0] == rows
    assert up.agg(F.sum("total_number_orders")).first()[0] == rows
    assert up.count() == prd.agg(F.sum("first_time_purchases")).first()[0]
    assert prd.where(
        (F.col("second_time_purchases") > F.col("first_time_purchases"))
        | (F.col("first_time_purchases") > F.col("total_purchases"))
    ).count() == 0
    assert lines.count() == src.prior.count() + src.train.count()


def test_sequence_numbers_are_one_to_n(basket_models):
    _, _, opp = basket_models
    seq = b.purchase_sequence(opp)
    per_pair = seq.groupBy("user_id", "product_id").agg(
        F.count("*").alias("n"), F.max("product_seq_time").alias("hi"), F.count_distinct("product_seq_time").alias("d")
    )
    assert per_pair.where((F.col("n") != F.col("hi")) | (F.col("n") != F.col("d"))).count() == 0


def test_user_features_agree(basket_models):
    _, _, opp = basket_models
    uf2 = b.user_features_2(opp)
    up = b.up_features(opp)
    per_user = up.groupBy("user_id").agg(F.count("*").alias("pairs"), F.sum("total_number_orders").alias("lines"))
    j = uf2.join(per_user, "user_id")
    assert j.count() == uf2.count()
    bad = j.where(
        (F.col("pairs") != F.col("total_number_distinct_products")) | (F.col("lines") != F.col("total_number_products"))
    )
    assert bad.count() == 0
    ratio = uf2.where(F.col("user_reorder_ratio").isNotNull())
    assert ratio.where((F.col("user_reorder_ratio") < 0)).count() == 0
