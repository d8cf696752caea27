"""Mining and model queries against brute-force computations and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from cartwright.operators import itemsets
from cartwright.plans.baskets import ORDER_PRODUCTS_PRIOR_SQL
from tests.conftest import duck_rows


def _baskets(root: str) -> list[frozenset]:
    _, rows = duck_rows(
        root,
        f"SELECT order_id, list(DISTINCT product_id) FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o "
        "WHERE product_id IS NOT NULL GROUP BY order_id",
    )
    return [frozenset(r[1]) for r in rows]


def brute_force_itemsets(baskets: list[frozenset], min_count: int) -> dict[tuple, int]:
    """Level-wise enumeration: every frequent k-set extends a frequent (k-1)-set."""
    counts = Counter(i for b in baskets for i in b)
    frequent = {(i,): c for i, c in counts.items() if c >= min_count}
    level = set(frequent)
    k = 1
    while level:
        k += 1
        items = sorted({i for s in level for i in s})
        cand = Counter()
        for b in baskets:
            present = sorted(i for i in b if i in set(items))
            for combo in combinations(present, k):
                if all(tuple(x for x in combo if x != drop) in level for drop in combo):
                    cand[combo] += 1
        level = {s for s, c in cand.items() if c >= min_count}
        frequent.update({s: cand[s] for s in level})
    return frequent


def test_pairs_match_brute_force_with_odd_rows(spark):
    # Made-up baskets: a repeated line, a NULL product and an order with one product.
    rows = [(1, 10), (1, 20), (1, 20), (1, 30), (2, 10), (2, 20), (3, 10), (3, None), (4, 30)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {(r.product_a, r.product_b): r.pair_orders for r in itemsets.product_pairs(df).collect()}
    assert got == {(10, 20): 2}


def test_blocked_pairs_equal_plain_pairs(spark):
    # Made-up baskets: order 1 is far larger than the block size, order 2 is small.
    rows = [(1, p) for p in range(1, 41)] + [(2, 3), (2, 5), (2, 7), (3, 3), (3, 5)]
    fb = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    plain = sorted(map(tuple, itemsets.basket_pairs(fb, block_items=1000).collect()))
    blocked = sorted(map(tuple, itemsets.basket_pairs(fb, block_items=7).collect()))
    assert blocked == plain
    assert len(plain) == 40 * 39 // 2 + 3 + 1


def test_hot_keys_count_all_rows(spark):
    from cartwright.operators.joins import hot_keys

    df = spark.createDataFrame([(1,)] * 6 + [(2,)] * 2 + [(None,)] * 8, "k int")
    assert hot_keys(df, "k", 0.3) == [1]
    assert hot_keys(df.limit(0), "k", 0.3) == []
