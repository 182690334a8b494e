"""Product pairs against a plain count.  The baskets are made up."""

from collections import Counter
from itertools import combinations

from marketstar.operators.baskets import products_bought_together


def test_a_huge_basket_is_paired_in_blocks(spark):
    baskets = {"big": [f"p{i:02d}" for i in range(40)], "o1": ["p01", "p02"], "o2": ["p01"], "o3": ["p02", "x", "p01"]}
    rows = [(o, p) for o, products in baskets.items() for p in products * 2] + [("o2", None), ("o4", None)]
    pairs = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    held = Counter(p for products in baskets.values() for p in products)
    got = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block=7).collect()
    assert {(r.product_a, r.product_b): r.orders for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        a, b = held[r.product_a], held[r.product_b]
        assert (r.share_of_a, r.share_of_b) == (r.orders / a, r.orders / b)
        assert abs(r.lift - r.orders * 4 / (a * b)) < 1e-12


def test_no_baskets_give_no_pairs(spark):
    assert products_bought_together(spark.createDataFrame([], "order_id string, product_id string")).isEmpty()
