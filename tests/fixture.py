"""A tiny hand-built marketplace whose report values were worked out by hand.

The rows are invented for the tests.  They hit the edge cases: a month with
no orders, an order without items, an item whose order is missing, NULL
freight and delivery, a product with zero volume, a dropped product still
referenced, an untranslated category, a seller city code that needs fixing,
and a person owning two customer ids.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketstar.schemas import RAW_SCHEMAS
from marketstar.sources.raw import RawTables


def _ts(s):
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def _d(s):
    return None if s is None else Decimal(s)


ORDERS = [
    ("o1", "c1", "delivered", "2017-01-10 00:00:59", None, None, "2017-01-10 01:01:01", None),
    ("o2", "c2", "delivered", "2017-01-31 23:59:59", None, None, None, None),
    ("o3", "c3", "canceled", "2017-02-01 00:00:00", None, None, None, None),
    ("o4", "c4", "delivered", "2017-04-05 12:00:00", None, None, "2017-04-06 12:00:00", None),
    ("o5", "c4", "created", "2017-03-15 09:00:00", None, None, None, None),
    ("o6", "c9", "shipped", "2017-04-20 08:00:00", None, None, None, None),
]
ITEMS = [
    ("o1", 1, "p1", "s1", None, "10.00", "1.00"),
    ("o1", 2, "p2", "s2", None, "30.00", "2.00"),
    ("o2", 1, "p1", "s1", None, "60.00", "5.00"),
    ("o3", 1, "p4", "s3", None, "150.00", None),
    ("o4", 1, "p3", "s3", None, "20.00", "4.00"),
    ("o6", 1, "p1", "s9", None, "30.00", "3.00"),
    ("o9", 1, "p1", "s3", None, "130.00", "1.00"),
]
PRODUCTS = [
    ("p1", "livros", 10, 100, 1, 500, 10, 2, 5),
    ("p2", None, None, None, None, 200, 1, 1, 1),
    ("p3", "sem_traducao", 20, 200, 2, 300, 0, 4, 4),
    ("p4", "livros", 10, 100, 1, 0, 1, 1, 1),
    ("p5", "livros", 10, 100, 1, 100, 1, None, 1),
    ("p6", "livros", 10, 100, 1, None, 1, 1, 1),
]
TRANSLATION = [("livros", "books")]
CUSTOMERS = [
    ("c1", "u1", 1310, "alpha", "AA"),
    ("c2", "u1", 1310, "alpha", "AA"),
    ("c3", "u3", 20000, "alpha", "BB"),
    ("c4", "u4", 99999, "beta", "BB"),
]
SELLERS = [
    ("s1", 1000, "4482255", "RJ"),
    ("s2", 2000, "rio de janeiro", "RJ"),
    ("s3", 3000, "gamma", "SP"),
    ("s4", 4000, "delta", "SP"),
]


def fixture_tables(spark) -> RawTables:
    orders = [(o, c, s, _ts(p), _ts(a), _ts(cr), _ts(dl), _ts(e)) for o, c, s, p, a, cr, dl, e in ORDERS]
    items = [(o, i, p, s, _ts(sh), _d(pr), _d(fr)) for o, i, p, s, sh, pr, fr in ITEMS]
    frames = {
        "raw_orders": spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"]),
        "raw_order_items": spark.createDataFrame(items, RAW_SCHEMAS["raw_order_items"]),
        "raw_products": spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["raw_products"]),
        "raw_category_translation": spark.createDataFrame(TRANSLATION, RAW_SCHEMAS["raw_category_translation"]),
        "raw_customers": spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["raw_customers"]),
        "raw_sellers": spark.createDataFrame(SELLERS, RAW_SCHEMAS["raw_sellers"]),
    }
    return RawTables(spark, tables=frames)
