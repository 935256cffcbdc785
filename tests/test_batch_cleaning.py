"""The batch cleaning steps and the cart flattening on small inputs built here."""

from __future__ import annotations

import datetime as dt
import json

from tillflow import entities as E
from tillflow.plans import carts as C


def _page(spark, carts):
    body = json.dumps({"carts": carts, "total": len(carts), "skip": 0, "limit": 30})
    return spark.createDataFrame([(1, "u?skip=0", dt.datetime(2024, 1, 1), 200, body)], E.CART_PAGE_SCHEMA)


def test_cart_lines_defaults(spark):
    # Cart documents made up for the test.
    carts = [
        {"id": 7, "userId": 2, "products": [{"id": 5, "quantity": 2, "discountPercentage": 12.5}]},
        {"id": 1234567, "userId": 3, "timestamp": 1700000000123, "products": [{"id": 6, "quantity": 1}]},
        {"id": 8, "userId": 4, "transactionNumber": None, "products": [{"id": 9, "quantity": 3}]},
        {"id": 9, "userId": 4, "products": []},
        {"id": None, "userId": 4, "products": [{"id": 1, "quantity": 1}]},
    ]
    as_of = dt.datetime(2025, 1, 1)
    rows = {r.SalesID: r for r in C.api_cart_products(C.carts(_page(spark, carts)), as_of).collect()}
    assert set(rows) == {7, 1234567, 8}
    assert rows[7].TransactionNumber == "TXN00007" and rows[1234567].TransactionNumber == "TXN1234567"
    assert rows[8].TransactionNumber is None
    assert abs(rows[7].Discount - 0.125) < 1e-7 and rows[1234567].Discount == 0.0
    assert rows[1234567].SalesDate == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert rows[7].SalesDate == as_of
    assert rows[7].CustomerID == rows[7].ProductID == 5


def test_silver_cart_lines_positions(spark):
    carts = [{"id": 3, "userId": 1, "products": [{"id": 4, "quantity": 1}, {"id": 5, "quantity": 2}]}]
    rows = sorted(C.silver_cart_lines(_page(spark, carts)).collect(), key=lambda r: r.line)
    assert [(r.line, r.ProductID) for r in rows] == [(1, 4), (2, 5)]
    assert rows[0].SalesDate is None
