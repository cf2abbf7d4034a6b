"""Flattening of whole landed tables against the value-by-value version."""

import math
import os

import pytest

from docstage import schemas
from docstage.operators import flatten as FL
from docstage.sources.pages import PageLog
from tests import bruteforce as B
from tests.test_page_log_bruteforce import rows_of


def kept_docs(folder, entity):
    rows = rows_of(folder)
    kept, _, docs = B.page_log(rows)
    ent = {r["response_id"]: r["entity"] for r in rows}
    return [d for rid, _, d in docs if ent[rid] == entity]


def norm(row, cols):
    out = []
    for c in cols:
        v = row[c]
        out.append(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v)
    return tuple(out)


def bag(rows, cols):
    return sorted((norm(r, cols) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_invoice_lines(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    cols = schemas.names(schemas.INVOICE_LINES)
    want = [line for d in kept_docs(folder, "invoices") for line in B.invoice_lines(d)]
    docs = PageLog.in_folder(spark, folder).documents(["invoices"])
    got = [r.asDict() for r in FL.flatten_invoice_lines(docs, carry=["doc"]).collect()]
    for r in got:
        tid = B.text(B.get(__import__("json").loads(r.pop("doc").toJson()), "id"))
        if not (tid or "").strip():
            r["invoice_id"] = "<gen>"
    assert bag(got, cols) == bag(want, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_products_and_customers(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    log = PageLog.in_folder(spark, folder)
    for entity, flat, brute, schema in (("products", FL.flatten_products, B.product_row, schemas.PRODUCTS),
                                        ("customers", FL.flatten_customers, B.customer_row, schemas.CUSTOMERS)):
        cols = schemas.names(schema)
        want = [r for r in (brute(d) for d in kept_docs(folder, entity)) if r is not None]
        got = [r.asDict() for r in flat(log.documents([entity])).collect()]
        assert bag(got, cols) == bag(want, cols), entity
