"""Current products and customers, ignored changes and old numeric keys against row-by-row versions."""

import os
import re
from collections import defaultdict

import duckdb
import pytest

from docstage import schemas
from docstage.plans import loads as L
from tests import bruteforce as B
from tests.test_reports_bruteforce import kept

SCALES = ["sf0.01", "odd"]
ENTITIES = {"products": (schemas.PRODUCTS, "product_id", B.product_row, L.product_current_state),
            "customers": (schemas.CUSTOMERS, "customer_id", B.customer_row, L.customer_current_state)}


def stored(folder, entity):
    names = schemas.names(ENTITIES[entity][0])
    return duckdb.connect().execute(f"SELECT {', '.join(names)} FROM read_parquet('{folder}/stg_{entity}.parquet')").fetchall()


def fetched(folder, entity):
    """(order, run, row) of every kept document with an id."""
    schema, key, flat, _ = ENTITIES[entity]
    for r, pos, doc in kept(folder):
        row = flat(doc) if r["entity"] == entity and isinstance(doc, dict) else None
        if row and row[key] is not None:
            yield (r["fetched_at"], r["page"], pos, r["response_id"]), r["run_id"], tuple(row[c] for c in schemas.names(schema))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("entity", sorted(ENTITIES))
def test_current_state(spark, data_dir, scale, entity):
    folder, names = os.path.join(data_dir, scale), schemas.names(ENTITIES[entity][0])
    nulls_low = lambda v: (v is not None, v if v is not None else 0)
    updated = names.index("last_updated") if entity == "products" else 0
    want = {}
    for row in sorted(stored(folder, entity), key=lambda r: (nulls_low(r[updated]), [nulls_low(v) for v in r])):
        want[row[0]] = row
    for _, _, row in sorted(fetched(folder, entity), key=lambda f: f[0]):
        want[row[0]] = row
    got = [tuple(r) for r in ENTITIES[entity][3](spark, folder).collect()]
    assert len(got) == len(want) and {r[0]: r for r in got} == want


@pytest.mark.parametrize("scale", SCALES)
def test_ignored_product_changes(spark, data_dir, scale):
    folder, names = os.path.join(data_dir, scale), schemas.names(schemas.PRODUCTS)
    known, want = defaultdict(list), defaultdict(set)
    for row in stored(folder, "products"):
        known[row[0]].append(row)
    for _, run, row in fetched(folder, "products"):
        if row[0] in known:
            want[(row[0], run)] |= {c for k, c in enumerate(names) if row[k] not in [s[k] for s in known[row[0]]]}
    got = {(r.product_id, r.run_id): r.changed_columns for r in L.ignored_product_changes(spark, folder).collect()}
    assert got == {k: sorted(c) for k, c in want.items() if c} and got
