"""Current invoices, the mart, stock and receivables against row-by-row versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from docstage import schemas
from docstage.plans import current as K
from docstage.plans import documents as D
from docstage.plans import loads as L
from docstage.sinks.staging_table import Pending
from docstage.sources.pages import PageLog
from tests import bruteforce as B
from tests.conftest import land, page_row, results_body
from tests.test_reports_bruteforce import close, day, latest, versions

SCALES = ["sf0.01", "odd"]
LINE = schemas.names(schemas.INVOICE_LINES)


def bag(rows):
    return Counter(tuple(0.0 if v == 0 and isinstance(v, float) else v for v in r) for r in rows)


def current_lines(folder):
    """The current invoice lines as tuples, and the fetched ids."""
    best = {}
    for tid, key, _, _, doc in versions(folder):
        lines = B.invoice_lines(doc)
        if lines and (tid not in best or key > best[tid][0]):
            best[tid] = (key, lines)
    stored = duckdb.connect().execute(f"SELECT DISTINCT {', '.join(LINE)} FROM read_parquet('{folder}/stg_invoice_lines.parquet')").fetchall()
    out = [r for r in stored if r[0] not in best]
    return out + [tuple(x[c] for c in LINE) for _, lines in best.values() for x in lines]


def is_annulled(status):
    return (status or "").strip().lower() == "annulled"


@pytest.mark.parametrize("scale", SCALES)
def test_current_lines_and_mart(spark, data_dir, tmp_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = current_lines(folder)
    got = K.invoice_lines_current_state(spark, folder, os.path.join(tmp_dir, "lines"))
    assert bag(got.collect()) == bag(want)
    customers = {r.customer_id: r for r in L.customer_current_state(spark, folder).collect() if r.customer_id != "None"}
    codes = {}
    for r in L.product_current_state(spark, folder).collect():
        if r.product_code and r.product_id not in (None, "None"):
            codes[r.product_code] = min(codes.get(r.product_code, ("￿",)), (r.product_id, r.category_name or ""))
    facts = []
    for line in want:
        r = dict(zip(LINE, line))
        measures = [r[c] for c in ("item_quantity", "item_price", "item_total", "item_tax", "item_discount")]
        if is_annulled(r["status"]) or (r["item_id"] == "0" and r["product_id"] is None and measures == [0.0] * 5):
            continue
        customer, product = customers.get(r["customer_id"]), codes.get(r["product_id"])
        facts.append((r["invoice_id"], r["item_id"], day(r["invoice_date"]), customer.customer_id if customer else "unknown",
                      customer and customer.customer_city_name, product[0] if product else "unknown", product and (product[1] or None),
                      r["seller_name"], r["warehouse_name"], r["item_quantity"], r["item_total"], r["item_tax"], r["item_discount"]))
    mart = os.path.join(tmp_dir, "mart")
    assert bag(K.sales_mart(spark, folder, mart).collect()) == bag(facts)
    tables = {name: df.collect() for name, df in K.SalesMart(spark, mart).read().items()}
    for name, (key, fact_key, _) in K.DIMENSIONS.items():
        held = Counter(r[key] for r in tables[name])
        assert all(held[r[fact_key]] == 1 for r in tables["facts"] if r[fact_key] is not None)
        assert held["unknown"] == (name != "days")


def test_mart_with_a_key_twice_is_not_published(spark, tmp_dir):
    line = dict.fromkeys(LINE) | {"invoice_id": "i", "item_id": "1", "customer_id": "c", "item_total": 5.0}
    lines = spark.createDataFrame([tuple(line[c] for c in LINE)], schemas.INVOICE_LINES)
    customer = spark.createDataFrame([("c",) + (None,) * 12], schemas.CUSTOMERS)
    products = spark.createDataFrame([], schemas.PRODUCTS)
    mart = K.SalesMart(spark, os.path.join(tmp_dir, "mart"))
    mart.publish(lines, customer, products)
    before = mart.facts.committed()
    with pytest.raises(ValueError, match="customer_key c occurs 2 times"):
        mart.publish(lines, customer.union(customer), products)
    assert mart.facts.committed() == before and mart.read()["facts"].first().customer_key == "c"


def test_facts_are_made_without_moving_lines(spark, monkeypatch):
    monkeypatch.setattr(K, "materialize", lambda df, name: df.localCheckpoint())
    lines, customers, products = (spark.createDataFrame([], s) for s in (schemas.INVOICE_LINES, schemas.CUSTOMERS, schemas.PRODUCTS))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both tables were larger than it
    try:
        plan = K.sales_facts(lines, customers, products)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan


def _log(spark, folder, docs, seconds):
    """A page log of one made-up invoice run."""
    os.makedirs(folder)
    return PageLog.read(spark, land(spark, [page_row(seconds, seconds, "invoices", 1, results_body(docs), seconds=seconds),
                                            page_row(seconds + 1, seconds, "invoices", 2, results_body([]), seconds=seconds + 1)], folder))


def test_merges_rewrite_only_what_changed(spark, tmp_dir):
    invoice = lambda k, state: {"id": f"i{k}", "state": state, "items": [{"id": "a"}, {"id": "a"}]}
    first = _log(spark, os.path.join(tmp_dir, "one"), [invoice(k, "draft") for k in range(40)] + [{"id": " "}], 100)
    older = _log(spark, os.path.join(tmp_dir, "two"), [invoice(3, "older")], 10)
    newer = _log(spark, os.path.join(tmp_dir, "three"), [invoice(3, "closed"), invoice(99, "closed")], 200)
    table = K.current_lines_table(spark, os.path.join(tmp_dir, "t"), [], buckets=8)
    merge = lambda log: K.merge_invoice_lines(table, K.fetched_invoice_lines(log))
    assert merge(first) == 40
    files = set(table.paths())
    assert merge(first) == merge(older) == 0 and set(table.paths()) == files
    assert merge(newer) == 2 and 6 <= len(files & set(table.paths())) <= 7
    status = Counter((r.invoice_id, r.status) for r in table.read().collect())
    assert status == Counter({(f"i{k}", "closed" if k in (3, 99) else "draft"): 2 for k in [*range(40), 99]})


def test_first_merge_moves_stored_lines_once(spark, tmp_dir, monkeypatch):
    line = dict.fromkeys(LINE) | {"invoice_id": "old", "item_id": "1"}
    base, plans, write = os.path.join(tmp_dir, "base"), [], Pending.write
    spark.createDataFrame([tuple(line[c] for c in LINE)] * 2, schemas.INVOICE_LINES).write.parquet(base)
    monkeypatch.setattr(Pending, "write", lambda self, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(self, df))
    table = K.current_lines_table(spark, os.path.join(tmp_dir, "t"), [base])
    assert K.merge_invoice_lines(table, K.fetched_invoice_lines(_log(spark, os.path.join(tmp_dir, "log"), [{"id": "new"}], 100))) == 1
    assert sorted(r.invoice_id for r in table.read().collect()) == ["new", "old"]
    merged, stored = plans[0].split("Union")[0], plans[0].split("Union")[1].split("\n   +- ")[0]
    assert "Exchange" not in merged and stored.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("scale", SCALES)
def test_stock_days_left(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    products = L.product_current_state(spark, folder).collect()
    ids = {r.product_id for r in products}
    stock, sold = Counter(), defaultdict(float)
    for r in products:
        old = r.product_id and r.product_id.endswith(".0") and r.product_id[:-2].isdigit() and r.product_id[:-2] in ids
        if r.has_stock_control == 1 and r.product_code and r.product_id != "None" and not old:
            stock[r.product_code] += r.product_stock or 0
    for line in current_lines(folder):
        r = dict(zip(LINE, line))
        d = day(r["invoice_date"])
        if d and dt.date(2026, 10, 11) <= d < dt.date(2027, 1, 9) and not is_annulled(r["status"]):
            sold[r["product_id"]] += r["item_quantity"]
    got = {r.product_code: r for r in K.stock_days_left(spark, folder).collect()}
    assert set(got) == set(stock)
    for code, units in stock.items():
        left = 0.0 if units <= 0 else units * 90 / sold[code] if sold[code] > 0 else None
        assert got[code].units_in_stock == units and close(got[code].units_sold, sold[code]) and close(got[code].days_left, left)


@pytest.mark.parametrize("scale", SCALES)
def test_customer_master(spark, data_dir, tmp_dir, scale):
    folder, target = os.path.join(data_dir, scale), os.path.join(tmp_dir, "master")
    customers = [r for r in L.customer_current_state(spark, folder).collect() if r.customer_id not in (None, "None")]
    group, holders = {r.customer_id: {r.customer_id} for r in customers}, {}
    for r in customers:
        digits = "".join(c for c in r.customer_phone_number or "" if c in "0123456789")
        keys = [("i", (r.customer_identification or "").strip()), ("e", (r.customer_email or "").strip().lower()), ("p", digits * (len(digits) > 6))]
        for key in (k for k in keys if k[1]):
            other = holders.setdefault(key, r.customer_id)
            if group[other] is not group[r.customer_id]:
                group[other] |= group[r.customer_id]
                for c in group[r.customer_id]:
                    group[c] = group[other]
    sales = defaultdict(lambda: [set(), 0.0, None])
    for line in current_lines(folder):
        r = dict(zip(LINE, line))
        if r["customer_id"] in group and not is_annulled(r["status"]):
            s = sales[min(group[r["customer_id"]])]
            s[0].add(r["invoice_id"])
            s[1] += r["item_total"]
            s[2] = max(filter(None, (s[2], day(r["invoice_date"]))), default=None)
    got = {r.master_id: r for r in K.customer_master(spark, folder, target).collect()}
    assert {m: r.registrations for m, r in got.items()} == {min(g): len(g) for g in group.values()}
    for m, r in got.items():
        assert (r.invoices, r.last_day) == (len(sales[m][0]), sales[m][2]) and close(r.revenue, sales[m][1])
        for name, column in K.MASTER_VALUES.items():
            values = {c[column] for c in customers if c.customer_id in group[m] and (c[column] or "").strip()}
            assert r[name] in (values or {None})
    members = K.Companion(K.StagingTable(spark, target, K.MASTER), "members", K.MEMBERS).read()
    assert {r.customer_id: r.master_id for r in members.collect()} == {c: min(g) for c, g in group.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_customer_receivables(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0, None])
    for _, _, _, doc in latest(folder).values():
        total, pays = B.get(doc, "total"), B.get(doc, "payments")
        if not B.is_num(total) or is_annulled(B.text(B.first_truthy(B.get(doc, "state"), B.get(doc, "status")))):
            continue
        for p in pays if isinstance(pays, list) else []:
            name = p.get("name") if isinstance(p, dict) else None
            promise = isinstance(name, str) and name.strip().lower().startswith("crédito")
            if isinstance(p, dict) and B.is_num(p.get("value", B.MISSING)) and not promise:
                total -= p["value"]
        if total <= 0.01:
            continue
        w, d = want[B.text(B.get(doc, "customer", "id"))], day(B.text(B.get(doc, "date")))
        age = (dt.date(2027, 1, 9) - d).days if d else None
        w[0] += 1
        w[4 if d is None else 1 if age <= 30 else 2 if age <= 60 else 3] += total
        w[5] = min(filter(None, (w[5], d)), default=None)
    got = {r.customer_id: r for r in D.customer_receivables(spark, folder).collect()}
    assert set(got) == set(want) and want
    for c, (n, *parts, oldest) in want.items():
        g = got[c]
        assert (g.invoices, g.oldest_day) == (n, oldest) and close(g.open_amount, sum(parts))
        assert all(map(close, (g.open_to_30, g.open_31_to_60, g.open_over_60, g.open_undated), parts))
