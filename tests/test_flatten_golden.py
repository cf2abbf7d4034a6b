"""Golden documents through the flatteners (all documents made up for the test)."""

import json

from docstage.operators import flatten as FL
from docstage.sources.pages import PageLog, explode_results, read_api_pages, response_meta
from tests.conftest import land, land_docs, page_row, results_body

CUSTOMERS = [
    {"id": "c1", "name": ["Ana", None, "Ruiz"], "active": True,
     "phones": [{"number": "555-0100"}, {"number": "555-0101"}],
     "city": {"city_name": "Norte", "state_name": "Uno"}},
    {"id": 7, "name": "Taller Sur", "active": False, "phones": [],
     "address": {"address": "Calle 1", "city": {"city_name": "Ignored"}}},
    {"id": "c3", "phones": [{}, {"number": "555-0102"}]},
    {"id": "c4", "name": ["A", "", "B"], "active": "false", "city": None},
    "not a document",
]

PRODUCTS = [
    {"id": "p1", "code": "K1", "name": "Bolt", "prices": [{"price_list": [{"value": 2.675}, {"value": 9}]}],
     "available_quantity": 3.7, "tax_included": True, "warehouses": [{}, {}]},
    {"id": "p2", "name": None, "prices": [], "available_quantity": "3.7", "tax_included": False},
    {"id": "p3", "code": None, "prices": [{"price_list": [{"value": "12.5"}]}], "available_quantity": "8",
     "warehouses": []},
]

INVOICES = [
    {"id": " i1 ", "document_number": "", "number": 11, "date": "2024-03-05", "seller": {"name": "Eva"},
     "items": [{"id": "a", "code": "K1", "quantity": 2, "price": {"value": 5}, "total": 10,
                "taxes": [{"value": 1.9}, {"value": 7}]},
               {"code": "K2", "quantity": None, "price": 8, "taxes": [{"value": "3"}]}]},
    {"id": "i2", "document_number": "F-2", "number": 12, "seller": 42, "items": []},
    {"id": "i3", "number": 13, "items": [{"id": "x", "price": {"value": 1}}, None, {"id": "z"}]},
    {"id": "  ", "number": 14, "items": [{"id": "m"}, {"id": "n"}]},
    "not an invoice",
]


def docs_of(spark, entity, docs, folder):
    return PageLog.read(spark, land_docs(spark, entity, docs, folder)).documents([entity])


def test_customers(spark, tmp_dir):
    rows = FL.flatten_customers(docs_of(spark, "customers", CUSTOMERS, tmp_dir)).collect()
    got = {r.customer_id: r for r in rows}
    assert len(rows) == 4
    assert got["c1"].customer_name == "Ana Ruiz" and got["c1"].customer_active is True
    assert got["c1"].customer_phone_number == "555-0100" and got["c1"].customer_city_name == "Norte"
    assert got["7"].customer_name == "Taller Sur" and got["7"].customer_active is False
    assert got["7"].customer_city_name is None and got["7"].customer_address == "Calle 1"
    assert got["c3"].customer_name == "" and got["c3"].customer_phone_number is None
    assert got["c4"].customer_name == "A  B" and got["c4"].customer_active is True
    assert got["c4"].customer_vat_responsible is False


def test_products(spark, tmp_dir):
    rows = {r.product_id: r for r in FL.flatten_products(docs_of(spark, "products", PRODUCTS, tmp_dir)).collect()}
    p1, p2, p3 = rows["p1"], rows["p2"], rows["p3"]
    assert (p1.product_code, p1.product_name, p1.product_price, p1.product_cost, p1.product_stock,
            p1.tax_included, p1.warehouse_count) == ("K1", "Bolt", 2.67, 0.0, 3, 1, 2)
    assert (p2.product_code, p2.product_name, p2.product_price, p2.product_stock, p2.tax_included,
            p2.warehouse_count) == ("", None, 0.0, None, 0, 0)
    assert (p3.product_code, p3.product_name, p3.product_price, p3.product_stock, p3.tax_included,
            p3.warehouse_count) == (None, "", 12.5, 8, None, 0)


def test_invoice_lines(spark, tmp_dir):
    docs = docs_of(spark, "invoices", INVOICES, tmp_dir)
    rows = FL.flatten_invoice_lines(docs).collect()
    assert len(rows) == 6
    key = [(r.invoice_id, r.item_id, r.invoice_number, r.seller_name, r.product_id,
            r.item_quantity, r.item_price, r.item_total, r.item_tax) for r in rows]
    assert ("i1", "a", "11", "Eva", "K1", 2.0, 5.0, 10.0, 1.9) in key
    assert ("i1", "0", "11", "Eva", "K2", 0.0, 0.0, 0.0, 0.0) in key
    assert ("i2", "0", "F-2", None, None, 0.0, 0.0, 0.0, 0.0) in key
    assert ("i3", "x", "13", None, None, 0.0, 1.0, 0.0, 0.0) in key
    gen = [r for r in rows if r.invoice_number == "14"]
    assert len(gen) == 2 and gen[0].invoice_id == gen[1].invoice_id and len(gen[0].invoice_id) == 36
    assert sorted(r.item_id for r in gen) == ["m", "n"]
    rej = sorted((r.pos, r.item_pos, r.reason) for r in FL.invoice_rejects(docs).collect())
    assert rej == [(2, 1, "item_not_object"), (2, 2, "after_bad_item"), (4, None, "not_object")]


def test_item_rows_law(spark, tmp_dir):
    docs = docs_of(spark, "invoices", INVOICES, tmp_dir)
    rows = FL.invoice_item_rows(docs).collect()
    assert len(rows) == 2 + 1 + 3 + 2
    assert sum(1 for r in rows if r.item_pos is None) == 1
    nulls = [r for r in rows if r.item == "null"]
    assert len(nulls) == 1 and nulls[0].item_pos == 1


def test_payments_and_last_line(spark, tmp_dir):
    docs = [{"id": "j1", "total": 30, "seller": 42,
             "payments": [{"name": "Cash", "value": 20}, {"name": "Card", "value": 10}],
             "items": [{"id": "a", "price": 10}, {"id": "b", "price": 20}]},
            {"id": "j2", "payments": []}]
    d = docs_of(spark, "invoices", docs, tmp_dir)
    rows = sorted((r.invoice_id, r.seller_id, r.payment_method, r.payment_value, r.item_id, r.item_price)
                  for r in FL.flatten_invoice_payments(d).collect())
    assert rows[0] == ("j1", "42", "Cash", 20.0, "a", 10.0)
    assert rows[1] == ("j1", "42", "Cash", 20.0, "b", 20.0)
    assert rows[2][0] == "j2" and rows[2][1:] == (None, None, None, None, None)
    last = sorted((r.invoice_id, r.item_id) for r in FL.last_line_per_invoice(d).collect())
    assert last == [("j1", "b"), ("j2", None)]


def test_page_prefix_rules(spark, tmp_dir):
    doc = results_body([{"id": 1}])
    rows = [
        # run 1: pages 1, 2 ok, page 3 empty, page 4 ok -> pages 1 and 2
        page_row(1, 1, "products", 1, doc), page_row(2, 1, "products", 2, doc),
        page_row(3, 1, "products", 3, results_body([])), page_row(4, 1, "products", 4, doc),
        # run 2: page 2 answers 429 five times then 200 -> kept
        page_row(10, 2, "products", 1, doc),
        *[page_row(11 + a, 2, "products", 2, "{}", status=429, attempt=a + 1) for a in range(5)],
        page_row(16, 2, "products", 2, doc, attempt=6), page_row(17, 2, "products", 3, results_body([])),
        # run 3: page 2 answers 429 six times -> page 1 only
        page_row(20, 3, "products", 1, doc),
        *[page_row(21 + a, 3, "products", 2, "{}", status=429, attempt=a + 1) for a in range(6)],
        page_row(27, 3, "products", 2, doc, attempt=7),
        # run 4: page 2 answers 500 -> page 1 only
        page_row(30, 4, "products", 1, doc), page_row(31, 4, "products", 2, "<html>", status=500),
        # run 5: cut-off body on page 2, page 3 missing in run 6
        page_row(40, 5, "products", 1, doc), page_row(41, 5, "products", 2, '{"results":[{"id"'),
        page_row(50, 6, "products", 1, doc), page_row(51, 6, "products", 3, doc),
        # a response landed twice counts once
        page_row(50, 6, "products", 1, doc),
    ]
    log = PageLog.read(spark, land(spark, rows, tmp_dir))
    kept = sorted((r.run_id, r.page) for r in log.kept_pages.collect())
    assert kept == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1), (5, 1), (6, 1)]
    stops = {r.run_id: (r.stop_page, r.stop_reason) for r in log.stops.collect()}
    assert stops == {1: (3, "end"), 2: (3, "end"), 3: (2, "rate_limited"), 4: (2, "server_error"),
                     5: (2, "bad_body"), 6: (2, "missing_page")}
    docs = log.documents()
    assert docs.count() == 8
    assert json.loads(docs.filter("run_id = 6").selectExpr("to_json(doc) j").first().j) == {"id": 1}


def test_rewritten_landing_is_read_again(spark, tmp_dir):
    # made-up product documents for the test
    path = land_docs(spark, "products", [{"id": "a"}], tmp_dir)
    first = PageLog.read(spark, path)
    assert first.documents(["products"]).count() == 1
    assert PageLog.read(spark, path).meta is first.meta
    changed = PageLog.read(spark, land_docs(spark, "products", [{"id": "a"}, {"id": "b"}, {"id": "c"}], tmp_dir))
    assert changed.meta is not first.meta
    assert changed.documents(["products"]).count() == 3


def test_bodies_and_items_are_read_once(spark, tmp_dir):
    raw = read_api_pages(spark, land_docs(spark, "invoices", INVOICES, tmp_dir))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(response_meta(raw)).count("parseJson(") == 1
    assert plan(FL.flatten_invoice_lines(explode_results(raw))).count("$.items") == 1
