"""Invoice and product reports over whole landed tables against
row-by-row Python versions built on the same page-log rules."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from docstage.plans import documents as D
from tests import bruteforce as B
from tests.conftest import land_docs
from tests.test_page_log_bruteforce import rows_of

SCALES = ["sf0.01", "odd"]


def kept(folder):
    """(response row, pos, doc) of kept documents."""
    rows = rows_of(folder)
    uniq = {r["response_id"]: r for r in rows}
    _, _, docs = B.page_log(rows)
    return [(uniq[rid], pos, d) for rid, pos, d in docs]


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def day(s):
    if s is None:
        return None
    head = s[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d").date()
    except ValueError:
        return None


def versions(folder):
    """Object invoice documents with non-blank trimmed ids, with their order key."""
    out = []
    for r, pos, d in kept(folder):
        if r["entity"] != "invoices" or not isinstance(d, dict):
            continue
        tid = B.strip(B.text(B.get(d, "id")))
        if tid:
            out.append((tid, (r["fetched_at"], r["page"], pos, r["response_id"]), r, pos, d))
    return out


def latest(folder):
    best = {}
    for tid, key, r, pos, d in versions(folder):
        if tid not in best or key > best[tid][0]:
            best[tid] = (key, r, pos, d)
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_invoice_headers(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    best = latest(folder)
    counts = defaultdict(int)
    for tid, *_ in versions(folder):
        counts[tid] += 1
    got = {r.invoice_id: r for r in D.invoice_headers(spark, folder).collect()}
    assert set(got) == set(best)
    for tid, (key, r, pos, d) in best.items():
        g = got[tid]
        assert g.versions == counts[tid]
        assert g.status == B.text(B.first_truthy(B.get(d, "state"), B.get(d, "status")))
        total = B.get(d, "total")
        assert close(g.total, float(total) if B.is_num(total) else None)
        items = B.get(d, "items")
        assert g.items == (len(items) if isinstance(items, list) else 0)


@pytest.mark.parametrize("scale", SCALES)
def test_reconciliation_and_payments(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    best = latest(folder)
    want_rec, want_pay, mix = {}, {}, defaultdict(lambda: [set(), 0, 0.0])
    for tid, (key, r, pos, d) in best.items():
        total = B.get(d, "total")
        header = float(total) if B.is_num(total) else None
        lines = sum(x["item_total"] + x["item_tax"] for x in B.invoice_lines(d))
        if header is None or abs(header - lines) > 0.01:
            want_rec[tid] = (header, lines)
        pays = B.get(d, "payments")
        pays = pays if isinstance(pays, list) else []
        numeric = [p for p in pays if isinstance(p, dict) and B.is_num(p.get("value", B.MISSING))]
        paid = float(sum(p["value"] for p in numeric))
        if not numeric or header is None or abs(header - paid) > 0.01:
            want_pay[tid] = (header, paid, len(numeric))
        for p in pays:
            if isinstance(p, dict) and isinstance(p.get("name"), str):
                m = mix[p["name"]]
                m[0].add(tid)
                m[1] += 1
                v = p.get("value", B.MISSING)
                m[2] += float(v) if B.is_num(v) else 0.0
    got = {r.invoice_id: r for r in D.invoice_total_reconciliation(spark, folder).collect()}
    assert set(got) == set(want_rec)
    for tid, (h, lines) in want_rec.items():
        assert close(got[tid].header_total, h) and close(got[tid].lines_total, lines)
    got = {r.invoice_id: r for r in D.payment_coverage(spark, folder).collect()}
    assert set(got) == set(want_pay)
    for tid, (h, paid, n) in want_pay.items():
        assert close(got[tid].paid, paid) and got[tid].payments == n
    got = {r.payment_method: r for r in D.payment_method_mix(spark, folder).collect()}
    assert set(got) == set(mix)
    for name, (ids, n, v) in mix.items():
        assert got[name].invoices == len(ids) and got[name].payments == n and close(got[name].value, v)


@pytest.mark.parametrize("scale", SCALES)
def test_state_changes(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    by_id = defaultdict(list)
    for tid, key, r, pos, d in versions(folder):
        by_id[tid].append((key, B.text(B.first_truthy(B.get(d, "state"), B.get(d, "status")))))
    want = {}
    for tid, vs in by_id.items():
        vs.sort()
        statuses = {s for _, s in vs if s is not None}
        if len(statuses) >= 2:
            want[tid] = (vs[0][1], vs[-1][1], len(statuses))
    got = {r.invoice_id: (r.first_status, r.last_status, r.statuses)
           for r in D.invoice_state_changes(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_product_versions_and_price_changes(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    by_id = defaultdict(list)
    for r, pos, d in kept(folder):
        if r["entity"] != "products":
            continue
        row = B.product_row(d)
        if row is None or row["product_id"] is None:
            continue
        by_id[row["product_id"]].append(((r["fetched_at"], r["page"], pos, r["response_id"]), row))
    want, changes = [], []
    for pid, rs in by_id.items():
        rs.sort(key=lambda x: x[0])
        vers = []
        for key, row in rs:
            if not vers or vers[-1][1] != row:
                vers.append((key, row))
        for i, (key, row) in enumerate(vers):
            want.append((pid, key[0].replace(tzinfo=None), row["product_price"]))
            if i and vers[i - 1][1]["product_price"] != row["product_price"]:
                changes.append((pid, key[0].replace(tzinfo=None)))
    got = sorted((r.product_id, r.valid_from, r.product_price) for r in D.product_versions(spark, folder).collect())
    assert got == sorted(want)
    got = sorted((r.product_id, r.changed_at) for r in D.price_change_events(spark, folder).collect())
    assert got == sorted(changes)


def test_price_changes_within_one_page_keep_their_order(spark, tmp_dir):
    # made-up listing that holds one product several times
    docs = [{"id": "p", "prices": [{"price_list": [{"value": v}]}]} for v in (5, 3, 9, 1, 7)]
    land_docs(spark, "products", docs, tmp_dir)
    got = Counter((r.old_price, r.new_price) for r in D.price_change_events(spark, tmp_dir).collect())
    assert got == Counter([(5.0, 3.0), (3.0, 9.0), (9.0, 1.0), (1.0, 7.0)])
