"""Plain-Python versions of the page-log rules, written row by row for
checking the Spark jobs on small tables."""

import json
from collections import defaultdict


def _parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def state(row):
    if row["status"] != 200:
        return None, None
    j = _parse(row["body"])
    if not isinstance(j, dict):
        return "bad", None
    res = j.get("results")
    if isinstance(res, list) and res:
        return "usable", len(res)
    if res is None or res == []:
        return "end", 0 if res == [] else None
    return "bad", None


def page_log(rows):
    """rows: dicts of api_pages. Returns (kept pages, stops, documents)."""
    uniq = {}
    for r in rows:
        uniq.setdefault(r["response_id"], r)
    by_page = defaultdict(list)
    runs = defaultdict(set)
    for r in uniq.values():
        runs[r["run_id"]].add(r["page"])
        by_page[(r["run_id"], r["page"])].append(r)
    outcome = {}
    for key, rs in by_page.items():
        cand = sorted((r for r in rs if r["attempt"] <= 6 and r["status"] != 429),
                      key=lambda r: (r["attempt"], r["response_id"]))
        outcome[key] = cand[0] if cand else None
    kept, stops = {}, {}
    for run, present in runs.items():
        p = 1
        while True:
            if p not in present:
                stops[run] = (p, "missing_page")
                break
            o = outcome[(run, p)]
            if o is None:
                stops[run] = (p, "rate_limited")
                break
            if o["status"] != 200:
                stops[run] = (p, "server_error")
                break
            s, n = state(o)
            if s != "usable":
                stops[run] = (p, "end" if s == "end" else "bad_body")
                break
            kept[(run, p)] = (o["response_id"], n)
            p += 1
    docs = []
    for (run, p), (rid, _) in kept.items():
        res = _parse(uniq[rid]["body"])["results"]
        for i, d in enumerate(res):
            docs.append((rid, i, d))
    return kept, stops, docs


# -- flattening, value by value ---------------------------------------------------

MISSING = object()


def get(d, *path):
    for k in path:
        if isinstance(k, int):
            if not isinstance(d, list) or not (0 <= k < len(d)):
                return MISSING
            d = d[k]
        else:
            if not isinstance(d, dict) or k not in d:
                return MISSING
            d = d[k]
    return d


def text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int,)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), sort_keys=True) if isinstance(v, (dict, list)) else repr(v)


def truthy(v):
    if v is MISSING or v is None:
        return False
    return bool(v)


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def first_truthy(a, b):
    return a if truthy(a) else (None if b is MISSING else b)


def strip(s):
    return None if s is None else s.strip()


def number_or_zero(v):
    if is_num(v) or isinstance(v, bool):
        return float(v)
    return 0.0


def measure(v):
    if v is MISSING or v is None:
        return 0.0
    if is_num(v) or isinstance(v, bool):
        return float(v)
    if isinstance(v, str):
        try:
            x = float(v.strip())
            return 0.0 if x != x else x
        except ValueError:
            return 0.0
    return 0.0


def nonempty_container(v):
    return isinstance(v, (list, dict)) and len(v) > 0


def item_reason(x):
    if not isinstance(x, dict):
        return "item_not_object"
    if nonempty_container(get(x, "price", "value")):
        return "bad_price"
    if nonempty_container(get(x, "taxes", 0, "value")):
        return "bad_tax"
    return None


def invoice_lines(doc):
    """Lines of one invoice document; generated ids are returned as '<gen>'."""
    if not isinstance(doc, dict):
        return []
    tid = strip(text(get(doc, "id")))
    header = {
        "invoice_id": tid if tid else "<gen>",
        "invoice_number": text(first_truthy(get(doc, "document_number"), get(doc, "number"))),
        "invoice_date": text(get(doc, "date")),
        "status": text(first_truthy(get(doc, "state"), get(doc, "status"))),
        "created_date": text(first_truthy(get(doc, "created_at"), get(doc, "date"))),
        "customer_id": text(get(doc, "customer", "id")),
        "customer_name": text(get(doc, "customer", "name")),
        "customer_email": text(get(doc, "customer", "email")),
        "customer_phone": text(get(doc, "customer", "phone")),
        "seller_name": text(get(doc, "seller", "name")),
        "warehouse_name": text(get(doc, "warehouse", "name")),
        "reference_number": text(get(doc, "reference_number")),
        "document_type": text(get(doc, "document_type")),
        "notes": text(get(doc, "observations")),
    }
    items = get(doc, "items")
    if not isinstance(items, list) or not items:
        return [dict(header, item_id="0", product_id=None, item_description=None, item_quantity=0.0,
                     item_price=0.0, item_total=0.0, item_tax=0.0, item_discount=0.0)]
    out = []
    for x in items:
        if item_reason(x):
            break
        iid = strip(text(get(x, "id")))
        out.append(dict(header, item_id=iid if iid else "0", product_id=text(get(x, "code")),
                        item_description=text(get(x, "description")),
                        item_quantity=measure(get(x, "quantity")),
                        item_price=number_or_zero(get(x, "price", "value")),
                        item_total=measure(get(x, "total")),
                        item_tax=number_or_zero(get(x, "taxes", 0, "value")),
                        item_discount=measure(get(x, "discount"))))
    return out


def money(v):
    if v is MISSING or v is None or v == "":
        return 0.0
    if isinstance(v, bool) or is_num(v):
        x = float(v)
    elif isinstance(v, str):
        import re
        if not re.fullmatch(r"\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*", v):
            return 0.0
        x = float(v)
    else:
        return 0.0
    if x != x:
        return None
    if x in (float("inf"), float("-inf")):
        return None
    return round(x, 2)


def to_int(v):
    if isinstance(v, bool):
        return int(v)
    if is_num(v):
        return int(v) if abs(v) < 2 ** 63 else None
    if isinstance(v, str):
        import re
        return int(v) if re.fullmatch(r"\s*[+-]?\d+\s*", v) else None
    return None


def bit(v):
    if v is MISSING or v is None:
        return None
    return 1 if truthy(v) else 0


def product_row(doc):
    if not isinstance(doc, dict):
        return None
    code, name = get(doc, "code"), get(doc, "name")
    wh = get(doc, "warehouses")
    act = get(doc, "active")
    return {
        "product_id": text(get(doc, "id")), "product_code": "" if code is MISSING else text(code),
        "product_name": "" if name is MISSING else text(name),
        "product_price": money(get(doc, "prices", 0, "price_list", 0, "value")), "product_cost": 0.0,
        "product_stock": to_int(get(doc, "available_quantity")),
        "product_status": act if isinstance(act, bool) else None,
        "category_name": text(get(doc, "account_group", "name")), "product_type": text(get(doc, "type")),
        "tax_classification": text(get(doc, "tax_classification")), "tax_included": bit(get(doc, "tax_included")),
        "unit_label": text(get(doc, "unit", "unit_label")), "brand": text(get(doc, "additional_fields", "brand")),
        "created_date": text(get(doc, "metadata", "created")),
        "last_updated": text(get(doc, "metadata", "last_updated")),
        "has_stock_control": bit(get(doc, "stock_control")),
        "warehouse_count": len(wh) if isinstance(wh, list) else 0,
    }


def customer_row(doc):
    if not isinstance(doc, dict):
        return None
    name = get(doc, "name")
    if isinstance(name, list):
        name = " ".join(text(p) for p in name if p is not None)
    elif name is MISSING or name is None:
        name = ""
    else:
        name = text(name)
    return {
        "customer_id": text(get(doc, "id")), "customer_type": text(get(doc, "type")),
        "customer_identification": text(get(doc, "identification")), "customer_name": name,
        "customer_active": truthy(get(doc, "active")),
        "customer_vat_responsible": truthy(get(doc, "vat_responsible")),
        "customer_id_type_name": text(get(doc, "id_type", "name")),
        "customer_fiscal_responsibility_name": text(get(doc, "fiscal_responsibilities", 0, "name")),
        "customer_address": text(get(doc, "address", "address")),
        "customer_city_name": text(get(doc, "city", "city_name")),
        "customer_state_name": text(get(doc, "city", "state_name")),
        "customer_phone_number": text(get(doc, "phones", 0, "number")),
        "customer_email": text(get(doc, "email")),
    }
