"""Number gaps, rejoined invoices, the staging audit, restated sales, prices at the time of
sale and streamed daily totals against row-by-row versions."""

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from docstage import schemas
from docstage.operators.ranges import blocks_around, range_blocks, with_next
from docstage.plans import history as H
from docstage.plans import reconcile as R
from docstage.streaming import sales as SS
from tests import bruteforce as B
from tests.conftest import page_row, results_body
from tests.test_coverage_and_daily import runs_of, url_days
from tests.test_current_state import bag, current_lines, is_annulled
from tests.test_page_log_bruteforce import rows_of
from tests.test_reports_bruteforce import close, day, kept, latest, versions
from tests.test_streaming import land_chunk, split_landing

SCALES = ["sf0.01", "odd"]
LINE = schemas.names(schemas.INVOICE_LINES)


def stored_lines(folder):
    rows = duckdb.connect().execute(f"SELECT {', '.join(LINE)} FROM read_parquet('{folder}/stg_invoice_lines.parquet')").fetchall()
    return [dict(zip(LINE, r)) for r in rows]


def test_ranges_meet_the_numbers_within_them(spark):
    rng = random.Random(3)
    ranges = [(a, a + rng.choice([-1, 0, 1, 7, 100, 5000])) for a in (rng.randrange(-50, 3000) for _ in range(60))] + [(5, 5 + 10**17)]
    numbers = sorted({rng.randrange(-60, 9000) for _ in range(200)} | {10**17, 10**18 - 1})
    r = spark.createDataFrame(ranges, "first long, last long").select("first", "last", F.explode(range_blocks(F.col("first"), F.col("last"))).alias("b"))
    n = spark.createDataFrame([(x,) for x in numbers], "x long").select("x", F.explode(blocks_around(F.col("x"), 60)).alias("b"))
    got = Counter((x["first"], x["last"], x["x"]) for x in r.join(n, "b").collect())
    assert got == Counter((a, b, x) for a, b in ranges for x in numbers if a <= x <= b)


def test_next_row_across_tasks(spark):
    rows = [("hot", k * 3, f"v{k}") for k in range(500)] + [("a", 1, "one"), ("b", 9, None), ("b", 10, "last")]
    got = with_next(spark.createDataFrame(rows, "k string, n long, v string").repartition(7), "k", "n", ["n", "v"]).collect()
    following = {(k, n): (m, v) for (k, n, _), (j, m, v) in zip(sorted(rows, key=lambda r: r[:2]), sorted(rows, key=lambda r: r[:2])[1:]) if j == k}
    assert {(r.k, r.n): (r.next_n, r.next_v) for r in got} == {(k, n): following.get((k, n), (None, None)) for k, n, _ in rows}


def plain_gaps(lines):
    held = defaultdict(dict)
    for number, date in lines:
        m = re.search(r"[0-9]+\Z", B.strip(number) or "")
        if m and len(m[0]) <= 18:
            series, n, d = B.strip(number)[:m.start()], int(m[0]), day(date)
            held[series][n] = min(filter(None, (held[series].get(n), d)), default=None)
    bare, out = held.pop("", {}), {}
    for series, own in held.items():
        known = sorted(set(own) | {n for n in bare if min(own) < n < max(own)})
        days = lambda n: min(filter(None, (own.get(n), bare.get(n))), default=None)
        for a, b in zip(known, known[1:]):
            if b > a + 1:
                out[(series, a + 1)] = (b - 1, b - a - 1, days(a), days(b))
    return out


def gaps(df):
    return {(r.series, r.first_number): tuple(r)[2:3] + tuple(r)[3:] for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_invoice_number_gaps(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    lines = [(r["invoice_number"], r["invoice_date"]) for r in stored_lines(folder)]
    lines += [(x["invoice_number"], x["invoice_date"]) for r, _, doc in kept(folder) if r["entity"] == "invoices" for x in B.invoice_lines(doc)]
    want = plain_gaps(lines)
    assert gaps(R.invoice_number_gaps(spark, folder)) == want and want


def test_gaps_of_odd_numbers(spark):
    rng = random.Random(5)
    lines = [(f"{s}{rng.randrange(3000)}", f"2026-01-{rng.randrange(1, 40)}") for s in ("A-", "a-", "", "B1-") for _ in range(60)]
    lines += [(" A-007\t", None), ("A-" + "9" * 18, "2026-1-5"), ("A-" + "1" * 19, None), ("x", None), (None, None), ("", None), ("C-5", None), ("4\n", None)]
    df = spark.createDataFrame(lines, "invoice_number string, invoice_date string")
    assert gaps(R.number_gaps(df)) == plain_gaps(lines)
    assert R.number_gaps(df.limit(0)).count() == R.number_gaps(df.filter("invoice_number = 'C-5'")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_rejoined_invoices(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows, uses = stored_lines(folder), defaultdict(Counter)
    key = lambda r: tuple(r[c] for c in R.INVOICE)
    filled = lambda r: all(v is not None and B.strip(v) for v in key(r))
    for r in rows:
        if filled(r):
            uses[key(r)][r["invoice_id"]] += 1
    want = set()
    for r in rows:
        if filled(r):
            r["invoice_id"] = min(uses[key(r)].items(), key=lambda u: (-u[1], u[0]))[0]
        want.add(tuple(r[c] for c in LINE))
    out = R.rejoin_split_invoices(spark, folder)
    assert bag(out.collect()) == bag(want) and any(len(u) > 1 for u in uses.values())
    assert bag(R.rejoin_invoices(out).collect()) == bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_invoice_staging_audit(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    staged, source, best, seen, created = defaultdict(set), {}, {}, {}, {}
    for r in stored_lines(folder):
        staged[r["invoice_id"]].add(tuple(r[c] for c in LINE))
        d = day(r["created_date"])
        created[r["invoice_id"]] = min(filter(None, (created.get(r["invoice_id"]), d)), default=None)
    for tid, key, r, _, doc in versions(folder):
        seen[tid] = max(seen.get(tid, dt.date.min), r["fetched_at"].date())
        lines = B.invoice_lines(doc)
        if lines and (tid not in best or key > best[tid]):
            best[tid], source[tid] = key, {tuple(x[c] for c in LINE) for x in lines}
    runs = [r for r in runs_of(rows_of(folder)).values() if r["entity"] == "invoices" and r["reason"] == "end" and r["kept"]]
    spans = [(min(url_days(r["urls"], "created_start"), default=dt.date.min), max(url_days(r["urls"], "created_end"), default=dt.date.max),
              r["started"].date()) for r in runs]
    want, total = {}, lambda lines: sum(x[LINE.index("item_total")] or 0.0 for x in lines)
    for i in set(staged) | set(source):
        d, s, f = created.get(i), staged.get(i, set()), source.get(i, set())
        check = max((start for a, b, start in spans if d and a <= d <= b and d < start), default=None)
        finding = ("deleted" if s and check and seen.get(i, dt.date.min) < check else "missing" if not s else "changed" if f and s != f else None)
        if finding:
            want[i] = (finding, len(s), len(f), total(s), total(f))
    got = {r.invoice_id: tuple(r)[1:] for r in R.invoice_staging_audit(spark, folder).collect()}
    assert {i: g[:3] for i, g in got.items()} == {i: w[:3] for i, w in want.items()} and {w[0] for w in want.values()} >= {"missing", "changed"}
    assert all(close(g[3], want[i][3]) and close(g[4], want[i][4]) for i, g in got.items())


def test_last_checks(spark):
    d = lambda n: dt.date(2026, 1, n)
    at = lambda n: dt.datetime(2026, 1, n, 23)
    runs = [(at(10), d(1), d(5)), (at(12), d(4), None), (at(8), None, None), (at(5), d(5), d(5))]
    windows = spark.createDataFrame(runs, "started_at timestamp, first_day date, last_day date")
    days = spark.createDataFrame([(d(n),) for n in (1, 4, 5, 7, 11, 12)], "created_day date")
    assert {r[0].day: r[1].day for r in R.last_checks(windows, days).collect()} == {1: 10, 4: 12, 5: 12, 7: 12, 11: 12}
    assert R.last_checks(windows, days.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_restated_sales(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    stated = defaultdict(dict)
    for tid, key, r, _, doc in versions(folder):
        known = r["fetched_at"].date()
        stated[tid][known] = max(stated[tid].get(known, (key, doc)), (key, doc), key=lambda v: v[0])
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for history in stated.values():
        before = (None, 0.0)
        for known in sorted(history):
            doc = history[known][1]
            d, total = day(B.text(B.get(doc, "date"))), B.get(doc, "total")
            gone = is_annulled(B.text(B.first_truthy(B.get(doc, "state"), B.get(doc, "status"))))
            now = (None if gone or not d else d.replace(day=1), total if B.is_num(total) else 0.0)
            if now[0] == before[0]:
                if now[0] and now[1] != before[1]:
                    want[(known, now[0])][2] += 1
                    want[(known, now[0])][3] += now[1] - before[1]
            else:
                for (month, amount), k, sign in ((now, 0, 1), (before, 1, -1)):
                    if month:
                        want[(known, month)][k] += 1
                        want[(known, month)][3] += sign * amount
            before = now
    got = {(r.known_day, r.month): r for r in H.restated_sales(spark, folder).collect()}
    assert set(got) == set(want) and want
    for k, (added, dropped, changed, delta) in want.items():
        assert (got[k].added, got[k].dropped, got[k].changed) == (added, dropped, changed) and close(got[k].delta, delta)


@pytest.mark.parametrize("scale", SCALES)
def test_list_price_at_sale(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    listed, holders = defaultdict(list), defaultdict(set)
    for r, pos, doc in kept(folder):
        if r["entity"] == "products" and isinstance(doc, dict):
            p = B.product_row(doc)
            if p["product_id"] is not None and p["product_code"]:
                holders[p["product_code"]].add(p["product_id"])
                listed[p["product_code"]].append(((r["fetched_at"], r["page"], pos, r["response_id"]), p["product_price"], p["tax_included"]))
    want = []
    for line in current_lines(folder):
        r = dict(zip(LINE, line))
        d, code = day(r["invoice_date"]), r["product_id"]
        if not d or is_annulled(r["status"]) or not (r["item_price"] or 0) > 0 or len(holders.get(code, ())) != 1:
            continue
        known = [x for x in listed[code] if x[0][0].date() <= d]
        price, tax = max(known, key=lambda x: x[0])[1:] if known else (None, None)
        if price and price > 0:
            want.append((r["invoice_id"], r["item_id"], code, d, r["item_price"], price, tax, round((price - r["item_price"]) / price * 100, 6)))
    got = [(*tuple(r)[:-1], round(r.pct_off, 6)) for r in H.list_price_at_sale(spark, folder).collect()]
    assert bag(got) == bag(want) and want


def test_prices_hold_until_the_next_listing(spark):
    d = lambda n: dt.date(2026, 1, n)
    listed = spark.createDataFrame([("a", d(5), 10.0, 1), ("a", d(9), None, 0), ("b", d(5), 7.0, 0)], "code string, day date, list_price double, tax_included int")
    asked = spark.createDataFrame([("a", d(n)) for n in (4, 5, 8, 9, 20)] + [("c", d(9))], "code string, day date")
    assert {r.day.day: r.list_price for r in H.prices_in_force(listed, asked).collect()} == {5: 10.0, 8: 10.0, 9: None, 20: None}


def plain_daily(folder):
    out = defaultdict(lambda: [0, 0.0])
    for _, _, _, doc in latest(folder).values():
        d, total = day(B.text(B.get(doc, "date"))), B.get(doc, "total")
        if d and not is_annulled(B.text(B.first_truthy(B.get(doc, "state"), B.get(doc, "status")))):
            out[d][0] += 1
            out[d][1] += total if B.is_num(total) else 0.0
    return out


def test_streamed_daily_sales(spark, data_dir, tmp_dir):
    folder, landing, root = os.path.join(data_dir, "sf0.01"), os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "stream")
    for i, chunk in enumerate(split_landing(spark, folder, landing, 4)):
        land_chunk(chunk, landing, i)
        if i in (1, 3):
            job = SS.stream_daily_sales_into(spark, landing, root, max_files=1)
    want, got = plain_daily(folder), {r.day: r for r in job.totals().collect()}
    assert set(got) == set(want) and all(got[d].invoices == n and close(got[d].billed, b) for d, (n, b) in want.items())


def test_streamed_totals_follow_corrections(spark, tmp_dir):
    # made-up invoices: the listing fetched second lands first
    def listing(run, docs):
        return [page_row(run, run, "invoices", 1, results_body(docs), seconds=run), page_row(run + 1, run, "invoices", 2, results_body([]), seconds=run + 1)]

    one = {"id": "a", "date": "2026-01-01", "total": 5}
    steps = [(listing(200, [one, {"id": "b", "date": "2026-01-01", "total": 1.5}]), {1: (2, 6.5)}),
             (listing(100, [{**one, "date": "2026-01-02"}, {"id": "c", "date": "2026-01-02"}]), {1: (2, 6.5), 2: (1, 0.0)}),
             (listing(300, [{**one, "date": "2026-01-03", "total": 7}, {"id": "c", "date": "2026-01-02", "state": " Annulled"}]), {1: (1, 1.5), 3: (1, 7.0)})]
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    for i, (rows, want) in enumerate(steps):
        land_chunk(spark.createDataFrame(rows, schemas.API_PAGES), landing, i)
        job = SS.stream_daily_sales_into(spark, landing, os.path.join(tmp_dir, "stream"))
        assert {r.day.day: (r.invoices, r.billed) for r in job.totals().collect()} == want
