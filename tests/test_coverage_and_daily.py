"""Covered days, deleted keys and daily syncs against row-by-row versions."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from docstage import schemas
from docstage.functions import dates
from docstage.plans import coverage as V
from docstage.plans import daily as Y
from docstage.sinks.staging_table import Pending
from tests import bruteforce as B
from tests.conftest import T0, land, page_row, results_body
from tests.test_page_log_bruteforce import rows_of
from tests.test_reports_bruteforce import day, kept

SCALES = ["sf0.01", "odd", "sf0.1"]


def runs_of(rows):
    """Per run: entity, start, stop reason, kept pages and requests."""
    pages, stops, _ = B.page_log(rows)
    runs = {}
    for r in rows:
        run = runs.setdefault(r["run_id"], {"entity": r["entity"], "started": r["fetched_at"], "urls": []})
        run["started"] = min(run["started"], r["fetched_at"])
        run["urls"].append(r["request_url"])
    for k, run in runs.items():
        run["reason"], run["kept"] = stops[k][1], sum(1 for r, _ in pages if r == k)
    return runs


def url_days(urls, name):
    found = [m[1] for u in urls for m in [re.search(rf"[?&]{name}=([^&#]*)", u)] if m]
    return [day(v) for v in found if re.fullmatch(r"\d{4}-\d\d-\d\d", v) and day(v)]


@pytest.mark.parametrize("scale", SCALES)
def test_invoice_day_coverage(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    runs = [r for r in runs_of(rows_of(folder)).values() if r["entity"] == "invoices"]
    starts = [d for r in runs for d in url_days(r["urls"], "created_start")]
    ends = [d for r in runs for d in url_days(r["urls"], "created_end")]
    invoices = defaultdict(set)
    for r, _, doc in kept(folder):
        if r["entity"] == "invoices" and isinstance(doc, dict):
            tid = B.strip(B.text(B.get(doc, "id")))
            if tid:
                invoices[day(B.text(B.first_truthy(B.get(doc, "created_at"), B.get(doc, "date"))))].add(tid)
    want, d = {}, min(starts)
    while d <= max(ends):
        count = [0, 0]
        for r in runs:
            low, high = url_days(r["urls"], "created_start"), url_days(r["urls"], "created_end")
            if (not low or min(low) <= d) and (not high or d <= max(high)) and d < r["started"].date():
                count[r["reason"] != "end"] += 1
        want[d] = (*count, len(invoices[d]), count[0] == 0)
        d += dt.timedelta(1)
    assert {r[0]: tuple(r)[1:] for r in V.invoice_day_coverage(spark, folder).collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_deleted_at_source(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    runs, want = runs_of(rows_of(folder)), {}
    for entity, table in (("products", "stg_products"), ("customers", "stg_customers")):
        full = {k: r["started"].date() for k, r in runs.items() if r["entity"] == entity and r["reason"] == "end" and r["kept"]
                and not any("created_start" in u or "created_end" in u for u in r["urls"])}
        seen, listed = {}, set()
        for r, _, doc in kept(folder):
            i = B.text(B.get(doc, "id")) if r["entity"] == entity else None
            if i is not None:
                seen[i] = max(seen.get(i, r["fetched_at"]), r["fetched_at"])
                if full.get(r["run_id"]) == max(full.values(), default=None) is not None:
                    listed.add(i)
        key = schemas.STAGING_KEYS[table]
        for stored, in duckdb.connect().execute(f"SELECT DISTINCT {key} FROM read_parquet('{folder}/{table}.parquet')").fetchall():
            i = stored[:-2] if re.fullmatch(r"[0-9]+\.0", stored) else stored
            if full and stored != "None" and i not in listed:
                want[(table, stored)] = seen[i].replace(tzinfo=None) if i in seen else None
    assert {(r[0], r[1]): r[2] for r in V.deleted_at_source(spark, folder).collect()} == want


def test_days_are_inclusive_and_null_days_drop(spark):
    rows = spark.createDataFrame([(dt.date(2021, 2, d),) for d in (16, 17, 18)] + [(None,)], "day date")
    days = lambda df: sorted(r.day.day for r in df.collect())
    assert days(dates.created_since(rows, "day", "2021-02-17")) == [17, 18]
    assert days(dates.created_until(rows, "day", "2021-02-18", 1)) == [16, 17]


# -- daily syncs ------------------------------------------------------------------------

def plain_syncs(folder):
    """Run the syncs one day after another; returns the audit and the inserted keys or row counts."""
    rows = rows_of(folder)
    stored = {e: {r[0] for r in duckdb.connect().execute(
        f"SELECT {schemas.STAGING_KEYS[t]} FROM read_parquet('{folder}/{t}.parquet')").fetchall()} for e, t in schemas.ENTITY_TABLE.items()}
    done, audit = set(), {}
    for d in sorted({r["landed_at"].date() for r in rows}):
        known = [r for r in rows if r["landed_at"].date() <= d]
        by_id = {r["response_id"]: r for r in known}
        started = {}
        for r in known:
            started[r["run_id"]] = min(started.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
        pages, _, docs = B.page_log(known)
        new = {rid: run for (run, page), (rid, _) in pages.items() if (run, page) not in done}
        done |= set(pages)
        for entity in schemas.ENTITY_TABLE:
            own = [(started[new[rid]], new[rid], doc) for rid, _, doc in docs if rid in new and by_id[rid]["entity"] == entity]
            count = [sum(by_id[rid]["entity"] == entity for rid in new), 0, 0, 0]
            if entity == "invoices":
                lines = sum(len(B.invoice_lines(doc)) for _, _, doc in own)
                count[1:3] = [lines, lines]
                for _, _, doc in own:
                    items = B.get(doc, "items")
                    usable = isinstance(doc, dict) and isinstance(items, list) and items
                    count[3] += len(items) - len([1 for x in B.invoice_lines(doc)]) if usable else not isinstance(doc, dict)
            else:
                count[1] = sum(isinstance(doc, dict) for _, _, doc in own)
                batches = defaultdict(list)
                for start, run, doc in own:
                    i = B.text(B.get(doc, "id")) if isinstance(doc, dict) else None
                    batches[(start, run)].append(i)
                    count[3] += i is None
                for batch in sorted(batches):
                    fresh = [i for i in batches[batch] if i is not None and i not in stored[entity]]
                    count[2] += len(fresh)
                    stored[entity] |= set(fresh)
            audit[(d, entity)] = tuple(count)
    return audit


def syncs(df):
    return {(r.sync_day, r.entity): (r.pages, r.extracted, r.inserted, r.rejected) for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_daily_syncs(spark, data_dir, tmp_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = plain_syncs(folder)
    assert syncs(Y.daily_landing_sync(spark, folder, tmp_dir)) == want
    total = Counter()
    for (_, entity), count in want.items():
        total[entity] += count[2]
    for entity, table in schemas.ENTITY_TABLE.items():
        t = Y.DailyTarget(spark, folder, tmp_dir, entity)
        before = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).count()
        assert t.table.read().count() == before + total[entity]
    if scale == "odd":
        assert syncs(Y.daily_landing_sync(spark, folder, tmp_dir)) == want  # nothing is due


def test_late_pages_wait_and_failed_syncs_change_nothing(spark, tmp_dir, monkeypatch):
    # made-up products; the second page of the run lands a day after the third
    late = 24 * 3600
    rows = [page_row(k, 1, "products", k, results_body([{"id": f"p{k}"}] if k < 4 else []), seconds=k, late=late * (k == 2)) for k in range(1, 5)]
    land(spark, rows, tmp_dir)
    for table in schemas.ENTITY_TABLE.values():
        spark.createDataFrame([], schemas.STAGING[table]).write.parquet(os.path.join(tmp_dir, f"{table}.parquet"))
    target, beside = os.path.join(tmp_dir, "kept"), Pending.beside

    def fail(self, name, df, schema):
        if name == "progress" and "stg_products" in self.path:
            raise OSError("made-up failure for the test")
        return beside(self, name, df, schema)

    with monkeypatch.context() as m:
        m.setattr(Pending, "beside", fail)
        assert {entity for _, entity in syncs(Y.daily_landing_sync(spark, tmp_dir, target))} == {"customers", "invoices"}
    t = Y.DailyTarget(spark, tmp_dir, target, "products")
    assert t.table.read().count() == t.progress.read().count() == 0 and "made-up failure" in t.syncs.read().first().error
    got = syncs(Y.daily_landing_sync(spark, tmp_dir, target))
    first = T0.date()
    assert got[(first, "products")] == (1, 1, 1, 0) and got[(first + dt.timedelta(1), "products")] == (2, 2, 2, 0)
    assert sorted(r.product_id for r in t.table.read().collect()) == ["p1", "p2", "p3"]
