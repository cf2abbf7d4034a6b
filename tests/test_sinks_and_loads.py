"""Atomic staging tables and the laws of the loads."""

import json
import os

import pytest
from pyspark.sql import functions as F

from docstage import schemas
from docstage.operators import flatten as FL
from docstage.operators.keys import first_batch_rows, new_rows_only, stored_keys
from docstage.plans import loads as L
from docstage.sinks.staging_table import Pending, StagingTable
from docstage.sources.pages import PageLog
from tests.conftest import land, page_row, results_body

SMALL = schemas.struct_of("k STRING, v BIGINT")


def pending_dirs(path):
    return [n for n in os.listdir(path) if n.startswith("_pending")] if os.path.exists(path) else []


def test_failed_write_leaves_table_unchanged(spark, tmp_dir):
    t = StagingTable(spark, os.path.join(tmp_dir, "t"), SMALL)
    t.append(spark.range(5).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v")))
    before = sorted(t.read().collect())
    bad = spark.range(0, 1000, 1, 4).select(
        F.col("id").cast("string").alias("k"),
        F.when(F.col("id") > 700, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("id"))
        .alias("v"))
    with pytest.raises(Exception):
        t.append(bad)
    assert sorted(t.read().collect()) == before
    assert pending_dirs(t.location) == []


def test_append_by_name_empty_batch_and_replace(spark, tmp_dir):
    base = os.path.join(tmp_dir, "base.parquet")
    spark.createDataFrame([("a", 1)], SMALL).write.parquet(base)
    t = StagingTable(spark, os.path.join(tmp_dir, "t"), SMALL, [base])
    assert t.append(spark.createDataFrame([], SMALL)) is None
    assert t.committed() == []
    t.append(spark.createDataFrame([(2, "b")], "v bigint, k string"))
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 1), ("b", 2)]
    t.replace(spark.createDataFrame([("z", 9)], SMALL))
    assert [tuple(r) for r in t.read().collect()] == [("z", 9)]


def test_new_rows_only_rules(spark):
    target = spark.createDataFrame([("1",), ("a",)], "k string")
    batch = spark.createDataFrame([("1", 9), ("2", 1), ("2", 2), ("A", 3)], "k string, v int")
    got = sorted(tuple(r) for r in new_rows_only(batch, stored_keys(target, "k"), "k").collect())
    assert got == [("2", 1), ("2", 2), ("A", 3)]
    runs = spark.createDataFrame([("x", 2, 1), ("x", 1, 2), ("x", 1, 3), ("y", 5, 4)], "k string, r int, v int")
    got = sorted(tuple(r) for r in first_batch_rows(runs, "k", "r").collect())
    assert got == [("x", 1, 2), ("x", 1, 3), ("y", 5, 4)]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_and_customer_loads_are_idempotent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    log = PageLog.in_folder(spark, folder)
    for table, step in (("stg_products", L.load_products_into), ("stg_customers", L.load_customers_into)):
        targets = L.scratch_targets(spark, folder, table)
        before = _bag(targets.table.read())
        first = step(log, targets)
        appended = _bag(first.appended)
        assert _bag(targets.table.read()) == sorted(before + appended, key=repr)
        assert first.inserted == len(appended)
        keys = {r[0] for r in before}
        assert not ({r[0] for r in appended} & keys)
        second = step(log, targets)
        assert second.inserted == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_invoice_loads(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    log = PageLog.in_folder(spark, folder)
    targets = L.scratch_targets(spark, folder, "stg_invoice_lines")
    n0 = targets.table.read().count()
    a = L.load_invoice_lines_into(log, targets)
    b = L.load_invoice_lines_into(log, targets)
    assert a.inserted == b.inserted > 0
    assert targets.table.read().count() == n0 + 2 * a.inserted
    t2 = L.scratch_targets(spark, folder, "stg_invoice_lines")
    c = L.load_invoice_lines_into(log, t2, new_only=True)
    staged = {r.invoice_id for r in spark.read.parquet(os.path.join(folder, "stg_invoice_lines.parquet"))
              .select("invoice_id").distinct().collect()}
    assert not ({r.invoice_id for r in c.appended.select("invoice_id").collect()} & staged)
    assert L.load_invoice_lines_into(log, t2, new_only=True).inserted == 0


def test_customer_load_integer_ids_match_stored_text(spark, tmp_dir):
    # made-up customer documents for the test
    docs = [{"id": 7, "name": "Taller"}, {"id": "8", "name": ["A", "B"]}, {"name": "no id"}, "junk"]
    path = land(spark, [page_row(1, 1, "customers", 1, results_body(docs)),
                        page_row(2, 1, "customers", 2, results_body([]))], tmp_dir)
    base = os.path.join(tmp_dir, "stg_customers.parquet")
    spark.createDataFrame([("7",) + (None,) * 12], schemas.CUSTOMERS).write.parquet(base)
    t = L.Targets(StagingTable(spark, os.path.join(tmp_dir, "t"), schemas.CUSTOMERS, [base]))
    r = L.load_customers_into(PageLog.read(spark, path), t)
    assert [(x.customer_id, x.customer_name) for x in r.appended.collect()] == [("8", "A B")]
    assert r.rejected == 2 and r.extracted == 2
    reasons = sorted(x.reason for x in t.rejects.read().collect())
    assert reasons == ["missing_id", "not_object"]


def test_runs_are_loaded_in_fetch_order(spark, tmp_dir):
    # two made-up listings: the earlier run's version of p1 wins
    rows = [page_row(1, 20, "products", 1, results_body([{"id": "p1", "name": "late"}]), seconds=100),
            page_row(2, 20, "products", 2, results_body([]), seconds=101),
            page_row(3, 10, "products", 1, results_body([{"id": "p1", "name": "early"}, {"id": "p2"}]), seconds=0),
            page_row(4, 10, "products", 2, results_body([]), seconds=1)]
    path = land(spark, rows, tmp_dir)
    t = L.Targets(StagingTable(spark, os.path.join(tmp_dir, "t"), schemas.PRODUCTS))
    r = L.load_products_into(PageLog.read(spark, path), t)
    got = sorted((x.product_id, x.product_name) for x in r.appended.collect())
    assert got == [("p1", "early"), ("p2", "")]
    assert len(t.table.committed()) == 1


def test_failed_load_of_several_runs_leaves_nothing(spark, tmp_dir, monkeypatch):
    # made-up products of two runs; one document has no id
    rows = [page_row(1, 10, "products", 1, results_body([{"id": "p1"}, {"name": "no id"}]), seconds=0),
            page_row(2, 10, "products", 2, results_body([]), seconds=1),
            page_row(3, 20, "products", 1, results_body([{"id": "p2"}]), seconds=100),
            page_row(4, 20, "products", 2, results_body([]), seconds=101)]
    log = PageLog.read(spark, land(spark, rows, tmp_dir))
    t = L.Targets(StagingTable(spark, os.path.join(tmp_dir, "t"), schemas.PRODUCTS))

    def fail(*args):
        raise OSError("made-up failure for the test")

    for owner, step in ((t.table, "_publish"), (Pending, "write"), (Pending, "beside")):
        with monkeypatch.context() as m:
            m.setattr(owner, step, fail)
            with pytest.raises(OSError):
                L.load_products_into(log, t)
        assert t.table.committed() == [] and pending_dirs(t.table.location) == []
        assert t.rejects.read().count() == t.audit.read().count() == 0
    assert L.load_products_into(log, t).inserted == 2
    assert len(t.table.committed()) == 1  # both runs were published in one step
    assert t.rejects.read().count() == 1


def test_sync_into_lasting_target(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first, second = ({r.entity: r for r in L.sync_all_entities(spark, folder, os.path.join(tmp_dir, "kept")).collect()}
                     for _ in range(2))
    assert first["products"].inserted > 0  # all customers of this folder are staged already
    assert second["products"].inserted == second["customers"].inserted == 0
    audit = [(r.entity, r.extracted, r.inserted, r.rejected, r.ok) for r in L.load_audit(
        spark, folder, os.path.join(tmp_dir, "kept")).collect()]
    assert sorted(audit) == sorted(tuple(r) for r in [*first.values(), *second.values()])


def test_patch_replaces_some_split_values_only(spark, tmp_dir):
    t = StagingTable(spark, os.path.join(tmp_dir, "t"), SMALL, split_by=F.col("v") % 3)
    t.replace(spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 4)], SMALL))
    t.append(spark.createDataFrame([("e", 1)], SMALL))
    files = set(t.paths([0, 2]))
    with t.commit("patch", "one") as pending:
        pending.write(spark.createDataFrame([("B", 1)], SMALL))
    t.append(spark.createDataFrame([("f", 7)], SMALL))
    assert _bag(t.read()) == [("B", 1), ("a", 0), ("c", 2), ("f", 7)]
    assert files == set(t.paths([0, 2])) and _bag(t.read([1])) == [("B", 1), ("f", 7)]


def test_failed_sync_reports_and_changes_nothing(spark, data_dir, tmp_dir, monkeypatch):
    folder, target = os.path.join(data_dir, "sf0.001"), os.path.join(tmp_dir, "kept")
    beside = Pending.beside

    def fail_on_rejects(self, name, df, schema):
        if name == "rejects":
            raise OSError("made-up failure for the test")
        return beside(self, name, df, schema)

    with monkeypatch.context() as m:
        m.setattr(Pending, "beside", fail_on_rejects)
        assert [(r.inserted, r.ok) for r in L.sync_all_entities(spark, folder, target).collect()] == [(0, False)] * 3
    for entity, table in schemas.ENTITY_TABLE.items():
        kept = L.lasting_targets(spark, folder, target, table)
        assert kept.table.read().count() == spark.read.parquet(os.path.join(folder, f"{table}.parquet")).count()
        assert kept.rejects.read().count() == 0 and not kept.audit.read().first().ok
    assert all(r.ok for r in L.sync_all_entities(spark, folder, target).collect())


def test_rejected_invoice_parts_keep_their_text(spark, tmp_dir):
    # made-up invoices: one is no object, one has a bad second item
    docs = ["junk", {"id": "i1", "items": [{"id": "a"}, 7, {"id": "b"}]}]
    path = land(spark, [page_row(1, 1, "invoices", 1, results_body(docs)),
                        page_row(2, 1, "invoices", 2, results_body([]))], tmp_dir)
    t = L.Targets(StagingTable(spark, os.path.join(tmp_dir, "t"), schemas.INVOICE_LINES))
    L.load_invoice_lines_into(PageLog.read(spark, path), t)
    got = sorted((r.reason, json.loads(r.doc)) for r in t.rejects.read().collect())
    assert got == [("after_bad_item", {"id": "b"}), ("item_not_object", 7), ("not_object", "junk")]


def test_sync_audit_counts(spark, data_dir):
    from tests import bruteforce as B
    from tests.test_page_log_bruteforce import rows_of

    folder = os.path.join(data_dir, "sf0.01")
    rows = rows_of(folder)
    ent = {r["response_id"]: r["entity"] for r in rows}
    _, _, docs = B.page_log(rows)
    want = {}
    for e in ("customers", "products"):
        ds = [d for rid, _, d in docs if ent[rid] == e]
        objects = [d for d in ds if isinstance(d, dict)]
        want[e] = (len(objects), len(ds) - sum(1 for d in objects if d.get("id") is not None))
    inv = [d for rid, _, d in docs if ent[rid] == "invoices"]
    want["invoices"] = (sum(len(B.invoice_lines(d)) for d in inv), None)
    got = {r.entity: r for r in L.sync_all_entities(spark, folder).collect()}
    assert set(got) == {"customers", "products", "invoices"} and all(r.ok for r in got.values())
    for e, (extracted, rejected) in want.items():
        assert got[e].extracted == extracted, e
        if rejected is not None:
            assert got[e].rejected == rejected, e
    assert got["invoices"].inserted == got["invoices"].extracted


def test_load_audit_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    audit = {r.entity: r for r in L.load_audit(spark, folder).collect()}
    sync = {r.entity: r for r in L.sync_all_entities(spark, folder).collect()}
    assert set(audit) == {"customers", "products", "invoices"}
    for e, r in audit.items():
        assert r.ok and r.error is None and r.loaded_at is not None
        assert (r.extracted, r.inserted, r.rejected) == (sync[e].extracted, sync[e].inserted, sync[e].rejected)


def test_appends_add_a_batch_to_the_staged_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    log = PageLog.in_folder(spark, folder)
    latest = log.documents(["customers"], runs=log.latest_complete_run("customers"))
    for got, table, batch in (
            (L.append_staging(spark, folder), "stg_customers", FL.flatten_customers(latest)),
            (L.atomic_append(spark, folder), "stg_invoice_lines", FL.flatten_invoice_lines(log.documents(["invoices"])))):
        staged = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(*batch.columns)
        added = _bag(batch)
        assert added and _bag(got) == sorted(_bag(staged) + added, key=repr)
