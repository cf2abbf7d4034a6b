"""Incremental loads from the landed page log into the staging tables.

Each load parses the kept documents of the page log once, sets aside documents it
cannot stage (with a reason) and builds staging rows. Rows, rejects and an audit row
are published in one step, so a load that fails anywhere leaves all of them as they were:

* products and customers: insert-only by key. Runs are taken in fetch order;
  a key is loaded from the first run that carries it when it is not stored
  yet, and every row of that key in that run is appended. All runs are
  published in one commit.
* invoice lines: every line of every run is appended (no existence check),
  or, with ``new_only``, only invoices whose id is not stored yet.

The audit holds the counts of extracted, inserted and rejected rows.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage import schemas
from docstage.functions import values as V
from docstage.operators import flatten as FL
from docstage.operators.keys import first_batch_rows, new_rows_only, stored_keys
from docstage.plans.documents import reject_reason
from docstage.session import scratch_path, table_path
from docstage.sinks.key_index import KeyIndex
from docstage.sinks.staging_table import Companion, StagingTable
from docstage.sources.broadcast import materialize
from docstage.sources.pages import PageLog

AUDIT = schemas.struct_of("entity STRING, loaded_at TIMESTAMP, extracted BIGINT, inserted BIGINT, "
                        "rejected BIGINT, ok BOOLEAN, error STRING")
DOC_REJECTS = schemas.struct_of("entity STRING, run_id BIGINT, response_id BIGINT, pos INT, "
                              "item_pos INT, reason STRING, doc STRING")


@dataclass
class LoadResult:
    entity: str
    appended: DataFrame
    extracted: int = 0
    inserted: int = 0
    rejected: int = 0
    ok: bool = True
    error: str | None = None
    objects: int = 0


@dataclass
class Targets:
    """Where one load writes: the staging table, with its rejects and audit, and an index of its keys if it has one."""
    table: StagingTable
    keys: KeyIndex | None = None

    def new_rows(self, rows: DataFrame, key: str) -> DataFrame:
        """The rows whose ``key`` is not staged yet."""
        return self.keys.new_rows(rows) if self.keys else new_rows_only(rows, stored_keys(self.table.read(), key), key)

    @property
    def rejects(self) -> Companion:
        return Companion(self.table, "rejects", DOC_REJECTS)

    @property
    def audit(self) -> Companion:
        return Companion(self.table, "audit", AUDIT)


def scratch_targets(spark: SparkSession, folder: str, table: str) -> Targets:
    """A fresh staging table over the landed ``table`` of ``folder`` (used as a
    read-only base, so nothing is copied), with its own rejects and audit."""
    return Targets(StagingTable(spark, f"{scratch_path(spark, table)}/table", schemas.STAGING[table],
                                [table_path(folder, table)]))


def _from_first_run(rows: DataFrame, log: PageLog, key: str) -> DataFrame:
    """Rows of each key from the earliest fetched run that holds it."""
    runs = log.runs.select("run_id", F.struct("started_at", "run_id").alias("_run_order"))
    return first_batch_rows(rows.join(runs, "run_id"), key, "_run_order")


def _audit_row(spark: SparkSession, r: LoadResult) -> DataFrame:
    now = _dt.datetime.now(_dt.timezone.utc)
    return spark.createDataFrame([(r.entity, now, r.objects, r.inserted, r.rejected, r.ok, r.error)], AUDIT)


def _publish_load(t: Targets, entity: str, rows: DataFrame, rejects: DataFrame, extracted: int, objects: int) -> LoadResult:
    """Write rows, rejects and the audit row of one load and publish them in one step."""
    r = LoadResult(entity, t.table.read_commits([]), extracted, objects=objects)
    with t.table.commit("append", entity) as pending:
        r.inserted = pending.write(rows)
        if t.keys:
            t.keys.add(pending)
        r.rejected = pending.beside("rejects", rejects.withColumn("entity", F.lit(entity)), DOC_REJECTS)
        pending.beside("audit", _audit_row(t.table.spark, r), AUDIT)
    r.appended = t.table.read_commits([pending.name])
    return r


def document_rejects(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Customer or product documents that cannot be staged, with the reason and their text."""
    reason = reject_reason(F.col("doc"))
    return docs.filter(reason.isNotNull()).select(
        *carry, "response_id", F.col("pos").cast("int").alias("pos"), F.lit(None).cast("int").alias("item_pos"),
        reason.alias("reason"), V.json_text(F.col("doc")).alias("doc"))


def _keyed_load(log: PageLog, t: Targets, entity: str, key: str, flatten) -> LoadResult:
    docs = materialize(log.documents([entity]), "documents")  # bodies are parsed once
    staged = reject_reason(F.col("doc")).isNull()
    objects, extracted = docs.agg(F.count_if(V.is_object(F.col("doc"))), F.count_if(staged)).first()
    rows = flatten(docs.filter(staged), carry=["run_id"])
    fresh = t.new_rows(rows, key)
    return _publish_load(t, entity, _from_first_run(fresh, log, key), document_rejects(docs, ["run_id"]), extracted, objects)


def load_products_into(log: PageLog, t: Targets) -> LoadResult:
    """Insert products whose id is not staged yet."""
    return _keyed_load(log, t, "products", "product_id", FL.flatten_products)


def load_customers_into(log: PageLog, t: Targets) -> LoadResult:
    """Insert customers whose id is not staged yet."""
    return _keyed_load(log, t, "customers", "customer_id", FL.flatten_customers)


def load_invoice_lines_into(log: PageLog, t: Targets, new_only: bool = False) -> LoadResult:
    """Append invoice lines; with ``new_only`` only invoices not yet staged,
    run by run in fetch order."""
    docs = materialize(log.documents(["invoices"]), "documents")
    extracted = docs.agg(F.coalesce(F.sum(FL.line_count(F.col("doc"))), F.lit(0))).first()[0]
    lines = FL.flatten_invoice_lines(docs, carry=["run_id"])
    if new_only:
        fresh = t.new_rows(lines, "invoice_id")
        lines = _from_first_run(fresh, log, "invoice_id")
    return _publish_load(t, "invoices", lines, FL.invoice_rejects(docs, carry=["run_id"]), extracted, extracted)


# -- jobs over a folder of landed tables ------------------------------------------

def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load unseen products from the landed pages; return the rows appended."""
    return load_products_into(PageLog.in_folder(spark, folder), scratch_targets(spark, folder, "stg_products")).appended


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load unseen customers from the landed pages; return the rows appended."""
    return load_customers_into(PageLog.in_folder(spark, folder),
                               scratch_targets(spark, folder, "stg_customers")).appended


def load_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Append every kept invoice line of every run; return the rows appended."""
    return load_invoice_lines_into(PageLog.in_folder(spark, folder),
                                   scratch_targets(spark, folder, "stg_invoice_lines")).appended


def load_invoice_lines_new_only(spark: SparkSession, folder: str) -> DataFrame:
    """Append lines only of invoices not yet staged; return the rows appended."""
    return load_invoice_lines_into(PageLog.in_folder(spark, folder),
                                   scratch_targets(spark, folder, "stg_invoice_lines"), new_only=True).appended


SYNC = schemas.struct_of("entity STRING, extracted BIGINT, inserted BIGINT, rejected BIGINT, ok BOOLEAN")


def sync_into(log: PageLog, targets: dict[str, Targets]) -> list[LoadResult]:
    """Run the customer, product and invoice loads in turn. A failed load
    leaves its table as it was, is reported, and the others still run."""
    steps = [("customers", load_customers_into), ("products", load_products_into),
             ("invoices", load_invoice_lines_into)]
    out = []
    for entity, step in steps:
        t = targets[entity]
        try:
            out.append(step(log, t))
        except Exception as e:
            r = LoadResult(entity, t.table.read_commits([]), ok=False, error=str(e))
            with t.table.commit("append", f"{entity}-failed") as pending:
                pending.beside("audit", _audit_row(t.table.spark, r), AUDIT)
            out.append(r)
    return out


def lasting_targets(spark: SparkSession, folder: str, root: str, table: str) -> Targets:
    """The staging table, rejects and audit kept under ``root``, over the landed
    ``table`` of ``folder``. Later loads see what earlier ones inserted. Tables that
    take each key once have an index of their keys."""
    kept = StagingTable(spark, f"{root}/{table}", schemas.STAGING[table], [table_path(folder, table)])
    return Targets(kept, None if table == "stg_invoice_lines" else KeyIndex(kept, schemas.STAGING_KEYS[table]))


def _sync_targets(spark: SparkSession, folder: str, target: str | None) -> dict[str, Targets]:
    return {e: lasting_targets(spark, folder, target, table) if target else scratch_targets(spark, folder, table)
            for e, table in schemas.ENTITY_TABLE.items()}


def sync_all_entities(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Entry point: customers, products and invoices loads in turn, with one
    audit row per entity. ``target`` is the folder that keeps the loaded tables
    from one call to the next; without it, a call loads into fresh ones."""
    res = sync_into(PageLog.in_folder(spark, folder), _sync_targets(spark, folder, target))
    rows = [(r.entity, r.objects, r.inserted, r.rejected, r.ok) for r in res]
    return spark.createDataFrame(rows, SYNC)


def load_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The audit rows (entity, loaded_at, extracted, inserted, rejected, ok, error)
    of every ``sync_all_entities`` call into ``target``; nothing is loaded. Without
    ``target``, the three loads first run into fresh tables."""
    targets = _sync_targets(spark, folder, target)
    if target is None:
        sync_into(PageLog.in_folder(spark, folder), targets)
    return reduce(DataFrame.unionByName, [t.audit.read() for t in targets.values()])


# -- appends and merges ------------------------------------------------------------

def append_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Append the latest complete customer run's rows to (a copy of) the
    customer staging table by column name; return the table afterwards."""
    log = PageLog.in_folder(spark, folder)
    docs = log.documents(["customers"], runs=log.latest_complete_run("customers"))
    t = scratch_targets(spark, folder, "stg_customers").table
    t.append(FL.flatten_customers(docs), tag="customers")
    return t.read()


def atomic_append_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch appended by ``atomic_append``: all kept invoice lines."""
    return FL.flatten_invoice_lines(PageLog.in_folder(spark, folder).documents(["invoices"]))


def atomic_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all kept invoice lines to (a copy of) the line staging table in
    one step; return the table afterwards."""
    t = scratch_targets(spark, folder, "stg_invoice_lines").table
    t.append(atomic_append_batch(spark, folder), tag="invoices")
    return t.read()


def _merge_current(staged: DataFrame, fetched: DataFrame, schema, key: str, first_order: list[str]) -> DataFrame:
    """One row per key: from the latest fetched row when documents have the
    key, else the greatest staged row by ``first_order`` then all columns."""
    cols = schemas.names(schema)
    latest = fetched.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "page", "pos", "response_id")).alias("r")) \
        .select("r.*")
    rest = staged.join(latest.select(key), key, "left_anti")
    best = rest.groupBy(key).agg(F.max(F.struct(*first_order, *[F.col(c).alias(f"_{c}") for c in cols]))
                                 .alias("r")).select(*[F.col(f"r._{c}").alias(c) for c in cols])
    return latest.unionByName(best)


def product_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest fetched product versions into the product staging
    data and publish the merged table in one step; return it."""
    from docstage.plans.documents import product_rows

    t = scratch_targets(spark, folder, "stg_products").table
    fetched = product_rows(PageLog.in_folder(spark, folder))
    merged = _merge_current(t.read(), fetched, schemas.PRODUCTS, "product_id",
                            [F.col("last_updated").alias("_lu")])
    t.replace(merged, tag="current")
    return t.read()


def customer_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest fetched customer versions into the customer staging
    data and publish the merged table in one step; return it."""
    from docstage.plans.documents import customer_rows

    t = scratch_targets(spark, folder, "stg_customers").table
    fetched = customer_rows(PageLog.in_folder(spark, folder))
    merged = _merge_current(t.read(), fetched, schemas.CUSTOMERS, "customer_id", [])
    t.replace(merged, tag="current")
    return t.read()


def ignored_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched product rows whose id is already staged but whose values
    changed: the columns the insert-only load ignores, per id and run."""
    from docstage.plans.documents import product_rows
    from docstage.sources.tables import read_staging

    cols = [c for c in schemas.names(schemas.PRODUCTS) if c != "product_id"]
    staged = read_staging(spark, folder, "stg_products")
    known = staged.groupBy("product_id").agg(
        *[F.collect_set(c).alias(f"s_{c}") for c in cols],
        *[F.max(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
    rows = product_rows(PageLog.in_folder(spark, folder)).join(known, "product_id")
    changed = F.array(*[
        F.when(~F.when(F.col(c).isNull(), F.col(f"n_{c}")).otherwise(F.array_contains(f"s_{c}", F.col(c))),
               F.lit(c)) for c in cols])
    d = rows.select("product_id", "run_id", F.filter(changed, lambda x: x.isNotNull()).alias("ch"))
    return d.groupBy("product_id", "run_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ch")))).alias("changed_columns")) \
        .filter(F.size("changed_columns") > 0)
