"""Daily syncs of the landing zone into lasting staging tables.

The sync of a day knows the responses that landed by the end of that day. It loads
the pages that count by then and that no sync before it has loaded. A page behind a
response that is late waits for it. Rows, rejects, the pages loaded and an audit row
are published in one step per entity, so a sync that fails changes nothing, and
repeating one adds nothing.

All days that are due are worked out in one pass: which pages count is decided per
run and day on which something of the run landed, and a page belongs to the first of
these days that keeps it. So catching up on many days costs about as much as one.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docstage import schemas
from docstage.functions import values as V
from docstage.operators import flatten as FL
from docstage.operators.keys import first_batch_rows
from docstage.plans.documents import reject_reason
from docstage.plans.loads import DOC_REJECTS, Targets, document_rejects
from docstage.session import scratch_path, table_path
from docstage.sinks.key_index import KeyIndex
from docstage.sinks.staging_table import Companion, StagingTable
from docstage.sources.broadcast import join_checked, materialize
from docstage.sources.pages import COPY_KEY, PageLog, explode_results

DAY = StructType().add("sync_day", "date")
SYNCS = StructType([*DAY.fields, *schemas.struct_of(
    "entity STRING, pages BIGINT, extracted BIGINT, inserted BIGINT, rejected BIGINT, loaded_at TIMESTAMP, ok BOOLEAN, error STRING").fields])
PROGRESS = StructType([*DAY.fields, *schemas.struct_of("run_id BIGINT, page INT").fields])
REJECTS = StructType([*DAY.fields, *DOC_REJECTS.fields])
COUNTS = ["pages", "extracted", "inserted", "rejected"]
FLATTEN = {"customers": FL.flatten_customers, "products": FL.flatten_products}


def pages_by_day(log: PageLog) -> DataFrame:
    """Per page that ever counts: sync_day, the first day on which it does, the response chosen then
    and started_at, the run's least fetched_at known by then."""
    landed = log.meta.withColumn("day", F.col("landed_at").cast("date"))
    days = landed.select("run_id", F.col("day").alias("sync_day")).distinct()
    known = landed.join(days, "run_id").filter("day <= sync_day")
    known = known.withColumn("run_id", F.struct("run_id", "sync_day")).select(*log.meta.columns)  # each run as it was on each day
    started = known.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    kept = PageLog(log.raw, meta=known).kept_pages.join(started, "run_id")
    return kept.groupBy("run_id.run_id", "page").agg(
        F.min(F.struct("run_id.sync_day", "entity", "started_at", *COPY_KEY)).alias("first")).select("run_id", "page", "first.*")


class DailyTarget:
    """A staging table with its rejects, progress and audit, and, if ``indexed``, an index of its keys."""

    def __init__(self, spark: SparkSession, folder: str, root: str, entity: str, indexed: bool = False):
        name = schemas.ENTITY_TABLE[entity]
        self.entity, self.key = entity, schemas.STAGING_KEYS[name]
        self.table = StagingTable(spark, f"{root}/{name}", schemas.STAGING[name], [table_path(folder, name)])
        self.rejects, self.progress, self.syncs = (Companion(self.table, n, s) for n, s in (
            ("rejects", REJECTS), ("progress", PROGRESS), ("syncs", SYNCS)))
        self.loads = Targets(self.table, KeyIndex(self.table, self.key) if indexed and entity != "invoices" else None)


def _load(log: PageLog, t: DailyTarget, pages: DataFrame, days: list[_dt.date]) -> None:
    """Load ``pages`` into the table and record the syncs of ``days``."""
    spark, batch = log.spark, F.struct("sync_day", "started_at", "run_id").alias("batch")
    chosen = pages.select("sync_day", "started_at", *COPY_KEY)
    bodies = join_checked(log.raw.filter(F.col("entity") == t.entity), chosen, COPY_KEY)
    docs = materialize(explode_results(bodies, ["sync_day", "started_at"]).select("*", batch), "new-documents")
    if t.entity == "invoices":
        rows = FL.flatten_invoice_lines(docs, carry=["sync_day"])
        rejects = FL.invoice_rejects(docs, carry=["sync_day", "run_id"])
        extracted = docs.select("sync_day", FL.line_count(F.col("doc")).alias("n"))
    else:
        rows = FLATTEN[t.entity](docs.filter(reject_reason(F.col("doc")).isNull()), carry=["sync_day", "batch"])
        rows = first_batch_rows(t.loads.new_rows(rows, t.key), t.key, "batch")
        rejects = document_rejects(docs, ["sync_day", "run_id"])
        extracted = docs.select("sync_day", V.is_object(F.col("doc")).cast("int").alias("n"))
    rows = materialize(rows, "new-rows")
    rejects = materialize(rejects.withColumn("entity", F.lit(t.entity)), "new-rejects")
    one = F.lit(1).alias("n")
    counted = {"pages": pages.select("sync_day", one), "extracted": extracted, "inserted": rows.select("sync_day", one),
               "rejected": rejects.select("sync_day", one)}
    every = spark.createDataFrame([(d,) for d in days], DAY).select("sync_day", F.lit(0).alias("n"), F.lit("pages").alias("what"))
    marks = reduce(DataFrame.union, [every, *[rows_.select("sync_day", "n", F.lit(what)) for what, rows_ in counted.items()]])
    syncs = marks.groupBy("sync_day").agg(*[F.coalesce(F.sum(F.when(F.col("what") == c, F.col("n"))), F.lit(0)).alias(c) for c in COUNTS])
    with t.table.commit("append", "sync") as pending:
        pending.write(rows)
        if t.loads.keys:
            t.loads.keys.add(pending)
        pending.beside("rejects", rejects, REJECTS)
        pending.beside("progress", pages, PROGRESS)
        pending.beside("syncs", syncs.select("*", F.lit(t.entity).alias("entity"), F.current_timestamp().alias("loaded_at"),
                                             F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error")), SYNCS)


def sync_days(log: PageLog, t: DailyTarget, pages: DataFrame, days: list[_dt.date]) -> None:
    """Run the syncs of one entity that are due. ``pages`` are the pages by day, ``days`` all days on which
    something landed. A failed one leaves only an audit row with the error."""
    done = {r[0] for r in t.syncs.read().filter("ok").select("sync_day").distinct().collect()}
    due = [d for d in days if d not in done]
    try:
        new = materialize(pages.filter(F.col("entity") == t.entity).join(t.progress.read(), ["run_id", "page"], "left_anti"), "new-pages")
        if due or not new.isEmpty():
            _load(log, t, new, due)
    except Exception as e:
        now = _dt.datetime.now(_dt.timezone.utc)
        failed = [(d, t.entity, 0, 0, 0, 0, now, False, str(e)) for d in due or [None]]
        with t.table.commit("append", "failed") as pending:
            pending.beside("syncs", log.spark.createDataFrame(failed, SYNCS), SYNCS)


def daily_landing_sync(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Sync every landing day that is due into the staging tables kept under ``target`` (fresh ones if not
    given). Returns the audit: one row per sync that succeeded and entity."""
    log = PageLog.in_folder(spark, folder)
    pages = materialize(pages_by_day(log), "pages-by-day")
    days = sorted(r[0] for r in log.meta.select(F.col("landed_at").cast("date")).distinct().collect())
    targets = [DailyTarget(spark, folder, target or scratch_path(spark, "daily"), entity, indexed=bool(target)) for entity in ("customers", "products", "invoices")]
    for t in targets:
        sync_days(log, t, pages, days)
    audit = reduce(DataFrame.union, [t.syncs.read() for t in targets]).filter("ok")
    return audit.groupBy("sync_day", "entity").agg(*[F.sum(c).alias(c) for c in COUNTS])
