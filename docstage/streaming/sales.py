"""Daily sales totals kept up to date while invoice pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docstage import schemas
from docstage.functions import dates
from docstage.functions import values as V
from docstage.operators.versions import ORDER, latest_per_key
from docstage.plans.documents import invoice_status, invoice_versions
from docstage.plans.sales import is_annulled
from docstage.session import scratch_path
from docstage.sinks.staging_table import Companion, StagingTable
from docstage.sources.broadcast import materialize
from docstage.streaming.pages import PageStream, run_available

STATED = StructType([*schemas.struct_of("invoice_id STRING, fetched_at TIMESTAMP, page INT, pos INT, response_id BIGINT, total DOUBLE").fields,
                     *StructType().add("day", "date").fields])
CHANGES = StructType().add("day", "date").add("invoices", "long").add("billed", "double")


class DailySalesStream:
    """Invoices and billed amount per day, right after every batch for the responses read so far.

    A batch stores the versions of invoices that are newer than those known, and beside them, in the
    same commit, by how much each day changes: the old version is taken off its day, the new one is
    added to its own. Totals are sums of these few rows, so reading them never touches the invoices."""

    def __init__(self, spark: SparkSession, root: str):
        self.state = PageStream(spark, f"{root}/state")
        self.versions = StagingTable(spark, f"{root}/versions", STATED)
        self.changes = Companion(self.versions, "changes", CHANGES)

    def totals(self) -> DataFrame:
        """day, invoices and billed of every day that has invoices. Annulled and undated ones don't count."""
        return self.changes.read().groupBy("day").agg(
            F.sum("invoices").alias("invoices"), F.sum("billed").alias("billed")).filter("invoices > 0")

    def _emit(self, log, touched, fresh, tag):
        if PageStream._done(self.versions, tag):
            return
        doc, columns = F.col("doc"), schemas.names(STATED)[1:]
        docs = log.documents(["invoices"], runs=touched, pages=fresh.select("run_id", "page"))
        found = invoice_versions(docs, {"status": invoice_status(doc), "date": dates.parse_day(V.text(doc, "$.date")),
                                        "total": F.coalesce(V.number_or_null(V.at(doc, "$.total")), F.lit(0.0))})
        newest = materialize(schemas.conform(latest_per_key(
            found.withColumn("day", F.when(~is_annulled(), F.col("date"))), "invoice_id", columns), STATED), "batch-invoices")
        known = latest_per_key(self.versions.read().join(newest.select("invoice_id"), "invoice_id", "left_semi"), "invoice_id", columns)
        order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ORDER])
        pairs = newest.alias("new").join(known.alias("old"), "invoice_id", "left").filter(
            F.col("old.fetched_at").isNull() | (order("new") > order("old")))
        pairs = materialize(pairs.select("invoice_id", *[F.col(f"new.{c}") for c in columns], F.col("old.day").alias("old_day"),
                                         F.col("old.total").alias("old_total")), "newer-invoices")
        moves = pairs.select("day", F.lit(1).alias("n"), "total").union(pairs.select("old_day", F.lit(-1), -F.col("old_total")))
        with self.versions.commit("append", tag) as pending:
            pending.write(pairs)
            pending.beside("changes", moves.filter("day is not null").groupBy("day").agg(
                F.sum("n").alias("invoices"), F.sum("total").alias("billed")), CHANGES)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.state.process(batch, batch_id, self._emit)


def stream_daily_sales_into(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DailySalesStream:
    """Read every file now in ``landing`` and stop; a later call with the same ``root`` goes on from there."""
    job = DailySalesStream(spark, root)
    run_available(spark, landing, f"{root}/checkpoint", job.handle, max_files)
    return job


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed page log of ``folder`` and return the daily totals once every row has been read."""
    return stream_daily_sales_into(spark, folder, scratch_path(spark, "stream_daily_sales")).totals()
