"""Streaming loads: invoice lines appended as their pages become kept, and
new products inserted once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docstage import schemas
from docstage.functions import values as V
from docstage.operators import flatten as FL
from docstage.operators.keys import new_rows_only, stored_keys
from docstage.plans.documents import reject_reason
from docstage.plans.loads import DOC_REJECTS
from docstage.session import scratch_path, table_path
from docstage.sinks.staging_table import StagingTable
from docstage.streaming.pages import PageStream, run_available


class InvoiceLineStream:
    """Append the flattened lines of each newly kept invoice page to ``sink``;
    malformed documents and items go to ``rejects``."""

    def __init__(self, spark: SparkSession, state_root: str, sink: StagingTable):
        self.state = PageStream(spark, state_root)
        self.sink = sink
        self.rejects = StagingTable(spark, f"{state_root}/rejects", DOC_REJECTS)

    def _emit(self, log, touched, fresh, tag):
        if PageStream._done(self.sink, tag):
            return
        docs = log.documents(["invoices"], runs=touched, pages=fresh.select("run_id", "page"))
        if not PageStream._done(self.rejects, tag):
            rej = FL.invoice_rejects(docs, carry=["run_id"]).select(
                F.lit("invoices").alias("entity"), "run_id", "response_id", F.col("pos").cast("int").alias("pos"),
                "item_pos", "reason", "doc")
            self.rejects.append(rej, tag=tag)
        self.sink.append(FL.flatten_invoice_lines(docs), tag=tag)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.state.process(batch, batch_id, self._emit)


CANDIDATE_ORDER = ["fetched_at", "page", "pos", "response_id"]
CANDIDATES = StructType(schemas.PRODUCTS.fields + schemas.struct_of(
    "fetched_at TIMESTAMP, page INT, pos INT, response_id BIGINT").fields)


def _earliest(rows: DataFrame) -> DataFrame:
    """The earliest fetched candidate of each product."""
    return rows.groupBy("product_id").agg(
        F.min_by(F.struct(*schemas.names(CANDIDATES)), F.struct(*CANDIDATE_ORDER)).alias("r")).select("r.*")


class NewProductStream:
    """Insert each product id that ``base`` lacks exactly once, from its earliest
    kept document.

    An earlier document may land after a later one. Candidates are therefore
    stored with the order they were fetched in, and the earliest of each id is
    chosen on read. A batch stores only candidates earlier than those it finds.
    """

    def __init__(self, spark: SparkSession, root: str, base: list[str]):
        self.state = PageStream(spark, f"{root}/state")
        self.base = StagingTable(spark, f"{root}/base", schemas.PRODUCTS, base)
        self.candidates = StagingTable(spark, f"{root}/candidates", CANDIDATES)
        self.rejects = StagingTable(spark, f"{root}/state/rejects", DOC_REJECTS)

    def added(self) -> DataFrame:
        """The rows inserted so far."""
        return _earliest(self.candidates.read()).select(*schemas.names(schemas.PRODUCTS))

    def read(self) -> DataFrame:
        """The staging table with the inserted rows."""
        return self.base.read().unionByName(self.added())

    def _emit(self, log, touched, fresh, tag):
        if PageStream._done(self.candidates, tag):
            return
        docs = log.documents(["products"], runs=touched, pages=fresh.select("run_id", "page"))
        reason = reject_reason(F.col("doc"))
        if not PageStream._done(self.rejects, tag):
            rej = docs.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
                F.lit("products").alias("entity"), "run_id", "response_id", F.col("pos").cast("int").alias("pos"),
                F.lit(None).cast("int").alias("item_pos"), "reason", V.json_text(F.col("doc")).alias("doc"))
            self.rejects.append(rej, tag=tag)
        rows = FL.flatten_products(docs.filter(reason.isNull()), carry=CANDIDATE_ORDER)
        new = _earliest(new_rows_only(rows, stored_keys(self.base.read(), "product_id"), "product_id"))
        order = F.struct(*[F.col(c).cast(CANDIDATES[c].dataType).alias(c) for c in CANDIDATE_ORDER])
        known = self.candidates.read().groupBy("product_id").agg(F.min(order).alias("known"))
        self.candidates.append(new.join(known, "product_id", "left").filter(F.col("known").isNull() | (order < F.col("known"))),
                               tag=tag)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.state.process(batch, batch_id, self._emit)


def stream_invoice_lines_into(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> StagingTable:
    sink = StagingTable(spark, f"{root}/sink", schemas.INVOICE_LINES)
    job = InvoiceLineStream(spark, f"{root}/state", sink)
    run_available(spark, landing, f"{root}/checkpoint", job.handle, max_files)
    return sink


def stream_new_products_into(spark: SparkSession, landing: str, root: str, base: list[str],
                             max_files: int | None = None) -> NewProductStream:
    job = NewProductStream(spark, root, base)
    run_available(spark, landing, f"{root}/checkpoint", job.handle, max_files)
    return job


def stream_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed page log of ``folder`` into an invoice-line sink and
    return the sink's contents once every landed row has been read."""
    sink = stream_invoice_lines_into(spark, folder, scratch_path(spark, "stream_invoice_lines"))
    return sink.read()


def stream_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stream product pages into new rows beside the product staging table and
    return these rows."""
    return stream_new_products_into(spark, folder, scratch_path(spark, "stream_new_products"),
                                    [table_path(folder, "stg_products")]).added()
