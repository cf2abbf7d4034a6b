"""Jobs over the kept documents of the page log: the flattened staging rows,
invoice and product reports, and the load quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstage import schemas
from docstage.functions import cleaning as C
from docstage.functions import dates
from docstage.functions import values as V
from docstage.operators import flatten as FL
from docstage.operators.versions import ORDER, latest_per_key, version_runs
from docstage.sources.pages import PageLog

DOC = "doc"
AS_OF = "2027-01-09"


def _docs(spark, folder, entity, **kw) -> DataFrame:
    return PageLog.in_folder(spark, folder).documents([entity], **kw)


def flatten_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept customer document as one 13-column staging row."""
    return FL.flatten_customers(_docs(spark, folder, "customers"))


def flatten_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept product document as one 17-column staging row."""
    return FL.flatten_products(_docs(spark, folder, "products"))


def flatten_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept invoice document as 22-column line rows (or a placeholder)."""
    return FL.flatten_invoice_lines(_docs(spark, folder, "invoices"))


def flatten_invoice_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Kept invoices as one row per item with total, seller and first payment."""
    return FL.flatten_invoice_payments(_docs(spark, folder, "invoices"))


def invoice_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice items with their positions; a placeholder for item-less invoices."""
    return FL.invoice_item_rows(_docs(spark, folder, "invoices")).select(
        "response_id", F.col("pos").cast("int").alias("pos"), "item_pos", "item")


def malformed_invoice_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice documents and items that line flattening sets aside."""
    return FL.invoice_rejects(_docs(spark, folder, "invoices")).select(
        "response_id", F.col("pos").cast("int").alias("pos"), "item_pos", "reason")


# -- invoice versions -----------------------------------------------------------

def invoice_versions(docs: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Object invoice documents with a non-blank trimmed id, one row each."""
    d = FL.objects_only(docs)
    tid = C.trim_unicode(V.text(F.col(DOC), "$.id"))
    cols = [tid.alias("invoice_id"), "fetched_at", "page", "pos", "response_id",
            *[c.alias(n) for n, c in extra.items()]]
    return d.select(*cols).filter(F.col("invoice_id").isNotNull() & (F.col("invoice_id") != ""))


def invoice_status(doc: Column) -> Column:
    return V.text(V.first_truthy(V.at(doc, "$.state"), V.at(doc, "$.status")))


def invoice_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One header per fetched invoice id, from its latest kept version."""
    doc = F.col(DOC)
    extra = {
        "invoice_number": V.text(V.first_truthy(V.at(doc, "$.document_number"), V.at(doc, "$.number"))),
        "invoice_date": V.text(doc, "$.date"),
        "status": invoice_status(doc),
        "customer_id": V.text(doc, "$.customer.id"),
        "seller_name": V.text(doc, "$.seller.name"),
        "total": V.number_or_null(V.at(doc, "$.total")),
        "items": F.coalesce(F.array_size(V.as_array(doc, "$.items")), F.lit(0)).cast("int"),
    }
    v = invoice_versions(_docs(spark, folder, "invoices"), extra)
    latest = latest_per_key(v, "invoice_id", [*extra, "fetched_at"], count_as="versions")
    return latest.select("invoice_id", *extra, "versions", "fetched_at")


def _good_items_total(doc: Column) -> Column:
    """Sum of item_total + item_tax over the items line flattening keeps."""
    items = V.as_array(doc, "$.items")
    first_bad = F.coalesce(F.array_position(F.transform(items, lambda x: FL.item_reason(x).isNotNull()), True),
                           F.lit(0))
    n_good = F.when(first_bad > 0, first_bad - 1).otherwise(F.array_size(items))
    good = F.when(n_good > 0, F.slice(items, F.lit(1), n_good))
    return F.coalesce(
        F.aggregate(good, F.lit(0.0), lambda acc, x: acc + C.measure_or_zero(V.at(x, "$.total"))
                    + C.number_or_zero(V.at(x, "$.taxes[0].value"))),
        F.lit(0.0))


def invoice_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Latest invoice versions whose header total disagrees with their
    flattened line totals plus taxes by more than 0.01 (or has no total)."""
    doc = F.col(DOC)
    extra = {"header_total": V.number_or_null(V.at(doc, "$.total")), "lines_total": _good_items_total(doc)}
    latest = latest_per_key(invoice_versions(_docs(spark, folder, "invoices"), extra), "invoice_id",
                            list(extra))
    diff = F.col("header_total") - F.col("lines_total")
    return latest.filter(F.col("header_total").isNull() | (F.abs(diff) > 0.01)).select(
        "invoice_id", "header_total", "lines_total", diff.alias("difference"))


def _payments(doc: Column) -> Column:
    """Elements of payments that are objects, as (name, value) structs: name
    the text of a JSON-string name, value a JSON-number value."""
    arr = V.as_array(doc, "$.payments")
    objs = F.filter(arr, lambda p: V.is_object(p))
    return F.transform(objs, lambda p: F.struct(
        F.when(V.is_string(V.at(p, "$.name")), V.text(p, "$.name")).alias("name"),
        V.number_or_null(V.at(p, "$.value")).alias("value")))


def payment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Latest invoice versions that are unpaid, partly paid, overpaid or
    lack a usable total."""
    doc = F.col(DOC)
    extra = {"invoice_total": V.number_or_null(V.at(doc, "$.total")), "pays": _payments(doc)}
    latest = latest_per_key(invoice_versions(_docs(spark, folder, "invoices"), extra), "invoice_id",
                            list(extra))
    numeric = F.filter("pays", lambda p: p["value"].isNotNull())
    paid = F.aggregate(numeric, F.lit(0.0), lambda a, p: a + p["value"])
    d = latest.select("invoice_id", "invoice_total", F.coalesce(paid, F.lit(0.0)).alias("paid"),
                      F.coalesce(F.array_size(numeric), F.lit(0)).cast("int").alias("payments"))
    gap = F.col("invoice_total") - F.col("paid")
    return d.withColumn("gap", gap).filter(
        (F.col("payments") == 0) | F.col("invoice_total").isNull() | (F.abs(gap) > 0.01)
    ).select("invoice_id", "invoice_total", "paid", "payments", "gap")


def customer_receivables(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """What each customer still owes on the latest versions of fetched invoices, by
    the age of the open amounts in days before ``as_of``. Payments on credit are
    promises, so they count as open; annulled invoices and those without a total don't count."""
    doc = F.col(DOC)
    extra = {"status": invoice_status(doc), "customer_id": V.text(doc, "$.customer.id"), "invoice_date": V.text(doc, "$.date"),
             "total": V.number_or_null(V.at(doc, "$.total")), "pays": _payments(doc)}
    latest = latest_per_key(invoice_versions(_docs(spark, folder, "invoices"), extra), "invoice_id", list(extra))
    promised = lambda p: F.coalesce(F.lower(C.trim_unicode(p["name"])).startswith("crédito"), F.lit(False))
    received = F.aggregate(F.filter("pays", lambda p: p["value"].isNotNull() & ~promised(p)), F.lit(0.0), lambda a, p: a + p["value"])
    annulled = F.coalesce(F.lower(C.trim_unicode(F.col("status"))) == "annulled", F.lit(False))
    day = dates.parse_day(F.col("invoice_date"))
    due = latest.filter(~annulled).select("customer_id", (F.col("total") - F.coalesce(received, F.lit(0.0))).alias("open"), day.alias("day"),
                                          F.date_diff(dates.as_date(as_of), day).alias("age")).filter("open > 0.01")
    part = lambda when: F.coalesce(F.sum(F.when(when, F.col("open"))), F.lit(0.0))
    age = F.col("age")
    return due.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("open").alias("open_amount"), part(age <= 30).alias("open_to_30"),
        part((age > 30) & (age <= 60)).alias("open_31_to_60"), part(age > 60).alias("open_over_60"),
        part(age.isNull()).alias("open_undated"), F.min("day").alias("oldest_day"))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, payment count and paid value per payment method over the
    latest version of each fetched invoice."""
    extra = {"pays": _payments(F.col(DOC))}
    latest = latest_per_key(invoice_versions(_docs(spark, folder, "invoices"), extra), "invoice_id",
                            list(extra))
    e = latest.select("invoice_id", F.explode("pays").alias("p")).filter(F.col("p.name").isNotNull())
    return e.groupBy(F.col("p.name").alias("payment_method")).agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.coalesce(F.col("p.value"), F.lit(0.0))).alias("value"))


def invoice_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose status changed between the runs that fetched them."""
    v = invoice_versions(_docs(spark, folder, "invoices"), {"status": invoice_status(F.col(DOC))})
    order = F.struct("fetched_at", "page", "pos", "response_id")
    g = v.groupBy("invoice_id").agg(
        F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("last_status"),
        F.size(F.collect_set("status")).cast("int").alias("statuses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))
    return g.filter(F.col("statuses") >= 2)


# -- product versions -------------------------------------------------------------

def product_rows(log: PageLog) -> DataFrame:
    """Flattened kept product documents with a non-null id, with run_id,
    fetched_at, page, pos and response_id."""
    docs = log.documents(["products"])
    return FL.flatten_products(docs, carry=["response_id", "run_id", "fetched_at", "page", "pos"]) \
        .filter(F.col("product_id").isNotNull())


def customer_rows(log: PageLog) -> DataFrame:
    docs = log.documents(["customers"])
    return FL.flatten_customers(docs, carry=["response_id", "run_id", "fetched_at", "page", "pos"]) \
        .filter(F.col("customer_id").isNotNull())


def _product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version rows with all that tells their order."""
    rows = product_rows(PageLog.in_folder(spark, folder))
    return version_runs(rows, "product_id", schemas.names(schemas.PRODUCTS), "fetched_at")


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """History of product versions across listings, with validity spans."""
    return _product_versions(spark, folder).select(
        "product_id", F.col("fetched_at").alias("valid_from"), "valid_to",
        "product_price", "product_name", "product_status", "category_name")


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a product's price between consecutive versions. Versions that one
    page lists twice follow their places on it."""
    v = _product_versions(spark, folder).withColumn("valid_from", F.col("fetched_at"))
    w = Window.partitionBy("product_id").orderBy(*ORDER)
    d = v.select("product_id", "valid_from", F.col("product_price").alias("new_price"),
                 F.lag("product_price").over(w).alias("old_price"),
                 F.lag("valid_from").over(w).alias("prev_from"))
    d = d.filter(F.col("prev_from").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    pct = F.when((F.col("old_price") != 0) & F.col("new_price").isNotNull(),
                 (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
    return d.select("product_id", F.col("valid_from").alias("changed_at"), "old_price", "new_price",
                    pct.alias("pct_change"))


def reject_reason(doc: Column) -> Column:
    """Why a customer or product document cannot be staged, or NULL."""
    return (F.when(~V.is_object(doc), F.lit("not_object"))
            .when(V.is_missing_or_null(V.at(doc, "$.id")), F.lit("missing_id")))


LOAD_REJECTS = schemas.struct_of("response_id BIGINT, pos INT, entity STRING, run_id BIGINT, reason STRING, "
                                 "doc STRING")


def load_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine kept customer and product documents the loads cannot stage:
    write them with their reason to a rejects table and return it."""
    from docstage.session import scratch_path
    from docstage.sinks.staging_table import StagingTable

    docs = PageLog.in_folder(spark, folder).documents(["customers", "products"])
    d = docs.withColumn("reason", reject_reason(F.col(DOC))).filter(F.col("reason").isNotNull())
    rows = d.select("response_id", F.col("pos").cast("int").alias("pos"), "entity", "run_id", "reason",
                    V.json_text(F.col(DOC)).alias("doc"))
    table = StagingTable(spark, out or scratch_path(spark, "load_rejects"), LOAD_REJECTS)
    table.append(rows, tag="rejects")
    return table.read()


# -- payments report ----------------------------------------------------------------

def _report_docs(spark: SparkSession, folder: str, as_of) -> DataFrame:
    log = PageLog.in_folder(spark, folder)
    run = log.latest_complete_run("invoices")
    docs = FL.objects_only(log.documents(["invoices"], runs=run))
    doc = F.col(DOC)
    day = dates.parse_day(V.text(V.first_truthy(V.at(doc, "$.created_at"), V.at(doc, "$.date"))))
    return dates.created_until(docs.withColumn("_day", day), "_day", as_of, 1)


def invoices_up_to_yesterday(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The latest complete invoice run, documents created up to the day
    before ``as_of``: header total, seller, first payment and every item."""
    return FL.flatten_invoice_payments(_report_docs(spark, folder, as_of))


def invoice_last_line_report(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """As ``invoices_up_to_yesterday`` with only each invoice's last item."""
    return FL.last_line_per_invoice(_report_docs(spark, folder, as_of))
