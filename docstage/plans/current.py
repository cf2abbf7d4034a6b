"""The current state of invoices, and what is reported from it.

Invoices change after they were loaded: drafts are closed, others annulled. The
table of current invoice lines holds each fetched invoice once, in its latest
version, next to staged invoices that were never fetched again. It is cut into
buckets by invoice id. A merge compares versions first and then rewrites only
the buckets that hold an invoice with news.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docstage import schemas
from docstage.functions import cleaning as C
from docstage.functions import dates
from docstage.functions import values as V
from docstage.operators import flatten as FL
from docstage.plans.documents import AS_OF
from docstage.plans.loads import customer_current_state, product_current_state
from docstage.plans.quality import identity_groups
from docstage.plans.sales import is_annulled, is_placeholder
from docstage.session import scratch_path, table_path
from docstage.sinks.staging_table import Companion, StagingTable
from docstage.sources.broadcast import join_checked, materialize
from docstage.sources.pages import PageLog

BUCKETS = 32
BUCKET_PARTS = 16
PARTS = ["_bucket", "_part"]
VERSION = ["fetched_at", "page", "pos", "response_id"]
VERSIONED_LINES = StructType([*schemas.INVOICE_LINES.fields,
                              *schemas.struct_of("fetched_at TIMESTAMP, page INT, pos INT, response_id BIGINT").fields])


def current_lines_table(spark: SparkSession, location: str, base: list[str], buckets: int = BUCKETS) -> StagingTable:
    """The table of current invoice lines at ``location``, which begins as the lines
    in ``base``. The number of buckets must stay the same for one location."""
    return StagingTable(spark, location, VERSIONED_LINES, base, split_by=F.pmod(F.xxhash64("invoice_id"), F.lit(buckets)))


def fetched_invoice_lines(log: PageLog) -> DataFrame:
    """The lines of all kept invoice documents that have an id, with their version."""
    docs = log.documents(["invoices"])
    own_id = C.trim_unicode(V.text(F.col("doc"), "$.id"))
    return FL.flatten_invoice_lines(docs.filter(own_id != ""), carry=VERSION)


def by_bucket(table: StagingTable, lines: DataFrame) -> DataFrame:
    """Move each line once, to a part of its bucket that holds all lines of its invoice.
    Several parts for each bucket keep tasks small enough to sort in memory."""
    part = F.pmod(F.hash("invoice_id"), F.lit(BUCKET_PARTS))
    return lines.withColumns(dict(zip(PARTS, (table.split_by, part)))).repartition(*PARTS)


def merge_invoice_lines(table: StagingTable, lines: DataFrame) -> int:
    """Let the latest version of each invoice in ``lines`` replace what ``table`` holds
    of it, in one step. Versions that the table has, or newer ones, stay, so the same
    lines may be merged again. Returns the number of invoices that changed."""
    lines = materialize(schemas.conform(lines, VERSIONED_LINES), "fetched-lines")
    version = F.struct(*VERSION)
    news = lines.groupBy("invoice_id").agg(F.max(version).alias("version")).withColumn("bucket", table.split_by)
    begun = bool(table.committed())
    if begun:
        held = table.read().filter("fetched_at is not null").groupBy("invoice_id").agg(F.max(version).alias("held"))
        news = news.join(held, "invoice_id", "left").filter("held is null or version > held").drop("held")
    news = materialize(news, "changed-invoices")
    buckets = [r[0] for r in news.select("bucket").distinct().collect()]
    if begun and not buckets:
        return 0
    changed = news.count()
    fresh = lines.join(news.select("invoice_id", "version"), "invoice_id").filter(version == F.col("version")).drop("version")
    stored = join_checked(table.read(buckets if begun else None), news.select("invoice_id"), "invoice_id", "left_anti", rows=changed)
    stored = by_bucket(table, stored)
    if not begun:  # loads that ran twice have left equal rows, which are in one part
        stored = stored.dropDuplicates([*PARTS, *schemas.names(schemas.INVOICE_LINES)])
    merged = stored.unionByName(by_bucket(table, fresh))
    with table.commit("patch" if begun else "snapshot", "merged") as pending:
        pending.write(merged)
    return changed


def invoice_lines_current_state(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the fetched invoices into the staged lines and return the result. ``target`` is
    the folder that keeps the merged table from one call to the next."""
    table = current_lines_table(spark, target or scratch_path(spark, "current-lines"), [table_path(folder, "stg_invoice_lines")])
    merge_invoice_lines(table, fetched_invoice_lines(PageLog.in_folder(spark, folder)))
    return table.read().select(*schemas.names(schemas.INVOICE_LINES))


# -- reporting mart -----------------------------------------------------------------

UNKNOWN = "unknown"
SALES_FACTS = schemas.struct_of(
    "invoice_id STRING, item_id STRING, customer_key STRING, city_name STRING, product_key STRING, category_name STRING, "
    "seller_name STRING, warehouse_name STRING, quantity DOUBLE, revenue DOUBLE, tax DOUBLE, discount DOUBLE").add("invoice_day", "date")
FACT_COLUMNS = ["invoice_id", "item_id", "invoice_day", "customer_key", "city_name", "product_key", "category_name", "seller_name",
                "warehouse_name", "quantity", "revenue", "tax", "discount"]
DIMENSIONS = {"customers": ("customer_id", "customer_key", schemas.CUSTOMERS), "products": ("product_id", "product_key", schemas.PRODUCTS),
              "days": ("day", "invoice_day", StructType().add("day", "date"))}


def sales_facts(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sold line that is not annulled, with the keys of its customer and product.
    ``customers`` and ``products`` hold each id once; lines stay where they are unless these are very many."""
    sold = lines.filter(~is_annulled() & ~is_placeholder())
    cities = customers.select(F.col("customer_id").alias("customer_key"), F.col("customer_city_name").alias("city_name"))
    codes = products.filter("product_code != ''").groupBy("product_code").agg(F.min(F.struct("product_id", "category_name")).alias("p")).select(
        F.col("product_code").alias("code"), F.col("p.product_id").alias("product_key"), "p.category_name")
    rows = join_checked(sold, cities, F.col("customer_id") == F.col("customer_key"), "left")
    rows = join_checked(rows, materialize(codes, "product-codes"), F.col("product_id") == F.col("code"), "left")
    return rows.select(
        "invoice_id", "item_id", dates.parse_day(F.col("invoice_date")).alias("invoice_day"),
        F.coalesce("customer_key", F.lit(UNKNOWN)).alias("customer_key"), "city_name",
        F.coalesce("product_key", F.lit(UNKNOWN)).alias("product_key"), "category_name", "seller_name", "warehouse_name",
        F.col("item_quantity").alias("quantity"), F.col("item_total").alias("revenue"), F.col("item_tax").alias("tax"),
        F.col("item_discount").alias("discount"))


class SalesMart:
    """Facts and their dimensions (customers, products, days), published as one version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.facts = StagingTable(spark, location, SALES_FACTS)

    def publish(self, lines: DataFrame, customers: DataFrame, products: DataFrame) -> None:
        """Write a new version and publish it if every key of a fact occurs exactly once in its
        dimension. The stored id 'None' stands for a missing id and is left out."""
        customers, products = customers.filter("customer_id != 'None'"), products.filter("product_id != 'None'")
        with self.facts.commit("snapshot", "mart") as pending:
            pending.write(sales_facts(lines, customers, products))
            facts = self.spark.read.schema(SALES_FACTS).parquet(pending.path)
            span = facts.agg(F.min("invoice_day").alias("first"), F.max("invoice_day").alias("last")).filter("first is not null")
            unknown = lambda key: self.spark.createDataFrame([(UNKNOWN,)], f"{key} string")
            for name, rows in (("customers", customers.unionByName(unknown("customer_id"), True)),
                               ("products", products.unionByName(unknown("product_id"), True)),
                               ("days", span.select(F.explode(F.sequence("first", "last")).alias("day")))):
                key, fact_key, schema = DIMENSIONS[name]
                pending.beside(name, rows, schema)
                times = self.spark.read.schema(schema).parquet(f"{pending.path}/_{name}").groupBy(key).agg(F.count(F.lit(1)).alias("times"))
                used = facts.select(fact_key).filter(F.col(fact_key).isNotNull()).distinct()
                wrong = used.join(times, used[fact_key] == times[key], "left").filter("times is null or times != 1").first()
                if wrong:
                    raise ValueError(f"{fact_key} {wrong[0]} occurs {wrong['times'] or 0} times in {name}")

    def read(self) -> dict[str, DataFrame]:
        """Facts, customers, products and days of the latest version."""
        version = self.facts.committed()[-1]
        return {"facts": self.facts.read_commits([version]).select(*FACT_COLUMNS)} | {
            name: Companion(self.facts, name, schema).read(version) for name, (_, _, schema) in DIMENSIONS.items()}


def sales_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish a reporting mart from the current data (under ``target``, if given) and return its facts."""
    mart = SalesMart(spark, target or scratch_path(spark, "sales-mart"))
    mart.publish(invoice_lines_current_state(spark, folder), customer_current_state(spark, folder), product_current_state(spark, folder))
    return mart.read()["facts"]


# -- customers ------------------------------------------------------------------------

MASTER = schemas.struct_of("master_id STRING, registrations BIGINT, name STRING, identification STRING, email STRING, phone STRING, "
                           "city STRING, invoices BIGINT, revenue DOUBLE").add("last_day", "date")
MEMBERS = schemas.struct_of("customer_id STRING, master_id STRING")
MASTER_VALUES = {"name": "customer_name", "identification": "customer_identification", "email": "customer_email",
                 "phone": "customer_phone_number", "city": "customer_city_name"}


def master_records(customers: DataFrame, members: DataFrame, lines: DataFrame) -> DataFrame:
    """One record per master_id of ``members``: the least filled-in value of each field over its
    registrations, and the sales of all of them."""
    filled = lambda c: F.min(F.when(C.trim_unicode(F.col(c)) != "", F.col(c)))
    people = customers.join(members, "customer_id").groupBy("master_id").agg(
        F.count_distinct("customer_id").alias("registrations"), *[filled(c).alias(name) for name, c in MASTER_VALUES.items()])
    sales = lines.filter(~is_annulled()).join(members, "customer_id").groupBy("master_id").agg(
        F.count_distinct("invoice_id").alias("invoices"), F.sum("item_total").alias("revenue"),
        F.max(dates.parse_day(F.col("invoice_date"))).alias("last_day"))
    return people.join(sales, "master_id", "left").withColumn("invoices", F.coalesce("invoices", F.lit(0))).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0)))


def customer_master(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish one master record per real customer, with a table ``members`` that gives every
    customer id its master_id, as one version (under ``target``, if given). Registrations that share an
    identification, email or phone are one customer."""
    customers = customer_current_state(spark, folder)
    members = materialize(identity_groups(customers).select("customer_id", F.col("group_id").alias("master_id")), "members")
    table = StagingTable(spark, target or scratch_path(spark, "customer-master"), MASTER)
    with table.commit("snapshot", "master") as pending:
        pending.write(master_records(customers, members, invoice_lines_current_state(spark, folder)))
        pending.beside("members", members, MEMBERS)
    return table.read()


# -- stock ----------------------------------------------------------------------------

def stock_days_left(spark: SparkSession, folder: str, as_of=AS_OF, window_days: int = 90) -> DataFrame:
    """How many days the stock of each product code lasts if it sells as in the ``window_days``
    days before ``as_of``; NULL when it didn't sell."""
    products = materialize(product_current_state(spark, folder).select(
        "product_id", "product_code", "product_stock", "has_stock_control"), "stock")
    numeric = F.when(F.col("product_id").rlike(r"^[0-9]+\.0$"), F.regexp_replace("product_id", r"\.0$", ""))
    ids = products.select(F.col("product_id").alias("same_id"))
    stocked = products.filter("has_stock_control = 1 and product_code != '' and product_id != 'None'").withColumn("digits", numeric).join(
        ids, F.col("digits") == F.col("same_id"), "left_anti")  # '12.0' is an old way to store 12
    stock = stocked.groupBy("product_code").agg(F.sum(F.coalesce("product_stock", F.lit(0))).alias("units_in_stock"))
    day, end = dates.parse_day(F.col("invoice_date")), dates.as_date(as_of)
    sold = invoice_lines_current_state(spark, folder).filter(~is_annulled() & (day >= F.date_sub(end, window_days)) & (day < end)).groupBy(
        F.col("product_id").alias("code")).agg(F.sum("item_quantity").alias("sold"))
    units, out = F.col("units_in_stock"), F.coalesce("sold", F.lit(0.0))
    left = F.when(units <= 0, F.lit(0.0)).when(out > 0, units * window_days / out)
    return stock.join(sold, F.col("product_code") == F.col("code"), "left").select(
        "product_code", "units_in_stock", out.alias("units_sold"), left.alias("days_left"))
