"""Sales analytics over the invoice-line staging table.

``sales_rows`` is the clean base every report reads: exact duplicate rows
removed, annulled invoices dropped, the invoice day parsed and placeholder
rows flagged. Revenue is the sum of item_total, tax of item_tax, and a month
is the first day of the invoice day's month.

All reports are grouped aggregations that combine partially on the map side,
so the walk-in customer or a leading product code (a large share of all
lines) never lands whole in one task. Each ``*_SQL`` constant states the same
result for DuckDB over the staging tables; the test suite compares the two.

Every report takes an optional ``sales`` DataFrame: write ``sales_rows`` once
and pass it to each report, so the deduplication of the line table runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstage import schemas
from docstage.functions import cleaning as C
from docstage.functions import dates
from docstage.sources.broadcast import materialize
from docstage.sources.tables import read_staging

MEASURES = ["item_quantity", "item_price", "item_total", "item_tax", "item_discount"]


def is_annulled() -> Column:
    """Whether a row's status says annulled, never NULL."""
    return F.coalesce(F.lower(C.trim_unicode(F.col("status"))) == "annulled", F.lit(False))


def is_placeholder() -> Column:
    """Whether a line stands for an invoice without items."""
    found = F.col("item_id").eqNullSafe(F.lit("0")) & F.col("product_id").isNull()
    for m in MEASURES:
        found = found & F.col(m).eqNullSafe(F.lit(0.0))
    return found


def build_sales_rows(lines: DataFrame) -> DataFrame:
    """Distinct staged lines without annulled invoices, plus invoice_day and
    is_item (false for placeholder rows)."""
    d = schemas.conform(lines, schemas.INVOICE_LINES).distinct().filter(~is_annulled())
    return d.withColumn("invoice_day", dates.parse_day(F.col("invoice_date"))) \
        .withColumn("is_item", ~is_placeholder())


def month(c: Column | str = "invoice_day") -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def sales_frame(spark: SparkSession, folder: str) -> DataFrame:
    return build_sales_rows(read_staging(spark, folder, "stg_invoice_lines"))


def sales_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the sales rows as a Parquet table and return it read back."""
    from docstage.session import scratch_path

    path = out or scratch_path(spark, "sales_rows")
    sales_frame(spark, folder).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SALES_ROWS_SQL = """
SELECT DISTINCT *,
  CASE WHEN regexp_full_match(substr(invoice_date, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN try_strptime(substr(invoice_date, 1, 10), '%Y-%m-%d')::DATE END AS invoice_day,
  NOT (item_id IS NOT DISTINCT FROM '0' AND product_id IS NULL
       AND item_quantity IS NOT DISTINCT FROM 0.0 AND item_price IS NOT DISTINCT FROM 0.0
       AND item_total IS NOT DISTINCT FROM 0.0 AND item_tax IS NOT DISTINCT FROM 0.0
       AND item_discount IS NOT DISTINCT FROM 0.0) AS is_item
FROM stg_invoice_lines
WHERE coalesce(lower(trim(status)) <> 'annulled', true)
"""


def with_sales_rows(sql: str) -> str:
    """Prefix a report's SQL with the sales_rows definition."""
    return f"WITH sales_rows AS ({SALES_ROWS_SQL})\n{sql}"


def _sales(spark, folder, sales) -> DataFrame:
    """``sales`` if given, else the sales rows of ``folder``."""
    return sales_frame(spark, folder) if sales is None else sales


def _category_map(products: DataFrame, column: str) -> DataFrame:
    """product_code -> least non-null ``column`` among staged products."""
    return (products.filter(F.col("product_code").isNotNull() & F.col(column).isNotNull())
            .groupBy("product_code").agg(F.min(column).alias(column)))


def _with_product_attr(sales: DataFrame, products: DataFrame, column: str) -> DataFrame:
    m = _category_map(products, column).withColumnRenamed("product_code", "_code")
    return sales.join(m, sales["product_id"] == m["_code"], "left").drop("_code")


# -- reports -------------------------------------------------------------------

def sales_by_product_code(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Lines, invoices, quantity, revenue and tax per product code."""
    s = _sales(spark, folder, sales).filter(F.col("is_item") & F.col("product_id").isNotNull())
    return s.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_id").alias("invoices"),
        F.sum("item_quantity").alias("quantity"), F.sum("item_total").alias("revenue"),
        F.sum("item_tax").alias("tax"))


SALES_BY_PRODUCT_CODE_SQL = with_sales_rows("""
SELECT product_id, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
       sum(item_quantity) AS quantity, sum(item_total) AS revenue, sum(item_tax) AS tax
FROM sales_rows WHERE is_item AND product_id IS NOT NULL GROUP BY product_id""")


def sales_by_category(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Lines, quantity, revenue and distinct codes per product category."""
    # Summed per code first, so that a leading code is one row in the join.
    codes = _sales(spark, folder, sales).filter("is_item").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("item_quantity").alias("quantity"), F.sum("item_total").alias("revenue"))
    return _with_product_attr(codes, read_staging(spark, folder, "stg_products"), "category_name").groupBy("category_name").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
        F.count("product_id").alias("products"))


SALES_BY_CATEGORY_SQL = with_sales_rows("""
, cat AS (SELECT product_code, min(category_name) AS category_name FROM stg_products
          WHERE product_code IS NOT NULL AND category_name IS NOT NULL GROUP BY product_code)
SELECT c.category_name, count(*) AS lines, sum(item_quantity) AS quantity, sum(item_total) AS revenue,
       count(DISTINCT s.product_id) AS products
FROM sales_rows s LEFT JOIN cat c ON s.product_id = c.product_code
WHERE is_item GROUP BY c.category_name""")


def sales_by_brand(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Lines, revenue and invoices per product brand."""
    s = _with_product_attr(_sales(spark, folder, sales).filter("is_item"),
                           read_staging(spark, folder, "stg_products"), "brand")
    return s.groupBy("brand").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("item_total").alias("revenue"),
        F.count_distinct("invoice_id").alias("invoices"))


SALES_BY_BRAND_SQL = with_sales_rows("""
, b AS (SELECT product_code, min(brand) AS brand FROM stg_products
        WHERE product_code IS NOT NULL AND brand IS NOT NULL GROUP BY product_code)
SELECT b.brand, count(*) AS lines, sum(item_total) AS revenue, count(DISTINCT invoice_id) AS invoices
FROM sales_rows s LEFT JOIN b ON s.product_id = b.product_code
WHERE is_item GROUP BY b.brand""")


def daily_sales(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Invoices, lines, revenue, tax and discount per invoice day."""
    s = _sales(spark, folder, sales).filter(F.col("invoice_day").isNotNull())
    return s.groupBy("invoice_day").agg(
        F.count_distinct("invoice_id").alias("invoices"), F.count_if("is_item").alias("lines"),
        F.sum("item_total").alias("revenue"), F.sum("item_tax").alias("tax"),
        F.sum("item_discount").alias("discount"))


DAILY_SALES_SQL = with_sales_rows("""
SELECT invoice_day, count(DISTINCT invoice_id) AS invoices, count(*) FILTER (WHERE is_item) AS lines,
       sum(item_total) AS revenue, sum(item_tax) AS tax, sum(item_discount) AS discount
FROM sales_rows WHERE invoice_day IS NOT NULL GROUP BY invoice_day""")


def monthly_sales_by_seller(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Invoices and revenue per month and seller (a NULL seller is a group)."""
    s = _sales(spark, folder, sales).filter(F.col("invoice_day").isNotNull())
    return s.groupBy(month().alias("month"), "seller_name").agg(
        F.count_distinct("invoice_id").alias("invoices"), F.sum("item_total").alias("revenue"))


MONTHLY_SALES_BY_SELLER_SQL = with_sales_rows("""
SELECT date_trunc('month', invoice_day)::DATE AS month, seller_name,
       count(DISTINCT invoice_id) AS invoices, sum(item_total) AS revenue
FROM sales_rows WHERE invoice_day IS NOT NULL GROUP BY 1, 2""")


def sales_by_warehouse(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Invoices, lines and revenue per warehouse."""
    return _sales(spark, folder, sales).groupBy("warehouse_name").agg(
        F.count_distinct("invoice_id").alias("invoices"), F.count_if("is_item").alias("lines"),
        F.sum("item_total").alias("revenue"))


SALES_BY_WAREHOUSE_SQL = with_sales_rows("""
SELECT warehouse_name, count(DISTINCT invoice_id) AS invoices, count(*) FILTER (WHERE is_item) AS lines,
       sum(item_total) AS revenue
FROM sales_rows GROUP BY warehouse_name""")


def customer_sales_summary(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Per customer: invoices, lines, revenue, first and last invoice day."""
    s = _sales(spark, folder, sales).filter(F.col("customer_id").isNotNull())
    return s.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").alias("invoices"), F.count_if("is_item").alias("lines"),
        F.sum("item_total").alias("revenue"), F.min("invoice_day").alias("first_day"),
        F.max("invoice_day").alias("last_day"))


CUSTOMER_SALES_SUMMARY_SQL = with_sales_rows("""
SELECT customer_id, count(DISTINCT invoice_id) AS invoices, count(*) FILTER (WHERE is_item) AS lines,
       sum(item_total) AS revenue, min(invoice_day) AS first_day, max(invoice_day) AS last_day
FROM sales_rows WHERE customer_id IS NOT NULL GROUP BY customer_id""")


def top_products_per_month(spark: SparkSession, folder: str, k: int = 10, sales: DataFrame | None = None) -> DataFrame:
    """The ``k`` product codes with the highest revenue in each month."""
    s = _sales(spark, folder, sales).filter(
        F.col("is_item") & F.col("product_id").isNotNull() & F.col("invoice_day").isNotNull())
    g = s.groupBy(month().alias("month"), "product_id").agg(F.sum("item_total").alias("revenue"))
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("product_id"))
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "product_id", "revenue")


TOP_PRODUCTS_PER_MONTH_SQL = with_sales_rows("""
, g AS (SELECT date_trunc('month', invoice_day)::DATE AS month, product_id, sum(item_total) AS revenue
        FROM sales_rows WHERE is_item AND product_id IS NOT NULL AND invoice_day IS NOT NULL GROUP BY 1, 2)
SELECT month, rank::INT AS rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id ASC) AS rank FROM g)
WHERE rank <= 10""")


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 100, sales: DataFrame | None = None) -> DataFrame:
    """The ``k`` customers with the highest revenue over the whole history."""
    s = _sales(spark, folder, sales).filter(F.col("customer_id").isNotNull())
    g = s.groupBy("customer_id").agg(F.sum("item_total").alias("revenue"),
                                     F.count_distinct("invoice_id").alias("invoices"))
    top = g.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "revenue", "invoices")


TOP_CUSTOMERS_BY_REVENUE_SQL = with_sales_rows("""
, g AS (SELECT customer_id, sum(item_total) AS revenue, count(DISTINCT invoice_id) AS invoices
        FROM sales_rows WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT rank::INT AS rank, customer_id, revenue, invoices FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS rank FROM g) WHERE rank <= 100""")


def customer_running_revenue(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Per customer and sales day: that day's revenue and the cumulative
    revenue to date."""
    s = _sales(spark, folder, sales).filter(F.col("customer_id").isNotNull() & F.col("invoice_day").isNotNull())
    g = s.groupBy("customer_id", "invoice_day").agg(F.sum("item_total").alias("day_revenue"))
    w = Window.partitionBy("customer_id").orderBy("invoice_day")  # at most one row per day
    return g.withColumn("running_revenue", F.sum("day_revenue").over(w))


CUSTOMER_RUNNING_REVENUE_SQL = with_sales_rows("""
, g AS (SELECT customer_id, invoice_day, sum(item_total) AS day_revenue FROM sales_rows
        WHERE customer_id IS NOT NULL AND invoice_day IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, invoice_day, day_revenue,
       sum(day_revenue) OVER (PARTITION BY customer_id ORDER BY invoice_day) AS running_revenue FROM g""")


def _monthly_revenue(s: DataFrame) -> DataFrame:
    return s.filter(F.col("invoice_day").isNotNull()).groupBy(month().alias("month")) \
        .agg(F.sum("item_total").alias("revenue"))


def monthly_sales_growth(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Monthly revenue with the previous calendar month's and the growth."""
    w = Window.orderBy("month")  # one row per month
    last_month = F.lag("month").over(w) == F.add_months("month", -1)
    d = _monthly_revenue(_sales(spark, folder, sales)).withColumn(
        "prev_revenue", F.when(last_month, F.lag("revenue").over(w)))
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    F.col("revenue") / F.col("prev_revenue") - 1)
    return d.select("month", "revenue", "prev_revenue", growth.alias("growth"))


MONTHLY_SALES_GROWTH_SQL = with_sales_rows("""
, m AS (SELECT date_trunc('month', invoice_day)::DATE AS month, sum(item_total) AS revenue
        FROM sales_rows WHERE invoice_day IS NOT NULL GROUP BY 1)
SELECT m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN m.revenue / p.revenue - 1 END AS growth
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE""")


def seller_monthly_rank(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Sellers ranked by revenue within each month, ties sharing a rank."""
    s = _sales(spark, folder, sales).filter(F.col("seller_name").isNotNull() & F.col("invoice_day").isNotNull())
    g = s.groupBy(month().alias("month"), "seller_name").agg(F.sum("item_total").alias("revenue"))
    w = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return g.select("month", "seller_name", "revenue", F.rank().over(w).cast("int").alias("rank"))


SELLER_MONTHLY_RANK_SQL = with_sales_rows("""
, g AS (SELECT date_trunc('month', invoice_day)::DATE AS month, seller_name, sum(item_total) AS revenue
        FROM sales_rows WHERE seller_name IS NOT NULL AND invoice_day IS NOT NULL GROUP BY 1, 2)
SELECT month, seller_name, revenue, (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INT AS rank
FROM g""")


def customer_month_cohorts(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Customers of each first-purchase month active again N months later."""
    s = _sales(spark, folder, sales).filter(F.col("customer_id").isNotNull() & F.col("invoice_day").isNotNull())
    active = s.select("customer_id", month().alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))  # at most one row per month
    j = active.withColumn("cohort_month", first)
    since = F.months_between("month", "cohort_month").cast("int")
    return j.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))


CUSTOMER_MONTH_COHORTS_SQL = with_sales_rows("""
, a AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_day)::DATE AS month FROM sales_rows
        WHERE customer_id IS NOT NULL AND invoice_day IS NOT NULL)
, c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1)
SELECT c.cohort_month, (date_diff('month', c.cohort_month, a.month))::INT AS months_since, count(*) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2""")


def basket_pairs(spark: SparkSession, folder: str, min_invoices: int = 20, sales: DataFrame | None = None) -> DataFrame:
    """Pairs of product codes bought on the same invoice, counted by
    invoices holding both, kept when counted at least ``min_invoices`` times.

    A pair can only reach the threshold when each of its codes does, so codes
    on fewer invoices are pruned before pairs are formed; pairs are then
    formed only among the remaining codes of each invoice.
    """
    s = _sales(spark, folder, sales).filter(F.col("is_item") & F.col("product_id").isNotNull())
    baskets = materialize(s.select("invoice_id", F.col("product_id").alias("code")).distinct())
    frequent = baskets.groupBy("code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_invoices)
    b = baskets.join(frequent.select("code"), "code", "left_semi")
    a = b.select("invoice_id", F.col("code").alias("code_a"))
    c = b.select("invoice_id", F.col("code").alias("code_b"))
    pairs = a.join(c, "invoice_id").filter(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("invoices")) \
        .filter(F.col("invoices") >= min_invoices)


BASKET_PAIRS_SQL = with_sales_rows("""
, b AS (SELECT DISTINCT invoice_id, product_id AS code FROM sales_rows WHERE is_item AND product_id IS NOT NULL)
SELECT x.code AS code_a, y.code AS code_b, count(*) AS invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.code < y.code
GROUP BY 1, 2 HAVING count(*) >= 20""")


def discount_tax_summary(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Monthly discount, tax and revenue by document type, with the lines
    whose price the old loader could not read (price 0.0)."""
    s = _sales(spark, folder, sales).filter(F.col("is_item") & F.col("invoice_day").isNotNull())
    return s.groupBy(month().alias("month"), "document_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("item_discount").alias("discount"),
        F.sum("item_tax").alias("tax"), F.sum("item_total").alias("revenue"),
        F.count_if(F.col("item_price") == 0.0).alias("zero_price_lines"))


DISCOUNT_TAX_SUMMARY_SQL = with_sales_rows("""
SELECT date_trunc('month', invoice_day)::DATE AS month, document_type, count(*) AS lines,
       sum(item_discount) AS discount, sum(item_tax) AS tax, sum(item_total) AS revenue,
       count(*) FILTER (WHERE item_price = 0.0) AS zero_price_lines
FROM sales_rows WHERE is_item AND invoice_day IS NOT NULL GROUP BY 1, 2""")


def lapsed_customers(spark: SparkSession, folder: str, as_of="2026-11-20", min_invoices: int = 3,
                     days: int = 90, sales: DataFrame | None = None) -> DataFrame:
    """Repeat customers with no purchase in the ``days`` before ``as_of``."""
    d = dates.as_date(as_of)
    s = _sales(spark, folder, sales).filter(F.col("customer_id").isNotNull() & F.col("invoice_day").isNotNull()
                                     & (F.col("invoice_day") <= d))
    g = s.groupBy("customer_id").agg(F.count_distinct("invoice_id").alias("invoices"),
                                     F.max("invoice_day").alias("last_day"))
    since = F.datediff(d, F.col("last_day"))
    return g.filter((F.col("invoices") >= min_invoices) & (since > days)).select(
        "customer_id", "invoices", "last_day", since.cast("int").alias("days_since"))


LAPSED_CUSTOMERS_SQL = with_sales_rows("""
, g AS (SELECT customer_id, count(DISTINCT invoice_id) AS invoices, max(invoice_day) AS last_day
        FROM sales_rows WHERE customer_id IS NOT NULL AND invoice_day IS NOT NULL
          AND invoice_day <= DATE '2026-11-20' GROUP BY 1)
SELECT customer_id, invoices, last_day, (DATE '2026-11-20' - last_day)::INT AS days_since FROM g
WHERE invoices >= 3 AND DATE '2026-11-20' - last_day > 90""")


def line_arithmetic_mismatch(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Lines whose total disagrees with quantity x price - discount."""
    s = _sales(spark, folder, sales).filter(F.col("is_item") & (F.col("item_price") > 0))
    diff = F.col("item_quantity") * F.col("item_price") - F.col("item_discount") - F.col("item_total")
    return s.filter(F.abs(diff) > 0.01).select(
        "invoice_id", "item_id", "product_id", "item_quantity", "item_price", "item_discount", "item_total",
        diff.alias("difference"))


LINE_ARITHMETIC_MISMATCH_SQL = with_sales_rows("""
SELECT invoice_id, item_id, product_id, item_quantity, item_price, item_discount, item_total,
       item_quantity * item_price - item_discount - item_total AS difference
FROM sales_rows WHERE is_item AND item_price > 0
  AND abs(item_quantity * item_price - item_discount - item_total) > 0.01""")


def backdated_invoices(spark: SparkSession, folder: str, days: int = 7, sales: DataFrame | None = None) -> DataFrame:
    """Invoices created more than ``days`` after their invoice date."""
    s = _sales(spark, folder, sales).withColumn("created_day", dates.parse_day(F.col("created_date")))
    d = s.select("invoice_id", "invoice_number", "invoice_day", "created_day").distinct()
    lag = F.datediff("created_day", "invoice_day")
    return d.filter(F.col("invoice_day").isNotNull() & F.col("created_day").isNotNull() & (lag > days)) \
        .withColumn("lag_days", lag.cast("int"))


BACKDATED_INVOICES_SQL = with_sales_rows("""
, d AS (SELECT DISTINCT invoice_id, invoice_number, invoice_day,
          CASE WHEN regexp_full_match(substr(created_date, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               THEN try_strptime(substr(created_date, 1, 10), '%Y-%m-%d')::DATE END AS created_day
        FROM sales_rows)
SELECT *, (created_day - invoice_day)::INT AS lag_days FROM d
WHERE invoice_day IS NOT NULL AND created_day IS NOT NULL AND created_day - invoice_day > 7""")


def city_sales(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """Customers, invoices and revenue per customer city and state."""
    cust = read_staging(spark, folder, "stg_customers")
    key = F.struct(F.col("customer_city_name").isNull(), F.col("customer_city_name"),
                   F.col("customer_state_name").isNull(), F.col("customer_state_name"))
    loc = cust.groupBy("customer_id").agg(F.min(F.struct(key.alias("k"), "customer_city_name",
                                                         "customer_state_name")).alias("l")) \
        .select(F.col("customer_id").alias("_cid"), "l.customer_city_name", "l.customer_state_name")
    s = _sales(spark, folder, sales)
    j = s.join(loc, s["customer_id"] == loc["_cid"], "left")
    return j.groupBy("customer_city_name", "customer_state_name").agg(
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("invoice_id").alias("invoices"),
        F.sum("item_total").alias("revenue"))


CITY_SALES_SQL = with_sales_rows("""
, loc AS (SELECT customer_id, customer_city_name, customer_state_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY customer_city_name ASC NULLS LAST, customer_state_name ASC NULLS LAST) AS rn
    FROM stg_customers) WHERE rn = 1)
SELECT l.customer_city_name, l.customer_state_name, count(DISTINCT s.customer_id) AS customers,
       count(DISTINCT s.invoice_id) AS invoices, sum(s.item_total) AS revenue
FROM sales_rows s LEFT JOIN loc l ON s.customer_id = l.customer_id GROUP BY 1, 2""")


def product_stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Units in stock and their value at list price per product category."""
    p = read_staging(spark, folder, "stg_products").distinct()
    p = p.filter((F.col("product_stock") > 0) & F.col("product_price").isNotNull())
    return p.groupBy("category_name").agg(
        F.count_distinct("product_id").alias("products"), F.sum("product_stock").alias("units"),
        F.sum(F.col("product_stock") * F.col("product_price")).alias("stock_value"))


PRODUCT_STOCK_VALUATION_SQL = """
SELECT category_name, count(DISTINCT product_id) AS products, sum(product_stock)::BIGINT AS units,
       sum(product_stock * product_price) AS stock_value
FROM (SELECT DISTINCT * FROM stg_products) WHERE product_stock > 0 AND product_price IS NOT NULL
GROUP BY category_name"""


ORPHAN_LINE_PRODUCTS_SQL = with_sales_rows("""
SELECT product_id, count(*) AS lines, min(invoice_day) AS first_day, max(invoice_day) AS last_day
FROM sales_rows WHERE is_item AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_code FROM stg_products WHERE product_code IS NOT NULL)
GROUP BY product_id""")

ORPHAN_INVOICE_CUSTOMERS_SQL = with_sales_rows("""
SELECT customer_id, min(customer_name) AS customer_name, count(DISTINCT invoice_id) AS invoices,
       count(*) FILTER (WHERE is_item) AS lines
FROM sales_rows WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id""")


# -- approximate reports -------------------------------------------------------------

def approx_distinct_customers_per_month(spark: SparkSession, folder: str, rsd: float | None = None, sales: DataFrame | None = None) -> DataFrame:
    """Distinct buying customers per month, within 2% of the exact count.

    By default the count is exact: (month, customer) pairs are deduplicated
    map-side, so the shuffle holds each pair once per task. With ``rsd`` a
    HyperLogLog++ sketch of that relative standard deviation is used
    instead; a bound of 2% on every month needs ``rsd`` near 0.005, where
    the sketch buffers cost more than the exact count.
    """
    s = _sales(spark, folder, sales).filter(F.col("customer_id").isNotNull() & F.col("invoice_day").isNotNull())
    count = F.count_distinct("customer_id") if rsd is None else F.approx_count_distinct("customer_id", rsd)
    return s.groupBy(month().alias("month")).agg(count.cast("double").alias("approx_customers"))


def approx_heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01, sales: DataFrame | None = None) -> DataFrame:
    """Product codes on at least ``share`` of all sold lines, with their line
    counts. Counts are combined map-side per code; the total is a one-row
    aggregate joined by broadcast."""
    s = _sales(spark, folder, sales).filter(F.col("is_item") & F.col("product_id").isNotNull())
    counts = s.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total")).withColumn("_k", F.lit(1))  # one row
    j = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.filter(F.col("n") >= F.col("total") * share).select(
        "product_id", F.col("n").cast("double").alias("approx_lines"))


def approx_line_value_quantiles_by_category(spark: SparkSession, folder: str,
                                            accuracy: int = 10000, sales: DataFrame | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per
    category (rank error about 1/accuracy)."""
    s = _with_product_attr(_sales(spark, folder, sales).filter("is_item"),
                           read_staging(spark, folder, "stg_products"), "category_name")
    q = F.percentile_approx("item_total", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("category_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "category_name", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))
