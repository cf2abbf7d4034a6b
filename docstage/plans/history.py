"""What was known when: how sales figures moved after they were first known, and the
list price that was in force when something was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstage.functions import cleaning as C
from docstage.functions import dates
from docstage.functions import values as V
from docstage.operators.versions import ORDER
from docstage.plans.current import invoice_lines_current_state
from docstage.plans.documents import invoice_status, invoice_versions, product_rows
from docstage.plans.sales import is_annulled
from docstage.sources.broadcast import materialize
from docstage.sources.pages import PageLog


def restatements(stated: DataFrame) -> DataFrame:
    """Per known_day and month: invoices added, dropped and changed, and by how much the month's sum moved.
    ``stated`` holds invoice_id, known_day, month (NULL: counts nowhere) and total, once per invoice and day."""
    w = Window.partitionBy("invoice_id").orderBy("known_day")  # at most one row per day of fetching
    before, total = F.lag("month").over(w), F.lag("total").over(w)
    moves = stated.withColumns({"old_month": before, "old_total": total})
    same = F.col("month").eqNullSafe(F.col("old_month"))
    move = lambda when, month, kind, delta: F.when(when & F.col(month).isNotNull(), F.struct(
        F.col(month).alias("month"), F.lit(kind).alias("kind"), delta.alias("delta")))
    news = F.array_compact(F.array(
        move(~same, "month", "added", F.col("total")), move(~same, "old_month", "dropped", -F.col("old_total")),
        move(same & (F.col("total") != F.col("old_total")), "month", "changed", F.col("total") - F.col("old_total"))))
    count = lambda kind: F.count_if(F.col("n.kind") == kind).alias(kind)
    return moves.select("known_day", F.explode(news).alias("n")).groupBy("known_day", F.col("n.month").alias("month")).agg(
        count("added"), count("dropped"), count("changed"), F.sum("n.delta").alias("delta"))


def restated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's sales moved, by the day on which the news was fetched. The latest document
    of an invoice on a day states it until the next day that has one."""
    doc = F.col("doc")
    versions = invoice_versions(PageLog.in_folder(spark, folder).documents(["invoices"]), {
        "status": invoice_status(doc), "day": dates.parse_day(V.text(doc, "$.date")),
        "total": F.coalesce(V.number_or_null(V.at(doc, "$.total")), F.lit(0.0))})
    counted = versions.withColumn("month", F.when(~is_annulled(), F.trunc("day", "month")))
    stated = counted.groupBy("invoice_id", F.col("fetched_at").cast("date").alias("known_day")).agg(
        F.max_by(F.struct("month", "total"), F.struct(*ORDER)).alias("s")).select("invoice_id", "known_day", "s.*")
    return restatements(stated)


def prices_in_force(listed: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (code, day) of ``asked``: list_price and tax_included of the latest listing of the code fetched by the
    end of that day. ``listed`` holds code, day, list_price and tax_included, once per code and day.

    Both are laid on one time line per code, so no sale is held against all prices of its code."""
    terms = F.struct("list_price", "tax_included")
    line = listed.select("code", "day", terms.alias("terms"), F.lit(False).alias("asked")).union(
        asked.select("code", "day", F.lit(None).cast(listed.select(terms).schema[0].dataType), F.lit(True)))
    so_far = Window.partitionBy("code").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)  # two rows a day at most
    known = line.withColumn("terms", F.last("terms", ignorenulls=True).over(so_far))
    return known.filter("asked and terms is not null").select("code", "day", "terms.*")


def list_price_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each sold line with the list price in force on its day and how far below it (in percent) it was sold.
    Later listings don't change earlier days. Codes that several products share have no list price."""
    day = dates.parse_day(F.col("invoice_date"))
    sold = invoice_lines_current_state(spark, folder).filter((F.col("item_price") > 0) & ~is_annulled()).select(
        "invoice_id", "item_id", F.col("product_id").alias("product_code"), day.alias("invoice_day"), "item_price").filter("invoice_day is not null")
    rows = materialize(product_rows(PageLog.in_folder(spark, folder)).filter("product_code != ''").select(
        F.col("product_code").alias("code"), "product_id", F.col("product_price").alias("list_price"), "tax_included", *ORDER), "listed-prices")
    single = rows.groupBy("code").agg(F.min("product_id").alias("least"), F.max("product_id").alias("most")).filter("least = most").select("code")
    listed = rows.join(single, "code").groupBy("code", F.col("fetched_at").cast("date").alias("day")).agg(
        F.max_by(F.struct("list_price", "tax_included"), F.struct(*ORDER)).alias("p")).select("code", "day", "p.*")
    asked = sold.select(F.col("product_code").alias("code"), F.col("invoice_day").alias("day")).distinct()
    # Written, so that the join can split a code that very many lines sell.
    prices = materialize(prices_in_force(listed, asked).filter("list_price > 0"), "prices-in-force")
    return sold.join(prices, (F.col("product_code") == F.col("code")) & (F.col("invoice_day") == F.col("day"))).select(
        "invoice_id", "item_id", "product_code", "invoice_day", "item_price", "list_price", "tax_included",
        ((F.col("list_price") - F.col("item_price")) / F.col("list_price") * 100).alias("pct_off"))
