"""Invoices held against their source: numbers that are missing, lines stored under
ids of their own, and staged invoices that differ from what the source has now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage import schemas
from docstage.functions import cleaning as C
from docstage.functions import dates
from docstage.functions import values as V
from docstage.operators.ranges import blocks_around, range_blocks, with_next
from docstage.plans.coverage import run_windows
from docstage.plans.current import VERSION, fetched_invoice_lines
from docstage.plans.documents import flatten_invoice_lines
from docstage.session import scratch_path
from docstage.sinks.staging_table import StagingTable
from docstage.sources.broadcast import materialize
from docstage.sources.pages import PageLog
from docstage.sources.tables import read_staging

LINE = schemas.names(schemas.INVOICE_LINES)


# -- missing numbers ------------------------------------------------------------------

def numbered(lines: DataFrame) -> DataFrame:
    """(series, number, day): each invoice number that ends in at most 18 digits, once, with the least
    valid day of its rows. The series is the text before the digits, empty for a bare number."""
    text = C.trim_unicode(F.col("invoice_number"))
    digits = F.regexp_extract(text, r"([0-9]+)\z", 1)
    parts = lines.select(text.alias("text"), digits.alias("digits"), dates.parse_day(F.col("invoice_date")).alias("day"))
    parts = parts.filter(F.length("digits").between(1, 18))
    return parts.groupBy(F.expr("left(text, length(text) - length(digits))").alias("series"), F.col("digits").cast("long").alias("number")).agg(
        F.min("day").alias("day"))


def number_gaps(lines: DataFrame) -> DataFrame:
    """Unbroken ranges of numbers between the least and greatest one of each series that no line
    holds: series, first_number, last_number, missing, day_before, day_after (the days of the
    numbers around the range). A bare number may belong to any series, so it counts as held in all."""
    found = materialize(numbered(lines), "invoice-numbers")
    bare = found.filter("series = ''").select(F.col("number").alias("bare"), F.col("day").alias("bare_day"))
    own = found.filter("series != ''").join(bare, F.col("number") == F.col("bare"), "left").select(
        "series", "number", F.least("day", "bare_day").alias("day"))
    held = materialize(with_next(own, "series", "number", ["number", "day"]), "held-numbers")
    # Only bare numbers within a gap of a series can split it.
    gaps = held.filter("next_number > number + 1").select("series", F.explode(range_blocks(F.col("number") + 1, F.col("next_number") - 1)).alias("b"))
    gaps = materialize(gaps.select("series", "b.level", "b.block"), "gap-blocks")
    top = gaps.agg(F.max("level")).first()[0] or 0
    around = bare.select("bare", "bare_day", F.explode(blocks_around(F.col("bare"), top)).alias("b")).select("bare", "bare_day", "b.level", "b.block")
    splits = around.join(gaps, ["level", "block"]).select("series", F.col("bare").alias("number"), F.col("bare_day").alias("day"))
    every = with_next(held.select("series", "number", "day").union(splits), "series", "number", ["number", "day"])
    return every.filter("next_number > number + 1").select(
        "series", (F.col("number") + 1).alias("first_number"), (F.col("next_number") - 1).alias("last_number"),
        (F.col("next_number") - F.col("number") - 1).alias("missing"), F.col("day").alias("day_before"), F.col("next_day").alias("day_after"))


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of invoice numbers that neither a staged nor a fetched line holds: invoices that were
    never loaded or lost all their lines."""
    columns = ["invoice_number", "invoice_date"]
    return number_gaps(read_staging(spark, folder, "stg_invoice_lines").select(*columns).union(
        flatten_invoice_lines(spark, folder).select(*columns)))


# -- split invoices -------------------------------------------------------------------

INVOICE = ["invoice_number", "invoice_date", "customer_id"]


def _filled(column: str) -> Column:
    return F.coalesce(C.trim_unicode(F.col(column)) != "", F.lit(False))


def rejoin_invoices(lines: DataFrame) -> DataFrame:
    """Give lines that agree in number, date and customer (all filled in) one invoice id: the one most
    of them have, the least of these in a tie. Rows that are equal afterwards are kept once.

    Only invoices with several ids are looked up, so most rows are joined to nothing."""
    uses = lines.filter(_filled(INVOICE[0]) & _filled(INVOICE[1]) & _filled(INVOICE[2])).groupBy(*INVOICE, "invoice_id").agg(
        F.count(F.lit(1)).alias("uses"))
    common = uses.groupBy(*INVOICE).agg(
        F.min(F.when(F.col("invoice_id").isNotNull(), F.struct(-F.col("uses"), "invoice_id")))["invoice_id"].alias("common_id"),
        F.count(F.lit(1)).alias("ids")).filter("ids > 1").drop("ids")
    joined = lines.join(materialize(common, "split-invoices"), INVOICE, "left")
    return joined.withColumn("invoice_id", F.coalesce("common_id", "invoice_id")).select(*lines.columns).distinct()


def rejoin_split_invoices(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a repaired copy of the staged invoice lines (under ``target``, if given) in which the
    lines of one invoice share one id, and return it. The staging table stays as it is."""
    table = StagingTable(spark, target or scratch_path(spark, "rejoined-lines"), schemas.INVOICE_LINES)
    table.replace(rejoin_invoices(read_staging(spark, folder, "stg_invoice_lines")), tag="rejoined")
    return table.read()


# -- staged against source ------------------------------------------------------------

DAY_LEVELS = 22  # 2^22 days are more than years of four digits have


def last_checks(windows: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``created_day`` in ``days``: check_day, the latest day on which a run of ``windows`` (started_at,
    first_day, last_day; NULL: no bound) began that asked for it. A run can't know the day it began on."""
    least, most = (F.lit(d).cast("date") for d in days.agg(F.min("created_day"), F.max("created_day")).first())
    start = F.col("started_at").cast("date")
    first, last = F.greatest("first_day", least), F.least("last_day", F.date_sub(start, 1), most)
    blocks = windows.select(start.alias("start"), F.explode(range_blocks(F.unix_date(first), F.unix_date(last))).alias("b")).groupBy(
        "b.level", "b.block").agg(F.max("start").alias("start"))
    around = days.select("created_day", F.explode(blocks_around(F.unix_date("created_day"), DAY_LEVELS)).alias("b")).select(
        "created_day", "b.level", "b.block")
    return around.join(blocks, ["level", "block"]).groupBy("created_day").agg(F.max("start").alias("check_day"))


def compare_lines(staged: DataFrame, source: DataFrame) -> DataFrame:
    """Per invoice_id: the distinct lines and their total on both sides, and whether the sets of lines differ."""
    sides = staged.select(*LINE, F.lit(True).alias("staged")).union(source.select(*LINE, F.lit(False)))
    rows = sides.groupBy(*LINE).agg(F.max("staged").alias("staged"), F.max(~F.col("staged")).alias("source"))
    total = lambda side: F.coalesce(F.sum(F.when(F.col(side), F.col("item_total"))), F.lit(0.0))
    return rows.groupBy("invoice_id").agg(
        F.count_if("staged").alias("staged_lines"), F.count_if("source").alias("source_lines"), total("staged").alias("staged_total"),
        total("source").alias("source_total"), F.max(F.col("staged") != F.col("source")).alias("differ"))


def invoice_staging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staged invoices that are gone at the source ('deleted'), fetched ones that are not staged
    ('missing') and those whose lines differ ('changed'), with lines and totals of both sides.

    An invoice is gone when a complete run asked for the day it was created on, and neither that
    day's runs nor later ones returned it."""
    log = PageLog.in_folder(spark, folder)
    staged = read_staging(spark, folder, "stg_invoice_lines").filter("invoice_id is not null")
    fetched = materialize(fetched_invoice_lines(log), "fetched-lines")
    newest = materialize(fetched.groupBy("invoice_id").agg(F.max(F.struct(*VERSION)).alias("newest")), "newest-versions")
    source = fetched.join(newest, "invoice_id").filter(F.struct(*VERSION) == F.col("newest"))
    created = materialize(staged.groupBy("invoice_id").agg(F.min(dates.parse_day(F.col("created_date"))).alias("created_day")), "created-days")
    days = created.select("created_day").filter("created_day is not null").distinct()
    complete = run_windows(log).filter("entity = 'invoices' and stop_reason = 'end' and kept_pages > 0")
    doc = F.col("doc")
    seen = log.documents(["invoices"]).select(C.trim_unicode(V.text(doc, "$.id")).alias("invoice_id"), "fetched_at").filter(
        "invoice_id != ''").groupBy("invoice_id").agg(F.max("fetched_at").cast("date").alias("last_seen"))
    gone = created.join(last_checks(complete, days), "created_day").join(seen, "invoice_id", "left").filter(
        "last_seen is null or last_seen < check_day").select("invoice_id", F.lit(True).alias("gone"))
    finding = F.when(F.col("gone"), "deleted").when(F.col("staged_lines") == 0, "missing").when(
        (F.col("source_lines") > 0) & F.col("differ"), "changed")
    return compare_lines(staged, source).join(gone, "invoice_id", "left").withColumn("finding", finding).filter("finding is not null").select(
        "invoice_id", "finding", "staged_lines", "source_lines", "staged_total", "source_total")
