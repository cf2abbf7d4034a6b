"""What the extraction runs covered: days without a complete run, and staged keys
that the source no longer lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstage import schemas
from docstage.functions import cleaning as C
from docstage.functions import dates
from docstage.functions import values as V
from docstage.plans.pages import creation_text
from docstage.sources.pages import PageLog
from docstage.sources.tables import read_staging


def _url_day(name: str) -> Column:
    """A day given in the query string of a request; NULL if absent or no valid day."""
    value = F.regexp_extract("request_url", rf"[?&]{name}=([^&#]*)", 1)
    return F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), dates.parse_day(value))


def run_windows(log: PageLog) -> DataFrame:
    """Per run: entity, started_at, stop_reason, kept_pages; first_day and last_day, the creation days
    it asked for (NULL: no bound); filtered, whether a request named a bound at all."""
    asked = log.raw.select("run_id", "request_url").groupBy("run_id").agg(
        F.min(_url_day("created_start")).alias("first_day"), F.max(_url_day("created_end")).alias("last_day"),
        F.max(F.col("request_url").rlike("[?&]created_(start|end)=")).alias("filtered"))
    return log.runs.join(asked, "run_id", "left").select(
        "run_id", "entity", "started_at", "stop_reason", "kept_pages", "first_day", "last_day", "filtered")


def covering_runs(windows: DataFrame, first, last) -> DataFrame:
    """For every day from ``first`` to ``last``: how many of the runs in ``windows`` (first_day, last_day,
    complete) cover it. A run adds one on its first day and takes it away after its last, and a
    running sum over the calendar gives the rest, so no run is multiplied by its days."""
    start, end = F.greatest(F.col("first_day"), F.lit(first)), F.least(F.col("last_day"), F.lit(last))
    steps = windows.select(start.alias("start"), end.alias("end"), "complete").filter("start <= end")
    marks = steps.select(F.col("start").alias("day"), "complete", F.lit(1).alias("step")).union(
        steps.select(F.date_add("end", 1), "complete", F.lit(-1)))
    marks = marks.groupBy("day").agg(F.sum(F.when(F.col("complete"), F.col("step")).otherwise(0)).alias("complete"),
                                     F.sum(F.when(F.col("complete"), 0).otherwise(F.col("step"))).alias("incomplete"))
    calendar = windows.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    upto = Window.orderBy("day")  # as many rows as the calendar has days
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("long")
    return calendar.join(marks, "day", "left").select("day", total("complete").alias("complete_runs"), total("incomplete").alias("incomplete_runs"))


COVERAGE = "day date, complete_runs long, incomplete_runs long, invoices long, needs_fetch boolean"


def invoice_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each creation day between the first and the last one ever asked for: the complete and
    incomplete runs that covered it, the invoices fetched of it, and whether it needs another fetch.
    A run can't know the day it started on, so it covers days before that only."""
    log = PageLog.in_folder(spark, folder)
    runs = run_windows(log).filter("entity = 'invoices'")
    first, last = runs.agg(F.min("first_day"), F.max("last_day")).first()
    if first is None or last is None:
        return spark.createDataFrame([], COVERAGE)
    before_start = F.date_sub(F.col("started_at").cast("date"), 1)
    windows = runs.select(F.coalesce("first_day", F.lit(first)).alias("first_day"), F.least("last_day", before_start).alias("last_day"),
                          F.coalesce(F.col("stop_reason") == "end", F.lit(False)).alias("complete"))
    doc = F.col("doc")
    fetched = log.documents(["invoices"]).filter(V.is_object(doc)).select(
        dates.parse_day(creation_text(F.col("entity"), doc)).alias("day"), C.trim_unicode(V.text(doc, "$.id")).alias("id"))
    counts = fetched.filter("id != '' and day is not null").groupBy("day").agg(F.count_distinct("id").alias("invoices"))
    return covering_runs(windows, first, last).join(counts, "day", "left").select(
        "day", "complete_runs", "incomplete_runs", F.coalesce("invoices", F.lit(0)).alias("invoices"),
        (F.col("complete_runs") == 0).alias("needs_fetch"))


def latest_listings(log: PageLog) -> DataFrame:
    """(run_id, entity) of the complete, unfiltered product and customer runs of the latest day that has one."""
    full = run_windows(log).filter("entity in ('products', 'customers') and stop_reason = 'end' and kept_pages > 0 and not filtered")
    full = full.withColumn("day", F.col("started_at").cast("date"))
    newest = full.groupBy("entity").agg(F.max("day").alias("day"))
    return full.join(newest, ["entity", "day"]).select("run_id", "entity")


def deleted_at_source(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product and customer ids that the source's latest complete listing lacks, with the time any
    listing last held them. An id stored as '123.0' stands for 123, and 'None' for a missing id."""
    log = PageLog.in_folder(spark, folder)
    listings = latest_listings(log).select("run_id", F.lit(True).alias("latest"))
    seen = log.documents(["products", "customers"]).select("entity", "run_id", "fetched_at", V.text(F.col("doc"), "$.id").alias("id"))
    seen = seen.filter("id is not null").join(listings, "run_id", "left").groupBy("entity", "id").agg(
        F.max("fetched_at").alias("last_listed"), F.coalesce(F.max("latest"), F.lit(False)).alias("listed"))
    stored = reduce(DataFrame.union, [
        read_staging(spark, folder, table).select(F.lit(entity).alias("of"), F.lit(table).alias("table_name"),
                                                  F.col(schemas.STAGING_KEYS[table]).alias("stored_key")).distinct()
        for entity, table in (("products", "stg_products"), ("customers", "stg_customers"))]).filter("stored_key != 'None'")
    known = latest_listings(log).select(F.col("entity").alias("of")).distinct()
    key = F.when(F.col("stored_key").rlike(r"^[0-9]+\.0$"), F.regexp_replace("stored_key", r"\.0$", "")).otherwise(F.col("stored_key"))
    return stored.join(known, "of", "left_semi").join(seen, (F.col("entity") == F.col("of")) & (F.col("id") == key), "left").filter(
        "listed is null or not listed").select("table_name", "stored_key", "last_listed")
