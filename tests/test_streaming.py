"""Streaming loads give the batch result whatever the batching, stops and
restarts (the landed table is split into files in landing order)."""

import os

from pyspark.sql import functions as F

from docstage import schemas
from docstage.plans import loads as L
from docstage.sources.pages import read_api_pages
from docstage.streaming import loads as SL
from tests.conftest import page_row, results_body


def split_landing(spark, folder, out, parts):
    """Write the landed page log as ``parts`` files in landed_at order."""
    pages = spark.read.parquet(os.path.join(folder, "api_pages.parquet"))
    rows = sorted(pages.collect(), key=lambda r: (r.landed_at, r.response_id))
    size = max(1, (len(rows) + parts - 1) // parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    os.makedirs(out, exist_ok=True)
    return [spark.createDataFrame(c, schemas.API_PAGES) for c in chunks]


def land_chunk(df, out, i):
    tmp = os.path.join(out, f"_tmp{i}")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(out, f"api_pages_{i:04d}.parquet"))


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_invoice_lines_restarts(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landing = os.path.join(tmp_dir, "landing")
    chunks = split_landing(spark, folder, landing, 6)
    root = os.path.join(tmp_dir, "stream")
    for i, c in enumerate(chunks[:3]):
        land_chunk(c, landing, i)
    SL.stream_invoice_lines_into(spark, landing, root, max_files=1)
    for i, c in enumerate(chunks[3:], start=3):
        land_chunk(c, landing, i)
    sink = SL.stream_invoice_lines_into(spark, landing, root, max_files=2)
    expected = L.load_invoice_lines(spark, folder)
    assert bag(sink.read()) == bag(expected)
    again = SL.stream_invoice_lines_into(spark, landing, root, max_files=2)
    assert again.read().count() == expected.count()


def test_stream_reads_a_folder_of_files(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(tmp_dir, "landing")
    spark.read.parquet(os.path.join(folder, "api_pages.parquet")).repartition(3).write.parquet(
        os.path.join(landing, "api_pages.parquet"))
    sink = SL.stream_invoice_lines_into(spark, landing, os.path.join(tmp_dir, "stream"))
    want = bag(L.load_invoice_lines(spark, folder))
    assert want and bag(sink.read()) == want


def test_stream_new_products_once(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landing = os.path.join(tmp_dir, "landing")
    for i, c in enumerate(split_landing(spark, folder, landing, 5)):
        land_chunk(c, landing, i)
    root = os.path.join(tmp_dir, "stream")
    base = [os.path.join(folder, "stg_products.parquet")]
    got = SL.stream_new_products_into(spark, landing, root, base, max_files=1).added()
    ids = [r.product_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    staged = {r.product_id for r in spark.read.parquet(base[0]).select("product_id").collect()}
    assert not (set(ids) & staged)
    batch_ids = {r.product_id for r in L.load_products(spark, folder).collect()}
    assert set(ids) == batch_ids


def test_earlier_product_that_lands_last_wins(spark, tmp_dir):
    # made-up listings: the run fetched first lands last
    late = [page_row(1, 10, "products", 1, results_body([{"id": "p1", "name": "first"}, {"id": "old"}]), seconds=0),
            page_row(2, 10, "products", 2, results_body([]), seconds=1)]
    soon = [page_row(3, 20, "products", 1, results_body([{"id": "p1", "name": "second"}, {"id": "p2"}]), seconds=100),
            page_row(4, 20, "products", 2, results_body([]), seconds=101)]
    base = os.path.join(tmp_dir, "stg_products.parquet")
    spark.createDataFrame([("old",) + (None,) * 16], schemas.PRODUCTS).write.parquet(base)
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    results = []
    for i, rows in enumerate((soon, late)):
        land_chunk(spark.createDataFrame(rows, schemas.API_PAGES), landing, i)
        job = SL.stream_new_products_into(spark, landing, os.path.join(tmp_dir, "stepwise"), [base])
        results.append(sorted((r.product_id, r.product_name) for r in job.added().collect()))
    assert results == [[("p1", "second"), ("p2", "")], [("p1", "first"), ("p2", "")]]
    at_once = SL.stream_new_products_into(spark, landing, os.path.join(tmp_dir, "at_once"), [base])
    assert bag(at_once.added()) == bag(job.added())
    assert job.read().count() == 3
