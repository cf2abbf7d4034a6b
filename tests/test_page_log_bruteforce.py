"""The page log's decisions against a row-by-row Python version."""

import json
import os

import duckdb
import pytest
from docstage.sources.pages import PageLog
from tests.bruteforce import page_log


def rows_of(folder):
    con = duckdb.connect()
    res = con.execute(f"SELECT * FROM read_parquet('{folder}/api_pages.parquet')")
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_kept_pages_stops_and_documents(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    kept, stops, docs = page_log(rows_of(folder))
    log = PageLog.in_folder(spark, folder)
    got_kept = {(r.run_id, r.page): (r.response_id, r.documents) for r in log.kept_pages.collect()}
    assert got_kept == kept
    got_stops = {r.run_id: (r.stop_page, r.stop_reason) for r in log.stops.collect()}
    assert got_stops == stops
    got_docs = sorted((r.response_id, r.pos, json.loads(r.j)) for r in
                      log.documents().selectExpr("response_id", "pos", "to_json(doc) j").collect())
    want = sorted(((a, b, c) for a, b, c in docs), key=lambda x: (x[0], x[1]))
    assert [(a, b) for a, b, _ in got_docs] == [(a, b) for a, b, _ in want]
    assert all(g[2] == w[2] for g, w in zip(got_docs, want))
