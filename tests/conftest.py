import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from docstage import schemas


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("docstage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="docstage-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="docstage-test-")


T0 = dt.datetime(2027, 1, 1, 12, 0, 0)


def page_row(response_id, run_id, entity, page, body, status=200, attempt=1, seconds=0, late=0):
    fetched = T0 + dt.timedelta(seconds=seconds)
    return (response_id, run_id, entity, page, attempt, status,
            f"https://api.invalid/{entity}?page={page}", fetched,
            fetched + dt.timedelta(seconds=5 + late), body)


def results_body(docs):
    """A 200 body holding the given documents (made-up test data)."""
    return json.dumps({"pagination": {"page": 1, "page_size": 100, "total_results": len(docs)},
                       "results": docs})


def land(spark, rows, folder):
    """Write page-log rows as a landed api_pages table; return its path."""
    path = os.path.join(folder, "api_pages.parquet")
    spark.createDataFrame(rows, schemas.API_PAGES).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def land_docs(spark, entity, docs, folder, run_id=1, per_page=100):
    """Land documents as one complete run: full pages, then an empty page."""
    rows = []
    rid = 1
    for p in range(0, max(len(docs), 1), per_page):
        rows.append(page_row(rid, run_id, entity, p // per_page + 1, results_body(docs[p:p + per_page]),
                             seconds=rid))
        rid += 1
    rows.append(page_row(rid, run_id, entity, len(rows) + 1, results_body([]), seconds=rid))
    return land(spark, rows, folder)
