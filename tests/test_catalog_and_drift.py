"""The landing archive and schema changes against row-by-row versions."""

import json
import os
from collections import defaultdict

import duckdb
import pytest

from docstage.plans import drift as S
from tests.test_page_log_bruteforce import rows_of
from tests.test_reports_bruteforce import kept

SCALES = ["sf0.01", "odd", "sf0.1"]


def types_of(value, path, into):
    kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "number" if isinstance(value, (int, float)) else
            "string" if isinstance(value, str) else "array" if isinstance(value, list) else "object")
    into[path].add(kind)
    for key, inner in value.items() if isinstance(value, dict) else ():
        types_of(inner, f"{path}.{key}", into)
    for inner in value if isinstance(value, list) else ():
        types_of(inner, f"{path}[]", into)


@pytest.mark.parametrize("scale", SCALES[:2])
def test_schema_drift(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    found, runs, want = defaultdict(lambda: defaultdict(set)), {}, {}
    for r in rows_of(folder):
        entity, started = runs.get(r["run_id"], (r["entity"], r["fetched_at"]))
        runs[r["run_id"]] = (entity, min(started, r["fetched_at"]))
    for r, _, doc in kept(folder):
        types_of(doc, "$", found[r["run_id"]])
    last = {}
    for run in sorted(found, key=lambda k: (runs[k][1], k)):
        entity = runs[run][0]
        before = last.get(entity)
        for path in {*found[run], *found[before]} if before else ():
            old, new = sorted(found[before].get(path, ())), sorted(found[run].get(path, ()))
            if old != new:
                want[(run, path)] = (entity, before, old, new)
        last[entity] = run
    assert want and {(r[0], r[1]): tuple(r)[2:] for r in S.schema_drift_report(spark, folder).collect()} == want


def test_types_at_any_depth(spark):
    deep = 1
    for k in range(15):
        deep = {"a.b": deep} if k % 2 else [deep, None]
    docs = [deep, {"x": [], "y": {}, "z": [1.5, "1", True]}, None, "text"]
    want = defaultdict(set)
    for doc in docs:
        types_of(doc, "$", want)
    table = spark.createDataFrame([(1, json.dumps(d)) for d in docs], "run_id int, j string").selectExpr("run_id", "parse_json(j) doc")
    assert {r.path: set(r.types) for r in S.path_types(table).collect()} == want
