"""Lookups in the key index give what a comparison with the whole table gives, and read only some buckets."""

import os

import pytest

from docstage.operators.keys import new_rows_only, stored_keys
from docstage.plans import loads as L
from docstage.sinks.key_index import KeyIndex
from docstage.sinks.staging_table import StagingTable
from tests.test_sinks_and_loads import SMALL, pending_dirs


@pytest.fixture
def table(spark, tmp_dir):
    base = os.path.join(tmp_dir, "base.parquet")
    spark.createDataFrame([(f"k{n}", n) for n in range(300)] + [(None, 1), ("k1", 2)], SMALL).write.parquet(base)
    return StagingTable(spark, os.path.join(tmp_dir, "t"), SMALL, [base])


def add(index, rows):
    with index.table.commit("append", "rows") as pending:
        pending.write(rows)
        index.add(pending)


def same(index, rows):
    bag = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    got = bag(index.new_rows(rows))
    assert got == bag(new_rows_only(rows, stored_keys(index.table.read(), "k"), "k"))
    return sorted((r[0] for r in got), key=lambda k: (k is None, k))


def test_lookups_see_every_commit(spark, table):
    index, make = KeyIndex(table, "k", buckets=16, most_commits=3), lambda *keys: spark.createDataFrame([(k, 0) for k in keys], SMALL)
    batch = make("k1", "K1", " k1", "new", "new", None, "")
    assert same(index, batch) == ["", " k1", "K1", "new", "new", None]
    add(index, make("new", "", None))
    assert same(index, batch) == [" k1", "K1", None]
    table.append(make("K1"))  # a job that keeps no index
    assert same(index, batch) == [" k1", None]
    for k in range(5):
        add(index, make(f"later{k}"))
    assert same(index, make("later0", "later4", "later5", "k299")) == ["later5"]
    assert len(index.refresh()) == 1 and table.read().count() == 302 + 3 + 1 + 5
    table.replace(make("only"))
    assert same(index, make("only", "k1")) == ["k1"]
    assert same(KeyIndex(table, "k", buckets=4), make("only", "k1")) == ["k1"]
    assert same(index, make()) == []


def test_small_loads_read_few_buckets(spark, table):
    index = KeyIndex(table, "k", buckets=16)
    one = spark.createDataFrame([("k7", 0)], SMALL)
    files = index.candidates(one).inputFiles()
    assert len(files) == 1 and len(index._read(index.refresh()).inputFiles()) == 16


def test_failed_load_leaves_the_index_as_it_was(spark, table, monkeypatch):
    index, rows = KeyIndex(table, "k"), spark.createDataFrame([("fresh", 0)], SMALL)
    before = index.refresh()

    def fail(*_):
        raise OSError("made-up failure for the test")

    with monkeypatch.context() as m:
        m.setattr(KeyIndex, "_write", fail)
        with pytest.raises(OSError):
            add(index, rows)
    assert index.refresh() == before and same(index, rows) == ["fresh"] and pending_dirs(table.location) == []


def test_lasting_loads_use_the_index(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first, second = (L.sync_all_entities(spark, folder, tmp_dir).collect() for _ in range(2))
    once = {r.entity: r.inserted for r in L.sync_all_entities(spark, folder).collect()}
    assert {r.entity: r.inserted for r in first} == once and all(r.ok for r in first + second)
    assert {r.entity: r.inserted for r in second} == once | {"customers": 0, "products": 0}
    index = L.lasting_targets(spark, folder, tmp_dir, "stg_products").keys
    held = {r.key for r in index._read(index.refresh()).collect()}
    assert held == {r.product_id for r in index.table.read().collect()}
