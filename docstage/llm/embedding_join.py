"""Exact near-duplicate join of embeddings with equal labels.

Two unit vectors with cosine c are sqrt(2 - 2c) apart. After a rotation that
spreads this distance over all coordinates, the coordinates are split into
blocks, and in at least one of them two similar vectors are no farther apart
than the block's share of the squared distance. Candidates are the union of the
pairs within that range in any block; their cosine is then computed in full.

Vectors of one label meet in chunks: each pair of chunks is a group of bounded
size. Groups return counts of links and one link per vector to a member of its
component there, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import quoted, table_path, written
from docstage.operators.components import components_of_links

CHUNK = 2000
BLOCK = 16
SLACK = 1e-9


def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation of ``dim`` coordinates."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def similar_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` with at least this cosine."""
    unit = []
    for x in (a, b):
        x = x / np.abs(x).max(1, keepdims=True)
        unit.append(x / np.linalg.norm(x, axis=1, keepdims=True))
    dim, turn = a.shape[1], rotation(a.shape[1])
    x, y = (u @ turn for u in unit)
    near = np.zeros((len(a), len(b)), bool)
    for low in range(0, dim, BLOCK):
        p, q = x[:, low:low + BLOCK], y[:, low:low + BLOCK]
        budget = (2 - 2 * cosine) * p.shape[1] / dim + SLACK
        near |= (p * p).sum(1)[:, None] + (q * q).sum(1) - 2 * (p @ q.T) <= budget
    i, j = np.nonzero(near)
    ok = np.concatenate([np.einsum("ij,ij->i", unit[0][i[k:k + 50_000]], unit[1][j[k:k + 50_000]]) >= cosine
                         for k in range(0, len(i), 50_000)] or [np.zeros(0, bool)])
    return i[ok], j[ok]


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the least node that links (a, b) reach."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_embeddings(vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least ``cosine``.

    Returns per row vec_id, n_links (other rows linked directly), component_id (the
    least id that links reach, itself included) and kept (it is its own
    component_id). Vectors that are NULL, empty, zero or hold NULL or non-finite
    components, and those with a NULL label, have no links. Rows that share an id
    are vectors of their own. Other columns are left out.
    """
    v = F.transform(F.col(quoted(embedding)), lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(quoted(vec_id)).alias("vec_id"), F.col(quoted(label)).alias("label"), v.alias("v"))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.sha2(F.concat_ws("/", F.to_json(F.struct("label")), F.col("v").cast("string")), 256)))
    same = written(rows.filter("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("rep"), F.first("label").alias("label"), F.first("v").alias("v")), "vectors")
    chunks = same.groupBy("label", F.size("v").alias("dim")).agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    mine = F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int")
    dealt = (same.withColumn("dim", F.size("v")).join(chunks, ["label", "dim"]).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("label", "dim", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"),
                     "mine", "key", "n", "v"))

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        dim, one, two = (table.column(c)[0].as_py() for c in ("dim", "one", "two"))
        x = table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, dim)
        mine, n = table.column("mine").to_numpy(), table.column("n").to_numpy()
        a, b = np.flatnonzero(mine == one), np.flatnonzero(mine == two)
        links, pairs = np.zeros(len(x), np.int64), []
        for low in range(0, len(a), CHUNK):
            for at in range(0, len(b), CHUNK):
                i, j = similar_pairs(x[a[low:low + CHUNK]], x[b[at:at + CHUNK]], cosine)
                i, j = a[low + i], b[at + j]
                if one == two:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, n[j])
                np.add.at(links, j, n[i])
                pairs.append((i, j))
        i, j = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
        found = np.flatnonzero(links)
        key = table.column("key").combine_chunks()
        return pa.table({"key": key.take(found), "links": links[found], "hub": key.take(least_linked(len(x), i, j)[found])})

    met = written(dealt.groupBy("label", "dim", "one", "two").applyInArrow(meet, "key string, links long, hub string"), "vector-links")
    classes = components_of_links(met, "key", "hub")
    named = same.select("key", "n", "rep").join(met.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(
        classes, F.col("key") == F.col("node"), "left").withColumn("class", F.coalesce("component", "key"))
    least = named.groupBy("class").agg(F.min("rep").alias("least"))
    known = written(named.join(least, "class").select(F.col("key").alias("of"), "least", (
        F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links")), "vector-classes")
    component = F.coalesce("least", "vec_id")
    return rows.select("vec_id", "key").join(known, F.col("key") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_join(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return link_embeddings(spark.read.parquet(table_path(folder, "embeddings")))
