"""A Merkle tree over a dataset, with a proof for every document.

Every document is a leaf: a SHA-256 of its fields. The leaves of a group (a source)
are ranked by id, and every few consecutive nodes have a parent that hashes their
digests, up to one node per group; the groups' nodes are the leaves of a last tree.

Nodes are labelled with the interval of leaf ranks they cover. Intervals of one level
have the same width, so the node that contains another is found by where its interval
begins, with an equality join. Within a parent's interval, the siblings of a node are
what its own interval leaves over. A few levels at a time are written as a table,
each much smaller than the one below; no tree, group or path is gathered anywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstage.llm.columns import quoted, written

FAN_OUT = 3
AT_ONCE = 3  # levels that one table holds
PROOF = "array<struct<left: binary, right: binary>>"


def leaf_digest(columns: list[str]) -> Column:
    """Lowercase hex SHA-256 of the columns: `-` for NULL, otherwise the number of UTF-8
    bytes, `:` and the value."""
    values = [F.col(quoted(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hash(nodes: Column) -> Column:
    return F.unhex(F.sha2(_hex(_joined(nodes)), 256))


def _joined(nodes: Column) -> Column:
    """The digests of an array of nodes, one after the other."""
    return F.aggregate(nodes, F.lit(b""), lambda all_, node: F.concat(all_, node["digest"]))


def _between(nodes: Column, begin: Column, end: Column) -> Column:
    """The nodes whose intervals begin in [begin, end)."""
    return F.filter(nodes, lambda node: (node["lo"] >= begin) & (node["lo"] < end))


def _parents(nodes: Column, width: int) -> Column:
    """The nodes above an array of nodes ``width`` wide; those nodes if they are their tree's only one."""
    wider = width * FAN_OUT
    above = F.transform(F.filter(nodes, lambda node: node["lo"] % wider == 0), lambda first: F.struct(
        first["lo"].alias("lo"), _hash(_between(nodes, first["lo"], first["lo"] + wider)).alias("digest")))
    return F.when(F.col("leaves") > width, above).otherwise(nodes)


def _step(nodes: Column, width: int) -> Column:
    """What lies left and right of a row's node within its parent; NULL at the top of a tree."""
    lo, wider = F.col("lo"), width * FAN_OUT
    own, parent = lo - lo % width, lo - lo % wider
    return F.when(F.col("leaves") > width, F.struct(_joined(_between(nodes, parent, own)).alias("left"),
                                                    _joined(_between(nodes, own + width, parent + wider)).alias("right")))


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``lo`` (rank from 0 within ``tree``, by ``order``) and ``leaves`` (rows of the tree). Rows are sorted over all tasks, so a tree may be of any size."""
    spread = written(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    parts = spread.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("here"))
    before = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(tree, "part", (F.coalesce(F.sum("here").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("here").over(Window.partitionBy(tree)).alias("leaves"))
    return spread.join(parts, [tree, "part"]).withColumn("lo", F.col("at") + F.col("shift")).drop("part", "at", "shift")


class Forest:
    """Hash trees over ``leaves``: tree, lo, leaves, digest (binary) and any other columns.

    ``runs`` are the tables of nodes above them, from the lowest, AT_ONCE levels to a table. A row
    is a node (tree, lo, leaves, digest) with the levels below it: ``level_0`` and so on, each an array of (lo, digest).
    """

    def __init__(self, leaves: DataFrame):
        self.leaves = leaves
        self.runs: list[DataFrame] = []
        most = leaves.agg(F.max("leaves")).first()[0] or 0
        nodes, width = leaves, 1
        while width < most:
            top = width * FAN_OUT ** AT_ONCE
            run = nodes.filter(F.col("leaves") > width).groupBy("tree", "leaves", (F.col("lo") - F.col("lo") % top).alias("lo")).agg(
                F.array_sort(F.collect_list(F.struct(F.col("lo"), F.col("digest")))).alias("level_0"))
            for k in range(AT_ONCE):
                run = run.withColumn(f"level_{k + 1}", _parents(F.col(f"level_{k}"), width * FAN_OUT ** k))
            nodes = written(run.withColumn("digest", F.col(f"level_{AT_ONCE}")[0]["digest"]).drop(f"level_{AT_ONCE}"), "tree-levels")
            self.runs.append(nodes)
            width = top

    def tops(self) -> DataFrame:
        """(tree, digest) of the node that covers each tree."""
        width, found = 1, []
        for nodes in [self.leaves, *self.runs]:
            fits = F.col("leaves") <= width
            found.append(nodes.filter(fits if width == 1 else fits & (F.col("leaves") > width // FAN_OUT ** AT_ONCE)).select("tree", "digest"))
            width *= FAN_OUT ** AT_ONCE
        return reduce(DataFrame.union, found)

    def proved(self, rows: DataFrame) -> DataFrame:
        """Add ``proof`` to rows with the tree, lo and leaves of a leaf: for each level up to
        the tree's top, the digests left and right of the node on the way."""
        none = F.array().cast(PROOF)
        above = None
        for at, nodes in reversed(list(enumerate([rows, *self.runs]))):
            if above is None:
                above = nodes.withColumn("proof", none)
                continue
            width = FAN_OUT ** (at * AT_ONCE)
            levels = [F.col(f"level_{k}").alias(f"beside_{k}") for k in range(AT_ONCE)]
            parent = above.select(F.col("tree").alias("in_tree"), F.col("lo").alias("from"), *levels, F.col("proof").alias("rest"))
            inside = (F.col("tree") == F.col("in_tree")) & (F.col("lo") - F.col("lo") % (width * FAN_OUT ** AT_ONCE) == F.col("from"))
            steps = F.array_compact(F.array(*[_step(F.col(f"beside_{k}"), width * FAN_OUT ** k) for k in range(AT_ONCE)]))
            above = nodes.join(parent, inside, "left").select(
                *[nodes[c] for c in nodes.columns], F.coalesce(F.concat(steps, "rest"), none).alias("proof"))
        return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf (hex) and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(_hex(step["left"]), own, _hex(step["right"])), 256))


class Manifest:
    """Digests and proofs of the documents in ``docs`` as they are now.

    ``columns`` are hashed. Documents are grouped by ``group`` and ranked by ``doc_id``;
    groups are ranked by their UTF-8 bytes, NULL first. Rows that share an id are ranked by
    their digests. An empty table has no root. Other columns are left out.
    """

    def __init__(self, docs: DataFrame, columns: list[str], doc_id: str = "doc_id", group: str = "source"):
        self.columns, self.doc_id = columns, doc_id
        tree = F.coalesce(F.concat(F.lit("="), F.col(quoted(group)).cast("string")), F.lit(""))
        leaves = written(docs.select(F.col(quoted(doc_id)).alias("doc_id"), tree.alias("tree"), F.unhex(leaf_digest(columns)).alias("digest")), "leaves")
        self.documents = Forest(written(ranked(leaves, "tree", ["doc_id", "digest"]), "ranked-leaves"))
        tops = self.documents.tops().select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
        self.groups = Forest(written(ranked(written(tops, "group-roots"), "tree", ["group"]), "ranked-groups"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Hold ``docs`` against the manifest. Per document of either: doc_id; leaf, subroot
        and root (hex) as recorded; proof, from the leaf up; folded_root, which the document's present
        fields lead to; verified, whether that is the root. A document that was added has no
        leaf, a missing one no folded_root, and both are not verified. Rows that share an id are
        compared in the order of their digests."""
        nth = lambda by: F.row_number().over(Window.partitionBy("doc_id").orderBy(by))
        now = docs.select(F.col(quoted(self.doc_id)).alias("doc_id"), leaf_digest(self.columns).alias("now"))
        now = now.select(F.col("doc_id").alias("now_id"), "now", nth("now").alias("now_nth"))
        held = self.documents.leaves.withColumn("nth", nth("digest"))
        both = held.join(now, F.col("doc_id").eqNullSafe(F.col("now_id")) & (F.col("nth") == F.col("now_nth")), "full")
        both = both.withColumn("doc_id", F.coalesce("doc_id", "now_id")).withColumnRenamed("digest", "leaf")
        root = self.groups.tops().withColumnRenamed("digest", "root")
        groups = self.groups.proved(self.groups.leaves).join(root, "tree").select(
            F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("onward"), "root")
        out = self.documents.proved(both).join(written(groups, "group-proofs"), "tree", "left").withColumn("proof", F.concat("proof", "onward"))
        out = out.withColumn("folded_root", folded(F.col("now"), F.col("proof")))
        return out.select("doc_id", *[_hex(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], "proof", "folded_root",
                          F.coalesce(F.col("folded_root") == _hex(F.col("root")), F.lit(False)).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all sibling digests of a proof in hex, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)
