"""A trie of conversations: one node per distinct beginning, whatever the number of copies.

Conversations become paths, 24 bytes a turn, and equal paths are counted once. A
container holds the paths below one node of the trie. Containers that are too large burst:
what their paths have in common becomes trie nodes, and the next turn says which new
container a path moves to. When none is too large, each container is sorted and swept
once, which gives its nodes. Sums over subtrees then climb from the containers through the
burst nodes, one round per burst. No container, node or set of copies is gathered beyond
CONTAINER_BYTES, but the path of a single conversation must fit into a task.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstage.llm.columns import written

TURN = 24  # bytes: 16 that name role and text, 8 for the length of the text
CONTAINER_BYTES = 20_000 * TURN

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
        "ends_here binary, box binary, under binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation; those only in ``conversations`` have no turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    step = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.lpad(F.hex(size), 16, "0"))
    paths = (turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", step.alias("step"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "step"))).alias("steps"))
             .select("conv_id", F.unhex(F.array_join("steps.step", "")).alias("path")))
    if conversations is None:
        return paths
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    return every.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _turns_in_common(a: bytes, b: bytes) -> int:
    most, k = min(len(a), len(b)), 0
    while k < most and a[k:k + TURN] == b[k:k + TURN]:
        k += TURN
    return k // TURN


def _stems(boxes: DataFrame) -> DataFrame:
    """Add ``stem``, what all paths of a container begin with: what its least and greatest path do."""

    def run(batches):
        for batch in batches:
            low, high = (batch.column(c).to_pylist() for c in ("low", "high"))
            stem = [a[:TURN * _turns_in_common(a, b)] for a, b in zip(low, high)]
            yield batch.drop_columns(["low", "high"]).append_column("stem", pa.array(stem, pa.binary()))

    kept = boxes.drop("low", "high").schema
    return boxes.mapInArrow(run, kept.add("stem", "binary"))


def _burst(paths: DataFrame, limit: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Containers of at most ``limit`` bytes (or one path), and for each round the containers that burst."""
    settled, rounds = [], []
    while True:
        boxes = paths.groupBy("box").agg(
            F.min("path").alias("low"), F.max("path").alias("high"), F.min(F.struct("path", "ends"))["ends"].alias("ends"),
            F.min(F.octet_length("path")).alias("shortest"), F.min("conv_id").alias("least"), F.sum("n").alias("n_convs"),
            F.sum(F.octet_length("path")).alias("bytes"), F.count(F.lit(1)).alias("many"),
            *[F.max(c).alias(c) for c in ("under", "top", "up", "last")]).filter((F.col("many") > 1) & (F.col("bytes") > limit))
        # A path that ends where the stem does is the least and the shortest one.
        large = written(_stems(boxes).withColumn("ends", F.when(F.col("shortest") == F.octet_length("stem"), F.col("ends"))), "burst-containers")
        if large.isEmpty():
            return [*settled, paths], rounds
        rounds.append(large)
        settled.append(paths.join(large.select("box"), "box", "left_anti"))
        stem = F.octet_length("stem")
        step = F.substring("path", stem + 1, F.lit(TURN))
        moved = paths.join(large.select("box", "stem", "least"), "box").filter(F.octet_length("path") > stem)
        paths = written(moved.select(
            F.unhex(F.md5(F.concat("box", "stem", step))).alias("box"), F.col("box").alias("under"),
            (F.col("top") + stem / TURN + 1).cast("long").alias("top"), F.col("least").alias("up"),
            F.conv(F.hex(F.substring(step, 17, 8)), 16, 10).cast("long").alias("last"),
            F.substring("path", stem + TURN + 1, F.octet_length("path")).alias("path"), "n", "conv_id", "ends"), "container-paths")


def _swept(rows: list[dict]) -> list[tuple]:
    """The nodes of one container, from its paths in order. The first is its top."""
    head = rows[0]
    above, size, least, many, leaf, children, ends = [-1], [head["last"]], [None], [0], [0], [0], [None]
    way, before = [0], b""
    for row in rows:
        path = row["path"]
        common = _turns_in_common(before, path)
        del way[common + 1:]
        for at in range(common * TURN, len(path), TURN):
            above.append(way[-1])
            children[way[-1]] += 1
            way.append(len(size))
            size.append(int.from_bytes(path[at + 16:at + TURN], "big"))
            least.append(None)
            many.append(0)
            leaf.append(0)
            children.append(0)
            ends.append(None)
        end = way[-1]
        least[end], many[end], ends[end] = row["conv_id"], row["n"], row["ends"]
        before = path
    saved, depth = [0] * len(size), [head["top"]] * len(size)
    for k in range(len(size) - 1, -1, -1):  # children come after their parents
        saved[k] += (many[k] - 1) * size[k]
        leaf[k] += not children[k]
        if k:
            up = above[k]
            many[up] += many[k]
            leaf[up] += leaf[k]
            saved[up] += saved[k]
            least[up] = least[k] if least[up] is None else min(least[up], least[k])
    for k in range(1, len(size)):
        depth[k] = depth[above[k]] + 1
    return [(least[k], depth[k], least[above[k]] if k else head["up"], many[k], children[k], leaf[k], saved[k], ends[k],
             None if k else head["box"], None if k else head["under"]) for k in range(len(size))]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


ARROW_NODE = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (c.split() for c in NODE.split(", "))])


def _sweep(paths: DataFrame) -> DataFrame:
    def run(batches):
        held: list[dict] = []
        out: list[tuple] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["box"] != held[0]["box"]:
                    out += _swept(held)
                    held = []
                held.append(row)
                if len(out) > 10_000:
                    yield _batch(out, ARROW_NODE)
                    out = []
        if held:
            out += _swept(held)
        if out:
            yield _batch(out, ARROW_NODE)

    return paths.repartition("box").sortWithinPartitions("box", "path").mapInArrow(run, NODE)


def _stem_nodes(boxes: DataFrame) -> DataFrame:
    """The nodes along the stems of burst containers whose subtree sums are known."""

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                stem, saved, nodes = row["stem"], row["saved"], []
                sizes = [row["last"], *(int.from_bytes(stem[k + 16:k + TURN], "big") for k in range(0, len(stem), TURN))]
                for k in range(len(sizes) - 1, -1, -1):
                    saved += (row["n_convs"] - 1) * sizes[k]
                    last = k == len(sizes) - 1
                    nodes.append((row["least"], row["top"] + k, row["least"] if k else row["up"], row["n_convs"], row["children"] if last else 1,
                                  row["leaves"], saved, row["ends"] if last else None, None if k else row["box"], None if k else row["under"]))
                out += nodes
            if out:
                yield _batch(out, ARROW_NODE)

    return boxes.mapInArrow(run, NODE)


class PrefixTrie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, then by a hash of role and text; a NULL role or text
    is as an empty one, and repeated rows are turns of their own. Turns without a conv_id are left out.
    ``conversations`` (conv_id) may name more conversations, which have no turns. Other columns are left out.

    ``nodes``: one row per distinct beginning, the empty one included: conv_id, the least conversation
    that begins so; depth in turns; parent_conv_id, the parent's conv_id (root: NULL); n_convs, conversations
    that begin so; n_children; n_leaves, childless nodes in the subtree; saved_bytes, text bytes that
    storing each node of the subtree once saves; ends_here, the key of the conversations that end here, or NULL.
    ``members``: conv_id and the key ``ends`` of every conversation.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None, container_bytes: int = CONTAINER_BYTES):
        paths = written(conversation_paths(turns, conversations), "conversation-paths")
        self.members = paths.select("conv_id", F.unhex(F.md5("path")).alias("ends"))
        alike = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
        null = F.lit(None)
        settled, rounds = _burst(written(alike.select(
            F.lit(b"").alias("box"), null.cast("binary").alias("under"), F.lit(0).cast("long").alias("top"), null.cast("long").alias("up"),
            F.lit(0).cast("long").alias("last"), "path", "n", "conv_id", F.unhex(F.md5("path")).alias("ends")), "distinct-paths"), container_bytes)
        found = [written(_sweep(reduce(DataFrame.union, settled)), "trie-nodes")]
        for large in reversed(rounds):
            tops = reduce(DataFrame.union, found).filter("under is not null")
            sums = tops.groupBy(F.col("under").alias("box")).agg(
                F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved"))
            found.append(written(_stem_nodes(large.join(sums, "box")), "stem-nodes"))
        self.nodes = reduce(DataFrame.union, found).drop("box", "under")


def id_digests(members: DataFrame) -> DataFrame:
    """(ends, digest): the lowercase hex SHA-256 of the conv_ids with one key, in ascending
    order with commas between. Ids are sorted and joined over all tasks, so that many copies
    of one conversation reach the last step as a few long strings."""

    def join_ids(batches):
        for batch in batches:
            keys, ids = batch.column("ends").to_pylist(), batch.column("conv_id").to_pylist()
            out, begin = [], 0
            for k in range(1, len(keys) + 1):
                if k == len(keys) or keys[k] != keys[begin]:
                    out.append((keys[begin], ids[begin], ",".join(map(str, ids[begin:k]))))
                    begin = k
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["ends", "first", "ids"])

    def hash_ids(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("ends").to_pylist(), batch.column("ids").to_pylist()):
                if now == key:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = now, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["ends", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["ends", "digest"])

    joined = members.select("ends", "conv_id").repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id").mapInArrow(
        join_ids, "ends binary, first long, ids string")
    return joined.repartition("ends").sortWithinPartitions("ends", "first").mapInArrow(hash_ids, "ends binary, digest string")
