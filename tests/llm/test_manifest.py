"""The hash tree over documents against a plain version; all documents are made up."""

import hashlib

import pytest

from docstage.llm.manifest import Manifest, proof_digest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc[:3]))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][k:k + 3]) for k in range(0, len(out[-1]), 3)])
    return out


def way(tree, at):
    """(digests left, digests right) for each level above a node."""
    steps = []
    for nodes in tree[:-1]:
        low = at - at % 3
        steps.append((nodes[low:at], nodes[at + 1:low + 3]))
        at //= 3
    return steps


@pytest.fixture(scope="module")
def docs():
    sizes = {None: 1, "": 2, "a": 3, "b": 28, "é": 90, "z": 10}
    rows, k = [], 500
    for source, many in sizes.items():
        for _ in range(many):
            k = k * 7 % 1009
            rows.append((k, source, None if k % 9 == 0 else f"text\nof {k} é" * (k % 4), "l", "t"))
    return rows


def test_proofs_lead_to_the_root(spark, docs):
    table = spark.createDataFrame(docs, SCHEMA)
    changed = [(d, s, "changed" if d % 5 == 0 else t, l, x) for d, s, t, l, x in docs if d != docs[7][0]] + [(5000, "a", "added", "l", "t")]
    out = Manifest(table, FIELDS).verify(spark.createDataFrame(changed, SCHEMA)).withColumn("digest", proof_digest("proof")).collect()
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.digest, r.folded_root, r.verified) for r in out}
    now = {d[0]: leaf(d) for d in changed}
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((d for d in docs if d[1] == s), key=lambda d: d[0]) for s in sources}
    trees = {s: levels([leaf(d) for d in own[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    root = top[-1][0]
    for at_source, s in enumerate(sources):
        for at, doc in enumerate(own[s]):
            steps = way(trees[s], at) + way(top, at_source)
            folded = now.get(doc[0])
            for left, right in steps:
                folded = folded and sha(*left, folded, *right)
            assert got.pop(doc[0]) == (leaf(doc), trees[s][-1][0], root, sha(*(d for a, b in steps for d in a + b)), folded, folded == root)
    assert got == {5000: (None, None, None, None, None, False)}


def test_repeated_rows_and_null_ids(spark):
    table = spark.createDataFrame([(1, "a", "x", "l", "t")] * 5 + [(None, None, None, None, None)] * 2, SCHEMA)
    out = Manifest(table, FIELDS).verify(table).collect()
    assert len(out) == 7 and all(r.verified for r in out)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "x", "l", "t")], SCHEMA)
    row, = Manifest(one, FIELDS).verify(one).collect()
    assert row.verified and row.leaf == row.subroot == row.root == leaf((1, "a", "x")) and not row.proof
    none = one.limit(0)
    assert Manifest(none, FIELDS).verify(none).count() == 0
