"""Exact join of documents whose sets of word shingles have a high Jaccard similarity.

Two similar sets differ in few shingles. Shingles are dealt by hash into more
segments than that, so at least one segment is equal in both sets and its
content serves as a signature. How many segments there are depends on a band of
set sizes. Signatures are allotted by cost: first whole segments with two or
more shingles; sets with too few of those to be sure of a match also get longer
segments with all their one-deletion neighbours, and the rare rest its
least shingles. Pairs of documents with a signature in common are compared
exactly. Sets are compared first with one member of each signature's group;
afterwards only those that are still in different classes meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, same_row, table_path, written
from docstage.llm.words import Words, mixed, slices
from docstage.operators.components import components_of_links

SKETCH = 256
CHUNK = 2000
FEW = 16
PLACE = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class ShingleSets:
    """The distinct shingles of each text, in hash order: ``text``, ``value``, and
    per text ``size``, ``first`` and ``set`` (a hash of the whole set)."""

    def __init__(self, words: Words, width: int):
        h, n = words.hash, len(words.hash)
        short = (words.count > 0) & (words.count < width)
        whole = (words.first + words.count)[words.text] - np.arange(n) >= width
        begin = np.flatnonzero(whole)
        value = np.zeros(len(begin), np.uint64)
        for k in range(width):
            value += h[begin + k] * PLACE[k]
        text = words.text[begin]
        if short.any():
            rows = np.flatnonzero(short)
            sums = np.zeros(len(rows), np.uint64)
            for k in range(width - 1):
                has = words.count[rows] > k
                sums[has] += h[words.first[rows[has]] + k] * PLACE[k]
            value = np.concatenate([value, sums + words.count[rows].astype(np.uint64)])
            text = np.concatenate([text, rows])
        value = mixed(value)
        by = np.argsort(value)
        by = by[np.argsort(text[by].astype(np.uint16 if words.texts < 65536 else np.int64), kind="stable")]
        text, value = text[by], value[by]
        new = np.ones(len(by), bool)
        new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
        self.text, self.value = text[new], value[new]
        self.size = np.bincount(self.text, minlength=words.texts)
        self.first = np.cumsum(self.size) - self.size
        total = np.zeros(words.texts, np.uint64)
        np.add.at(total, self.text, mixed(self.value + np.uint64(1)))
        self.set = mixed(total + self.size.astype(np.uint64)).view(np.int64)

    def sketches(self) -> list[bytes]:
        """How many shingles fall into each of SKETCH hash ranges (255 at most).
        Two sets differ in at least as many shingles as their counts do."""
        cell = self.text * SKETCH + (self.value >> np.uint64(20)).astype(np.int64) % SKETCH
        counts = np.minimum(np.bincount(cell, minlength=len(self.size) * SKETCH), 255).astype(np.uint8).tobytes()
        return [counts[k:k + SKETCH] for k in range(0, len(counts), SKETCH)]


def _segments(sets: ShingleSets, chosen: np.ndarray, level: np.ndarray, segments: np.ndarray, salt: int):
    """Deal the shingles of chosen texts into segments. Returns the tokens used, the
    segment each is in, and per segment its text, size and content hash."""
    used = np.flatnonzero(chosen[sets.text])
    text, value = sets.text[used], sets.value[used]
    at = ((value >> np.uint64(32)) * segments[text].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(used), bool)
    new[1:] = (text[1:] != text[:-1]) | (at[1:] != at[:-1])
    starts = np.flatnonzero(new)
    inside = np.cumsum(new) - 1
    size = np.diff(np.append(starts, len(used)))
    total = np.add.reduceat(mixed(value + np.uint64(1)), starts) if len(used) else np.zeros(0, np.uint64)
    text = text[starts]
    total += mixed(at[starts] + (level[text].astype(np.uint64) << np.uint64(40)) + np.uint64(salt << 50))
    return used, inside, text, size, total


def signatures(sets: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature): any two different sets similar by ``percent`` or more have one in common."""
    size = sets.size
    differ = size * (100 - percent) // percent  # shingles that may differ from a similar set
    own = np.frexp(np.maximum(size, 1).astype(float))[1]  # sizes below 2 ** own
    texts, found = [], []
    for up in (0, 1):  # sets just under a band's lower end also meet the next band
        level = own + up
        there = (differ > 0) & ((up == 0) | (size * 100 >= percent * (1 << own)))
        top = 1 << level
        slack = top * (100 - percent) / percent
        # Whole segments; those with one shingle don't count.
        plain = there & (top > 32)
        _, _, text, n, total = _segments(sets, plain, level, np.ceil(1.3 * slack).astype(np.int64), 1)
        good = n > 1
        texts.append(text[good])
        found.append(total[good])
        sure = np.bincount(text[good], minlength=len(size)) > differ
        # Longer segments, of which one differs in at most one shingle, with all one-deletion neighbours.
        rest = there & ~(plain & sure)
        used, inside, text, n, total = _segments(sets, rest, level, np.ceil(0.55 * slack).astype(np.int64), 2)
        texts.append(text)
        found.append(total)
        drop = n[inside] > 1
        texts.append(sets.text[used[drop]])
        found.append(total[inside[drop]] - mixed(sets.value[used[drop]] + np.uint64(1)))
        sure = np.bincount(text[n > 1], minlength=len(size)) > differ // 2
        # One of the least shingles.
        rest &= ~sure
        prefix = size - -(-size * percent // 100) + 1
        early = rest[sets.text] & (np.arange(len(sets.text)) - sets.first[sets.text] < prefix[sets.text])
        texts.append(sets.text[early])
        found.append(sets.value[early] + np.uint64(3))
    return np.concatenate(texts), mixed(np.concatenate(found))


def _map_sets(docs: DataFrame, text: str, keep: str, width: int, schema: str, rows):
    """Apply ``rows`` to the shingle sets of a few megabytes of texts at a time."""

    def run(batches):
        for batch in batches:
            for low, high, words in slices(batch.column(1), lower=True):
                yield rows(batch.column(0).slice(low, high - low), ShingleSets(words, width))

    return docs.select(F.col(quoted(keep)).alias("k"), F.col(quoted(text)).cast("string").alias("t")).mapInArrow(run, schema)


def _shared(entries: DataFrame) -> DataFrame:
    """Signatures found in more than one set: (sig, hub, set), hub being the least of them."""

    def scan(batches):
        last_sig, last_set, hub = None, None, None
        for batch in batches:
            sig, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(sig):
                continue
            new = np.ones(len(sig), bool)
            new[1:] = sig[1:] != sig[:-1]
            first = np.maximum.accumulate(np.where(new, np.arange(len(sig)), 0))
            hubs = own[first]
            if sig[0] == last_sig:
                hubs[first == 0] = hub
            other = own != hubs
            other[1:] &= new[1:] | (own[1:] != own[:-1])
            other[0] &= not (sig[0] == last_sig and own[0] == last_set)
            last_sig, last_set, hub = sig[-1], own[-1], hubs[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (sig, hubs, own)], ["sig", "hub", "set"])

    return entries.repartition("sig").sortWithinPartitions("sig", "set").mapInArrow(scan, "sig long, hub long, set long")


def _may_be_similar(size_a, size_b, sketch_a, sketch_b, percent: int) -> np.ndarray:
    """Whether counts by hash range leave room for a similarity of ``percent``."""
    differ = np.abs(sketch_a.astype(np.int16) - sketch_b).sum(1, dtype=np.int64)
    # differ = union - shared and size_a + size_b = union + shared.
    both = size_a + size_b
    return 100 * (both - differ) >= percent * (both + differ)


def _sketch_rows(column: pa.Array) -> np.ndarray:
    flat = column.cast(pa.large_binary())
    start = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset] if len(flat) else 0
    return np.frombuffer(flat.buffers()[2] or b"", np.uint8)[start:start + len(flat) * SKETCH].reshape(-1, SKETCH)


def _near_enough(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets whose sketches don't rule them out."""

    def check(batches):
        for batch in batches:
            ok = _may_be_similar(batch.column("na").to_numpy(), batch.column("nb").to_numpy(),
                                 _sketch_rows(batch.column("sa")), _sketch_rows(batch.column("sb")), percent)
            yield batch.select(["a", "b"]).filter(pa.array(ok))

    side = lambda s: profiles.select(F.col("set").alias(s), F.col("size").alias("n" + s), F.col("sketch").alias("s" + s))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "na", "nb", "sa", "sb").mapInArrow(
        check, "a long, b long")


def _met_before(lists: pa.Array, a: np.ndarray, b: np.ndarray, sig: np.ndarray) -> np.ndarray:
    """Whether lists a[k] and b[k] share a value below sig[k], under which the pair is compared anyway."""
    x, y = lists.take(pa.array(a)), lists.take(pa.array(b))
    value = np.concatenate([x.flatten().to_numpy(), y.flatten().to_numpy()])
    pair = np.concatenate([np.repeat(np.arange(len(a)), v.value_lengths().to_numpy()) for v in (x, y)])
    below = value < sig[pair]
    value, pair = value[below], pair[below]
    by = np.lexsort((value, pair))
    value, pair = value[by], pair[by]
    met = np.zeros(len(a), bool)
    met[pair[1:][(value[1:] == value[:-1]) & (pair[1:] == pair[:-1])]] = True
    return met


def _rest_pairs(shared: DataFrame, classes: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a signature, are in different classes and were not
    compared as members with their hub. Large groups are cut into chunks of
    about CHUNK sets, and each pair of chunks is a group of its own. The FEW least
    signatures of a set go with it, to tell most pairs that were met under another one."""
    found = shared.join(classes, F.col("set") == F.col("node"), "left").select(
        "sig", "set", F.coalesce("component", "set").alias("class"))
    groups = found.groupBy("sig").agg(F.min("class").alias("lo"), F.max("class").alias("hi"), F.count(F.lit(1)).alias("n"))
    open_ = groups.filter("lo != hi").select("sig", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    own = found.join(open_, "sig").groupBy("set", "class").agg(F.sort_array(F.collect_list(F.struct("sig", "chunks"))).alias("all"))
    own = own.withColumn("sigs", F.slice("all.sig", 1, FEW))
    rows = (own.join(profiles, "set").select("*", F.explode("all").alias("one")).select("*", "one.sig", "one.chunks")
            .withColumn("mine", F.pmod(F.xxhash64("set"), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("group", F.xxhash64("sig", F.least("mine", "other"), F.greatest("mine", "other")))
            .withColumn("cross", F.col("mine") != F.col("other"))
            .select("group", "set", "class", "mine", "cross", "size", "sig", "sketch", "sigs"))

    def compare(batch: pa.RecordBatch):
        group, own, klass, mine, cross, size, sig = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(7))
        sketch, sigs = _sketch_rows(batch.column(7)), batch.column(8)
        ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
        end = ends[np.searchsorted(ends, np.arange(len(group)), "right")]
        at, step = np.arange(len(group)), 1
        while len(at := at[at + step < end[at]]):
            for low in range(0, len(at), 20_000):
                a = at[low:low + 20_000]
                a = a[(klass[a] != klass[a + step]) & (~cross[a] | (mine[a] != mine[a + step]))]
                a = a[_may_be_similar(size[a], size[a + step], sketch[a], sketch[a + step], percent)]
                a = a[~_met_before(sigs, a, a + step, sig[a])] if len(a) else a
                if len(a):
                    x, y = own[a], own[a + step]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])
            step += 1

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column(0).to_numpy()
            cut = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if cut:
                yield from compare(_joined([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compare(_joined(held))

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long").distinct()


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _links(pairs: DataFrame, docs: DataFrame, reps: DataFrame, text: str, doc_id: str, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by their full sets."""
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct().join(reps, "set").select("rep").distinct()

    def sets(ids, found: ShingleSets):
        data = found.value.tobytes()
        values = [data[8 * a:8 * (a + n)] for a, n in zip(found.first.tolist(), found.size.tolist())]
        return pa.RecordBatch.from_arrays([pa.array(found.set), pa.array(values, pa.binary())], ["set", "shingles"])

    full = _map_sets(docs.join(wanted, docs[quoted(doc_id)].eqNullSafe(wanted["rep"]), "left_semi"), text, doc_id, width,
                     "set long, shingles binary", sets)
    side = lambda s: full.select(F.col("set").alias(s), F.col("shingles").alias("s" + s))

    def verify(batches):
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb").mapInArrow(verify, "a long, b long")


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                           doc_id: str = "doc_id") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, A-Z in lower case;
    a set holds the distinct shingles of ``width`` words, or one shorter sequence if
    the text has fewer words. Returns per row doc_id, n_shingles and component_id:
    the least doc_id that links reach, itself included. Texts without words, or
    NULL, have an empty set and no links. Rows that share an id are texts of their
    own; a NULL id is passed over as a class's least id if there is another.
    Shingles are told apart by 64-bit hashes. Other columns are left out.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()

    def profile(ids, found: ShingleSets):
        return pa.RecordBatch.from_arrays([ids, pa.array(found.size), pa.array(found.set), pa.array(found.sketches(), pa.binary())],
                                          ["doc_id", "size", "set", "sketch"])

    def entries(ids, found: ShingleSets):
        text_at, sig = signatures(found, percent)
        return pa.RecordBatch.from_arrays([pa.array(sig.view(np.int64)), pa.array(found.set[text_at])], ["sig", "set"])

    rows = written(_map_sets(docs, text, doc_id, width, f"doc_id {kind}, size long, set long, sketch binary", profile), "shingle-sets")
    some = rows.filter("size > 0")
    reps = some.groupBy("set").agg(F.min("doc_id").alias("rep"))
    shared = written(_shared(_map_sets(docs, text, doc_id, width, "sig long, set long", entries)), "shared-signatures")
    involved = shared.select("set").union(shared.select("hub")).distinct()
    profiles = written(some.join(involved, "set", "left_semi").groupBy("set").agg(
        F.first("size").alias("size"), F.first("sketch").alias("sketch")), "set-profiles")
    links = None
    classes = spark.createDataFrame([], "node long, component long")
    for step in ("members with their hub", "the rest"):
        if links is None:
            pairs = _near_enough(shared.select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct(), profiles, percent)
        else:
            pairs = _rest_pairs(shared, classes, profiles, percent)
        pairs = written(pairs, "candidate-pairs")
        found = written(_links(pairs, docs, reps, text, doc_id, width, percent), "similar-pairs")
        links = found if links is None else links.union(found)
        classes = components_of_links(links)
    named = written(reps.join(classes, F.col("set") == F.col("node"), "left").select(
        "set", "rep", F.coalesce("component", "set").alias("class")), "set-classes")
    least = named.groupBy("class").agg(F.min("rep").alias("component_id"))
    labels = named.join(least, "class").select(F.col("set").alias("of"), "component_id")
    return rows.join(labels, (F.col("set") == F.col("of")) & (F.col("size") > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_class(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with the document of least id of each near-duplicate class. Rows that
    repeat that id stay too; rows with a NULL id stay if no other id is in their class."""
    keep, = free_names(docs, "kept_id")
    best = near_duplicate_classes(docs, text=text, doc_id=doc_id, **options).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(keep)).distinct()
    return docs.join(best, same_row(docs, doc_id, best, keep), "left_semi")


def shingle_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and its near-duplicate class."""
    return near_duplicate_classes(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
