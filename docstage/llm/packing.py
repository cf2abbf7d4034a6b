"""Packing tokenized documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so their counts describe
the whole problem in a table of fixed size. It is solved on the counts, however
many documents there are: pieces above a third of a sequence meet at most in
pairs, matched greedily from the longest down; shorter ones go into the
tightest gap left. Each piece then finds its place by its rank among those of
its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstage.llm.columns import quoted, table_path, written

CACHED_WORDS = 600_000
# White space that doesn't end or begin at a single space is tokenized as one run.
INSEPARABLE = re.compile(r"\s(?: \s| $)")


# How byte-level BPE files of this kind split a text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordwiseTokenizer:
    """Token ids of whole texts from a byte-level BPE file (tokenizers' JSON) whose
    words begin with their space and whose ids follow the order of merges. A text
    is cut at single spaces, and each distinct word is encoded once, by the faster
    tiktoken. Texts in which that could change ids are encoded whole by tokenizers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        # The file writes bytes as characters: printable ones as themselves, the others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in self.model.get_vocab(with_added_tokens=False).items()
                 if t not in self.special}
        self.encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if INSEPARABLE.search(text) or any(s in text for s in self.special):
            return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            for w in new:
                self.known[w] = array("I", self.encode(" " + w)).tobytes()
        return array("I", self.encode(first)).tobytes() + b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer per Python process, so that its words are known to later tasks, too."""
    return WordwiseTokenizer(path)


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts`` pieces by length. Returns (lengths in one sequence, number
    of such sequences)."""
    left = Counter({n: c for n, c in counts.items() if c})
    gaps: dict[int, list] = defaultdict(list)  # free room: [lengths, how many sequences]
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= min(n, capacity - n) and left[m] > (m == n)), 0)
            many = left[n] if not mate else left[n] // 2 if mate == n else min(left[n], left[mate])
            left[n] -= many
            if mate:
                left[mate] -= many
            gaps[capacity - n - mate].append([(n, mate) if mate else (n,), many])
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            room = next((g for g in range(n, capacity) if gaps.get(g)), capacity)
            fit = room // n
            inside, many = gaps[room].pop() if room < capacity else [(), -(-left[n] // fit)]
            full = min(many, left[n] // fit)
            rest = left[n] - full * fit if full < many else 0  # too few to fill one more
            if full:
                gaps[room - fit * n].append([inside + (n,) * fit, full])
            if rest:
                gaps[room - rest * n].append([inside + (n,) * rest, 1])
            unused = many - full - bool(rest)
            if unused:
                gaps[room].append([inside, unused])
            left[n] -= full * fit + rest
    return [(tuple(inside), many) for rows in gaps.values() for inside, many in rows]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length, which ranks go to which sequences and where in them."""
    rows, taken, sequence = [], Counter(), 0
    for lengths, many in patterns:
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += many
            offset += n
        sequence += many
    rows.sort()
    return {k: np.array([r[i] for r in rows], np.int64) for i, k in enumerate(("length", "rank", "sequence", "offset"))}


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str, doc_id: str,
                     with_ids: bool) -> DataFrame:
    """One row per piece, with its task and its rank among the task's pieces of that length."""
    source = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        model, seen, task = shared_tokenizer(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows, out, ids = [], [], []
                for i, t in enumerate(part.column(1).to_pylist()):
                    tokens = model.ids(t or "") + end
                    n = len(tokens) // 4
                    start = 0
                    for piece in range(-(-n // capacity)):
                        stop = start + (n % capacity or capacity) if piece == 0 else start + capacity
                        own = tokens[4 * start:4 * stop]
                        rows.append(i)
                        out.append((piece, start, stop - start, zlib.crc32(own), task, seen[stop - start]))
                        seen[stop - start] += 1
                        if with_ids:
                            ids.append(np.frombuffer(own, "<u4").astype(np.int32))
                        start = stop
                table = np.array(out, np.int64).reshape(-1, 6)
                cols = [part.column(0).take(pa.array(rows, pa.int64()))] + [
                    pa.array(table[:, k].astype(np.int32) if k in (0, 4) else table[:, k]) for k in range(6)]
                if with_ids:
                    cols.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(cols, ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
                                                 + ["ids"] * with_ids)

    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"
                             + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                   text: str = "text", doc_id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Each document's ids end with ``end_id``; NULL is an empty text, which is that
    id alone. Documents longer than a sequence are cut into full pieces, of which
    the first may be shorter; no other document is cut. Returns per piece: doc_id,
    piece (from 0), start (the document's tokens before it), length, ids_crc32,
    sequence_id, offset (its place there) and, on request, the ids. Repeated rows
    and NULL ids are packed like any other; other columns are left out. An empty
    table gives no rows. ``tokenizer`` defaults to byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(tokenized_pieces(docs, path, capacity, end_id, text, doc_id, with_ids), "pieces")
    counts = written(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    slots = _slots(fill_sequences(by_length, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before")).drop("task", "before")
    out = ranked.withColumnRenamed("nth", "sequence_id").withColumn("offset", F.lit(0).cast("long")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "sequence_id", "offset")
    names, width = out.columns, int(max(by_length.values(), default=0)) + 1

    def place(batches):
        first = slots["length"] * width + slots["rank"]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("sequence_id").to_numpy()
            k = np.searchsorted(first, length * width + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(slots["sequence"][k] + rank - slots["rank"][k]),
                                              pa.array(slots["offset"][k])], names=names)

    return out.mapInArrow(place, out.schema)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))
