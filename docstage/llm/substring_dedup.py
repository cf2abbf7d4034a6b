"""Removal of passages that are found elsewhere, by factoring texts against an
index of all texts.

A text is parsed greedily into factors: from the first word at which a passage
of ``width`` words is also found elsewhere, a factor runs on as long as the
passage starting at the next word is found, too. As every start is looked up,
also those that lie across the end of a factor, no repeated passage is missed.

The index is kept small in two steps. Each passage has an anchor, the least
hash among its 8-word sequences, which neighbouring passages share; equal
passages have equal anchors. Only passages whose anchor occurs more than once
are indexed. Texts that are copies of each other are indexed once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, table_path, written
from docstage.llm.shingle_join import PLACE
from docstage.llm.words import BASE, INVERSE, Words, mixed, powers, slices

GRAM = 8


def passages(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word, anchor, hash, whether its anchor begins at its first word) of
    every passage of ``width`` words within one text."""
    h, n, gram = words.hash, len(words.hash), min(GRAM, width)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    anchor = np.zeros(n - gram + 1, np.uint64)
    for k in range(gram):
        anchor += h[k:k + len(anchor)] * PLACE[k]
    grams = anchor = mixed(anchor)
    have = 1
    while have < width - gram + 1:  # least of twice as many, or of as many as there are
        more = min(have, width - gram + 1 - have)
        anchor, have = np.minimum(anchor[:-more], anchor[more:]), have + more
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * powers(BASE, n), dtype=np.uint64)])
    whole = mixed((upto[width:] - upto[:-width]) * powers(INVERSE, n - width + 1))
    start = np.flatnonzero(np.arange(n - width + 1) + width <= (words.first + words.count)[words.text[:n - width + 1]])
    return start, anchor[start], whole[start], grams[start] == anchor[start]


def remove_passages(text: str | None, starts: list[int] | None, all_of_it: bool, width: int) -> tuple[str, int, int]:
    """(what stays, words before, words removed), given the words at which repeated passages start."""
    words = (text or "").encode().split()
    n, kept = len(words), words
    if n >= width and (all_of_it or starts):
        kept, at = [], 0
        if not all_of_it:
            for start in sorted(starts):
                if start > at:
                    kept.extend(words[at:start])
                at = max(at, start + width)
            kept.extend(words[at:])
    return b" ".join(kept).decode(), n, n - len(kept)


def drop_repeated_passages(docs: DataFrame, width: int = 35, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Remove every word within ``width`` consecutive words of one document that
    are also found, word for word, at any other place of any document.

    Returns the columns of ``docs``, the text being its remaining words (runs of
    characters other than ASCII white space) joined by one space, with ``n_words``
    and ``n_removed`` (names in use get a leading underscore). All copies lose the
    passage. NULL gives an empty text. Repeated rows are copies, whatever their ids.
    """
    rows = docs.select(F.xxhash64(F.col(quoted(text))).alias("key"), F.col(quoted(text)).cast("string").alias("text"),
                       F.col(quoted(doc_id)).alias("id")).filter("text is not null")
    copies = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")), "text-copies")

    def anchors(batches):
        for batch in batches:
            for low, high, words in slices(batch.column(1)):
                start, anchor, _, leaves = passages(words, width)
                new = np.ones(len(start), bool)
                # Count places of the anchor: past the word where it begins, an equal anchor is another one.
                new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1) | leaves[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(words.text[start[new]])), pa.array(anchor[new].view(np.int64))],
                    ["key", "anchor"])

    found = written(rows.select("key", "text").mapInArrow(anchors, "key long, anchor long")
                    .groupBy("key", "anchor").agg(F.count(F.lit(1)).alias("n")), "anchors")
    # A copied text repeats its own anchors, so its count is held against the number of copies.
    twice = found.join(copies, "key").groupBy("anchor").agg(
        F.min("key").alias("lo"), F.max("key").alias("hi"), F.max(F.col("n") > F.col("copies")).alias("own")).filter("lo != hi or own")
    wanted = written(found.join(written(twice.select("anchor"), "repeated-anchors"), "anchor").groupBy("key").agg(
        F.collect_list("anchor").alias("anchors")).join(copies, "key").withColumnRenamed("key", "of"), "wanted-anchors")

    def lookups(batches):
        for batch in batches:
            for low, high, words in slices(batch.column(1)):
                start, anchor, whole, _ = passages(words, width)
                lists = batch.column(2).slice(low, high - low)
                owner = np.repeat(np.arange(high - low), lists.value_lengths().to_numpy()).astype(np.uint64)
                own = mixed(lists.flatten().to_numpy().view(np.uint64) + owner * BASE)
                ok = np.isin(mixed(anchor + words.text[start].astype(np.uint64) * BASE), own)
                start, whole = start[ok], whole[ok]
                key = batch.column(0).slice(low, high - low).to_numpy()[words.text[start]]
                place = start - words.first[words.text[start]]
                # Passages met twice here are known to be repeated. One of them goes to the index for the
                # others; the rest is spread over all tasks, so that a very common passage fills none.
                _, first, back, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                known = times[back] > 1
                spread = known.copy()
                spread[first] = False
                whole[spread] = mixed(key[spread].view(np.uint64) + place[spread].astype(np.uint64) * BASE)
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array(key), pa.array(place.astype(np.int32)),
                                                  pa.array(known)], ["passage", "key", "start", "known"])

    def repeated(batches):
        held = None  # the last row, whose passage may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            passage = batch.column(0).to_numpy()
            same = passage[1:] == passage[:-1]
            ok = batch.column(3).to_numpy(zero_copy_only=False) | np.append(same, False) | np.insert(same, 0, False)
            held = batch.slice(batch.num_rows - 1)
            if ok[-1]:
                held = held.set_column(3, "known", pa.array([True]))
            ok[-1] = False
            yield batch.select(["key", "start"]).filter(pa.array(ok))
        if held is not None:
            yield held.select(["key", "start"]).filter(held.column(3))

    index = (rows.join(wanted, (F.col("key") == F.col("of")) & F.col("id").eqNullSafe(F.col("first_id")))
             .select("key", "text", "anchors").mapInArrow(lookups, "passage long, key long, start int, known boolean"))
    starts = (index.repartition("passage").sortWithinPartitions("passage").mapInArrow(repeated, "key long, start int")
              .groupBy("key").agg(F.collect_set("start").alias("starts")))
    key, of, known, all_of_it, result, n_words, n_removed = free_names(
        docs, "text_key", "text_of", "passage_starts", "copied", "text_result", "n_words", "n_removed")
    verdicts = written(copies.filter("copies > 1").select("key", F.lit(True).alias("copied")).join(starts, "key", "full")
                       .select("key", "starts", F.coalesce("copied", F.lit(False))).toDF(of, known, all_of_it), "passages")

    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def remove(texts: pa.Array, starts: pa.Array, copied: pa.Array) -> pa.Array:
        out = [remove_passages(*row, width) for row in zip(texts.to_pylist(), starts.to_pylist(), copied.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(
            (pa.string(), pa.int64(), pa.int64()))], ["text", "n_words", "n_removed"])

    joined = docs.withColumn(key, F.xxhash64(F.col(quoted(text)))).join(verdicts, F.col(key) == F.col(of), "left").withColumn(
        result, remove.asNondeterministic()(F.col(quoted(text)).cast("string"), known, all_of_it))
    return joined.select(*[F.col(f"{result}.text").alias(c) if c == text else F.col(quoted(c)) for c in docs.columns],
                         F.col(f"{result}.n_words").alias(n_words), F.col(f"{result}.n_removed").alias(n_removed))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed and the SHA-256 of what stays."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
