"""Quality rules on how much a text repeats itself, by suffix arrays over words.

The suffixes of a text are sorted by doubling the compared length until all
differ. Neighbours in that order share the longest prefixes, so the common
prefix with its neighbours tells how long a passage starting at a word is found
elsewhere in the same text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, table_path
from docstage.llm.words import Words, mixed, slices

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def repeat_lengths(words: Words) -> np.ndarray:
    """For every word, the length of the longest passage starting there that also
    starts at another word of the same text."""
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64)
    key = mixed(words.hash + mixed(words.text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    new = np.empty(n, bool)
    new[0], new[1:] = True, key[order][1:] != key[order][:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = start
    levels, step = [rank], 1
    last = np.empty(n, bool)
    last[-1], last[:-1] = True, new[1:]
    open_ = order[~(new & last)]  # words whose passage of this length is found more than once
    end = (words.first + words.count)[words.text]
    while len(open_):
        after = open_ + step
        behind = np.where(after < end[open_], rank[np.minimum(after, n)], -1)
        pair = rank[open_] * (n + 1) + behind + 1
        by = np.argsort(pair, kind="stable")
        open_, pair = open_[by], pair[by]
        group, at = rank[open_], np.arange(len(open_))
        new = np.ones(len(open_), bool)
        new[1:] = pair[1:] != pair[:-1]
        outer = np.ones(len(open_), bool)
        outer[1:] = group[1:] != group[:-1]
        place = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(outer, at, 0))
        rank = rank.copy()
        rank[open_] = group + place
        last = np.ones(len(open_), bool)
        last[:-1] = new[1:]
        open_ = open_[~(new & last)]
        levels.append(rank)
        step *= 2
    suffix = np.empty(n, np.int64)
    suffix[rank[:n]] = np.arange(n)
    p, q = suffix[:-1], suffix[1:]
    near = np.flatnonzero(levels[0][p] == levels[0][q])
    p, q, common = p[near], q[near], np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(p + common, n), np.minimum(q + common, n)
        common += (levels[k][a] == levels[k][b]).astype(np.int64) << k
    out = np.zeros(n, np.int64)
    np.maximum.at(out, p, common)
    np.maximum.at(out, q, common)
    return out


def _covered(words: Words, lengths: np.ndarray) -> np.ndarray:
    """Words of each text within the passages that start at words with a length."""
    depth = np.zeros(len(lengths) + 1, np.int64)
    starts = np.flatnonzero(lengths)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths[starts], -1)
    return np.bincount(words.text, np.cumsum(depth[:-1]) > 0, words.texts).astype(np.int64)


def _repeated_lines(text: str | None) -> int:
    own = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(own) - len(set(own))


def text_measures(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    """MEASURES of each text (NULL: an empty one)."""
    parts = []
    for low, high, words in slices(texts):
        repeats = repeat_lengths(words)
        longest = np.zeros(words.texts, np.int64)
        np.maximum.at(longest, words.text, repeats)
        parts.append(np.stack([
            words.count, words.per_text(~words.space & ((words.data & 0xC0) != 0x80)), words.per_text(SYMBOL[words.data]),
            np.array([_repeated_lines(t) for t in texts.slice(low, high - low).to_pylist()], np.int64),
            _covered(words, np.where(repeats >= 3, 3, 0)), _covered(words, np.where(repeats >= min_repeat, repeats, 0)), longest]))
    table = np.concatenate(parts, 1) if parts else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], MEASURES)


def judge_repetition(docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5, min_repeat: int = 10,
                     max_covered_share: float = 0.4, max_longest_share: float = 0.3, text: str = "text") -> DataFrame:
    """Measure how each text repeats itself and judge it.

    Adds MEASURES, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated 3-word windows) and ``kept``: not
    failed, at most ``max_covered_share`` of the words in passages of
    ``min_repeat`` words or more that the text holds twice, and no such passage
    longer than ``max_longest_share`` of the text. Names already in use get a
    leading underscore. NULL counts as an empty text. All rows stay.
    """
    kind = "struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">"

    @F.arrow_udf(kind)
    def measure(texts: pa.Array) -> pa.Array:
        return text_measures(texts, min_repeat)

    names = free_names(docs, *MEASURES, "base_failed", "kept", "text_measures")
    m, n = names[-1], F.col(names[0])
    out = docs.withColumn(m, measure.asNondeterministic()(F.col(quoted(text)).cast("string")))
    out = out.withColumns({new: F.col(f"{m}.{old}") for new, old in zip(names, MEASURES)}).drop(m)
    failed = (n < min_words) | (F.col(names[4]) > max_repeat_share * n)
    good = (F.col(names[5]) <= max_covered_share * n) & (
        (F.col(names[6]) < min_repeat) | (F.col(names[6]) <= max_longest_share * n))
    return out.withColumn(names[-3], failed).withColumn(names[-2], ~failed & good)


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures and whether the quality rules keep it."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return judge_repetition(docs).drop("text")
