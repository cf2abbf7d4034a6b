"""Toxicity of texts by a support vector machine over a subsequence kernel.

Two words are alike when they share many three-letter subsequences, each weighted
by how far apart its letters stand. Characters put between the letters of an
insult widen its gaps but keep its subsequences; the new ones they add count for
half of what they would in a plain cosine. Letters written apart are read as one word. A sentence is compared with landmark words (the Nyström
method): its kernel value with a landmark is that of its most similar word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, table_path, written

LONGEST = 24  # letters of a word that are compared at a time
STEP = 12
SPAN = 5
DECAY = 0.8
FLOOR = 0.55
CACHED_WORDS = 300_000
GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN) if a + b <= SPAN]
SENTENCE = re.compile(r"[.!?\n]+\s+|\n")
APART = re.compile(r"(?<!\S)(?:\w[ .*_-]){2,}\w(?!\w)")
LETTER = np.zeros(0x250, np.int64)
LETTER[97:123] = range(1, 27)
LETTER[0xDF:0x250] = 27 + np.arange(0xDF, 0x250) % 5


def words_of(text: str) -> list[str]:
    """Lower-case words; letters written apart are put together."""
    return APART.sub(lambda m: re.sub(r"[ .*_-]", "", m.group()), text.lower()).split()


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Overlapping parts of at most LONGEST letters, and the word each is of."""
    words = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words]
    parts = [(w[k:k + LONGEST], i) for i, w in enumerate(words) for k in range(0, max(1, len(w) - STEP), STEP)]
    return [p for p, _ in parts], np.array([i for _, i in parts], np.int64)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the three-letter subsequences of each word (0: none) and their weights."""
    chars = np.zeros((len(words), LONGEST + SPAN), np.int64)
    flat = np.frombuffer("".join(w[:LONGEST].ljust(LONGEST, "\0") for w in words).encode("utf-32-le", "replace"), np.uint32)
    chars[:, :LONGEST] = LETTER[np.minimum(flat, len(LETTER) - 1)].reshape(-1, LONGEST) * (flat < len(LETTER)).reshape(-1, LONGEST)
    width = min(LONGEST, max(map(len, words), default=0))
    first = chars[:, :width]
    codes, weights = [], []
    for a, b in GAPS:
        x, y = chars[:, a:a + width], chars[:, a + b:a + b + width]
        codes.append(np.where((first > 0) & (x > 0) & (y > 0), (first * 32 + x) * 32 + y, 0))
        weights.append(np.full(width, DECAY ** (a + b - 2)))
    return np.concatenate(codes, 1), np.concatenate(weights)


@dataclass
class Landmarks:
    """Words that others are compared with, as vectors over subsequences."""

    words: list[str]

    def __post_init__(self):
        codes, weights = subsequences(self.words)
        self.table = np.zeros((32 ** 3, len(self.words)))
        for k, row in enumerate(codes):
            np.add.at(self.table[:, k], row, weights)
        self.table[0] = 0
        self.norm = np.maximum(np.linalg.norm(self.table, axis=0), 1e-12)
        self.table /= self.norm**1.5
        self.most = self.table.max(1)
        self.near: dict[str, np.ndarray] = {}
        self.far: set[str] = set()

    def __getstate__(self):
        return self.words

    def __setstate__(self, words):
        self.words = words
        self.__post_init__()

    def unit_vectors(self) -> np.ndarray:
        return self.table / np.maximum(np.linalg.norm(self.table, axis=0), 1e-12)

    def kernel(self, words: list[str]) -> np.ndarray:
        """Similarity (0 to 1) of each word to each landmark; those below FLOOR count as 0.

        It lies halfway between the cosine and the share of the landmark's own subsequences
        that the word has, so letters put into a word cost little. Words with less in them
        than the landmark get that share.
        """
        parts, owner = _parts(words)
        out = np.zeros((len(words), len(self.words)))
        by = np.argsort([len(p) for p in parts], kind="stable")  # parts of like length waste no columns
        for low in range(0, len(by), 4000):
            own = by[low:low + 4000]
            codes, weights = subsequences([parts[k] for k in own])
            norm = np.sqrt((codes > 0) @ weights**2)
            # Others can't reach FLOOR.
            close = np.flatnonzero(self.most[codes] @ weights >= FLOOR * np.sqrt(np.maximum(norm, self.norm.min())))
            value = np.zeros((len(close), len(self.words)))
            for k, weight in enumerate(weights):
                value += weight * self.table[codes[close, k]]
            value = np.minimum(value / np.sqrt(np.maximum(norm[close, None], self.norm)), 1)
            np.maximum.at(out, owner[own[close]], np.where(value >= FLOOR, value, 0))
        return out

    def sentences(self, texts: list[str | None]) -> list[np.ndarray]:
        """Per text, the kernel values of each sentence that has a word like a
        landmark, or one row of zeros."""
        texts = [t or "" for t in texts]
        found = [set(words_of(t)) for t in texts]
        if len(self.far) + len(self.near) > CACHED_WORDS:
            self.far.clear()
            self.near.clear()
        new = list(set().union(*found).difference(self.far, self.near))
        for low in range(0, len(new), 20_000):
            values = self.kernel(new[low:low + 20_000])
            near = values.any(1)
            self.near.update((new[low + k], values[k]) for k in np.flatnonzero(near))
            self.far.update(new[low + k] for k in np.flatnonzero(~near))
        out = []
        for text, own in zip(texts, found):
            rows = []
            if not own.isdisjoint(self.near):
                for sentence in SENTENCE.split(text):
                    near = [self.near[w] for w in set(words_of(sentence)) if w in self.near]
                    if near:
                        rows.append(np.max(near, 0))
            out.append(np.array(rows or [np.zeros(len(self.words))]))
        return out


@dataclass
class ToxicityModel:
    """``weights`` of the kernel values with the landmarks; ``scale`` and ``shift`` turn
    the margin into a probability."""

    landmarks: Landmarks | None
    weights: np.ndarray
    bias: float
    scale: float
    shift: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the probability that its worst sentence is toxic."""
        if self.landmarks is None:
            return np.full(len(texts), self.shift)
        worst = [(rows @ self.weights).max() for low in range(0, len(texts), 256)
                 for rows in self.landmarks.sentences(texts[low:low + 256])]
        margin = np.array(worst, float) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.scale * margin + self.shift, -35, 35)))


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    z = np.hstack([x, np.ones((len(x), 1))])
    sign, weight = np.where(y > 0, 1.0, -1.0), np.where(y > 0, len(y) / max(1, 2 * y.sum()), len(y) / max(1, 2 * (len(y) - y.sum())))
    w, ridge = np.zeros(z.shape[1]), np.eye(z.shape[1]) / cost
    ridge[-1, -1] = 1e-6
    loss = lambda v: v @ ridge @ v + (weight * np.maximum(0, 1 - sign * (z @ v)) ** 2).sum()
    for _ in range(50):
        active = sign * (z @ w) < 1
        a = z[active] * weight[active, None]
        step = np.linalg.solve(ridge + a.T @ z[active], a.T @ sign[active]) - w
        size = 1.0
        while size > 1e-4 and loss(w + size * step) > loss(w):
            size /= 2
        w = w + size * step
        if np.abs(size * step).max() < 1e-7:
            break
    return w[:-1], float(w[-1])


def fit_probability(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve over margins."""
    z, w = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -35, 35)))
        h = (z * (p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2)
        step = np.linalg.solve(h, z.T @ (y - p) - 1e-3 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def train(labelled: DataFrame, landmarks: int = 96, max_examples: int = 12_000, text: str = "text",
          label: str = "toxic", doc_id: str = "doc_id") -> ToxicityModel:
    """Learn from texts labelled 0 or 1; rows with another label, or none, are left out.

    At most ``max_examples`` texts are used, those whose ids have the least
    hashes. Landmarks are words that toxic texts hold more often than others,
    each unlike those before it. Of each text, the sentence most like the landmarks is the
    example. Without both labels, every text gets the share of toxic ones (0 without any).
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).cast("string").alias("text"),
                           F.col(quoted(label)).cast("double").alias("y")).filter("y in (0, 1)")
    place = F.shiftrightunsigned(F.xxhash64("id"), 40)
    counts = rows.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    share = min(1.0, max_examples / max(1, counts.agg(F.sum("n")).first()[0] or 1))
    sample = written(rows.filter(place < int(share * 2**24)), "toxicity-examples")

    def distinct_words(batches):
        for batch in batches:
            lists = [list(set(words_of(t or ""))) for t in batch.column(0).to_pylist()]
            flat = [w.strip(".,;:!?\"'()") for own in lists for w in own]
            yield pa.RecordBatch.from_arrays([pa.array(flat, pa.string()), pa.array(np.repeat(
                batch.column(1).to_numpy(), [len(x) for x in lists]))], ["word", "y"])

    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    if not 0 < toxic < total:
        return ToxicityModel(None, np.zeros(0), 0.0, 0.0, toxic / total if total else 0.0)
    held = sample.select("text", "y").mapInArrow(distinct_words, "word string, y double").groupBy("word").agg(
        F.sum("y").alias("bad"), F.count(F.lit(1)).alias("n"))
    odds = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("n") - F.col("bad") + 0.5) / (total - toxic))
    telling = [r["word"] for r in held.filter(F.length("word").between(4, LONGEST) & (F.col("bad") > 2) & (odds > 3)).orderBy(
        (odds * F.col("bad")).desc(), "word").limit(20 * landmarks).collect()]
    chosen: list[str] = []
    if telling:
        likeness = Landmarks(telling).unit_vectors()
        likeness = likeness.T @ likeness
        free = np.ones(len(telling), bool)
        while free.any() and len(chosen) < landmarks:
            k = int(np.argmax(free))
            chosen.append(telling[k])
            free &= likeness[k] < 0.7
            free[k] = False
    if not chosen:
        return ToxicityModel(None, np.zeros(0), 0.0, 0.0, toxic / total)
    marks = Landmarks(chosen)

    def examples(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            best = [rows[rows.sum(1).argmax()] for low in range(0, len(texts), 256)
                    for rows in marks.sentences(texts[low:low + 256])]
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    got = sample.select("text", "y").mapInArrow(examples, "x array<double>, y double").collect()  # at most about max_examples rows
    x, y = np.array([r["x"] for r in got]), np.array([r["y"] for r in got])
    # Nyström: coordinates in which inner products equal the kernel on the landmarks.
    among = marks.kernel(chosen)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    weights, bias = fit_machine(x @ root, y)
    weights = root @ weights
    return ToxicityModel(marks, weights, bias, *fit_probability(x @ weights + bias, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if it is at least ``threshold``) for each
    whole text; NULL counts as empty. Names already in use get a leading underscore."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    name, predicted = free_names(docs, "score", "predicted")
    return docs.withColumn(name, score.asNondeterministic()(F.col(quoted(text)).cast("string"))).withColumn(
        predicted, (F.col(name) >= threshold).cast("int"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic").filter("toxic is not null")
    model = train(docs.join(labels.filter(~held_out), "doc_id"))
    return score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")
