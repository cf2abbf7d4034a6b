"""Removal of lines that many documents share, with a store of line hashes that
grows batch by batch.

The store keeps sorted runs of (line hash, documents holding it, last of them).
Runs are bucketed and sorted by the hash, so a new batch meets them in merge
joins without moving them. A batch's lines that no run knows yet form one run,
the known ones another; when a level holds ``fanout`` runs, they are merged
into one run of the next level. Each document must be added in one batch only.
A store with a folder of its own can be opened again by a later session.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docstage.llm.columns import free_names, quoted, same_row, scratch_path, table_path, written
from docstage.sinks.staging_table import StagingTable

SPACE = b" \t\n\r\x0b\x0c"


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip(SPACE).lower()


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)


def line_hashes(docs: DataFrame, min_chars: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc, key): the 128-bit hash of every distinct line of each document whose
    key has at least ``min_chars`` code points."""

    def keys(batches):
        for batch in batches:
            rows, found = [], []
            for i, t in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                if t:
                    own = {k for k in map(line_key, t.split(b"\n")) if _long_enough(k, min_chars)}
                    found.extend(map(xxhash.xxh3_128_digest, own))
                    rows.extend([i] * len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], ["doc", "key"])

    source = docs.select(F.col(quoted(doc_id)).alias("doc"), F.col(quoted(text)).cast("string").alias("t"))
    kind = source.schema["doc"].dataType.simpleString()
    return source.mapInArrow(keys, f"doc {kind}, key binary").distinct()


class LineRuns:
    """The store: levels of sorted runs in a shared folder.

    With ``folder``, the runs that ``save`` listed there last are opened. Until the next
    ``save``, other sessions see nothing of what is added, so a failed job can be repeated.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = 3, folder: str | None = None):
        self.spark, self.fanout, self.folder = spark, fanout, folder
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.paths: dict[int, str] = {}  # by the identity of a run
        if folder:
            listing = StructType().add("level", "integer").add("path", "string").add("buckets", "integer")
            self.listing = StagingTable(spark, f"{folder}/listing", listing)
            for row in sorted(self.listing.read().collect()):  # a few runs per level
                self.buckets = row.buckets
                self.levels += [[] for _ in range(row.level + 1 - len(self.levels))]
                self.levels[row.level].append(self._opened(row.path))

    def _opened(self, path: str) -> DataFrame:
        """A saved run as a bucketed table of this session."""
        name = f"line_run_{uuid.uuid4().hex}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (key) SORTED BY (key) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return self._known(name, path)

    def _known(self, name: str, path: str) -> DataFrame:
        run = self.spark.table(name)
        self.paths[id(run)] = path
        return run

    def _run(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        path = f"{self.folder}/{name}" if self.folder else scratch_path(self.spark, "line-run")
        (rows.repartition(self.buckets, "key").write.format("parquet").bucketBy(self.buckets, "key").sortBy("key")
         .option("path", path).saveAsTable(name))
        return self._known(name, path)

    def save(self) -> None:
        """Publish the present runs in one step, for later sessions."""
        rows = [(i, self.paths[id(run)], self.buckets) for i, level in enumerate(self.levels) for run in level]
        self.listing.replace(self.spark.createDataFrame(rows, self.listing.schema))

    def rows(self) -> DataFrame | None:
        """Every known line once: key, docs (documents holding it), last (the
        largest of their ids)."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs) if runs else None

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for r in runs[1:]:
            rows = rows.union(r)
        # A new expression, so that rows are shuffled: Spark 4.1 takes a union of bucketed tables for one
        # partitioned by the key, but leaves equal keys in different partitions.
        key = F.coalesce("key", F.lit(b"")).alias("key")
        return rows.groupBy(key).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> DataFrame:
        """Add one batch of (doc, key) rows. Returns its run of lines that the store did not know."""
        batch = self._run(lines.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last")))
        fresh, known = batch, None
        for run in [r for level in self.levels for r in level]:
            fresh = fresh.join(run, "key", "left_anti")
        if any(self.levels):
            fresh = self._run(fresh)
            known = self._run(batch.join(fresh, "key", "left_anti"))
        self.levels[0] += [r for r in (fresh, known) if r is not None]
        self._compact()
        return fresh

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._run(self._merged(level)))
                self.levels[i] = []


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 3,
                      text: str = "text", doc_id: str = "doc_id", store: LineRuns | None = None) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold, except from the
    largest document id among them.

    Returns the columns of ``docs`` (the text without the removed lines) and
    ``n_lines``, ``n_dropped`` (names already in use get a leading underscore).
    Lines are compared without white space at their ends and without regard to
    the case of A-Z; shorter ones than ``min_chars`` code points always stay. A
    NULL or empty text is one empty line and stays as it is. Rows that share an
    id count as one document; a NULL id is a document of its own and comes
    before all others. Every input row gives one output row.

    With ``store``, the documents added to it earlier count, too, though their texts stay as
    they were written. Save the store when the result is written.
    """
    spark = docs.sparkSession
    lines = written(line_hashes(docs, min_chars, text, doc_id).withColumn(
        "batch", F.pmod(F.xxhash64("doc"), F.lit(batches))), "line-hashes")
    store = store or LineRuns(spark)
    for b in range(batches):
        store.add(lines.filter(F.col("batch") == b))
    # Written, so that the join below can split a line that very many documents hold.
    shared = written(store.rows().filter(F.col("docs") >= min_docs).select("key", "last"), "shared-lines")
    doc, gone, n_lines, n_dropped = free_names(docs, "line_doc", "line_keys", "n_lines", "n_dropped")
    drops = (lines.join(shared, "key").filter(~F.col("doc").eqNullSafe(F.col("last")))
             .groupBy(F.col("doc").alias(doc)).agg(F.collect_list("key").alias(gone)))
    joined = docs.join(drops, same_row(docs, doc_id, drops, doc), "left").drop(doc)
    at, out = docs.columns.index(text), StructType(list(docs.schema)).add(n_lines, "long").add(n_dropped, "long")

    def rebuild(parts):
        for part in parts:
            texts, before, dropped = part.column(at).to_pylist(), [], []
            for i, keys in enumerate(part.column(part.num_columns - 1).to_pylist()):
                own = (texts[i] or "").split("\n")
                before.append(len(own))
                if keys:
                    keys = set(keys)
                    own = [x for x in own if not (len(x) >= min_chars and xxhash.xxh3_128_digest(line_key(x.encode())) in keys)]
                    texts[i] = "\n".join(own)
                dropped.append(before[-1] - len(own) if keys else 0)
            cols = part.columns[:-1]
            cols[at] = pa.array(texts, cols[at].type)
            yield pa.RecordBatch.from_arrays([*cols, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], names=out.names)

    return joined.mapInArrow(rebuild, out)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines removed and the SHA-256 of the text that stays."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
