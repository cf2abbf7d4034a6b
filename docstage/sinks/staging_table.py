"""Append-only Parquet staging tables whose batches appear all at once.

A table is a folder of committed batch folders, optionally on top of
read-only base paths (the table as another system left it). A writer writes
a batch in parallel into a hidden ``_pending-*`` folder (readers skip names
starting with ``_``) and publishes it with one folder rename, atomic on HDFS
and local file systems. A failed write leaves only the hidden folder, which
the writer removes. Readers list committed folders, so they see either none
or all of a batch. One writer per table is assumed.

Committed folders are named ``<seq>-<kind>-<tag>``: ``append`` adds rows;
``snapshot`` replaces everything before it (the merged-state jobs use it to
swap in a new version of the table in one step).

A commit may carry companion tables (rejects, an audit, progress) in hidden
folders of its own. They are published by the same rename, so a reader sees a
batch with all that belongs to it, or nothing.

A table may be split by one column or expression (``split_by``): each commit then
holds one ``_split=<value>`` folder per value, and readers can ask for some values
only, reading just those folders. A ``patch`` replaces the given split values and
leaves the files of all others as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass
class Commit:
    name: str
    path: str
    rows: int


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns by name into the declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _write_counted(df: DataFrame, path: str, split: bool = False) -> int:
    obs = Observation()
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    (w.partitionBy("_split") if split else w).parquet(path)
    return int(obs.get["rows"])


class Pending:
    """What one commit is going to publish. ``rows`` counts the table's own rows."""

    def __init__(self, table: StagingTable):
        self.table, self.rows = table, 0
        self.path = f"{table.location}/_pending-{uuid.uuid4().hex}"
        self.name: str | None = None

    def write(self, df: DataFrame) -> int:
        """Write the table's own rows (once per commit)."""
        df, split = _conform(df, self.table.schema), self.table.split_by is not None
        if split:
            by = self.table.split_by
            df = df.withColumn("_split", F.col(by) if isinstance(by, str) else by)
        self.rows = _write_counted(df, self.path, split)
        return self.rows

    def beside(self, name: str, df: DataFrame, schema: StructType) -> int:
        """Write the rows of a companion table."""
        return _write_counted(_conform(df, schema), f"{self.path}/_{name}")


@dataclass
class Companion:
    """A table whose rows are published with the commits of another."""
    table: StagingTable
    name: str
    schema: StructType

    def read(self, commit: str = "[0-9]*") -> DataFrame:
        """The rows of all commits, or of one."""
        fs, _ = self.table._fs()
        found = fs.globStatus(self.table._path(f"{self.table.location}/{commit}/_{self.name}")) or []
        return self.table.spark.createDataFrame([], self.schema) if not found else \
            self.table.spark.read.schema(self.schema).parquet(*[str(f.getPath()) for f in found])


class StagingTable:
    def __init__(self, spark: SparkSession, location: str, schema: StructType, base: list[str] | None = None,
                 split_by: str | Column | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.base = list(base or [])
        self.split_by = split_by

    # -- file system ---------------------------------------------------------

    def _fs(self, path: str | None = None):
        return _hadoop(self.spark, path or self.location)

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _remove_own(self, path: str) -> None:
        """Remove a pending folder this writer created in this call."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def committed(self) -> list[str]:
        """Names of committed batch folders, in commit order."""
        fs, p = self._fs()
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if not n.startswith(("_", ".")) and n.split("-", 1)[0].isdigit())

    def _next_seq(self) -> int:
        c = self.committed()
        return int(c[-1].split("-", 1)[0]) + 1 if c else 1

    def _publish(self, pending: str, kind: str, tag: str) -> str:
        name = f"{self._next_seq():08d}-{kind}-{tag}"
        fs, src = self._fs(pending)
        dst = self._path(f"{self.location}/{name}")
        if not fs.rename(src, dst):
            raise IOError(f"could not publish {pending} as {name}")
        return name

    # -- reading ---------------------------------------------------------------

    def _leaves(self, names: list[str], values=None) -> list[str]:
        """Folders holding the files of ``names`` (split folders when the
        table is split, only those of ``values`` when given), as far as no later patch
        among them replaces them."""
        if self.split_by is None:
            return [f"{self.location}/{n}" for n in names]
        wanted = None if values is None else {f"_split={v}" for v in values}
        live: dict[str, list[str]] = {}
        for n in names:
            fs, p = self._fs(f"{self.location}/{n}")
            for st in fs.listStatus(p):
                leaf = st.getPath().getName()
                if st.isDirectory() and leaf.startswith("_split=") and (wanted is None or leaf in wanted):
                    before = [] if n.split("-")[1] == "patch" else live.get(leaf, [])
                    live[leaf] = [*before, f"{self.location}/{n}/{leaf}"]
        return [path for paths in live.values() for path in paths]

    def live_commits(self) -> list[str]:
        """Committed batches since the last snapshot, itself included."""
        names = self.committed()
        snaps = [i for i, n in enumerate(names) if n.split("-")[1] == "snapshot"]
        return names[snaps[-1]:] if snaps else names

    def paths(self, values=None) -> list[str]:
        names = self.live_commits()
        replaced = bool(names) and names[0].split("-")[1] == "snapshot"
        return ([] if replaced else self.base) + self._leaves(names, values)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, values=None) -> DataFrame:
        """The table as of now: base (unless replaced) plus committed batches
        (of the given split values only, when asked)."""
        return self._read(self.paths(values))

    def read_commits(self, names: list[str], values=None) -> DataFrame:
        return self._read(self._leaves(names, values))

    def paths_of(self, names: list[str]) -> list[str]:
        """File folders of the given commits."""
        return self._leaves(names)

    def split_values(self, names: list[str]) -> list[str]:
        """Split values present in the given commits (from folder names)."""
        return sorted({p.rsplit("_split=", 1)[1] for p in self._leaves(names)})

    # -- writing ---------------------------------------------------------------

    @contextmanager
    def commit(self, kind: str, tag: str) -> Iterator[Pending]:
        """Publish all that the block writes in one step, or nothing if it fails or writes
        nothing. ``kind`` is append, snapshot (replaces the table) or patch (replaces split values)."""
        pending = Pending(self)
        try:
            yield pending
            fs, p = self._fs(pending.path)
            if fs.exists(p):
                pending.name = self._publish(pending.path, kind, tag)
        finally:
            if pending.name is None:
                self._remove_own(pending.path)

    def append(self, df: DataFrame, tag: str = "batch") -> Commit | None:
        """Append all rows of ``df`` (by column name) in one step. An empty
        batch writes nothing and returns None."""
        with self.commit("append", tag) as pending:
            if not pending.write(df):
                self._remove_own(pending.path)
        return self._done(pending) if pending.name else None

    def replace(self, df: DataFrame, tag: str = "merged") -> Commit:
        """Publish ``df`` as the whole table in one step."""
        with self.commit("snapshot", tag) as pending:
            pending.write(df)
        return self._done(pending)

    def _done(self, pending: Pending) -> Commit:
        return Commit(pending.name, f"{self.location}/{pending.name}", pending.rows)
