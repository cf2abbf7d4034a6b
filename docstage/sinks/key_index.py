"""An index of the keys that a staging table holds, so that a small load doesn't read the whole table.

The keys lie in buckets by their hash, sorted, with Bloom filters, next to the rows of the commit that
brought them. They are published with these rows in one step, so the index is never behind. A lookup
opens only the buckets that its keys fall into. Rows that came without keys (those the table began with,
or written by a job that keeps no index) are indexed by the next lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstage import schemas
from docstage.operators.keys import new_rows_only, stored_keys
from docstage.sinks.staging_table import Pending, StagingTable

KEYS = schemas.struct_of("key STRING")
TAG = "keys"


class KeyIndex:
    """Index of the column ``key`` of ``table``.

    ``buckets`` should leave some million keys to each; another number than before builds the index anew. When the
    keys are spread over more than ``most_commits`` commits, a lookup first merges them.
    """

    def __init__(self, table: StagingTable, key: str, buckets: int = 64, most_commits: int = 30):
        self.table, self.key, self.buckets, self.most_commits = table, key, buckets, most_commits
        self.folder = f"_keys-{buckets}"

    def _bucket(self, key: str):
        return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(self.buckets)).cast("int")

    def _write(self, pending: Pending, keys: DataFrame) -> None:
        rows = keys.select(F.col(self.key).alias("key"), self._bucket(self.key).alias("_bucket"))
        (rows.repartition("_bucket").sortWithinPartitions("_bucket", "key").write.partitionBy("_bucket")
         .option("parquet.bloom.filter.enabled#key", "true").option("parquet.bloom.filter.adaptive.enabled", "true")  # sized by the keys
         .parquet(f"{pending.path}/{self.folder}"))

    def add(self, pending: Pending) -> None:
        """Index the rows that ``pending`` has written and is going to publish."""
        rows = self.table.spark.read.schema(self.table.schema).parquet(pending.path)
        self._write(pending, stored_keys(rows, self.key))

    def _children(self, path: str) -> list[str]:
        fs, p = self.table._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def _indexed(self) -> list[str] | None:
        """The commits whose keys together are those of the whole table, or None if some rows have no keys."""
        names = self.table.live_commits()
        whole = [i for i, n in enumerate(names) if n.endswith(f"-{TAG}")]
        out = []
        for name in names[whole[-1]:] if whole else []:
            found = self._children(f"{self.table.location}/{name}")
            if self.folder in found:
                out.append(name)
            elif name.endswith(f"-{TAG}") or any(not f.startswith(("_", ".")) or f.startswith("_split=") for f in found):
                return None
        return out or None

    def _read(self, names: list[str], buckets: set[int] | None = None) -> DataFrame:
        folders = [f"{self.table.location}/{n}/{self.folder}" for n in names]
        paths = [f"{folder}/{b}" for folder in folders for b in self._children(folder)
                 if b.startswith("_bucket=") and (buckets is None or int(b[8:]) in buckets)]
        spark = self.table.spark
        return spark.read.schema(KEYS).parquet(*paths) if paths else spark.createDataFrame([], KEYS)

    def refresh(self) -> list[str]:
        """Index rows that came without keys, merge the index if it is spread over many commits, and return
        the commits that hold it."""
        names = self._indexed()
        if names is None or len(names) > self.most_commits:
            keys = stored_keys(self.table.read(), self.key) if names is None else \
                self._read(names).select(F.col("key").alias(self.key)).distinct()
            with self.table.commit("append", TAG) as pending:
                self._write(pending, keys)
            names = [pending.name]
        return names

    def candidates(self, rows: DataFrame) -> DataFrame:
        """The stored keys (column ``key``) in the buckets that the keys of ``rows`` fall into."""
        hit = {r[0] for r in rows.select(self._bucket(self.key)).distinct().collect()}  # at most one row per bucket
        return self._read(self.refresh(), hit)

    def new_rows(self, rows: DataFrame) -> DataFrame:
        """The rows whose key the table doesn't hold. A NULL key is never held."""
        return new_rows_only(rows, self.candidates(rows).withColumnRenamed("key", self.key), self.key)
