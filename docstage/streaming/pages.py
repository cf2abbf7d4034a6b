"""Stream the landed page log and emit the documents of each page as soon
as the page prefix keeps it.

``api_pages`` files are read with a file stream in landing order. Each
micro-batch runs in ``foreachBatch`` and keeps its state in tables under the
stream's state folder:

* ``responses``: the distinct responses seen so far (a response landed twice
  is recorded once), split by run;
* ``meta``: their narrow metadata (body class and document count), split by
  run, so page decisions never parse a body twice;
* ``emitted``: the kept pages already emitted.

For every batch: record its new responses and their metadata, re-derive
the page prefix for the runs it touched only (reading only those runs' split
folders), and parse only the bodies of pages that became kept.
Every step is an atomic commit tagged with the batch id, so a batch replayed
after a stop or a lost executor skips what it already did: nothing is lost
and nothing is written twice, whatever the batching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage import schemas
from docstage.sinks.staging_table import StagingTable
from docstage.sources.pages import PageLog, read_api_pages, response_meta

EMITTED = schemas.struct_of("run_id BIGINT, page INT, response_id BIGINT")
META = schemas.struct_of("response_id BIGINT, run_id BIGINT, entity STRING, page INT, attempt INT, status INT, "
                         "fetched_at TIMESTAMP, landed_at TIMESTAMP, body_state STRING, documents INT, "
                         "_file STRING, _row BIGINT")


class PageStream:
    """State of one page-log stream under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.responses = StagingTable(spark, f"{self.root}/responses", schemas.API_PAGES, split_by="run_id")
        self.meta = StagingTable(spark, f"{self.root}/meta", META, split_by="run_id")
        self.emitted = StagingTable(spark, f"{self.root}/emitted", EMITTED)

    @staticmethod
    def tag(batch_id: int) -> str:
        return f"b{batch_id:010d}"

    @staticmethod
    def _done(table: StagingTable, tag: str) -> list[str]:
        return [n for n in table.committed() if n.endswith(f"-{tag}")]

    def _before(self, table: StagingTable, batch_id: int) -> list[str]:
        limit = self.tag(batch_id)
        return [n for n in table.committed() if n.rsplit("-", 1)[-1] < limit]

    def record(self, batch: DataFrame, batch_id: int) -> list[str]:
        """Commit the batch's responses not seen before, and their metadata;
        returns the names of this batch's response commit (possibly from an
        earlier attempt of the same batch)."""
        tag = self.tag(batch_id)
        done = self._done(self.responses, tag)
        if not done:
            seen = self.responses.read_commits(self._before(self.responses, batch_id)).select("response_id")
            rows = batch.select(*schemas.names(schemas.API_PAGES))
            new = rows.join(seen, "response_id", "left_anti").dropDuplicates(["response_id"])
            c = self.responses.append(new, tag=tag)
            done = [c.name] if c else []
        if done and not self._done(self.meta, tag):
            written = read_api_pages(self.spark, self.responses.paths_of(done))
            self.meta.append(response_meta(written), tag=tag)
        return done

    def newly_kept(self, batch_id: int, commit: list[str]):
        """(PageLog over the touched runs, touched runs, pages kept now but
        not emitted by earlier batches)."""
        if not commit:
            return None, None, None
        runs = self.responses.split_values(commit)
        touched = self.spark.createDataFrame([(int(r),) for r in runs], "run_id bigint")
        raw = read_api_pages(self.spark, self.responses.paths(runs))
        log = PageLog(raw, meta=self.meta.read(runs))
        before = self.emitted.read_commits(self._before(self.emitted, batch_id)).select("run_id", "page")
        fresh = log.kept_pages.join(before, ["run_id", "page"], "left_anti")
        return log, touched, fresh

    def process(self, batch: DataFrame, batch_id: int,
                emit: Callable[[PageLog, DataFrame, DataFrame, str], None]) -> None:
        tag = self.tag(batch_id)
        if self._done(self.emitted, tag):
            return
        commit = self.record(batch, batch_id)
        log, touched, fresh = self.newly_kept(batch_id, commit)
        if log is not None:
            emit(log, touched, fresh, tag)
            self.emitted.append(fresh.select("run_id", "page", "response_id"), tag=tag)


def page_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``api_pages*.parquet`` in ``landing``, be they files or
    folders of files."""
    stream = spark.readStream.schema(schemas.API_PAGES)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(f"{landing.rstrip('/')}/api_pages*.parquet")


def run_available(spark: SparkSession, landing: str, checkpoint: str,
                  handler: Callable[[DataFrame, int], None], max_files: int | None = None) -> None:
    """Process every file now in ``landing`` (micro-batches of ``max_files``, or
    all at once) and stop; progress is kept in ``checkpoint`` so a later call
    resumes."""
    q = (page_stream(spark, landing, max_files).writeStream
         .foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
