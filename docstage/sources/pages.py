"""The landed page log: which responses count, and the documents they hold.

One row of ``api_pages`` is one HTTP response of a paged list endpoint. A
response landed twice appears as two identical rows. The page log is read in
two passes:

1. A narrow metadata pass parses each 200 body once to classify it (usable,
   end of listing, bad) and count its documents. These small rows are
   checkpointed; page outcomes, stop pages and kept pages are derived from them
   with aggregations that combine map-side, so no run or page is ever gathered
   into one task.
2. A document pass reads the bodies again, keeps only the physical rows that
   are the chosen copy of a kept page (broadcast filters on run and on a small
   exclusion list, both size-checked), and unnests ``results``. Bodies are
   never shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage import schemas
from docstage.functions import values as V
from docstage.sources.broadcast import join_checked, materialize, materialize_counted
from docstage.session import table_path

MAX_ATTEMPTS = 6  # a page is given up after six rate-limited answers
COPY_KEY = ["_file", "_row"]
META_COLUMNS = ["response_id", "run_id", "entity", "page", "attempt", "status",
                "fetched_at", "landed_at", "body_state", "documents", "_file", "_row"]


def read_api_pages(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a landed page log (Parquet) under its declared schema.

    Adds the physical position of each row (``_file``, ``_row``), which tells
    apart the identical copies of a response landed twice.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schemas.API_PAGES).parquet(*paths)
    return df.select(
        *schemas.names(schemas.API_PAGES),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def with_parsed_body(raw: DataFrame) -> DataFrame:
    """Add ``_parsed``, the body of each 200 answer as VARIANT."""
    return raw.withColumn("_parsed", F.when(F.col("status") == 200, V.parse(F.col("body"))))


def body_classes(v: Column, status: Column):
    """(state, documents) of a parsed response body. ``v`` should be a column of its own,
    as an expression would be parsed for each use.

    state is NULL for non-200 answers, else ``usable`` (a JSON object whose
    results is a non-empty array), ``end`` (an object whose results is
    missing, null or empty) or ``bad`` (anything else, e.g. a cut-off body).
    """
    results_v = V.at(v, "$.results")
    n = V.array_length(v, "$.results")
    obj = V.is_object(v)
    state = (
        F.when(status != 200, F.lit(None).cast("string"))
        .when(obj & (n > 0), F.lit("usable"))
        .when(obj & (results_v.isNull() | F.is_variant_null(results_v) | (n == 0)), F.lit("end"))
        .otherwise(F.lit("bad"))
    )
    return state, n.cast("int")


def response_meta(raw: DataFrame) -> DataFrame:
    """One narrow row per physical landed row (copies included)."""
    state, n = body_classes(F.col("_parsed"), F.col("status"))
    return with_parsed_body(raw).select(
        "response_id", "run_id", "entity", "page", "attempt", "status",
        "fetched_at", "landed_at", state.alias("body_state"), n.alias("documents"), *COPY_KEY,
    )


def unique_responses(meta: DataFrame) -> DataFrame:
    """One row per response_id; the copy with the least physical position
    stands for it (copies are identical, so the choice is deterministic)."""
    rest = [c for c in META_COLUMNS if c not in ("response_id", "_file", "_row")]
    return (
        meta.groupBy("response_id")
        .agg(F.min(F.struct(*COPY_KEY, *rest)).alias("m"))
        .select("response_id", *[F.col(f"m.{c}").alias(c) for c in META_COLUMNS if c != "response_id"])
        .select(*META_COLUMNS)
    )


OUTCOME_FIELDS = ["attempt", "response_id", "status", "body_state", "documents", "fetched_at", *COPY_KEY]


def page_table(meta: DataFrame) -> DataFrame:
    """One row per (run_id, page) present in the log (pages from 1), with
    its entity and outcome: among its answers with attempt at most 6, the one
    with the lowest attempt that is not a 429 (NULL when there is none).

    Works on physical rows: copies of a response are identical, so the least
    struct is the same with or without them.
    """
    answer = (F.col("attempt") <= MAX_ATTEMPTS) & (F.col("status") != 429)
    o = F.min(F.when(answer, F.struct(*OUTCOME_FIELDS))).alias("o")
    return meta.filter(F.col("page") >= 1).groupBy("run_id", "page").agg(
        F.min("entity").alias("entity"), o).select(
        "run_id", "page", "entity", *[F.col(f"o.{c}").alias(c) for c in OUTCOME_FIELDS])


def stop_pages(pages: DataFrame) -> DataFrame:
    """Per run: the lowest page number, counting from 1, that is not usable,
    with the reason.

    Candidates are pages whose outcome is not usable (or that have none) and
    page numbers with no response at all. The first missing number is found
    with an anti-join of ``page + 1`` (and of 1) against the pages present,
    and the least candidate per run is a map-side-combined ``min``, so a run
    is never sorted in one task.
    """
    present = pages.select("run_id", "page")
    nexts = pages.select("run_id", (F.col("page") + 1).alias("page")).unionByName(
        pages.select("run_id", F.lit(1).alias("page")))
    missing = nexts.join(present, ["run_id", "page"], "left_anti").select(
        "run_id", "page", F.lit("missing_page").alias("reason"))
    reason = (
        F.when(F.col("response_id").isNull(), F.lit("rate_limited"))
        .when(F.col("status") != 200, F.lit("server_error"))
        .when(F.col("body_state") == "end", F.lit("end"))
        .when(F.col("body_state") == "bad", F.lit("bad_body"))
    )
    unusable = pages.select("run_id", "page", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return (
        missing.unionByName(unusable)
        .groupBy("run_id")
        .agg(F.min(F.struct("page", "reason")).alias("s"))
        .select("run_id", F.col("s.page").alias("stop_page"), F.col("s.reason").alias("stop_reason"))
    )


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(file, size, modification time) of every file under ``path``: it
    changes whenever the landed table does."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return (path,)
    it = fs.listFiles(p, True)
    files = []
    while it.hasNext():
        st = it.next()
        files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(files))


# Page metadata written by earlier jobs of this session, by landed-table version.
_DERIVED: dict = {}


class PageLog:
    """A landed page log and the page decisions derived from it.

    ``meta`` is computed once and written as a table; every other table here
    is a small derivation of it. ``documents`` reads bodies again, only for the
    responses that count.
    """

    def __init__(self, raw: DataFrame, meta: DataFrame | None = None, pages: DataFrame | None = None):
        self.raw = raw
        self.spark = raw.sparkSession
        self.meta = meta if meta is not None else materialize(response_meta(raw), "page_meta")
        if pages is not None:
            self.__dict__["pages"] = pages

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PageLog":
        """The page log at ``path``. Its metadata and page table are written
        once per version of the landed table and reused by later jobs of the
        same session (the version is the listing of its files)."""
        key = (spark.sparkContext.applicationId, path, input_signature(spark, path))
        if key in _DERIVED:
            meta, pages = _DERIVED[key]
            return cls(read_api_pages(spark, path), meta=meta, pages=pages)
        log = cls(read_api_pages(spark, path))
        _DERIVED[key] = (log.meta, log.pages)
        return log

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "PageLog":
        return cls.read(spark, table_path(folder, "api_pages"))

    @cached_property
    def responses(self) -> DataFrame:
        """One row per distinct response."""
        return unique_responses(self.meta)

    @cached_property
    def pages(self) -> DataFrame:
        """One row per page present, with its outcome (materialized: every
        page decision reads it)."""
        return materialize(page_table(self.meta), "page_table")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.pages.filter(F.col("response_id").isNotNull())

    @cached_property
    def stops(self) -> DataFrame:
        """One row per run: stop_page and stop_reason."""
        return stop_pages(self.pages)

    @cached_property
    def runs(self) -> DataFrame:
        """One row per run: entity, started_at, stop page and reason, and the
        kept page and document counts."""
        base = self.responses.groupBy("run_id").agg(
            F.min("entity").alias("entity"), F.min("fetched_at").alias("started_at"))
        kept = self.kept_pages.groupBy("run_id").agg(
            F.count(F.lit(1)).cast("int").alias("kept_pages"),
            F.sum("documents").cast("bigint").alias("kept_documents"))
        return (
            base.join(self.stops, "run_id", "left")
            .join(kept, "run_id", "left")
            .select("run_id", "entity", "started_at",
                    F.coalesce("kept_pages", F.lit(0)).alias("kept_pages"),
                    F.coalesce("kept_documents", F.lit(0).cast("bigint")).alias("kept_documents"),
                    "stop_page", "stop_reason")
        )

    @cached_property
    def kept_pages(self) -> DataFrame:
        """Pages numbered below their run's stop page, with the outcome
        response and its document count."""
        return (
            self.outcomes.join(self.stops, "run_id")
            .filter((F.col("page") >= 1) & (F.col("page") < F.col("stop_page")))
            .select("run_id", "entity", "page", "response_id", "documents", "fetched_at", *COPY_KEY)
        )

    def latest_complete_run(self, entity: str) -> DataFrame:
        """The run of ``entity`` with the greatest started_at among runs that
        stopped at the end of the listing (one row, or none)."""
        r = self.runs.filter((F.col("entity") == entity) & (F.col("stop_reason") == "end"))
        return r.groupBy().agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")) \
            .filter(F.col("run_id").isNotNull())

    # -- document pass -------------------------------------------------------

    def _control(self, stops: DataFrame | None, wanted: DataFrame, base: Column, meta: DataFrame):
        """Materialize, in one job, the small tables that steer the document
        pass: run stop pages (when given) and the physical rows that pass
        ``base`` but are not in ``wanted`` (copies and superseded answers)."""
        excluded = meta.filter(base).join(wanted.select(*COPY_KEY), COPY_KEY, "left_anti").select(
            F.lit("excl").alias("kind"), F.lit(None).cast("bigint").alias("run_id"),
            F.lit(None).cast("int").alias("stop_page"), *COPY_KEY)
        parts = excluded
        if stops is not None:
            parts = stops.select(F.lit("stop").alias("kind"), "run_id", "stop_page",
                                 F.lit(None).cast("string").alias("_file"),
                                 F.lit(None).cast("long").alias("_row")).unionByName(excluded)
        control, counts = materialize_counted(parts, ["stop", "excl"], name="page_control")
        stop_rows = control.filter(F.col("kind") == "stop").select("run_id", "stop_page")
        excl_rows = control.filter(F.col("kind") == "excl").select(*COPY_KEY)
        return stop_rows, counts["stop"], excl_rows, counts["excl"]

    def kept_responses(self, entities=None, runs: DataFrame | None = None,
                       pages: DataFrame | None = None) -> DataFrame:
        """Raw rows (with bodies) of the chosen copies of kept pages.

        A row is read when its run's stop page is above its page (broadcast
        of one row per run) and it is not on the exclusion list (copies and
        superseded answers of those pages, broadcast when small).
        """
        raw, meta = self.raw, self.meta
        kept, stops = self.kept_pages, self.stops
        if entities:
            raw = raw.filter(F.col("entity").isin(list(entities)))
            meta = meta.filter(F.col("entity").isin(list(entities)))
            kept = kept.filter(F.col("entity").isin(list(entities)))
        if runs is not None:
            kept = kept.join(runs, "run_id", "left_semi")
            stops = stops.join(runs, "run_id", "left_semi")
        if pages is not None:
            kept = kept.join(pages, ["run_id", "page"], "left_semi")
        in_prefix = ((F.col("status") == 200) & (F.col("attempt") <= MAX_ATTEMPTS)
                     & (F.col("page") >= 1) & (F.col("page") < F.col("stop_page")))
        meta_s = meta.join(stops.select("run_id", "stop_page"), "run_id")
        stop_rows, n_stop, excl_rows, n_excl = self._control(stops, kept, in_prefix, meta_s)
        rows = join_checked(raw, stop_rows, "run_id", rows=n_stop).filter(in_prefix)
        if pages is not None:
            wanted = materialize(pages.select("run_id", "page"), "page_filter")
            rows = join_checked(rows, wanted, ["run_id", "page"], "left_semi")
        return join_checked(rows, excl_rows, COPY_KEY, "left_anti", rows=n_excl).drop("stop_page")

    def all_200_responses(self, entities=None) -> DataFrame:
        """Raw rows of every distinct 200 response (one copy each)."""
        raw, meta = self.raw, self.meta
        if entities:
            raw = raw.filter(F.col("entity").isin(list(entities)))
            meta = meta.filter(F.col("entity").isin(list(entities)))
        base = F.col("status") == 200
        _, _, excl_rows, n_excl = self._control(None, unique_responses(meta).filter(base), base, meta)
        return join_checked(raw.filter(base), excl_rows, COPY_KEY, "left_anti", rows=n_excl)

    def documents(self, entities=None, kept: bool = True, runs: DataFrame | None = None,
                  pages: DataFrame | None = None) -> DataFrame:
        """One row per element of ``results``: response_id, run_id, entity,
        page, fetched_at, pos (0-based) and doc (VARIANT).

        With ``kept`` only pages the page prefix keeps are read (optionally
        only those of ``runs`` or of the (run_id, page) rows of ``pages``,
        which must be small); otherwise every distinct 200 response is.
        """
        rows = self.kept_responses(entities, runs, pages) if kept else self.all_200_responses(entities)
        return explode_results(rows)


def explode_results(rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Unnest each body's ``results`` array into one row per element (with the
    columns of ``carry``)."""
    v = V.parse(F.col("body"))
    return rows.select(
        *(carry or []), "response_id", "run_id", "entity", "page", "fetched_at",
        F.posexplode(V.as_array(v, "$.results")).alias("pos", "doc"),
    )
