"""Web archives (WARC 1.1) that store every payload once.

Pages are written as gzipped archives by Spark's text writer: a record ends
with an empty line, which is the writer's line separator. Records with the same
payload digest are joined to the first of them, which alone keeps the payload;
the others become revisit records that refer to it. Pages whose digest surely
occurs once are written where they are read: only the rest is shuffled.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import quoted, scratch_path, table_path, written

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC digests have it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(digest: Column, page_id: Column) -> Column:
    h = F.md5(F.concat_ws("/", digest, page_id.cast("string")).cast("binary"))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for NULL."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))


def _surely_once(rows: DataFrame, repeated: DataFrame, bits: int = 2**27) -> DataFrame:
    """Add ``once``: true only where ``digest`` isn't among the repeated digests.

    These set one bit each in bitmaps of 4 KB, of which there are at most ``bits`` / 32768,
    so 16 MB are broadcast whatever the number of pages.
    """
    def place(digest: str) -> Column:
        return F.pmod(F.xxhash64(digest), F.lit(bits))

    bitmaps = repeated.groupBy(F.floor(place("first_digest") / 32768).alias("part")).agg(
        F.bitmap_construct_agg(place("first_digest") % 32768).alias("bitmap"))
    bit = (place("digest") % 32768).cast("int")
    byte = F.conv(F.hex(F.substr("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(bitmaps), F.floor(place("digest") / 32768) == F.col("part"), "left").withColumn(
        "once", ~F.coalesce(is_set, F.lit(False))).drop("part", "bitmap")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z", records_per_file: int = 20_000) -> None:
    """Write one record per row of ``pages`` into gzipped archives in ``folder``.

    Of records with equal payloads of at least ``min_bytes`` bytes, that with the
    smallest page id is a response and the others revisit it. A NULL payload is
    empty; a NULL page id comes after all others, and a NULL URL leaves its header out. Rows
    that repeat both page id and payload have the same role. White space in a
    URL is percent-encoded. An empty table gives no archives.
    """
    rows = pages.select(F.col(quoted(page_id)).alias("page_id"),
                        F.regexp_replace(F.col(quoted(url)).cast("string"), r"[\x00-\x20\x7f]", "%20").alias("url"),
                        F.coalesce(F.col(quoted(html)).cast("string"), F.lit("")).alias("html"))
    payload = F.col("html").cast("binary")
    rows = rows.withColumn("digest", payload_digest(payload)).withColumn("bytes", F.octet_length("html").cast("long"))
    headers = rows.select("digest", "bytes", "page_id", "url").filter(F.col("bytes") >= min_bytes)
    originals = written(headers.groupBy(F.col("digest").alias("first_digest")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("page_id").alias("first_page"), F.min_by("url", "page_id").alias("first_url"))
        .filter((F.col("copies") > 1) & F.col("first_page").isNotNull()), "originals")
    rows = _surely_once(rows, originals)
    rows = rows.filter(~F.col("once")).join(
        originals, (F.col("digest") == F.col("first_digest")) & (F.col("bytes") >= min_bytes), "left").unionByName(
        rows.filter("once"), allowMissingColumns=True)
    revisit = F.col("first_page").isNotNull() & ~F.col("first_page").eqNullSafe(F.col("page_id"))
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        _header("WARC-Record-ID", _record_id(F.col("digest"), F.col("page_id"))),
        _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("Payload-Length", F.col("bytes")), _header("Page-ID", F.col("page_id")),
        F.when(revisit, F.concat(
            _header("WARC-Profile", F.lit(PROFILE)), _header("WARC-Refers-To", _record_id(F.col("digest"), F.col("first_page"))),
            _header("WARC-Refers-To-Target-URI", F.col("first_url")), _header("Refers-To-Page-ID", F.col("first_page"))))
        .otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(block)), F.lit(END), block)
    (rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(archive: bytes):
    """Yield (headers, payload) of each record of a gzipped archive; the payload
    of a response is held against its digest."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if line.strip() != b"WARC/1.1":
                raise ValueError(f"not the start of a record: {line[:40]!r}")
            headers = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = stream.read(int(headers["Content-Length"]))
            if stream.read(4) != END.encode():
                raise ValueError("a record doesn't end where its length says")
            payload = block.partition(END.encode())[2]
            if headers["WARC-Type"] == "response":
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if headers["WARC-Payload-Digest"] != f"sha1:{found}":
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
            yield headers, payload


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint", with_payload: bool = False) -> DataFrame:
    """The records of all archives in ``folder``: page_id, url, payload_bytes,
    payload_digest, record_type, refers_to (the response's page id; NULL for
    responses) and, on request, the stored payload (NULL for revisits)."""
    fields = ["Page-ID", "WARC-Target-URI", "Payload-Length", "WARC-Payload-Digest", "WARC-Type", "Refers-To-Page-ID"]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def parse(batches):
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for headers, payload in parse_records(archive.as_py()):
                    rows.append([headers.get(f) for f in fields]
                                + [payload if headers["WARC-Type"] == "response" else None] * with_payload)
                    size += len(payload) * with_payload + 500
                    if size > 8_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    def _batch(rows):
        kinds = [pa.string()] * len(fields) + [pa.binary()] * with_payload
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          names + ["payload"] * with_payload)

    schema = ", ".join(f"{n} string" for n in names) + ", payload binary" * with_payload
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(parse, schema).withColumns({
        "page_id": F.col("page_id").cast(id_type), "refers_to": F.col("refers_to").cast(id_type),
        "payload_bytes": F.col("payload_bytes").cast("long"), "payload_digest": F.substring("payload_digest", 6, 32)})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with each payload stored once, and list the archives' records."""
    target = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), target)
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
