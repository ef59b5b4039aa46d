"""Web archives (WARC 1.1): writing pages and reading them back whole.

A page is an HTTP response in chunked transfer framing.  Long responses are
written in segments: a first record and continuation records that name it as
their origin.  Reading groups the segments by origin, orders them by segment
number, checks the total length and takes the chunk framing off.  A payload
that several pages share is stored once; the other pages get revisit records
that refer to it.

Spark's text writer and binary file reader move the bytes, so archives may
live on any file system Spark reaches.  Segment size and records per file
bound the size of a file.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import corpus_table
from kinfold.session import materialize, new_work_path

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 2000
LEAST_SHARED_BYTES = 100  # shorter payloads are always stored
_BREAK = b"\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def cut(data: bytes, size: int) -> Iterator[bytes]:
    """Slices of at most ``size`` bytes that keep UTF-8 characters whole."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    framed = [b"%x\r\n%b\r\n" % (len(part), part) for part in cut(payload, size)]
    return b"".join(framed) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if a chunk is cut off or malformed."""
    parts, at = [], 0
    while True:
        end = body.find(_BREAK, at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at:at + 2] != _BREAK:
            return None
        parts.append(body[end + 2:at])
        at += 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def page_records(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page row called ``name``: a revisit, or a response in one or more segments."""
    own = f"<urn:page:{name}>"
    address = " ".join((url or "").split()) or None
    headers = {"WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        return [record({"WARC-Type": "revisit", **headers, "WARC-Refers-To": f"<urn:page:{refers_to}>",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")]
    block = _HTTP + chunked(payload)
    segments = list(cut(block, segment_bytes))
    headers = {"WARC-Type": "response", **headers, "Content-Type": "application/http;msgtype=response"}
    if len(segments) == 1:
        return [record(headers, block)]
    records = [record(headers | {"WARC-Segment-Number": 1}, segments[0])]
    for number, segment in enumerate(segments[1:], 2):
        records.append(record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(segments) else None}, segment))
    return records


def shared_payloads(rows: DataFrame) -> DataFrame:
    """``row_id, refers_to`` of rows (``row_id, page_id, digest, size``) whose payload an earlier row holds too.

    ``refers_to`` names the first record of the row with the smallest page id.
    """
    marks = rows.where(F.col("size") >= LEAST_SHARED_BYTES).select("row_id", "page_id", "digest")
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row_id")
    first = marks.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    name = F.concat_ws(":", F.coalesce(F.col("first.page_id").cast("string"), F.lit("")), "first.row_id", F.lit("1"))
    return marks.join(first, "digest").where("row_id != first.row_id").select("row_id", name.alias("refers_to")).dropDuplicates(
        ["row_id"])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files below ``path``.

    Every row gets a record of its own, also one without ``page_id`` or with
    that of another row.  Records are named by page id, a digest of the row
    and the number among equal rows.  A null ``html`` is an empty payload.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).alias("size")).withColumn(
        "row_id", F.sha2(F.concat_ws("|", F.col("page_id").cast("string"), "digest", "url"), 256))
    single = rows.groupBy("row_id").agg(*[F.first(c).alias(c) for c in ("page_id", "url", "html", "digest", "size")],
                                        F.count(F.lit(1)).alias("copies"))
    linked = single.join(shared_payloads(rows), "row_id", "left").withColumn(
        "html", F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(""))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{'' if row['page_id'] is None else row['page_id']}:{row['row_id']}"
                refers_to = row["refers_to"]
                for copy in range(1, row["copies"] + 1):
                    made = page_records(f"{name}:{copy}", row["url"], row["html"].encode(), row["digest"], refers_to, date,
                                        segment_bytes)
                    # The writer ends each row with the newline that is taken off here.
                    yield pa.RecordBatch.from_pydict({"value": [r[:-1].decode() for r in made]})
                    if row["size"] >= LEAST_SHARED_BYTES:
                        refers_to = refers_to or f"{name}:1"

    linked.mapInArrow(records, "value string").write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, compression="gzip", lineSep="\n")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one archive."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


_RECORD = pa.schema([("record_id", pa.string()), ("kind", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                     ("refers_to", pa.string()), ("block", pa.binary())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; continuations carry the id of their origin."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_records(zlib.decompress(content.as_py(), wbits=47)):
                    total = headers.get("warc-segment-total-length")
                    rows.append((headers.get("warc-segment-origin-id", headers["warc-record-id"]), headers["warc-type"],
                                 int(headers.get("warc-segment-number", 0)), total and int(total),
                                 headers.get("warc-refers-to"), block))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "record_id string, kind string, segment int, total long, refers_to string, block binary")


def http_payload(blocks: Column | str) -> Column:
    """Payload of an HTTP response given as its ordered segments; null when its framing is broken."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for responses in batches:
            payloads = []
            for segments in responses:
                head, _, body = b"".join(segments).partition(b"\r\n\r\n")
                payloads.append(dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
            yield pd.Series(payloads, dtype=object)

    return F.pandas_udf(decode, "binary")(blocks)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload, record_id, refers_to_record`` of every page row below ``path``.

    ``refers_to`` is the page and ``refers_to_record`` the record that a
    revisit names; revisits have no payload of their own.  A response whose segments are
    missing or do not add up to the stated length has a null payload.
    """
    records = read_records(spark, path)
    page = "TRY_CAST(regexp_extract({}, 'urn:page:(-?[0-9]+)', 1) AS BIGINT)"
    whole = records.where("segment = 0").selectExpr("record_id", "kind", "refers_to", "array(block) AS blocks")
    grouped = records.where("segment > 0").groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"))
    joined = grouped.selectExpr(
        "record_id", "'response' AS kind", "CAST(NULL AS STRING) AS refers_to",
        "IF(aggregate(parts, 0L, (n, p) -> n + octet_length(p.block)) = total, parts.block, NULL) AS blocks")
    both = whole.unionByName(joined)
    payload = http_payload(F.coalesce("blocks", F.array(F.lit(b"Transfer-Encoding: chunked\r\n\r\n"))))
    return both.select(F.expr(page.format("record_id")).alias("page_id"), F.col("kind").alias("record_type"),
                       F.expr(f"IF(refers_to IS NULL, NULL, {page.format('refers_to')})").alias("refers_to"),
                       F.when(F.col("kind") == "response", payload).alias("payload"),
                       "record_id", F.col("refers_to").alias("refers_to_record"))


def archived_pages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive every page, read the archives back and report each page's full payload."""
    path = path or new_work_path(spark, "archives")
    write_archives(corpus_table(spark, folder, "pages"), path)
    read = materialize(read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", "record_id", "refers_to_record", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))
    stored = read.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest"))
    return read.join(stored, "refers_to_record", "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"),
        F.coalesce("payload_digest", "digest").alias("payload_digest"), "record_type", "refers_to")
