"""Web captures as WARC archives: writing them, and assembling each capture from its records.

A capture is a transaction of three records: the request, the response (or a revisit, when the same
payload is archived elsewhere) and metadata.  Request and metadata name their response in
WARC-Concurrent-To.  Spark's text writer produces the files, with the end of a WARC record as line
separator, so they go to whatever storage the session uses and a lost task is simply written again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
END_OF_RECORD = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures in one archive file.
CAPTURES_PER_FILE = 2000

RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("concurrent_to", pa.list_(pa.string())),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
    ("payload", pa.binary())])
RECORDS_DDL = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
               "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary")


def mark_revisits(pages: DataFrame, least_bytes: int, id_column: str = "page_id", payload_column: str = "html") -> DataFrame:
    """Adds payload (binary, null as empty), digest and refers_to: the id of the response that holds an equal payload.

    Of equal payloads of at least `least_bytes`, the one with the largest id is the response.
    """
    pages = (pages.withColumn("payload", F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8"))
             .withColumn("digest", F.sha1("payload")))
    repeated = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max(id_column).alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (pages.join(repeated, "digest", "left")
            .withColumn("refers_to", F.when(F.col("holder") != F.col(id_column), F.col("holder"))).drop("holder"))


def record_uri(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(capture.cast("string"), F.lit("null")), F.lit(f":{kind}>"))


def _record(kind: Column | str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A whole record but for the end; headers with a null value are left out.  The block is binary."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in
             {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id, **headers,
              "Content-Length": F.octet_length(block)}.items()]
    head = F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(END_OF_RECORD))
    return F.concat(F.encode(head, "UTF-8"), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, captured_at: str = "1970-01-01T00:00:00Z",
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Writes three records per page to gzipped WARC files in the new folder `path`.

    Null payloads are empty; a null url is written as no target.  Line ends in a url are dropped, as a header cannot hold them.
    """
    page, url = F.col(id_column), F.regexp_replace(F.col(url_column), r"[\r\n]", "")
    response = record_uri(page, "response")
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END_OF_RECORD))
    common = {"WARC-Date": F.lit(captured_at), "WARC-Target-URI": url}
    records = F.array(
        _record("request", record_uri(page, "request"), common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/http; msgtype=request")},
                F.encode(F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{END_OF_RECORD}")), "UTF-8")),
        _record(F.when(is_revisit, "revisit").otherwise("response"), response, common | {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Refers-To": F.when(is_revisit, record_uri(F.col("refers_to"), "response")),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE), "Content-Type": F.lit("application/http; msgtype=response")},
            F.concat(F.encode(http, "UTF-8"), F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")))),
        _record("metadata", record_uri(page, "metadata"), common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/warc-fields")},
                F.encode(F.concat(F.lit("capture: "), F.coalesce(page.cast("string"), F.lit("")), F.lit(CRLF)), "UTF-8")))
    (mark_revisits(pages, least_bytes, id_column, payload_column)
     .select(F.explode(F.transform(records, lambda r: r.cast("string"))).alias("value"))
     .write.option("lineSep", END_OF_RECORD).option("compression", "gzip").option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path))


def parse_records(data: bytes, keep_payload: bool = True) -> Iterator[dict]:
    """The records of one uncompressed WARC file, stepping from record to record by Content-Length."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        headers: dict[str, list[str]] = {}
        for line in data[at:body - 4].decode("utf-8", "replace").split(CRLF)[1:]:
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        one = {k: v[0] for k, v in headers.items()}
        at = body + int(one.get("content-length", 0))
        block, fields = data[body:at], {}
        if one.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size = int(length[1]) if one["warc-type"] == "revisit" and length else len(payload)
        else:
            payload, size = block, len(block)
            if one.get("content-type") == "application/warc-fields":
                fields = dict(x.split(": ", 1) for x in block.decode("utf-8", "replace").split(CRLF) if ": " in x)
        held = one.get("warc-type") != "revisit"
        digest = hashlib.sha1(payload).hexdigest() if held else one.get("warc-payload-digest", "").removeprefix("sha1:") or None
        yield {"record_id": one.get("warc-record-id"), "record_type": one.get("warc-type"), "target_uri": one.get("warc-target-uri"),
               "concurrent_to": headers.get("warc-concurrent-to", []), "refers_to": one.get("warc-refers-to"), "payload_digest": digest,
               "payload_bytes": size, "fields": list(fields.items()), "payload": payload if keep_payload and held else None}


def read_records(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """All records of the archives in a folder; digests and sizes are those of the payloads read.

    A revisit has no payload of its own: its digest and size are those it states.  Without
    `keep_payload` the payload column is null.
    """
    import gzip

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                records, size = [], 0
                for record in parse_records(data, keep_payload):
                    records.append(record)
                    size += len(record["payload"] or b"")
                    if len(records) >= 4096 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(records, schema=RECORDS)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema=RECORDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: capture_id, and nested response, request and metadata.

    Records join through WARC-Concurrent-To, whichever side states it.  `request` is the first by id
    and null where there is none; `metadata` holds all metadata fields, null where there is none.
    Records that belong to no response are left out.
    """
    as_struct = F.struct(*records.columns)
    heads = records.where(F.col("record_type").isin("response", "revisit"))
    others = records.where(F.col("record_type").isin("request", "metadata")).drop("payload")
    stated = heads.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture_id"))
    links = others.select("record_id", F.explode("concurrent_to").alias("capture_id")).unionByName(stated).distinct()
    linked = others.join(links, "record_id").withColumn("whole", F.struct(*others.columns))
    parts = linked.groupBy("capture_id").agg(
        F.min_by(F.when(F.col("record_type") == "request", F.col("whole")), F.when(F.col("record_type") == "request", F.col("record_id"))).alias("request"),
        F.min_by(F.when(F.col("record_type") == "metadata", F.col("whole")), F.when(F.col("record_type") == "metadata", F.col("record_id"))).alias("metadata"))
    return heads.select(F.col("record_id").alias("capture_id"), as_struct.alias("response")).join(parts, "capture_id", "left")
