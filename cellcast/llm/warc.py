"""WARC archives of page captures: writing, reading, and assembly of the records of a capture."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.tables import apart

RECORDS_PER_FILE = 6000
BATCH_BYTES = 8 << 20
EOL = "\r\n"
_RECORD = "record_id string, kind string, concurrent_to string, refers_to string, uri string, fields string, payload_bytes bigint, payload_digest string, payload binary"


def _record_id(kind: str, *key: Column) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(kind), *(F.coalesce(k.cast("string"), F.lit("-")) for k in key)))
    cuts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: dict[str, Column | str], block: Column) -> Column:
    """Header lines, an empty line and the block; a header without a value is left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v) for k, v in named.items()]
    return F.concat(F.concat_ws(EOL, F.lit("WARC/1.1"), *lines), F.lit(EOL * 2), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", date: str = "2025-01-01T00:00:00Z", min_revisit_bytes: int = 100) -> None:
    """Write a request, a response and a metadata record per page to gzipped WARC files.

    Of pages with equal bodies of at least ``min_revisit_bytes``, the one with the smallest id
    is written in full; the others are revisit records that refer to it. The records of a
    capture name its response in WARC-Concurrent-To. A null body is written as an empty one.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\s\p{Cntrl}]", "%20")
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    long = F.octet_length("body") >= min_revisit_bytes
    first = rows.where(long).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = apart(first.where("n > 1").select("digest", "first", F.lit(True).alias("long")))
    rows = rows.withColumn("long", long).join(first, ["digest", "long"], "left")
    again = F.col("first") < F.col("id")
    own = _record_id("response", F.col("id"), F.col("url"), F.col("digest"))
    # The page written in full may have another address, so ids of revisited pages leave it out.
    target = _record_id("response", F.col("first"), F.lit(""), F.col("digest"))
    own = F.when(F.col("first") == F.col("id"), target).otherwise(own)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL * 2}"), F.when(again, F.lit("")).otherwise(F.col("body")))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": date}
    capture = {**common, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")), "WARC-Refers-To": F.when(again, target), "Content-Type": "application/http; msgtype=response"}
    side = {**common, "WARC-Concurrent-To": own}
    get = F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{EOL * 2}"))
    about = F.concat(F.lit("capture-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(EOL))
    key = (F.col("id"), F.col("url"), F.col("digest"))
    records = F.array(
        _record("request", _record_id("request", *key), {**side, "Content-Type": "application/http; msgtype=request"}, get),
        _record(F.when(again, F.lit("revisit")).otherwise(F.lit("response")), own, capture, http),
        _record("metadata", _record_id("metadata", *key), {**side, "Content-Type": "application/warc-fields"}, about),
    )
    # A record ends with two line ends, which is what the text writer puts after each row.
    writer = rows.select(F.explode(records)).write.option("lineSep", EOL * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _parse(with_payload: bool):
    names = [part.split()[0] for part in _RECORD.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for h, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    kind, fields, payload = h.get("warc-type"), None, None
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                    elif kind == "metadata":
                        fields = block.decode("utf-8", "replace")
                    size, digest = (len(payload), sha256(payload).hexdigest()) if payload is not None else (None, None)
                    rows.append((h.get("warc-record-id"), kind, h.get("warc-concurrent-to"), h.get("warc-refers-to"), h.get("warc-target-uri"), fields, size, digest, payload if with_payload else None))
                    held += len(payload or b"") if with_payload else 200
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    return run


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, with size and SHA-256 of payloads.

    ``with_payload=False`` leaves the payload column null for callers that need no bodies.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_parse(with_payload), _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Bring the records of each capture together: one row with nested request, response and
    metadata.

    Requests and metadata carry the id of their response, so all records of a capture share a
    key and one shuffle joins them. A missing part is null. A record that occurs twice counts
    once. Revisits stand in ``response`` with kind ``revisit``.
    """
    capture = F.coalesce("concurrent_to", "record_id")
    request = F.struct("record_id", "uri")
    response = F.struct("record_id", "kind", "uri", "refers_to", "payload_bytes", "payload_digest", "payload")
    metadata = F.struct("record_id", "fields")
    return records.groupBy(capture.alias("capture_id")).agg(
        F.max(F.when(F.col("kind") == "request", request)).alias("request"),
        F.max(F.when(F.col("kind").isin("response", "revisit"), response)).alias("response"),
        F.max(F.when(F.col("kind") == "metadata", metadata)).alias("metadata"),
    )


def capture_index(captures: DataFrame) -> DataFrame:
    """One row per capture: its page, payload size and digest, and the page it revisits.

    A revisit has no payload of its own; size and digest are those of the response it names.
    """
    page = F.expr(r"try_cast(regexp_extract(metadata.fields, 'capture-id: ([0-9-]+)', 1) AS bigint)")
    rows = captures.select("capture_id", page.alias("page_id"), "response.kind", "response.refers_to", "response.payload_bytes", "response.payload_digest")
    full = rows.where("kind = 'response'").select(F.col("capture_id").alias("refers_to"), F.col("page_id").alias("first"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    return rows.join(apart(full), "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.col("first").alias("refers_to"),
    )
