"""Web pages in WARC archives: writing with segments and revisits, and reassembly.

A record whose block is longer than a segment continues in continuation
records.  Reading groups those by the identifier of the record they continue,
orders them by segment number, checks the total length, and undoes the chunked
transfer framing of the HTTP response inside.  Pages with equal payloads are
stored once; the others are revisit records.

Archives are written by Spark's text sink: a record is a row, and the two
line ends that close a record are the sink's line separator.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import lookup, ship_package, stored

#: Smaller payloads are always stored in full: a revisit record would not be shorter.
REVISIT_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 4000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_PARSED = "record_id string, record_type string, page_id long, url string, refers_to long, digest string, origin string, segment int, total long, block binary"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[k : k + size]), payload[k : k + size]) for k in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; raises ValueError when the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        part = body[end + 2 : end + 2 + size]
        if len(part) < size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        out.append(part)
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response with its headers."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    named = {k: str(v).replace("\r", " ").replace("\n", " ") for k, v in fields.items() if v is not None}
    head = "".join(f"{k}: {v}\r\n" for k, v in {**named, "Content-Length": len(block)}.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The WARC records of one page, dated ``date``, each without the two line ends that close it."""
    own = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {"WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Page-ID": page_id}
    if refers_to is not None:
        return [_record({"WARC-Type": "revisit", **fields, "WARC-Profile": PROFILE, "WARC-Refers-To-Date": date, "Refers-To-Page-ID": refers_to}, HTTP_HEAD)]
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record({"WARC-Type": "response", **fields}, block)]
    parts = [block[k : k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    out = [_record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1}, parts[0])]
    for k, part in enumerate(parts[1:], 2):
        total = len(block) if k == len(parts) else None
        out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": k, "WARC-Segment-Total-Length": total}, part))
    return out


def write_archives(pages: DataFrame, path: str, *, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) to new gzipped files under ``path``.

    The payload is the html in UTF-8, empty for null.  Among payloads of 100
    bytes or more that are equal, that of the smallest page id is the response
    and the others revisit it; rows that repeat that id are responses too.  A
    null page id refers to the smallest id, or is a response where none has an
    id.  Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null").drop("n")
    marked = lookup(rows, shared, ["digest"]).withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page = [batch.column(c)[row].as_py() for c in ("page_id", "url", "payload", "digest", "refers_to")]
                made = page_records(*page, date, segment_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()).view(pa.string())], ["value"])

    lines = marked.mapInArrow(records, "value string").write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    lines.option("encoding", "UTF-8").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record of an uncompressed archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError("an archive ends inside a record")
        yield fields, block


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Every page of a set of archives, put together from its segments and checked.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and, unless
    ``payloads`` is false, ``payload``.  A revisit has the length of the
    response it stands for, and a null payload.  A missing segment, a wrong
    total length, broken framing or a wrong digest raises.
    """
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])

        def number(text: str | None) -> int | None:
            return None if text is None else int(text)

        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for f, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    get = f.get
                    rows.append((get("warc-record-id"), get("warc-type"), number(get("page-id")), get("warc-target-uri"), number(get("refers-to-page-id")), (get("warc-payload-digest") or "").removeprefix("sha256:"), get("warc-segment-origin-id", get("warc-record-id")), number(get("warc-segment-number")), number(get("warc-segment-total-length")), block))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for row in batch.to_pylist():
                segments = sorted(row["segments"], key=lambda s: s["segment"] or 1)
                block = b"".join(s["block"] for s in segments)
                if [s["segment"] or 1 for s in segments] != list(range(1, len(segments) + 1)) or (segments[0]["segment"] and segments[-1]["total"] != len(block)):
                    raise ValueError(f"segments are missing from {row['origin']}")
                payload = None
                if row["record_type"] == "response":
                    payload = http_payload(block)
                    if hashlib.sha256(payload).hexdigest() != row["digest"]:
                        raise ValueError(f"wrong payload digest in {row['origin']}")
                values = (row["page_id"], row["url"], row["record_type"], row["refers_to"], None if payload is None else len(payload), row["digest"], payload if payloads else None)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = stored(files.mapInArrow(parse, _PARSED), "records")
    segment = F.struct("segment", "total", "block")
    facts = ["record_type", "page_id", "url", "refers_to", "digest"]
    whole = records.where("segment is null").select("origin", *facts, F.array(segment).alias("segments"))
    # A group is one page: only the first segment has its facts.
    parts = records.where("segment is not null").groupBy("origin").agg(*[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in facts], F.collect_list(segment).alias("segments"))
    decoded = whole.unionByName(parts).mapInArrow(decode, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
    decoded = stored(decoded, "pages") if not payloads else decoded
    lengths = decoded.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("_length"))
    revisited = decoded.where("record_type = 'revisit'").select("payload_digest").distinct()
    pages = lookup(decoded, lengths.join(revisited, "payload_digest", "left_semi"), ["payload_digest"])
    pages = pages.withColumn("payload_bytes", F.coalesce("payload_bytes", "_length")).drop("_length")
    return pages if payloads else pages.drop("payload")
