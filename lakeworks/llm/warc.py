"""Web archives: writing pages as WARC records and reading them back whole.

Responses are stored with chunked transfer framing.  A record larger than a
segment is cut into a first record and continuation records.  The reader
groups these by the identifier of the first, orders them by segment number,
checks that none is missing and that the lengths add up, and then removes
the framing.  Equal payloads are stored once; the other pages revisit them.

Every task writes files with names of its own and reports them in a
manifest, so files of a failed attempt are never read.
"""

from __future__ import annotations

import gzip
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.text import text_bytes
from lakeworks.session import materialize, output_dir, read_table

SEGMENT_BYTES = 32 * 1024
FILE_BYTES = 64 * 1024 * 1024
CHUNK_BYTES = 8 * 1024

RECORD = ("page string, uri string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary, complete boolean")
SEGMENT = "origin string, number int, total long, head binary, block binary"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is cut off")
        parts.append(body[line + 2:at])
        at += 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record; fields without a value are left out."""
    fields = fields | {"Content-Length": len(block)}
    head = "".join(f"{k}: {str(v).translate({10: ' ', 13: ' '})}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_records(page: str | None, uri: str | None, payload: bytes, refers_to: str | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or the segments of a response."""
    own = f"<urn:uuid:{uuid.uuid4()}>"
    common = {"X-Page": page, "WARC-Target-URI": uri, "WARC-Date": "2026-01-01T00:00:00Z"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Payload-Length: {len(payload)}\r\n"
    first = common | {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Payload-Digest": "sha1:" + digest(payload)}
    if refers_to is not None:
        yield record(first | {"WARC-Type": "revisit", "X-Refers-To-Page": refers_to}, (http + "\r\n").encode())
        return
    block = (http + "Transfer-Encoding: chunked\r\n\r\n").encode() + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield record(first, block)
        return
    yield record(first | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], start=2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                      "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Fields, their raw text and the block of every record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        fields = fields_of(b"".join(lines))
        yield fields, b"".join(lines), stream.read(int(fields["content-length"]))


def fields_of(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def finished(fields: dict[str, str], block: bytes, whole: bool = True) -> tuple:
    """A row of ``RECORD`` from the fields and the full block of a response or revisit."""
    http, _, body = block.partition(b"\r\n\r\n")
    inner = fields_of(http)
    page, uri, given = fields.get("x-page"), fields.get("warc-target-uri"), fields.get("warc-payload-digest", "")
    given = given.removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        return page, uri, "revisit", fields.get("x-refers-to-page"), int(inner["x-payload-length"]), given, None, True
    payload = None
    if whole:
        try:
            payload = unchunked(body) if inner.get("transfer-encoding") == "chunked" else body
        except ValueError:
            pass
    if payload is None:
        return page, uri, "response", None, None, None, None, False
    return page, uri, "response", None, len(payload), digest(payload), payload, digest(payload) == given


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                      schema=schema)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write one record per row into compressed archives under ``folder``; returns their manifest.

    ``folder`` must be reachable from all executors by a path or URI that
    pyarrow opens.  Of equal payloads of ``least_bytes`` or more, the smallest
    key holds the response and rows with other keys revisit it.  A null
    ``html`` is an empty payload.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("uri"), text_bytes(F.col(html)).alias("payload"))
    hashed = rows.withColumn("hash", F.sha1("payload"))
    copies = (hashed.filter(F.length("payload") >= least_bytes).groupBy("hash")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash", "first"))
    other = ~F.col("first").eqNullSafe(F.col("key")) & F.col("first").isNotNull() & (F.length("payload") >= least_bytes)
    ready = hashed.join(copies, "hash", "left").select(
        F.col("key").cast("string").alias("page"), "uri", "payload",
        F.when(other, F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, out, n = "", None, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page", "uri", "payload", "refers_to")), strict=True):
                if out is None:
                    name, n = f"{uuid.uuid4()}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                for piece in page_records(*row):
                    out.write(gzip.compress(piece, 4))
                    n += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", n))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", n))
        if done:
            yield _table(done, pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return materialize(ready.mapInArrow(write, "path string, records long"))


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every response and revisit of the archives in ``manifest``, segments put together.

    Columns: ``page``, ``uri``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest``, ``payload`` (null for revisits) and
    ``complete``, which is false where segments are missing, lengths do not
    add up, or the framing or digest is wrong.
    """
    record_schema = pa.schema([("page", pa.string()), ("uri", pa.string()), ("record_type", pa.string()),
                               ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                               ("payload", pa.binary()), ("complete", pa.bool_())])
    segment_schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                                ("head", pa.binary()), ("block", pa.binary())])

    def reader(segments: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema, rows, held = segment_schema if segments else record_schema, [], 0
            for path in (p for batch in batches for p in batch["path"].to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                    for fields, head, block in parse_records(io.BufferedReader(plain, 1 << 20)):
                        number = fields.get("warc-segment-number")
                        if (number is not None) != segments:
                            continue
                        if segments:
                            total = fields.get("warc-segment-total-length")
                            rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(number),
                                         total and int(total), head if number == "1" else None, block))
                        elif fields["warc-type"] in ("response", "revisit"):
                            rows.append(finished(fields, block))
                        held += len(block)
                        if held > 8 << 20:
                            yield _table(rows, schema)
                            rows, held = [], 0
            if rows:
                yield _table(rows, schema)
        return read

    @F.arrow_udf(f"struct<{RECORD}>")
    def assemble(groups: pa.Array) -> pa.Array:
        rows = []
        for parts in groups.to_pylist():
            head = next((p["head"] for p in parts if p["head"] is not None), None)
            if head is None:
                rows.append((None, None, "continuation", None, None, None, None, False))
                continue
            block = b"".join(p["block"] for p in parts)
            whole = [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block)
            rows.append(finished(fields_of(head), block, whole))
        return pa.StructArray.from_arrays(_table(rows, record_schema).columns, fields=list(record_schema))

    files = manifest.select("path").repartition(max(1, min(manifest.count(), 100_000)), "path")
    whole = files.mapInArrow(reader(False), RECORD)
    ordered = F.array_sort(F.collect_list(F.struct("number", "total", "head", "block")))
    joined = files.mapInArrow(reader(True), SEGMENT).groupBy("origin").agg(ordered.alias("parts"))
    return whole.unionByName(joined.select(assemble("parts").alias("r")).select("r.*"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    folder = output_dir(spark, tables_dir, "warc", uuid.uuid4().hex)
    pages = read_table(spark, tables_dir, "pages")
    id_type = dict(pages.dtypes)["page_id"]
    return read_archives(write_archives(pages, folder)).select(
        F.col("page").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))
