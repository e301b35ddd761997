"""Web pages as WARC archives: written with an index, read back through it.

Writing yields one index row for each record (file, offset, length, URL, digest).
A reader selects index rows, sorts them, joins neighbouring byte ranges into a few
large reads, and never scans an archive. Pages whose payload is already in an
archive become revisit records, which refer to the record that holds it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.shared_files import new_file, open_file
from marketlens.session import fresh_workspace

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, url string, record_type string, digest string, path string, offset long, length long"
#: Ranges closer than this are read together, up to the size of one read.
MAX_GAP, MAX_READ = 1 << 16, 1 << 23
#: Archive bytes that one task reads, unless there are fewer for each core.
TASK_BYTES = 1 << 27


def digest_text(sha1: bytes) -> str:
    """A SHA-1 as WARC writes it: upper-case base 32."""
    return base64.b32encode(sha1).decode()


def record_id(page_id: int | None) -> str:
    """A URN that carries the page's number; a page without one gets a random URN."""
    if page_id is None:
        return uuid.uuid4().urn
    h = f"{page_id & (1 << 64) - 1:016x}"
    return f"urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15]}00-000000000000"


def page_of(urn: str | None) -> int | None:
    """The page's number in a URN that `record_id` has made."""
    if not urn or urn[23:24] != "8":
        return None
    number = int(urn[9:17] + urn[18:22] + urn[24:27] + urn[29], 16)
    return number - (1 << 64) if number >> 63 else number


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, size: int,
                 digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit without it."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    body = http if revisit else http + (payload or b"")
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <{record_id(page_id)}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <{record_id(refers_to)}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of a record that `record_bytes` has made, with the payload of a response."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page_of(fields["WARC-Record-ID"].strip("<>")),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields.get("WARC-Refers-To", "").strip("<>")),
        "payload_bytes": int(sizes["Content-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
        else digest_text(hashlib.sha1(payload).digest()),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of page_id, url and html; return the index.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, that with the
    smallest page_id is a response and the others revisit it. Null html is an
    empty payload. Rows that repeat the smallest page_id are responses too, and so
    are all rows of a payload whose page numbers are all null. A null URL is
    written as about:blank. Other columns are left out. An empty table gives an
    empty index. The index is a table in ``folder``.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"),
                             "sha1": F.sha1("payload")})
    repeated = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    placed = rows.join(repeated, "sha1", "left").select(
        "page_id", "url", "size", "sha1", F.when(revisit, F.col("first_id")).alias("refers_to"),
        "payload").withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, offset = "", None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if file is None:
                    path, file = new_file(f"{folder}/archives",
                                          f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz")
                digest = digest_text(bytes.fromhex(row["sha1"]))
                record = record_bytes(row["page_id"], row["url"], row["payload"], row["size"],
                                      digest, row["refers_to"], date)
                file.write(record)
                index.append({"page_id": row["page_id"], "url": row["url"],
                              "record_type": "response" if row["refers_to"] is None else "revisit",
                              "digest": digest, "path": path, "offset": offset,
                              "length": len(record)})
                offset += len(record)
            yield pa.RecordBatch.from_pylist(index, _arrow_index())
        if file is not None:
            file.close()

    placed.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _arrow_index() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (column.split() for column in _INDEX.split(", "))])


def joined_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of sorted index rows that one read covers."""
    run: list[dict] = []
    for row in rows:
        if run:
            end = run[-1]["offset"] + run[-1]["length"]
            if (row["path"] != run[0]["path"] or row["offset"] - end > MAX_GAP
                    or row["offset"] + row["length"] - run[0]["offset"] > MAX_READ):
                yield run
                run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name.

    Columns: page_id, record_type, refers_to, payload_bytes, payload_digest (of the
    full payload, also for revisits) and payload (null for revisits). An empty
    index gives an empty result, and repeated index rows give repeated records.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for run in joined_ranges(batch.to_pylist()):
                if run[0]["path"] != path:
                    path = run[0]["path"]
                    file = open_file(path)
                begin = run[0]["offset"]
                data = file.read_at(run[-1]["offset"] + run[-1]["length"] - begin, begin)
                records = [parse_record(data[r["offset"] - begin:r["offset"] - begin + r["length"]])
                           for r in run]
                yield pa.RecordBatch.from_pylist(records, schema)

    # The index is far smaller than what it names, so Spark cannot tell how many tasks this needs.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return (index.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset")
            .sortWithinPartitions("path", "offset")
            .mapInArrow(read, "page_id long, record_type string, refers_to long, "
                              "payload_bytes long, payload_digest string, payload binary"))


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages, then report each record as it is read back from the archives."""
    index = write_archives(tables.pages(spark, folder), fresh_workspace(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                      "refers_to")
