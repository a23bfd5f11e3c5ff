"""Web archives of crawled pages: writing WARC files and reading them back.

Every record is a gzip member of its own, so a reader can start at any record.
Spark writes the files, which keeps them whole when tasks fail or run twice
and works on every file system that Spark writes to.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.storage import stored
from avimap.session import work_path
from avimap.sources.tables import read_table

LEAST_REVISIT_BYTES = 100
# Archives are written in rows of records that hold about so many bytes, and files of so many rows.
ROW_BYTES = 1 << 20
ROWS_PER_FILE = 64
READ_BYTES = 1 << 16
CRAWL_DATE = "2020-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's text writer closes each record with one byte, which serves as the member's last.
LAST_BYTE = "\x00"
_NO_ADDRESS = "about:blank"


def _member(content: bytes) -> bytes:
    """A gzip member without its last byte, which is LAST_BYTE.

    A member ends with the high byte of its length, which is 0 below 16 MiB;
    an empty member follows a longer record to end in the same way.
    """

    def pack(data: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(data) + packer.flush()

    done = pack(content)
    return (done if done[-1] == 0 else done + pack(b""))[:-1]


def _digest(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def _record(page: dict) -> bytes:
    payload = (page["html"] or "").encode("utf-8")
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or _NO_ADDRESS)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
        ("WARC-Date", CRAWL_DATE),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", _digest(payload)),
        ("WARC-Block-Digest", _digest(block)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields += [
            ("WARC-Profile", REVISIT_PROFILE),
            ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"),
        ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields)
    return head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, refers_to): the page with the same html and the smallest id, if another.

    Pages under LEAST_REVISIT_BYTES refer to none, nor do rows without an id
    to refer to.  Rows that repeat the smallest id are all kept in full.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    digest = F.when(F.octet_length("html") >= LEAST_REVISIT_BYTES, F.sha2("html", 256))
    repeated = (
        pages.select("page_id", digest.alias("digest"))
        .where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND refers_to IS NOT NULL")
        .select("digest", "refers_to")
    )
    joined = pages.withColumn("digest", digest).join(
        stored(repeated, "repeated-pages"), "digest", "left"
    )
    other = F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    return joined.select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(
    pages: DataFrame, path: str, row_bytes: int = ROW_BYTES, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a WARC record per page to the new folder ``path``.

    A null html is an empty payload, a null url becomes about:blank; further
    columns are ignored.  Files are bounded by their bytes, so that a reader can
    hold one: a record larger than a row counts for as many rows as it fills.
    """

    def row(members: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([LAST_BYTE.encode().join(members)], pa.binary())], ["value"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                for page in batch.slice(start, 256).to_pylist():
                    held.append(_member(_record(page)))
                    size += len(held[-1])
                    if size >= row_bytes:
                        yield row(held)
                        # Empty members, which readers pass over, fill the further rows.
                        for _ in range(size // row_bytes - 1):
                            yield row([_member(b"")])
                        held, size = [], 0
        if held:
            yield row(held)

    (
        with_revisits(pages)
        .mapInArrow(pack, "value binary")
        .select(F.col("value").cast("string").alias("value"))
        .write.option("lineSep", LAST_BYTE)
        .option("maxRecordsPerFile", rows_per_file)
        .text(path)
    )


def members(content: bytes) -> Iterator[bytes]:
    """The gzip members of a file one after the other, unpacked piece by piece."""
    at, end = 0, len(content)
    view = memoryview(content)
    while at < end:
        unpacker, out = zlib.decompressobj(31), []
        while not unpacker.eof:
            piece = view[at : at + READ_BYTES]
            if not piece:
                raise ValueError("the archive ends within a record")
            out.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(out)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def read_record(record: bytes) -> dict:
    """Take a record apart by its lengths and check both digests."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if rest[length:] != b"\r\n\r\n" or _digest(block) != fields["warc-block-digest"]:
        raise ValueError(f"damaged record {fields.get('warc-record-id')}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_fields(http)["content-length"])
    whole = fields["warc-type"] == "response"
    if whole and (len(payload) != size or _digest(payload) != fields["warc-payload-digest"]):
        raise ValueError(f"damaged payload {fields.get('warc-record-id')}")
    return {
        "page_id": _page_id(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if whole else None,
    }


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read all records of the archives in ``path``; a damaged one raises an error.

    A revisit has no payload of its own, but the size and digest of the one it
    refers to.  Without ``with_payload`` that column is left out.
    """
    schema = RECORD if with_payload else RECORD.remove(len(RECORD) - 1)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in members(content.as_py()):
                    if record:
                        rows.append(read_record(record))
                        held += len(record)
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = "page_id long, url string, record_type string, refers_to long, payload_bytes long"
    types += ", payload_digest string" + ", payload binary" * with_payload
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(unpack, types)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new shared folder and list the records read back from it."""
    path = work_path(spark, "archives", unique=True)
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
