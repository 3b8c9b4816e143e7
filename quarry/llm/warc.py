"""Web archives: writing deduplicated WARC files and reading them back, damaged ones included.

Files hold one gzip member per record (WARC 1.1, ISO 28500). The reader checks
every record; where a check fails it searches for the next member or version
line that starts a valid record, goes on from there, and reports the bytes
between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import staged, table
from quarry.session import scratch_path

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
CRAWL_DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
CHUNK = 1 << 16

SCHEMA = ("file string, offset long, length long, record_type string, record_id string, uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _hex(digest: str) -> str | None:
    kind, _, value = digest.partition(":")
    return base64.b32decode(value).hex() if kind == "sha1" and len(value) == 32 else value or None


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None, date: str = CRAWL_DATE) -> bytes:
    """One WARC record of an HTTP response; with ``refers_to``, a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", uri), "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _sha1(payload), "WARC-Block-Digest": _sha1(block),
        **({"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE} if refers_to else {}),
        "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    """``data`` as gzip ending in a zero byte, which closes the length of any member below 16 MB.

    Longer data get an empty member appended.
    """
    packed = gzip.compress(data, 6, mtime=0)
    return packed if packed.endswith(b"\0") else packed + gzip.compress(b"", mtime=0)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _length(text: str) -> int:
    """A length as written in a header: digits only, so no record ends before its start."""
    if not (text.isascii() and text.isdigit() and len(text) < 20):
        raise ValueError("no length")
    return int(text)


def _parse(data: bytes, at: int) -> tuple[int, dict]:
    """End and content of the plain record at ``at``. Raises ValueError where a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head < 0:
        raise ValueError("no record starts here")
    fields = _fields(data[at:head])
    end = head + 4 + _length(fields.get("content-length", ""))
    block = data[head + 4:end]
    if data[end:end + 4] != b"\r\n\r\n" or fields.get("warc-block-digest", _sha1(block)) != _sha1(block):
        raise ValueError("the block is damaged")
    kind, payload, size = fields.get("warc-type"), block, len(block)
    digest = fields.get("warc-payload-digest", "")
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _length(_fields(http).get("content-length", str(len(payload)))) if kind == "revisit" else len(payload)
    if kind == "revisit":
        payload = None
    elif digest and digest != _sha1(payload):
        raise ValueError("the payload is damaged")
    return end + 4, {
        "record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"), "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, "payload_bytes": size,
        "payload_digest": _hex(digest or _sha1(payload or b"")), "payload": payload}


def _inflate(data: bytes, at: int) -> tuple[int, bytes]:
    """End and content of the gzip member at ``at``, fed piece by piece so that later members are not copied."""
    stream, out, end = zlib.decompressobj(31), [], at
    while not stream.eof:
        piece = data[end:end + CHUNK]
        if not piece:
            raise ValueError("the member is cut off")
        out.append(stream.decompress(piece))
        end += len(piece)
    return end - len(stream.unused_data), b"".join(out)


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive with its offset and length, and every stretch of bytes that yields none.

    Gaps have the record_type "gap". A member may hold several records; if one
    of them is damaged, the others are kept and the gap names the whole member.
    """
    at, lost = 0, None
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                end, plain = _inflate(data, at)
                found = [*salvage(plain)] if plain and not plain.startswith(MEMBER) else []
                if plain and not any(x["record_type"] != "gap" for x in found):
                    raise ValueError("no record in the member")
            else:
                end, one = _parse(data, at)
                found = [one]
        except (ValueError, zlib.error):
            lost = at if lost is None else lost
            start = _START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if lost is not None:
            yield {"record_type": "gap", "offset": lost, "length": at - lost}
            lost = None
        yield from (x | {"offset": at, "length": end - at} for x in found)
        at = end
    if lost is not None:
        yield {"record_type": "gap", "offset": lost, "length": len(data) - lost}


@F.arrow_udf(T.BinaryType())
def packed_record(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Record of (record id, uri, payload, id referred to), as gzip without its last byte, a zero."""
    for batch in columns:
        yield pa.array((_member(record(i or "", u or "", p or b"", r))[:-1]
                        for i, u, p, r in zip(*(c.to_pylist() for c in batch))), pa.binary())


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes page_id, url and html as WARC files of up to 5,000 records.

    Of pages with equal html of at least 1,000 bytes, the one with the largest
    page_id is stored; the others refer to it. Null html is an empty payload.

    Spark's text writer puts a separator after every row. With a zero byte as
    separator, which is how each member ends, the files are plain gzip, and
    they are committed in any file system Spark can write to.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (keyed.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).where(F.col("pages") > 1))
    joined = keyed.join(staged(repeated.drop("pages"), "repeated-payloads"), "digest", "left")
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.concat(F.lit("urn:page:"), F.col("original").cast("string")))
    (joined.select(packed_record(name, F.col("url"), F.col("payload"), original).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the WARC files under ``path``; each file is read as a whole by one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in SCHEMA.split(", ")])
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append({k: found.get(k) for k in names} | {"file": file.as_py()})
                    size += len(found.get("payload") or b"")
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, SCHEMA)


def page_records(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of records written by ``write_archive``.

    Nothing of such an archive may be unreadable: a gap fails the job, with its place.
    """
    def page(column: str):
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    kind = F.when(F.col("record_type") == "gap", F.raise_error(F.concat(
        "length", F.lit(" unreadable bytes at "), "offset", F.lit(" of "), "file")).cast("string")).otherwise(F.col("record_type"))
    return records.where(F.col("record_type").isin("response", "revisit", "gap")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", kind.alias("record_type"), page("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC files and read back: payload size and digest, record type, page referred to."""
    path = scratch_path(spark, "warc")
    write_archive(table(spark, root, "pages"), path)
    return page_records(read_archive(spark, path))
