"""Web archives (WARC): writing pages, and a reader that survives damage.

Each record is a gzip member of its own. The reader checks every member or
plain record: it must decompress, have its stated length, end in an empty
line and match its digests. After a failed check it searches for the next
member or version line, goes on from there, and reports the bytes between as a
gap, so that one bad block costs one record. A member of many records is
searched in the same way, as far as it decompresses."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r?\n")
_NEXT_INSIDE = re.compile(rb"WARC/1\.\d\r?\n")
_SAME_PAYLOAD = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "file string, at long, type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
GAP = "file string, gap_start long, gap_end long, reason string"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(record_id: str, url: str, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """A response record with the page, or a revisit that names an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as one gzip member whose last byte is zero.

    The last byte is the highest of the length, so only members of 16 MB and
    more need an empty member behind them for it."""
    packed = zlib.compress(data, 6, 31)
    return packed if packed[-1] == 0 else packed + zlib.compress(b"", 6, 31)


def _record(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; ValueError if a check fails."""
    body = data.find(b"\r\n\r\n", at) + 4
    if not data.startswith(_VERSION, at) or body < 4:
        raise ValueError("no record header")
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = body + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length or cut short")
    block, kind = data[body:end], fields.get("warc-type", "")
    http, gap, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
    proven = False
    for name, part in (("warc-block-digest", block), ("warc-payload-digest", payload)):
        stated = fields.get(name, "")
        if stated.lower().startswith("sha1:") and (kind != "revisit" or part is block):
            if stated[5:] != digest(part):
                raise ValueError(f"{name} differs")
            proven = True
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http) if kind == "revisit" else None
    return {"type": kind, "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
            "payload_bytes": int(length[1]) if length else len(payload), "payload": payload, "proven": proven}, end + 4


def _inflated(data: bytes, at: int) -> bytes:
    """What the damaged member at ``at`` decompresses to before it fails."""
    stream, out, rest = zlib.decompressobj(31), [], b""
    for most in (1 << 20, 1 << 10, 1):
        # After a failure the same bytes are read again in smaller steps.
        while not stream.eof:
            if not rest:
                rest, at = data[at:at + (1 << 16)], at + (1 << 16)
            before, ended = stream.copy(), not rest
            try:
                out.append(stream.decompress(rest, most))
            except zlib.error:
                stream = before
                break
            rest = stream.unconsumed_tail
            if ended and not out[-1]:
                return b"".join(out)
    return b"".join(out)


def _packed_end(data: bytes, at: int, size: int) -> int:
    """Where the first ``size`` bytes of the member at ``at`` end in the file."""
    stream = zlib.decompressobj(31)
    stream.decompress(memoryview(data)[at:], size)
    return len(data) - len(stream.unconsumed_tail or stream.unused_data)


def _items_of(data: bytes, at: int) -> tuple[list[dict], int, str]:
    """Records and inner gaps of the member, or the plain record, at ``at``,
    where they end, and what is wrong with the member behind them."""
    if not data.startswith(_MEMBER, at):
        record, end = _record(data, at)
        return [record | {"at": at}], end, ""
    stream, fault, corrupt = zlib.decompressobj(31), "", False
    try:
        inner = stream.decompress(memoryview(data)[at:])
        if not stream.eof:
            fault = "member is cut short"
    except zlib.error as error:
        inner, fault, corrupt = _inflated(data, at), f"member does not decompress: {error}", True

    def read(inner: bytes, at: int) -> tuple[list[dict], int, str]:
        record, end = _record(inner, at)
        if corrupt and not record["proven"]:
            raise ValueError("no digest, in a corrupt member")
        return [record | {"at": at, "end": end}], end, ""

    found = list(_search(inner, read, _NEXT_INSIDE))
    sound = [k for k, item in enumerate(found) if "at" in item]
    # Headers have no digest, so a lone record in corrupt bytes cannot be trusted.
    if (found or fault) and (not sound or corrupt and len(found) == 1):
        raise ValueError(fault or found[0]["reason"])
    if fault:
        found = found[:sound[-1] + 1]
        end = _packed_end(data, at, found[-1]["end"])
    else:
        end = len(data) - len(stream.unused_data)
    return [item | {"at": at} if "at" in item else
            {"gap_start": at, "gap_end": end, "reason": f"{item['reason']}, bytes {item['gap_start']} to {item['gap_end']} of the member"}
            for item in found], end, fault


def _search(data: bytes, read: Callable[[bytes, int], tuple[list[dict], int, str]], following: re.Pattern) -> Iterator[dict]:
    """All that ``read`` finds sound; after a failure it is tried again where
    ``following`` matches next."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            items, end, fault = read(data, at)
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            found = following.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"gap_start": gap, "gap_end": at, "reason": reason}
            gap = None
        yield from items
        at = end
        if fault:
            gap, reason = at, fault
            found = following.search(data, at)
            at = found.start() if found else len(data)
    if gap is not None:
        yield {"gap_start": gap, "gap_end": len(data), "reason": reason}


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive, and every gap between them.

    Records have ``at``, the start of their member; gaps have gap_start,
    gap_end and the reason of the first failed check. A gap between records of
    one member spans the member, and its reason names the bytes inside."""
    return _search(data, _items_of, _NEXT)


def write_pages(pages: DataFrame, path: str, date: str, min_bytes: int = 0, per_file: int = 2000) -> None:
    """Write one record per page (page_id, url, html) under ``path``.

    Of pages with equal html of at least ``min_bytes`` bytes, the one with the
    largest page_id is stored and the others refer to it. NULL html is an
    empty page, a NULL url an empty one. Files hold up to ``per_file``
    records. Spark's text writer stores them, so any storage will do; it puts
    the zero byte that ends each member."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        html.alias("html"), F.sha1(html).alias("sha"))
    first = (rows.where(F.octet_length("html") >= min_bytes).groupBy(F.col("sha").alias("same"))
             .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256).to_pydict()
                yield pa.RecordBatch.from_arrays([pa.array([
                    member(page_record(f"urn:page:{i}", url, date, body, None if to in (None, i) else f"urn:page:{to}"))[:-1]
                    for i, url, body, to in zip(part["page_id"], part["url"], part["html"], part["stored"])], pa.binary())],
                    names=["member"])

    (rows.join(first, rows.sha == first.same, "left").select("page_id", "url", "html", "stored")
     .mapInArrow(build, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``, gzip or plain.

    Rows have the columns of RECORD, then those of GAP; one of the two parts
    is NULL. Without ``payloads`` their bytes are checked but not returned.
    A file is read whole by one task; an empty file gives no row."""
    names = [c.split()[0] for c in (RECORD + ", " + GAP.partition(", ")[2]).split(", ")]
    schema = RECORD + ", " + GAP.partition(", ")[2]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types)], names=names)
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for row in salvage(content.as_py()):
                    rows.append(row | {"file": file.as_py()} | ({} if payloads else {"payload": None}))
                    if len(rows) == 256:
                        yield out(rows)
                        rows = []
                yield out(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)
