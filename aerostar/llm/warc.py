"""Write web pages as WARC archives and read them back.

Each page is one response record with a chunked HTTP body, or, if an earlier page (by id) has the same payload, a
revisit record that refers to it. A block over ``SEGMENT_BYTES`` goes on in continuation records. The reader passes
whole records on at once; the segments of others are grouped by the identifier of the record they began in, ordered by
segment number and checked against the total length before the chunked framing is decoded. Every payload is checked
against its digest.

A null payload reads as empty, and a null URL is left out. If several pages with equal payloads share the smallest id,
or have none at all, they are all responses. Other columns of the input are not looked at.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.common import broadcast_if_small, dealt_out, stored
from aerostar.llm.files import create_file, open_file
from aerostar.session import new_run_folder

SEGMENT_BYTES = 65_536
CHUNK_BYTES = 32_768
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def digest(payload: bytes) -> str:
    """Upper-case base-32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size
        if len(parts[-1]) < size or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its size says")
        at += 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One compressed WARC record; fields that are None are left out."""
    lines = [f"{k}: {v}" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None]
    head = "WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_records(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name = f"<{uuid.uuid4().urn}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name,
        "WARC-Target-URI": url and "".join(url.splitlines()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response", "Page-ID": page_id,
    }
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield record({**fields, "WARC-Profile": PROFILE, "Refers-To-Page-ID": refers_to},
                     http + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield record({**fields, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def _write(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            for page_id, url, html, first in batch[["page_id", "url", "html", "refers_to"]].itertuples(index=False):
                if out is None:
                    name, out = create_file(folder, ".warc.gz")
                for data in page_records(None if pd.isna(page_id) else int(page_id), url, html,
                                         None if pd.isna(first) else int(first)):
                    out.write(data)
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name]})

    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in ``folder``; returns their names as ``file``. Payloads of less
    than ``min_revisit_bytes`` are always written out."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(html).alias("sha1"))
    repeated = stored(
        rows.where(F.octet_length(html) >= min_revisit_bytes).groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"), "repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    linked = rows.join(broadcast_if_small(repeated), "sha1", "left").select(
        "page_id", "url", "html", refers_to.alias("refers_to"))
    return stored(linked.mapInPandas(_write(folder), "file string"), "archives")


def read_records(name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of a compressed archive, holding one record at a time."""
    with open_file(name) as file:
        data = file.read(READ_BYTES)
        while data:
            unpacker, parts = zlib.decompressobj(31), []
            while not unpacker.eof:
                if not data and not (data := file.read(READ_BYTES)):
                    raise ValueError(f"{name} ends within a record")
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            yield fields, rest[: int(fields["Content-Length"])]
            data = data or file.read(READ_BYTES)


def decode(fields: dict[str, str], block: bytes) -> tuple:
    """The page of a whole record: the columns of ``RECORD`` and the payload, which is None for a revisit."""
    http, _, body = block.partition(b"\r\n\r\n")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
    said, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "revisit":
        length = int(http.rpartition(b"Content-Length: ")[2])
    else:
        payload = unchunked(body)
        length = len(payload)
        if digest(payload) != said:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    return (number["Page-ID"], fields.get("WARC-Target-URI"), fields["WARC-Type"], number["Refers-To-Page-ID"], length,
            said, payload)


COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=COLUMNS)
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages of whole records, and segments with their origin, number, total length, fields and data."""
    def frame(pages: list[tuple], segments: list[tuple]) -> pd.DataFrame:
        parts = pd.DataFrame(segments, columns=["origin", "number", "total", "fields", "data"])
        both = pd.concat([_frame(pages), parts.astype({"number": "Int64", "total": "Int64"})], ignore_index=True)
        return both.astype(object).where(both.notna(), None)

    for batch in batches:
        for name in batch["file"]:
            pages, segments, size = [], [], 0
            for fields, block in read_records(name):
                if "WARC-Segment-Number" in fields:
                    total = fields.get("WARC-Segment-Total-Length")
                    segments.append((fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                                     int(fields["WARC-Segment-Number"]), total and int(total), fields, block))
                else:
                    pages.append(decode(fields, block))
                size += len(block)
                if size > 16 * READ_BYTES:
                    yield frame(pages, segments)
                    pages, segments, size = [], [], 0
            yield frame(pages, segments)


def _reassemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for parts in batch["parts"]:
            block = b"".join(p["data"] for p in parts)
            if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
                raise ValueError(f"segments of {parts[0]['fields']} are missing")
            rows.append(decode(dict(parts[0]["fields"]), block))
        yield _frame(rows)


def read_archives(files: DataFrame) -> DataFrame:
    """The pages of archives: page_id, url, record_type, refers_to, payload_bytes, payload_digest, and payload, which
    is null for revisits."""
    read = stored(
        dealt_out(files).mapInPandas(
            _read, f"{RECORD}, payload binary, origin string, number long, total long, fields map<string, string>, "
                   "data binary"), "records")
    segments = read.where("origin is not null").groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "total", "data"))).alias("sorted"),
        F.first(F.when(F.col("number") == 1, F.col("fields")), ignorenulls=True).alias("fields"))
    parts = segments.select(F.transform("sorted", lambda p: F.struct(
        p["number"].alias("number"), p["total"].alias("total"), p["data"].alias("data"),
        F.col("fields").alias("fields"))).alias("parts"))
    return read.where("origin is null").select(*COLUMNS).unionByName(
        parts.mapInPandas(_reassemble, f"{RECORD}, payload binary"))


def archive_report(pages: DataFrame) -> DataFrame:
    """Write all pages to new archives in the shared folder, read them back, and return what each record holds."""
    files = write_archives(pages, new_run_folder(pages.sparkSession, "archives"))
    return read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
