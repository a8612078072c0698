"""Web archives in ZIP packages, read by byte range.

Pages are written as gzipped WARC records, one archive member and one index
member for each package, both stored uncompressed in the ZIP. A reader finds
the members from the central directory (with its ZIP64 extensions), reads the
index, and then fetches each record by its own byte range; nothing is
extracted.

Of records with equal payloads of at least ``revisit_bytes`` bytes, the one
with the least ``page_id`` is the response and the others are revisits that
name it. Rows that repeat that least ``page_id`` are responses too. A null
page has an empty payload, a null address no address header. An empty table
gives no archives and no records. Packages lie in a new folder of the shared
checkpoint storage; only those named by completed tasks are read, so a task
that is run again leaves no trace in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.staging import join_small, staged
from loomledger.session import checkpoint_root
from loomledger.tables import read_table

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.idx"
#: A package is closed once its records take this many bytes.
PACKAGE_BYTES = 128 << 20
#: Neighbouring records fetched with one read.
SPAN_BYTES = 4 << 20
#: Spans that one task reads, if there are enough to keep all tasks busy.
SPANS_A_TASK = 32


def _open(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path)


def warc_record(page_id, url: str | None, payload: bytes, first_id, date: str) -> bytes:
    """One gzipped record; a revisit if ``first_id`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = http if first_id is not None else http + payload
    head = [("WARC-Type", "response" if first_id is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if url is not None:
        head.insert(1, ("WARC-Target-URI", "".join(url.splitlines())))
    if first_id is not None:
        head += [("WARC-Refers-To", f"<urn:page:{first_id}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parse_record(packed: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Headers, HTTP head and payload of a gzipped record."""
    data = zlib.decompress(packed, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, http, payload


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """``name -> (offset, length)`` of the uncompressed members of a ZIP, from its directories alone."""
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 22 - 65_535 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack("<II", tail[end + 12:end + 20])
    if tail[end - 20:end - 16] == b"PK\x06\x07":  # the locator of a ZIP64 directory
        length, start = struct.unpack("<QQ", read(struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)[40:56])
    directory, at, found = read(start, length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, names, extras, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        local, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        extra, k = directory[at + 46 + names:at + 46 + names + extras], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack("<HH", extra[k:k + 4])
            if kind == 1:  # 64-bit values, only for the fields that overflow, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[k + 4:k + 4 + n // 8 * 8]))
                plain, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, local))
            k += 4 + n
        if method == 0:
            names_here, extras_here = struct.unpack("<HH", read(local + 26, 4))
            found[name] = (local + 30 + names_here + extras_here, plain)
        at += 46 + names + extras + comment
    return found


def _write_packages(folder: str, date: str):
    def run(batches):
        import pyarrow as pa
        rows = (r for b in batches for lo in range(0, b.num_rows, 200) for r in b.slice(lo, 200).to_pylist())
        for row in rows:
            path, offset, index = f"{folder}/{uuid.uuid4().hex}.wacz", 0, []
            system, place = _open(path)
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None:
                        record = warc_record(row["page_id"], row["url"], row["payload"], row["first_id"], date)
                        member.write(record)
                        index.append(f"{offset} {len(record)}\n")
                        offset += len(record)
                        row = next(rows, None) if offset < PACKAGE_BYTES else None
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})
    return run


def write_archives(pages: DataFrame, revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) into packages; returns ``(path, records)``, one row each."""
    folder = f"{checkpoint_root(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    system, place = _open(folder)
    system.create_dir(place, recursive=True)
    payload = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    hashed = payload.withColumn("digest", F.sha2("payload", 256))
    repeated = staged(hashed.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
                      .agg(F.min("page_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").drop("copies"), "repeated")
    first = F.when(F.col("least_id") != F.col("page_id"), F.col("least_id")).alias("first_id")
    marked = join_small(hashed, repeated, "digest", "left").select("page_id", "url", "payload", first)
    return staged(marked.mapInArrow(_write_packages(folder, date), "path string, records bigint"), "packages")


def _list_spans(batches):
    """Byte ranges of neighbouring records, with the records' lengths."""
    import pyarrow as pa
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, place = _open(path)
            spans: list[tuple[int, list[int]]] = []
            with system.open_input_file(place) as file:
                members = stored_members(file, file.size())
                start, _ = members[RECORDS]
                at, size = members[INDEX]
                file.seek(at)
                for line in io.BytesIO(file.read(size)):
                    offset, length = map(int, line.split())
                    if not spans or sum(spans[-1][1]) + length > SPAN_BYTES:
                        spans.append((start + offset, []))
                    spans[-1][1].append(length)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(spans)), pa.array([s for s, _ in spans], pa.int64()),
                 pa.array([n for _, n in spans], pa.list_(pa.int64()))], names=["path", "start", "lengths"])


def _read_spans(batches) -> Iterator:
    import pyarrow as pa
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def page(urn: str | None):
        return None if urn is None or urn.endswith(":None>") else int(urn[len("<urn:page:"):-1])

    for batch in batches:
        for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
            system, place = _open(path)
            with system.open_input_file(place) as file:
                file.seek(start)
                span = file.read(sum(lengths))
            rows, at = [], 0
            for n in lengths:
                headers, http, payload = parse_record(span[at:at + n])
                at += n
                digest, revisit = headers["WARC-Payload-Digest"][5:], headers["WARC-Type"] == "revisit"
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record at {start + at - n} of {path}")
                size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                rows.append((page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], digest,
                             size, page(headers.get("WARC-Refers-To")), None if revisit else payload))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages named in column ``path``: ids, address, type, digest, size and payload."""
    spans = staged(packages.select("path").mapInArrow(_list_spans, "path string, start bigint, lengths array<bigint>"), "spans")
    found = spans.count()
    tasks = min(found, max(packages.sparkSession.sparkContext.defaultParallelism, found // SPANS_A_TASK))
    return spans.repartition(max(tasks, 1), "path", "start").mapInArrow(
        _read_spans, "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
                     "refers_to bigint, payload binary")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and list the records."""
    return read_archives(write_archives(read_table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
