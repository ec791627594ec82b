"""WARC archives of web pages with an index of byte ranges.

Every record is a gzip member of its own. Writing yields an index first:
file, offset, length, URL and payload digest per record. Reading picks rows
of the index, sorts them by place and fetches neighbouring records with one
read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare, shared_path, stage

#: Bytes after which a writer starts the next file.
FILE_BYTES = 256 << 20
#: Bytes of an archive that one reading task covers, the largest single read, and the gap it may bridge.
BLOCK_BYTES, READ_BYTES, GAP_BYTES = 64 << 20, 4 << 20, 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "file string, offset bigint, length bigint, url string, digest string, record_type string, id string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_uri(key: str | None) -> str:
    return f"<urn:page:{quote(key, safe='')}>" if key is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _page_of(uri: str | None) -> str | None:
    return unquote(uri[len("<urn:page:") : -1]) if uri and uri.startswith("<urn:page:") else None


def encode_record(key: str | None, url: str | None, payload: bytes, digest: str, date: str, refers_to: str | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_uri(key)}",
             f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_uri(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


_URL_SAFE = "!#$%&'()*+,/:;=?@[]~"


def decode_record(member: bytes) -> dict:
    """Headers and payload of one compressed record; raises ValueError if the payload is damaged."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([^:\r\n]+): ?([^\r\n]*)", head.decode(), re.M))
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "id": _page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"], "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": size, "payload_digest": digest, "payload": payload if response else None,
    }


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` under ``folder`` and return the index.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id becomes a response and the others revisit it. A
    null page is an empty payload. Rows without an id are always responses,
    and so are rows that repeat the response's id. Other columns are not
    read. Index rows name only finished files: what a failed task leaves
    behind is never read. ``folder`` must be reachable from all executors.
    """
    spark = prepare(pages.sparkSession)
    source = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    digests = stage(
        source.where(F.octet_length("html") >= least_revisit_bytes).select("id", F.sha1("html").alias("sha")).dropna(),
        "page-digests")
    first = stage(
        digests.groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "page-copies")
    revisits = stage(
        digests.join(first, "sha").where("id != first").select("id", "sha", F.col("first").cast("string").alias("refers_to"))
        .distinct(), "page-revisits")
    # An id may stand for several payloads, of which only some have a copy elsewhere.
    rows = source.withColumn("sha", F.sha1("html")).join(revisits, ["id", "sha"], "left").withColumn("id", F.col("id").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    payload = row["html"].encode("utf-8", "surrogatepass")
                    digest = payload_digest(payload)
                    member = encode_record(row["id"], row["url"], payload, digest, date, row["refers_to"])
                    out.write(member)
                    kind = "response" if row["refers_to"] is None else "revisit"
                    index.append((name, at, len(member), row["url"], digest, kind, row["id"]))
                    at += len(member)
                if index:
                    names = [f.split()[0] for f in _INDEX.split(", ")]
                    types = [pa.int64() if "bigint" in f else pa.string() for f in _INDEX.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], names)
        finally:
            if out is not None:
                out.close()

    return stage(rows.select("id", "url", "html", "refers_to").mapInArrow(run, _INDEX), "warc-index")


def _reads(rows: list[dict]) -> Iterator[list[dict]]:
    """Rows in order of place, grouped so that each group is one read."""
    group: list[dict] = []
    for row in rows:
        if group and (
            row["file"] != group[0]["file"]
            or row["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP_BYTES
            or row["offset"] + row["length"] > group[0]["offset"] + READ_BYTES
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(selected: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that rows of an index point to.

    One row per index row: id (as text), url, record_type, refers_to,
    payload_bytes, payload_digest and, if wanted, payload (null for
    revisits). Digests of responses are checked against their payloads.
    """
    prepare(selected.sparkSession)
    block = F.floor(F.col("offset") / BLOCK_BYTES)
    placed = selected.select("file", "offset", "length").repartition("file", block).sortWithinPartitions("file", "offset")
    fields = [("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string())] + [("payload", pa.binary())] * payloads

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for group in _reads(batch.to_pylist()):
                start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
                with system.open_input_file(f"{root}/{group[0]['file']}") as f:
                    data = f.read_at(end - start, start)
                records = [decode_record(data[r["offset"] - start : r["offset"] - start + r["length"]]) for r in group]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], t) for n, t in fields], [n for n, _ in fields])

    schema = "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"
    return placed.mapInArrow(run, schema + ", payload binary" * payloads)


def archive_round_trip(pages: DataFrame, date: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read every record back, without payloads."""
    folder = shared_path(pages.sparkSession, "warc")
    index = write_archives(pages, folder, date, least_revisit_bytes=least_revisit_bytes)
    return read_records(index, folder, payloads=False)
