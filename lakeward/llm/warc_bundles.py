"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding whole
records, followed by a seek table with the compressed and plain size of every
frame (the public "seekable format": a skippable frame whose last four bytes
are a magic number).  A reader finds a record by decompressing one frame.

Tasks build the bundles, and Spark's own file writer stores them, so they can
lie in any store that Spark reaches, and a retried task leaves no half-written
files.  The writer is the text writer: one row is one file, and the magic
number that ends every bundle serves as the line ending.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.config import ensure_checkpoint_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 25
_SKIPPABLE = 0x184D2A5E
_SEEKABLE_MAGIC = bytes.fromhex("b1ea928f")
_BREAK = b"\r\n"


def record_bytes(page_id, url, payload: bytes | None, length: int, digest: str, refers_to) -> bytes:
    """One WARC/1.1 record; ``payload`` None makes a revisit record.

    The record holds the HTTP header of the page and, for a response, the
    payload.  The HTTP header's Content-Length is that of the full payload.
    """
    uri = "".join(c for c in (url or "") if c > " ")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if uri:
        head.append(f"WARC-Target-URI: {uri}")
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if payload is None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    block = http + (payload or b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return _BREAK.join(h.encode() for h in head) + block + 2 * _BREAK


def parse_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``(offset, length, headers, block)`` of each record of a plain frame."""
    at = 0
    while at < len(data):
        end = data.index(2 * _BREAK, at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        stop = start + int(headers["Content-Length"])
        yield at, stop + 4 - at, headers, data[start:stop]
        at = stop + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame without its last four bytes."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IB", len(sizes), 0)


def frames_of(bundle: bytes) -> list[tuple[int, int, int]]:
    """``(offset, compressed size, plain size)`` of each frame, read from the footer."""
    count, flags, magic = struct.unpack("<IB4s", bundle[-9:])
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    width = 12 if flags & 0x80 else 8
    at, out = 0, []
    for i in range(count):
        packed, plain = struct.unpack_from("<II", bundle, len(bundle) - 9 - (count - i) * width)
        out.append((at, packed, plain))
        at += packed
    return out


def _bundles(frame_bytes: int, bundle_bytes: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        frames: list[bytes] = []
        sizes: list[tuple[int, int]] = []
        held: list[bytes] = []
        size = 0

        def close_frame():
            nonlocal size
            if held:
                plain = b"".join(held)
                frames.append(pack(plain))
                sizes.append((len(frames[-1]), len(plain)))
                held.clear()
                size = 0

        def close_bundle():
            close_frame()
            out = pa.RecordBatch.from_arrays([pa.array([b"".join(frames) + seek_table(sizes)], pa.binary())], ["bundle"])
            frames.clear()
            sizes.clear()
            return out

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "length", "digest", "refers_to")]
            for i in range(batch.num_rows):
                page_id, url, html, length, digest, refers_to = (c[i].as_py() for c in columns)
                held.append(record_bytes(page_id, url, html, length, digest, refers_to))
                size += len(held[-1])
                if size >= frame_bytes:
                    close_frame()
                    if sum(s for s, _ in sizes) >= bundle_bytes:
                        yield close_bundle()
        if held or frames:
            yield close_bundle()

    return build


def write_bundles(
    pages: DataFrame, path: str, least_revisit: int = 0, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES
) -> None:
    """Write a record per row of ``pages(page_id, url, html)`` to bundles under the new folder ``path``.

    The payload is the html in UTF-8; NULL is an empty payload.  Of the
    records with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest page_id is a response and the others revisit it.
    Repeated rows that share this smallest page_id are all responses.  Rows
    without a page_id revisit one that has an id, and are responses otherwise.

    Digests are grouped with partial sums, and pages are then joined with the
    payloads that occur more than once.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("html")).select("*", F.sha1("html").alias("digest"), F.length("html").alias("length"))
    repeated = (
        rows.where(F.col("length") >= least_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND first_id IS NOT NULL")
        .select("digest", "first_id")
        .checkpoint()
    )
    revisit = F.expr("first_id IS NOT NULL AND NOT page_id <=> first_id")
    records = rows.join(repeated, "digest", "left").select(
        "page_id", "url",
        F.when(~revisit, F.col("html")).alias("html"),
        "length",
        base32("digest").alias("digest"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
    )
    bundles = records.mapInArrow(_bundles(frame_bytes, bundle_bytes), "bundle binary")
    (
        bundles.select(F.col("bundle").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", _SEEKABLE_MAGIC.decode("latin-1"))
        .text(path)
    )


def base32(digest: str):
    """Hexadecimal SHA-1 as upper-case base32, five bits at a time."""
    bits = F.lpad(F.conv(F.substring(digest, 1, 10), 16, 2), 40, "0")
    for at in (11, 21, 31):
        bits = F.concat(bits, F.lpad(F.conv(F.substring(digest, at, 10), 16, 2), 40, "0"))
    letters = [F.conv(F.substring(bits, 5 * i + 1, 5), 2, 32) for i in range(32)]
    return F.translate(F.concat(*letters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The index of the bundles under ``path``: one row per record.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``, then
    where the record lies: ``bundle, frame, frame_offset, frame_bytes,
    record_offset, record_bytes``.  The record offset counts from the start of
    the decompressed frame.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        number = lambda text: int(text) if (text := text.removeprefix("<urn:page:").rstrip(">")) != "None" else None
        for batch in batches:
            for bundle, content in zip(batch["path"], batch["content"], strict=True):
                for frame, (start, packed, plain) in enumerate(frames_of(content)):
                    rows = []
                    for at, length, headers, block in parse_records(unpack(content[start : start + packed], plain)):
                        http = block[: block.index(2 * _BREAK)].decode()
                        full = int(http.rpartition("Content-Length: ")[2])
                        refers = headers.get("WARC-Refers-To")
                        rows.append((
                            number(headers["WARC-Record-ID"]), full, headers["WARC-Payload-Digest"][5:], headers["WARC-Type"],
                            number(refers) if refers else None, bundle, frame, start, packed, at, length,
                        ))
                    out = pd.DataFrame(rows, columns=_INDEX.replace(" long", "").replace(" string", "").replace(" int", "").split(", "))
                    yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(index, _INDEX)


_INDEX = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "bundle string, frame int, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
)


def read_payloads(spark: SparkSession, index: DataFrame, path: str) -> DataFrame:
    """``(page_id, html)`` of the indexed response records under ``path``.

    Only the frames that hold wanted records are decompressed.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, content in zip(batch["path"], batch["content"], strict=True):
                for start, packed, _ in frames_of(content):
                    yield pd.DataFrame({"bundle": [bundle], "frame_offset": [start], "frame": [content[start : start + packed]]})

    def fetch(wanted: pd.DataFrame, frames: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(frames):
            plain = zstandard.ZstdDecompressor().decompress(frames["frame"].iloc[0])
            for r in wanted.itertuples():
                ((_, _, _, block),) = parse_records(plain[r.record_offset : r.record_offset + r.record_bytes])
                out.append((r.page_id, block[block.index(2 * _BREAK) + 4 :].decode()))
        return pd.DataFrame(out, columns=["page_id", "html"])

    place = ["bundle", "frame_offset"]
    wanted = index.where("record_type = 'response'").select("page_id", *place, "record_offset", "record_bytes")
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    frames = files.mapInPandas(cut, "bundle string, frame_offset long, frame binary")
    return wanted.groupBy(*place).cogroup(frames.groupBy(*place)).applyInPandas(fetch, "page_id long, html string")


def archive_folder(spark: SparkSession, name: str) -> str:
    """A folder name in the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}"
