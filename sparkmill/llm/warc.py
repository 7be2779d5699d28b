"""Writes web pages to Zstandard-compressed WARC archives and reads them back.

An archive begins with a skippable frame that holds a dictionary trained on pages. After it
comes one compressed frame for each WARC record, so a record can be read on its own. Of pages
with the same payload, the one with the largest id is stored in full; the others become
revisit records that refer to it.

Archives are written by Spark's text writer and read by its binary-file reader, so they can
lie in any store Spark reaches. The writer's line separator is an empty skippable frame,
which readers of the format pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.text import broadcast_if_small
from sparkmill.workspace import cut_lineage

DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_URN = "urn:page:"
LEAST_REVISIT_BYTES = 1000
SAMPLE_PAGES = 500


def train_dictionary(pages: DataFrame, html: str = "html", key: str = "page_id", sample: int = SAMPLE_PAGES,
                     size: int = 1 << 15) -> bytes:
    """A compression dictionary from the first 16 KB of at most ``sample`` pages, chosen by a
    hash of their id. Empty if they are too few to train one."""
    rows = pages.where(F.length(html) > 0).select(F.xxhash64(key).alias("h"), F.substring(html, 1, 1 << 14).alias("s"))
    # the hashes alone are ordered; only the chosen pages' text is sent
    last = rows.select("h").orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    chosen = rows.where(F.col("h") <= F.lit(last)).limit(sample).collect()
    try:
        return zstandard.train_dictionary(size, [r["s"].encode() for r in chosen]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """The WARC record of one page: its response, or a revisit of that of ``refers_to``, which
    keeps the HTTP headers but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            .encode())
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{_URN}{page}>"),
            ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url or "")), ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{_URN}{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record for every page, an archive for each partition. ``folder`` must be new.
    A null page is empty. Payloads under ``least_revisit_bytes`` are always stored in full."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    shared = broadcast_if_small(cut_lineage(
        rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max("page").alias("latest"), F.count("*").alias("copies")).where("copies > 1").drop("copies")))
    refers_to = F.when((F.octet_length("html") >= least_revisit_bytes) & (F.col("page") != F.col("latest")), F.col("latest"))
    dictionary = train_dictionary(pages, html, key)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for row in range(len(batch)):
                page, url_, html_, digest, latest = (c[row].as_py() for c in batch.columns)
                frames.append(packer.compress(record(page, url_, html_.encode(), digest, latest)))
                if len(frames) == 256:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                    frames = []
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    (rows.join(shared, "digest", "left").select("page", "url", "html", "digest", refers_to.alias("latest"))
     .mapInArrow(pack, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", _EMPTY_FRAME).option("compression", "none").text(folder))


def read_frames(archive: bytes) -> Iterator[bytes]:
    """Every record of an archive, unpacked. Raises ``ValueError`` where a frame is cut off,
    damaged, or of another format."""
    view, at, unpacker = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if at + 8 > len(view):
            raise ValueError(f"archive cut off at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in _SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError(f"archive cut off at byte {at}")
            if magic == DICTIONARY_MAGIC and not at and size:
                known = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
                unpacker = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + size
            continue
        frame = unpacker.decompressobj()
        parts, start = [], at
        try:
            while not frame.eof and at < len(view):  # a frame doesn't tell its packed length
                parts.append(frame.decompress(view[at:at + 16384]))
                at += 16384
        except zstandard.ZstdError as e:
            raise ValueError(f"damaged frame at byte {start}: {e}") from e
        if not frame.eof:
            raise ValueError(f"archive cut off in the frame at byte {start}")
        at = min(at, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """A record's WARC headers (names in lower case), HTTP headers and payload. Raises
    ``ValueError`` if a header is missing or a length is wrong."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not version.startswith("WARC/1.") or missing:
        raise ValueError(f"not a WARC record: {version[:20]!r}, without {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: Content-Length {size} for {len(rest) - 4} bytes")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    return fields, http, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: ``page_id, url, record_type, payload_bytes,
    payload_digest, refers_to, html`` (null for a revisit). Lengths and digests of stored
    payloads are checked; a wrong one stops the job."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for archive in batch.column(0):
                rows: list[tuple] = []
                for raw in read_frames(archive.as_buffer().to_pybytes()):
                    fields, http, payload = parse_record(raw)
                    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                    digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
                    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{fields['warc-record-id']}: payload does not match its headers")
                    page, other = (int(x.strip("<>").removeprefix(_URN)) if x else None
                                   for x in (fields["warc-record-id"], fields.get("warc-refers-to")))
                    rows.append((page, fields["warc-target-uri"], fields["warc-type"], size, digest, other,
                                 None if revisit else payload.decode("utf-8")))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder).select("content")
            .mapInArrow(unpack, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                                "refers_to long, html string"))
