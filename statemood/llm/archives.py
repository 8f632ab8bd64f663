r"""Zstandard-compressed WARC archives of web pages, written and read by Spark.

An archive begins with a skippable frame that holds its compression dictionary;
then comes one frame for each WARC record.  Spark's own text writer puts the
frames into files, with an empty skippable frame as its line separator: this
keeps the output valid Zstandard data, on any file system that Spark writes to,
and a lost executor's work is done again without leaving half an archive.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.llm.scratch import saved

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
PAGE_URN = "urn:page:"
RECORD_SCHEMA = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])
RECORD_DDL = ("archive string, position bigint, record_id string, record_type string, target_uri string, "
              "refers_to string, payload_bytes bigint, payload_digest string, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the HTTP header alone, with its payload's length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    own = f"{PAGE_URN}{page_id}"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{own}>"),
            ("WARC-Date", date), ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own),
            ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def compress_pages(date: str, dictionary_bytes: int = 1 << 16):
    """A function for ``mapInArrow``: pages in, a dictionary frame and a frame per record out."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = []
            records = (warc_record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                       for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist())
            if compressor is None:
                sample, size = [], 0
                for record in records:
                    sample.append(record)
                    size += len(record)
                    if size > 16 * dictionary_bytes:
                        break
                try:
                    dictionary = zstandard.train_dictionary(dictionary_bytes, sample, k=256, d=8)
                except zstandard.ZstdError:  # too few records to learn from
                    dictionary = zstandard.ZstdCompressionDict(b"")
                data = dictionary.as_bytes()
                out.append(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary if data else None, write_checksum=True)
                out += map(compressor.compress, sample)
            out += map(compressor.compress, records)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])
    return frames


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write ``page_id, url, html`` as archives below ``path``, one for each partition.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, that
    with the smallest id is written in full and the others refer to it.  A null
    html is an empty payload; other columns are not archived.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    own = own.withColumn("digest", F.sha1("payload"))
    repeated = saved(own.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                     .where("pages > 1").drop("pages"), "repeated_payloads")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    records = own.join(repeated, "digest", "left").select("page_id", "url", "payload", refers_to)
    frames = records.mapInArrow(compress_pages(date), "frame binary")
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("ascii"))
     .option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def archive_frames(data: bytes) -> Iterator[tuple[int, bytes | None, str | None]]:
    """Position and content of each frame that is not skippable, or the problem that ends the archive."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                yield at, None, "skippable frame cut off"
                return
            if at == 0 and magic == DICTIONARY_MAGIC and size:
                held = bytes(view[8:8 + size])
                if held[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may be compressed itself
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        start, parts, frame = at, [], decompressor.decompressobj()
        try:
            while not frame.eof and at < len(view):
                step = view[at:at + (1 << 15)]
                parts.append(frame.decompress(step))
                at += len(step) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield start, None, f"bad frame: {error}"
            return
        if not frame.eof:
            yield start, None, "frame cut off"
            return
        yield start, b"".join(parts), None


def parse_record(record: bytes) -> dict:
    """The fields of a record, and in ``problem`` the first check that it fails."""
    head, split, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}
    urn = lambda name: fields[name].strip("<>") if name in fields else None
    out = {"record_id": urn("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": urn("warc-refers-to"),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [x for x in ("warc-record-id", "warc-type", "warc-date", "content-length") if not fields.get(x)]
    if not split or not re.fullmatch(r"WARC/1\.[01]", version):
        return out | {"problem": "no WARC header"}
    if missing or not fields["content-length"].isdecimal():
        return out | {"problem": f"header without valid {', '.join(missing) or 'content-length'}"}
    size = int(fields["content-length"])
    if rest[size:] != b"\r\n\r\n":
        return out | {"problem": "block length differs from Content-Length"}
    http, split, payload = rest[:size].partition(b"\r\n\r\n")
    if not fields.get("content-type", "").startswith("application/http") or not split:
        return out | {"payload": rest[:size], "payload_bytes": size}
    told = re.search(rb"(?im)^content-length:[ \t]*([0-9]+)[ \t]*\r?$", http)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(told[1]) if told else None}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if told and int(told[1]) != len(payload):
        return out | {"problem": "payload length differs from the HTTP header"}
    if out["payload_digest"] and out["payload_digest"] != payload_digest(payload):
        return out | {"problem": "payload differs from its digest"}
    return out


def parse_archives(with_payload: bool, batch_bytes: int = 1 << 24):
    """A function for ``mapInArrow``: whole archives in, records out in batches of bounded size."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for position, record, problem in archive_frames(content.as_buffer()):
                    row = {"problem": problem} if record is None else parse_record(record)
                    if not with_payload:
                        row.pop("payload", None)
                    rows.append(row | {"archive": archive.as_py(), "position": position})
                    size += 500 + len(row.get("payload") or b"")
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
    return records


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``.

    ``problem`` is null for a record that passes all checks of its headers,
    lengths and digest.  Damaged data gives a row with the position and the
    problem; a bad frame ends its archive, since the next one can't be found.
    A revisit's size and digest are those of the page it stands for.  An
    archive is held by one task, so archives should stay well below 1 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_archives(with_payload), RECORD_DDL)


def page_records(records: DataFrame) -> DataFrame:
    """The records of :func:`write_archives` by page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    page = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) AS bigint)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "problem")
