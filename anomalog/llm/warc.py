"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A table of the
frames' sizes closes each file, in a frame that plain decompressors skip. The
index maps a record's id to its file, frame and offset within that frame, so
one record costs one small read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of records in a frame and of a file before the next is begun.
FRAME_BYTES, FILE_BYTES = 1 << 20, 128 << 20
#: Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
#: Marks of a frame to skip and of a seek table, by the seekable format.
SKIPPED, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, file string, frame int, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def link_repeats(pages: DataFrame, tables) -> DataFrame:
    """Add to each page its payload, and the page that holds an equal payload, if another does.

    Of equal payloads the one with the largest page_id is stored. Only digests
    that occur more than once are joined back, as a table of their own, so
    that Spark can split a digest that very many pages share.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeats = (pages.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
               .where("copies > 1").select("digest", "holder"))
    joined = pages.join(tables.save(repeats), "digest", "left")
    return joined.select("page_id", "url", "payload", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple]:
    """Records of one frame as rows of RECORDS."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block, at = end + 4, end + 4 + int(head["Content-Length"]) + 4
        http = data.index(b"\r\n\r\n", block)
        size = int(data[block:http].rpartition(b"Content-Length: ")[2])
        number = lambda name: int(head[name][10:-1]) if head.get(name, "<urn:page:>") != "<urn:page:>" else None
        stored = head["WARC-Type"] == "response"
        yield (number("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], number("WARC-Refers-To"), size,
               base64.b32decode(head["WARC-Payload-Digest"][5:]).hex(), data[http + 4:at - 4] if stored else None)


class Bundle:
    """Writes records into frames and closes the file with the seek table."""

    def __init__(self, out):
        import zstandard

        self.out, self.compressor = out, zstandard.ZstdCompressor()
        self.sizes, self.waiting, self.offset, self.written = [], [], 0, 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame and offset there of the record."""
        if self.offset >= FRAME_BYTES:
            self.end_frame()
        place = len(self.sizes), self.offset
        self.waiting.append(data)
        self.offset += len(data)
        return place

    def end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.out.write(frame)
        self.sizes.append((len(frame), self.offset))
        self.written += len(frame)
        self.waiting, self.offset = [], 0

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPED, len(table) + len(footer)) + table + footer)
        self.out.close()


def frame_places(file) -> list[tuple[int, int]]:
    """Start and length of each frame, from the seek table at the file's end."""
    size = file.size()
    file.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    places, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((start, packed))
        start += packed
    return places


def write_archives(pages: DataFrame, folder: str, tables) -> DataFrame:
    """Write (page_id, url, payload, refers_to) as archives; returns the index of records.

    Each attempt of a task writes files of its own names, and the index lists
    those of the attempt that succeeded.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        bundle, name = None, ""
        for batch in batches:
            rows = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = Bundle(system.open_output_stream(f"{path}/{name}", compression=None))
                data = record(*row, date)
                rows.append((row[0], name, *bundle.add(data), len(data)))
                if bundle.written >= FILE_BYTES:
                    bundle.close()
                    bundle = None
            kinds = pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, kinds)],
                                             ["page_id", "file", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    return tables.save(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, INDEX))


def read_archives(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed files, frame by frame.

    The list of frames is tiny beside what it names, so Spark is told how many
    tasks to read with.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    frames = index.groupBy("file", "frame").agg(F.count("*").alias("records")).repartition(tasks, "file").sortWithinPartitions("file", "frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        file, opened, places = None, None, []
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for name, frame in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != opened:
                    file, opened = system.open_input_file(f"{path}/{name}"), name
                    places = frame_places(file)
                start, size = places[frame]
                file.seek(start)
                rows = zip(*parse(zstandard.ZstdDecompressor().decompress(file.read(size))))
                yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(rows, kinds)], names)

    return frames.select("file", "frame").mapInArrow(read, RECORDS)


def read_record(folder: str, file: str, frame: int, offset: int, length: int) -> tuple:
    """One record by its index entry, decompressing its frame only."""
    import zstandard

    system, path = pyarrow.fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{path}/{file}") as opened:
        start, size = frame_places(opened)[frame]
        opened.seek(start)
        data = zstandard.ZstdDecompressor().decompress(opened.read(size))
    return next(parse(data[offset:offset + length]))
