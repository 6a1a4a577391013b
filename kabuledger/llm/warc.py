"""Dictionary-compressed web archives (``.warc.zst``).

Each archive opens with a skippable frame that holds a Zstandard dictionary
trained on its own first records; every record follows as a frame of its own,
so a reader can start at any record. Pages whose payload was archived before
are written as ``revisit`` records that refer to the first one.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabuledger.llm.texts import open_folder, stored

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D

#: The dictionary's size, and how many bytes of samples it is trained on.
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 2 << 20

#: A record gives at most so many samples of this length, so that a few long ones don't make up the dictionary.
SAMPLES, SAMPLE_LENGTH = 4, 16 << 10

#: Records wait for the dictionary up to this size.
HELD_BYTES = 32 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Shorter payloads are always archived in full.
LEAST_REVISITED = 100


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record. A revisit keeps the response's HTTP headers and leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target or 'about:blank'}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """None for records too few or too short to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def _write(records: Iterator[bytes], path: str, files: fs.FileSystem) -> tuple[int, int]:
    """Write one archive; returns its records and bytes."""
    first, samples, held, sampled = [], [], 0, 0
    for record in records:
        first.append(record)
        samples += [record[at:at + SAMPLE_LENGTH] for at in range(0, len(record), SAMPLE_LENGTH)][:SAMPLES]
        held, sampled = held + len(record), sampled + min(len(record), SAMPLES * SAMPLE_LENGTH)
        if sampled >= SAMPLE_BYTES or held >= HELD_BYTES:
            break
    trained, count = _dictionary(samples), 0
    with files.open_output_stream(path, compression=None) as out:
        if trained:
            content = trained.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        packer = zstandard.ZstdCompressor(dict_data=trained)
        for part in (first, records):
            for record in part:
                out.write(packer.compress(record))
                count += 1
        return count, out.tell()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive every page in ``folder``, one file per partition; returns ``(path, records, bytes)`` per archive.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id is
    archived as ``response`` and the others as ``revisit`` of it. A null page is an empty
    payload; a null id is archived but never referred to. Rows that repeat the smallest id
    are responses too. Only listed files belong to the result: a task that was
    repeated leaves a file under another name.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = (
        rows.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"))
    # What a page refers to is found without payloads, then joined by page: one popular payload is no hot key.
    copies = rows.select("id", "digest").distinct().join(firsts, "digest").where(~F.col("id").eqNullSafe(F.col("first_id")))
    copies = copies.select(F.col("id").alias("copy_id"), F.col("digest").alias("copied"), F.col("first_id").alias("refers_to"))
    marked = rows.join(copies, F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copied")), "left").select("id", "url", "payload", "digest", "refers_to")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for at in range(0, batch.num_rows, 100):
                    for i, address, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)):
                        yield _record(i, address, payload, digest, refers_to, date)

        all_records = records()
        if (one := next(all_records, None)) is not None:
            files, top = open_folder(folder)
            files.create_dir(top, recursive=True)
            path = f"{top}/{uuid.uuid4().hex}.warc.zst"
            count, size = _write(_chain(one, all_records), path, files)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [count], "bytes": [size]})

    return stored(marked.mapInArrow(archive, "path string, records bigint, bytes bigint"), "archives")


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive."""
    data, trained = stream.read(8), None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        trained, data = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", data)[1])), b""
    reader = zstandard.ZstdDecompressor(dict_data=trained)
    while data := data or stream.read(1 << 16):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(1 << 16)
            if not data and not frame.eof:
                raise ValueError("the archive ends within a record")
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), block[:-4]


def read_archives(archives: DataFrame, id_type: str = "bigint", payloads: bool = True) -> DataFrame:
    """One row per record of the archives in the column ``path``.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full payload, for revisits
    too), ``record_type``, ``refers_to``, ``url`` and, if asked for, ``payload`` (null for
    revisits). A payload that does not have its digest stops the read.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", *["payload"] * payloads]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, *[pa.binary()] * payloads]
    own_id = lambda header: header[len("<urn:page:"):-1] or None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=columns)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            folder, _, name = path.rpartition("/")
            files, top = open_folder(folder)
            with files.open_input_stream(f"{top}/{name}", compression=None) as stream:
                for head, block in records_of(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, full = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"] == "response"
                    if full and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: {head['WARC-Record-ID']} does not have its digest")
                    rows.append((own_id(head["WARC-Record-ID"]), int(http.rpartition(b": ")[2]), digest, head["WARC-Type"],
                                 own_id(head.get("WARC-Refers-To", "<urn:page:>")), head["WARC-Target-URI"], *[payload if full else None] * payloads))
                    held += len(block)
                    if held > 4 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    schema = "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, url string" + ", payload binary" * payloads
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    found = spread.mapInArrow(read, schema)
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
