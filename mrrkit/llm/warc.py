"""Zstandard-compressed WARC archives (.warc.zst): writer and reader.

An archive starts with a skippable frame that holds the compression
dictionary, followed by one Zstandard frame per WARC record, so that a record
can be decoded alone. Payloads that repeat are stored once: later copies become
``revisit`` records that name the record with the full payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table, filesystem, new_shared_folder, stored

# Magic numbers of the dictionary's skippable frame and of a Zstandard frame.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
RECORD_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_SCHEMA = "path string, n_records long"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, problem string")
CHUNK = 1 << 20


def plan_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """(page_id, url, payload, payload_digest, keeper) of every page.

    ``keeper`` is the largest page id among equal payloads of at least
    ``min_revisit_bytes``, NULL where the payload doesn't repeat. A NULL html
    is an empty payload. Rows that share the largest id all keep their payload.
    """
    records = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    records = records.withColumn("payload_digest", F.sha1("payload"))
    repeats = (records.filter(F.octet_length("payload") >= min_revisit_bytes)
               .groupBy("payload_digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").drop("n"))
    return records.join(repeats, "payload_digest", "left")


def _header(value: str) -> str:
    """A header value on one line: control characters become %XX."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, keeper: int | None,
                  date: str) -> bytes:
    revisit = keeper is not None and page_id != keeper
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{RECORD_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if revisit:
        lines += [f"WARC-Refers-To: <{RECORD_URN}{keeper}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, size: int = 65536, sample_pages: int = 300) -> bytes:
    """A compression dictionary from at most ``sample_pages`` pages of up to
    64 kB; empty when they are too few to learn from. It changes only how well
    records compress."""
    rows = pages.select("html").filter(F.octet_length("html").between(1, 65536)).limit(sample_pages).collect()
    try:
        return zstandard.train_dictionary(size, [r["html"].encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(records: DataFrame, folder: str, dictionary: bytes = b"", archive_bytes: int = 256 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write planned records (see ``plan_records``) into archives in ``folder``
    and return their list (path, n_records).

    Every task writes archives of about ``archive_bytes`` under names of its
    own. Only archives of tasks that finished are in the list, so a repeated
    task leaves no doubles.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        store.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, name, size, n, done = None, "", 0, 0, []
        for batch in batches:
            for page_id, url, payload, digest, keeper in zip(*(batch.column(c) for c in (
                    "page_id", "url", "payload", "payload_digest", "keeper"))):
                if out is None:
                    name, size, n = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{root}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                size += out.write(packer.compress(encode_record(
                    page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), keeper.as_py(), date)))
                n += 1
                if size >= archive_bytes:
                    out.close()
                    out = done.append((f"{folder}/{name}", n))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", n))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done]), pa.array([x[1] for x in done])],
                                             names=["path", "n_records"])

    columns = records.select("page_id", "url", "payload", "payload_digest", "keeper")
    return stored(columns.mapInArrow(write, MANIFEST_SCHEMA), f"{folder}/manifest")


def frames(stream) -> Iterator[tuple[bytes | None, str | None]]:
    """(record, problem) of each frame of an archive, decoded one at a time.
    After a damaged frame the rest of the archive can't be told apart, so
    reading ends there with its problem."""
    data = stream.read(CHUNK)
    dictionary = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size and (more := stream.read(CHUNK)):
            data += more
        raw, data = data[8:8 + size], data[8 + size:]
        if len(raw) < size:
            yield None, "dictionary frame is cut short"
            return
        if raw[:4] == struct.pack("<I", ZSTD_FRAME):
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(CHUNK)):
        frame, parts = unpacker.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    data = frame.unused_data
                    break
                data = stream.read(CHUNK)
                if not data:
                    yield None, "last frame is cut short"
                    return
        except zstandard.ZstdError as e:
            yield None, f"damaged frame: {e}"
            return
        yield b"".join(parts), None


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def decode_record(record: bytes) -> dict:
    """Fields of one WARC record; ``problem`` says what its headers, lengths or
    digest get wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    out = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "payload_bytes": None, "payload": None, "problem": None}
    if not head.startswith(b"WARC/1.") or not gap:
        return out | {"problem": "no WARC header"}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]
    if missing:
        return out | {"problem": "missing " + ", ".join(missing)}
    size = fields["content-length"]
    if not size.isascii() or not size.isdigit() or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "content length doesn't match the block"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = _fields(http).get("content-length", "")
    out["payload_bytes"] = int(length) if length.isascii() and length.isdigit() else None
    if kind == "revisit":
        return out if out["refers_to"] else out | {"problem": "revisit names no record"}
    out["payload"] = payload
    if out["payload_bytes"] != len(payload):
        return out | {"problem": "payload length doesn't match the HTTP header"}
    if out["payload_digest"] != hashlib.sha1(payload).hexdigest():
        return out | {"problem": "payload digest doesn't match"}
    return out


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed archives (column ``path``).

    Each archive is read by one task, frame by frame. Records with wrong
    headers, lengths or digests come with their ``problem`` and don't stop the
    job. ``with_payload=False`` checks payloads but doesn't return them.
    """
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            store, name = filesystem(path)
            rows, size = [], 0
            with store.open_input_stream(name) as stream:
                for record, problem in frames(stream):
                    row = decode_record(record) if problem is None else {"problem": problem}
                    size += len(row.get("payload") or b"") if with_payload else 0
                    rows.append(row if with_payload else row | {"payload": None})
                    if len(rows) >= 5000 or size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    n = max(1, archives.count())
    return archives.select("path").repartitionByRange(n, "path").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record:
    page_id, payload_bytes, payload_digest, record_type, refers_to, problem."""
    pages = corpus_table(spark, source_dir, "pages")
    archives = write_archives(plan_records(pages), new_shared_folder(spark, "warc"), train_dictionary(pages))

    def page(column: str):
        return F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")

    return read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
