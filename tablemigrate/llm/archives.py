"""Convert legacy ARC web archives into WARC archives.

An ARC file opens with a version block whose second line names the fields of every record
header that follows; version 1 has five fields, version 2 ten.  A header's last field is the
length of its record.  WARC wants more, which is derived: record identifiers from the place
in the ARC file, ISO timestamps, record types, and SHA-1 digests.

Each ARC file becomes one WARC file in one streaming pass.  Payloads never pass through a
shuffle: a first pass takes their digests, Spark decides from these which records repeat an
earlier payload, and each conversion task gets only the decisions for its own file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemigrate.llm.storage import locate, new_file
from tablemigrate.session import unique_suffix

#: Payloads below this many bytes are stored each time.
LEAST_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    number: int
    fields: dict[str, str]
    head: bytes  # of the HTTP response, with its blank line
    payload: bytes


def open_archive(uri: str) -> io.BufferedReader:
    """An archive's bytes in order, unpacked if it is gzipped."""
    system, path = locate(uri)
    raw = system.open_input_stream(path, compression=None, buffer_size=1 << 20)
    packed = path.endswith(".gz")
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw, 1 << 20)


def take_bytes(file: io.BufferedReader, length: int) -> bytes:
    """Exactly so many bytes."""
    data = file.read(length)
    if len(data) != length:
        raise ValueError(f"archive ends after {len(data)} of {length} declared bytes")
    return data


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head and payload; a block without a head is all payload."""
    head, blank, payload = block.partition(b"\r\n\r\n")
    return (head + blank, payload) if blank and head.startswith(b"HTTP/") else (b"", block)


def header_value(head: bytes, name: str) -> str | None:
    """A field of an HTTP head, by its name in any letter case."""
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.strip().lower() == name.lower():
            return value.strip()
    return None


def read_arc(file: io.BufferedReader) -> Iterator[ArcRecord]:
    """The records of an ARC file of either version, without its version block."""
    length = int(file.readline().split()[-1])
    version = take_bytes(file, length).decode("utf-8", "replace").splitlines()
    names, number = version[1].split(), 0
    while line := file.readline():
        if not line.strip():
            continue
        # A URL may hold spaces; the fields after it don't.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        fields = dict(zip(names, values, strict=True))
        yield ArcRecord(number, fields, *split_response(take_bytes(file, int(fields["Archive-length"]))))
        number += 1


def record_id(file: str, number: int) -> str:
    """The WARC identifier of a record, the same in every attempt and for every reader."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{number}')}>"


def timestamp(date: str) -> str:
    """``20260131235959`` as ``2026-01-31T23:59:59Z``; shorter dates are filled up."""
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = [f"{k}: {v}" for k, v in (fields | {"Content-Length": str(len(block))}).items() if v is not None]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def warc_record(file: str, record: ArcRecord, original: dict | None) -> bytes:
    """A record's WARC form: a revisit if ``original`` tells where its payload is stored."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(file, record.number),
        "WARC-Date": timestamp(record.fields["Archive-date"]),
        "WARC-Target-URI": record.fields["URL"],
        "WARC-IP-Address": record.fields["IP-address"],
        "WARC-Payload-Digest": digest(record.payload),
        "Content-Type": "application/http; msgtype=response" if record.head else record.fields["Content-type"],
    }
    if original:
        fields |= {
            "WARC-Profile": PROFILE,
            "WARC-Refers-To": record_id(original["file"], original["number"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": timestamp(original["date"]),
        }
    block = record.head if original else record.head + record.payload
    return member(fields | {"WARC-Block-Digest": digest(block)}, block)


def repeated_payloads(files: DataFrame, key_header: str, least: int = LEAST_REVISIT) -> DataFrame:
    """Records whose payload another record keeps: ``file``, ``number``, ``original``.

    Of equal payloads of at least ``least`` bytes, the record with the largest number in the
    HTTP header ``key_header`` keeps it; records without one come before all others.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch.column("file").to_pylist()):
            rows = []
            with open_archive(name) as file:
                for r in read_arc(file):
                    if len(r.payload) >= least:
                        key = header_value(r.head, key_header)
                        rows.append((hashlib.sha1(r.payload).digest(), int(key) if key else None, name, r.number, r.fields["URL"], r.fields["Archive-date"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])],
                ["digest", "key", "file", "number", "url", "date"],
            )

    records = files.select("file").mapInArrow(
        scan, "digest binary, key long, file string, number long, url string, date string"
    )
    originals = (
        records.groupBy("digest")
        .agg(F.max(F.struct("key", "file", "number", "url", "date")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    same = (F.col("file") == F.col("original.file")) & (F.col("number") == F.col("original.number"))
    return records.join(originals, "digest").where(~same).select("file", "number", "original")


def convert_archives(files: DataFrame, folder: str, key_header: str, least: int = LEAST_REVISIT) -> DataFrame:
    """Write a WARC file to ``folder`` for each ARC file in column ``file``.

    Returns ``file``, the new files.  Running it writes them, so run it once.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            repeats = {x["number"]: x["original"] for x in row["repeats"] or ()}
            name = f"{folder}/{uuid.uuid5(uuid.NAMESPACE_URL, row['file'])}-{unique_suffix()}.warc.gz"
            with open_archive(row["file"]) as source, new_file(name) as out:
                info = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(row["file"], -1)}
                info |= {"WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}
                out.write(member(info, f"format: WARC File Format 1.1\r\nconverted-from: {row['file']}\r\n".encode()))
                for record in read_arc(source):
                    out.write(warc_record(row["file"], record, repeats.get(record.number)))
            yield pa.RecordBatch.from_pydict({"file": [name]})

    repeats = (
        repeated_payloads(files, key_header, least)
        .groupBy("file")
        .agg(F.collect_list(F.struct("number", "original")).alias("repeats"))
    )
    work = files.select("file").join(repeats, "file", "left")
    return work.repartition(max(1, files.count()), "file").mapInArrow(convert, "file string")


def read_warc(file: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key] = value.strip()
        yield fields, take_bytes(file, int(fields["Content-Length"]))


def archived_records(files: DataFrame, key_header: str) -> DataFrame:
    """The responses and revisits in WARC files, revisits resolved to their originals.

    Columns: ``key`` (the number in ``key_header``), ``url``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1), ``record_type`` and ``refers_to`` (a revisit's
    original, by key).  A stored payload that doesn't match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "key", "url", "payload_bytes", "payload_digest", "record_type", "original"]
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for name in (x for batch in batches for x in batch.column("file").to_pylist()):
            rows = []
            with open_archive(name) as file:
                for fields, block in read_warc(file):
                    kind, told = fields["WARC-Type"], fields.get("WARC-Payload-Digest", "")
                    if kind not in ("response", "revisit"):
                        continue
                    head, payload = split_response(block)
                    if kind == "response" and digest(payload) != told:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    key = header_value(head, key_header)
                    size = len(payload) if kind == "response" else None
                    rows.append((fields["WARC-Record-ID"], int(key) if key else None, fields["WARC-Target-URI"], size, base64.b32decode(told[5:]).hex(), kind, fields.get("WARC-Refers-To")))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    found = files.repartition(max(1, files.count()), "file").mapInArrow(
        read,
        "id string, key long, url string, payload_bytes long, payload_digest string, record_type string, original string",
    )
    revisited = found.where("original is not null").select(F.col("original").alias("id")).distinct()
    kept = found.select("id", "key", "payload_bytes").join(revisited, "id", "left_semi")
    kept = kept.toDF("original", "refers_to", "original_bytes")
    return found.join(kept, "original", "left").select(
        "key", "url", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to",
    )
