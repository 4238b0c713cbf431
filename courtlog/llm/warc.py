"""Web archives: write pages as WARC, and make whole-file gzip archives seekable.

Some tools compress an archive as one gzip stream, which can only be read from
its beginning. ``normalise_archives`` inflates each such file once, writes
every record again as a gzip member of its own, and puts an index of offsets
beside the file, so any record can then be read alone. Files are handled as
streams: memory holds one piece of a record, never a file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.storage import file_system, spread, stored

PIECE = 1 << 20
GZIP = 31  # zlib's window setting for gzip streams
FILES = "path string, records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_header(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record up to its payload; of a revisit this is all, its payload being that of another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(http) + (len(payload) if refers_to is None else 0))
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http


def _write(folder: str, date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        name, out, count = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        stream = zlib.compressobj(level, zlib.DEFLATED, GZIP)
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or files.open_output_stream(f"{base}/{name}", compression=None)
                payload = (html or "").encode()
                out.write(stream.compress(record_header(page_id, url, payload, refers_to, date)))
                out.write(stream.compress((payload if refers_to is None else b"") + b"\r\n\r\n"))
                count += 1
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], names=["path", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", level: int = 6) -> DataFrame:
    """Write one record per page to WARC files in ``folder``, each a single gzip stream; returns their table.

    Of pages with equal payloads the one with the smallest key is a response
    and the others are revisits that refer to it. NULL html is an empty
    payload. Keys are whole numbers; a page with a NULL key gets a random record
    identifier, which reads back as NULL. A row repeated with its key becomes a
    further response. Only files in the returned table are valid.
    """
    files, base = file_system(folder)
    files.create_dir(base, recursive=True)
    rows = pages.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    repeated = stored(rows.groupBy(payload.alias("digest")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payloads")
    linked = rows.withColumn("digest", payload).join(repeated, "digest", "left") \
        .select("id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to"))
    return stored(linked.mapInArrow(_write(folder, date, level), FILES), "archives")


class Inflated:
    """Reads a gzip file, of one member or many, as one stream of plain bytes."""

    def __init__(self, source) -> None:
        self.source, self.stream, self.ready = source, zlib.decompressobj(GZIP), b""

    def _more(self) -> bool:
        """Inflate a further piece; False at the end of the file."""
        packed = self.stream.unconsumed_tail or self.stream.unused_data or self.source.read(PIECE)
        if self.stream.eof:
            self.stream = zlib.decompressobj(GZIP)
        plain = self.stream.decompress(packed, PIECE)  # may still hold back some after its last input
        self.ready += plain
        return bool(packed or plain)

    def read(self, most: int) -> bytes:
        while not self.ready and self._more():
            pass
        found, self.ready = self.ready[:most], self.ready[most:]
        return found

    def head(self) -> bytes:
        """Everything up to and with the next empty line; empty at the end of the file."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.ready.strip():
                    raise ValueError("the archive ends inside a record")
                return b""
        found, self.ready = self.ready[:end + 4], self.ready[end + 4:]
        return found


def header_fields(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _normalise(folder: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source_files, place = file_system(path)
                name, count, at = f"records-{uuid.uuid4().hex}.warc.gz", 0, 0
                with source_files.open_input_stream(place, compression=None) as source, files.open_output_stream(f"{base}/{name}", compression=None) as out, \
                        files.open_output_stream(f"{base}/{name}.idx") as index:
                    archive = Inflated(source)
                    while head := archive.head():
                        head = head.lstrip(b"\r\n")
                        fields = header_fields(head)
                        member, start = zlib.compressobj(level, zlib.DEFLATED, GZIP), at
                        left = int(fields["content-length"]) + 4  # and the two line ends after each record
                        packed = member.compress(head)
                        while left:
                            piece = archive.read(min(left, PIECE))
                            if not piece:
                                raise ValueError(f"{path} ends inside a record")
                            left -= len(piece)
                            packed += member.compress(piece)
                            out.write(packed)
                            at, packed = at + len(packed), b""
                        packed = member.flush()
                        out.write(packed)
                        at += len(packed)
                        index.write((json.dumps({"offset": start, "length": at - start, "id": fields["warc-record-id"]}) + "\n").encode())
                        count += 1
                yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], names=["path", "records"])
    return run


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite gzip archives (column ``path``) with one member per record and an index beside each.

    The index, ``<file>.idx``, has a JSON line per record: ``offset``,
    ``length`` and ``id``. Files compressed as one stream, by record or in any
    other way are read alike. An archive that ends inside a record raises an
    error. Returns the new files' table (``path``, ``records``); others that a
    lost task left in ``folder`` are not valid.
    """
    files, base = file_system(folder)
    files.create_dir(base, recursive=True)
    return stored(spread(archives.select("path")).mapInArrow(_normalise(folder, level), FILES), "normalised-archives")


def _page(identifier: str | None) -> int | None:
    name = (identifier or "").strip("<>")
    return int(name.removeprefix("urn:page:")) if name.startswith("urn:page:") else None


def parse_record(member: bytes, with_payload: bool = True) -> tuple:
    """The fields of ``RECORDS`` from one gzip member. Checks a response's payload against its digest."""
    record = zlib.decompress(member, GZIP)
    head, _, block = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    response = fields["warc-type"] == "response"
    if response and digest != payload_digest(payload):
        raise ValueError(f"the payload of {fields['warc-record-id']} does not have its digest")
    size = len(payload) if response else int(header_fields(http)["content-length"])
    return (_page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], _page(fields.get("warc-refers-to")),
            size, digest, payload if with_payload and response else None)


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, place = file_system(path)
                with files.open_input_stream(f"{place}.idx") as source:
                    index = [json.loads(line) for line in source.read().splitlines()]
                with files.open_input_file(place) as source:
                    for low in range(0, len(index), 200):
                        rows = [parse_record(source.read_at(e["length"], e["offset"]), with_payload) for e in index[low:low + 200]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    return run


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of normalised archives, each read through the index; a revisit has no ``payload`` of its own."""
    return spread(archives.select("path")).mapInArrow(_read(with_payload), RECORDS)
