"""The WARC record format: building records from their parts and reading them back from gzip members."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that carry the table's own keys.
KEY_FIELD, REFERS_TO_KEY_FIELD = "X-Record-Key", "X-Refers-To-Key"
READ_BYTES = 1 << 20


def record_id(key: object, digest: str) -> str:
    """The same record gets the same id in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}:{digest}')}>"


def build_record(key: int | None, url: str | None, payload: bytes, length: int, digest: str, date: str,
                 refers_to: int | None = None, is_revisit: bool = False) -> bytes:
    """One record.  A revisit holds the HTTP headers alone; ``length`` and ``digest`` describe the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    # Control characters would end the header line.
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "") or f"urn:record:{key}"
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", record_id(key, digest)),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
              ("Content-Type", "application/http;msgtype=response")]
    if key is not None:
        fields.append((KEY_FIELD, str(key)))
    if is_revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)),
                   (REFERS_TO_KEY_FIELD, str(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes, level: int) -> bytes:
    """One record as a gzip member of its own, so that a reader can start at any record."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Key, type, reference, payload length and payload digest of every record of an archive.

    One record is held at a time.  A payload that does not match its recorded digest raises an error.
    """
    for record in _members(stream):
        head, block = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = block[:int(fields["Content-Length"])]
        http, payload = block.split(b"\r\n\r\n", 1)
        length = int(http.rsplit(b": ", 1)[1])
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
        if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != length):
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        key, refers = fields.get(KEY_FIELD), fields.get(REFERS_TO_KEY_FIELD)
        yield {"key": None if key is None else int(key), "payload_bytes": length, "payload_digest": digest,
               "record_type": kind, "refers_to": int(refers) if refers and refers != "None" else None}


def _members(stream: BinaryIO) -> Iterator[bytes]:
    unpacker, parts = zlib.decompressobj(31), []
    while chunk := stream.read(READ_BYTES):
        while chunk:
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")
