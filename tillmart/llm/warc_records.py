"""Read and write WARC 1.1 (ISO 28500) records, using one gzip member per record to allow random access."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


class WarcRecord(NamedTuple):
    """A record's header fields and content block, with its byte offset and compressed length in the file."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(_BLANK_LINE)[2]


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from the stream's current position to its end. Raise an error on a corrupt or truncated record."""
    offset, buffer = 0, stream.read(_READ_CHUNK_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the record at byte {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_CHUNK_BYTES)
        header, _, body = b"".join(chunks).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not version.startswith("WARC/") or fields.get("Content-Length") != str(
            len(body) - len(_BLANK_LINE)
        ):
            raise ValueError(f"no whole WARC record at byte {offset}")
        yield WarcRecord(fields, body[: -len(_BLANK_LINE)], offset, length)
        offset += length


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII without spaces, so it is safe in headers and index lines."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts captures of the same URL together, such as ``com,example)/a?x=1&y=2``.

    The URL is lowercased, host labels are reversed and query parameters are sorted. The scheme, user info, ``www``
    prefix, default port, trailing slashes and fragment are removed.
    """
    scheme, host, port, path, query = _URL_PATTERN.fullmatch(
        encode_target_uri(url).lower()
    ).groups("")
    labels = host.strip(".").removeprefix("www.").split(".")
    port = "" if port in ("", _DEFAULT_PORTS.get(scheme)) else f":{port}"
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path.rstrip('/') or '/'}{sorted_query}"
