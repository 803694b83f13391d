"""List the members of a ZIP file from its central directory, using a few range reads and no extraction."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from varloom.errors import InvalidInputError

STORED, DEFLATED = 0, 8


class ZipMember(NamedTuple):
    """A ZIP member whose data occupies ``size`` bytes at ``offset`` in the file, compressed with ``method``."""

    name: str
    method: int
    offset: int
    size: int


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise InvalidInputError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset + len(self.signature))

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


# Record layouts and constants from the ZIP specification. Unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")
_EXTRA_FIELD = _RecordLayout(b"", "<HH")
_ZIP64_FIELD, _IN_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_LENGTH = 0xFFFF


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_LENGTH
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    eocd_pos = tail.rfind(
        _EOCD.signature, 0, max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    )
    while eocd_pos >= 0 and eocd_pos + _EOCD.size + _EOCD.unpack(tail, eocd_pos)[
        -1
    ] != len(tail):
        eocd_pos = tail.rfind(_EOCD.signature, 0, eocd_pos)
    if eocd_pos < 0:
        raise InvalidInputError("the file is no ZIP file, or is cut short")
    locator_pos = eocd_pos - _ZIP64_EOCD_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_pos):
        return _ZIP64_EOCD.read(file, *_ZIP64_EOCD_LOCATOR.unpack(tail, locator_pos))
    return _EOCD.unpack(tail, eocd_pos)[:-1]


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace overflowed 32-bit values from the ZIP64 extra field, which stores only the values that overflowed."""
    pos, zip64_values = 0, []
    while pos + _EXTRA_FIELD.size <= len(extra):
        header_id, size = _EXTRA_FIELD.unpack(extra, pos)
        pos += _EXTRA_FIELD.size + size
        if header_id == _ZIP64_FIELD and pos <= len(extra):
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, pos - size))
    if len(zip64_values) < values.count(_IN_ZIP64_FIELD):
        raise InvalidInputError("a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value for value in values
    ]


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield every member of a ZIP or ZIP64 file. Raises ``InvalidInputError`` if the file is corrupt or encrypted."""
    n_entries, directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(n_entries):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _DIRECTORY_ENTRY.unpack(directory, pos)
        pos += _DIRECTORY_ENTRY.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, size, header_offset = _resolve_zip64_values(
            directory[pos + name_len : pos + name_len + extra_len],
            uncompressed_size,
            size,
            header_offset,
        )
        pos += name_len + extra_len + comment_len
        if flags & _ENCRYPTED:
            raise InvalidInputError(f"the member {name} is encrypted")
        # The local header has its own name and extra field, whose lengths may differ from the central directory's.
        yield ZipMember(
            name,
            method,
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset)),
            size,
        )
