"""Replay a write-ahead log (WAL) onto a database copy, following the SQLite file format specification.

Used for in-memory and truncated copies, which SQLite cannot recover itself.
"""

import io
import struct
from typing import BinaryIO

LOG_SUFFIX = "-wal"

# Keyed by WAL header prefix: the magic number, whose last bit gives the checksum byte order, and the format version.
_BYTE_ORDERS = {
    bytes.fromhex("377f0682 002de218"): "<",
    bytes.fromhex("377f0683 002de218"): ">",
}
_PAGE_SIZES = [1 << power for power in range(9, 17)]
_HEADER_BYTES, _FRAME_HEADER_BYTES = 32, 24


def apply_log(wal_file: BinaryIO, db_file: BinaryIO) -> None:
    """Write the pages of all committed transactions to the database. Does nothing if the WAL header is invalid.

    Replay stops at the first frame that is truncated, fails its checksum or is left over from an earlier WAL.
    """
    header = wal_file.read(_HEADER_BYTES)
    byte_order = _BYTE_ORDERS.get(header[:8])
    page_size = int.from_bytes(header[8:12])
    salts, checksum = header[16:24], header[24:]
    if (
        not byte_order
        or page_size not in _PAGE_SIZES
        or not checksum
        or checksum != _checksum(header[:24], bytes(8), byte_order)
    ):
        return

    committed_offsets = {}
    pending_offsets = {}
    page_count = 0
    while (
        len(frame := wal_file.read(_FRAME_HEADER_BYTES + page_size))
        == _FRAME_HEADER_BYTES + page_size
    ):
        page_number, pages_after_commit = struct.unpack_from(">II", frame)
        checksum = _checksum(
            frame[:8] + frame[_FRAME_HEADER_BYTES:], checksum, byte_order
        )
        if not page_number or frame[8:_FRAME_HEADER_BYTES] != salts + checksum:
            break
        pending_offsets[page_number] = wal_file.tell() - page_size
        if pages_after_commit:
            committed_offsets |= pending_offsets
            pending_offsets = {}
            page_count = pages_after_commit

    for page_number, offset in sorted(committed_offsets.items()):
        if page_number <= page_count:
            wal_file.seek(offset)
            db_file.seek((page_number - 1) * page_size)
            db_file.write(wal_file.read(page_size))
    if 0 < page_count * page_size < db_file.seek(0, io.SEEK_END):
        db_file.truncate(page_count * page_size)


def _checksum(data: bytes, previous_checksum: bytes, byte_order: str) -> bytes:
    sum0, sum1 = struct.unpack(">II", previous_checksum)
    for word0, word1 in struct.iter_unpack(f"{byte_order}II", data):
        sum0 = (sum0 + word0 + sum1) & 0xFFFFFFFF
        sum1 = (sum1 + word1 + sum0) & 0xFFFFFFFF
    return struct.pack(">II", sum0, sum1)
