"""Binary format for token files. All numbers are little-endian.

``NAME.rec`` is a sequence of records::

    length u64 | masked CRC-32 of the length u32 | payload | masked CRC-32 of the payload u32
    payload:  doc_id i64 | has_doc_id u8 | bytes per id u8 | ids

``NAME.idx`` stores the offset of each record followed by the file size, as u64. Checksums are masked with a
rotation and an offset, because the CRC of data that ends in its own unmasked CRC is a constant.

File I/O uses PyArrow, so a training job can read the files without Spark.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem

from shelfcast.llm.arrays import sizes_to_offsets

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<q?B"
_LENGTH_BYTES, _CHECKSUM_BYTES, _HEAD_BYTES = map(
    struct.calcsize, (_LENGTH, _CHECKSUM, _HEAD)
)
_CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def serialize_record(record: Record) -> bytes:
    """Serialize a record, preserving the byte width of its token ids."""
    payload_header = struct.pack(
        _HEAD, record.doc_id or 0, record.doc_id is not None, record.ids.itemsize
    )
    payload = (
        payload_header
        + record.ids.astype(f"<u{record.ids.itemsize}", copy=False).tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def deserialize_record(frame: bytes) -> Record:
    header_size = _LENGTH_BYTES + _CHECKSUM_BYTES
    length = _verify_checksum(frame[:header_size])
    payload = _verify_checksum(frame[header_size:])
    if length != struct.pack(_LENGTH, len(payload)):
        raise CorruptRecord("a record is not as long as it says")
    doc_id, has_doc_id, bytes_per_id = struct.unpack_from(_HEAD, payload)
    return Record(
        doc_id if has_doc_id else None,
        np.frombuffer(payload, f"<u{bytes_per_id}", offset=_HEAD_BYTES),
    )


def write_shard(uri: str, frames: Sequence[bytes]) -> None:
    """Write ``uri``.rec and ``uri``.idx. Each file is written atomically, so task retries are safe."""
    fs, path = _resolve_filesystem(uri)
    offsets = sizes_to_offsets([len(frame) for frame in frames]).astype("<u8")
    parent_dir = path.rpartition("/")[0]
    for suffix, parts in ((".rec", frames), (".idx", [offsets.tobytes()])):
        temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            stream.writelines(parts)
        fs.move(temp_path, path + suffix)


class ShardReader:
    """Random-access reader for one shard. Each lookup performs a single read and validates the record."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_stream(path + ".idx") as index_file:
            self._offsets = np.frombuffer(index_file.read(), "<u8").tolist()
        self._file = fs.open_input_file(path + ".rec")

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, number: int) -> Record:
        number = range(len(self))[number]
        start, stop = self._offsets[number : number + 2]
        return deserialize_record(self._file.read_at(stop - start, start))

    def shuffled(self, seed: int) -> Iterator[Record]:
        """Yield each record once, in a random order determined by ``seed``."""
        return (
            self[index] for index in np.random.default_rng(seed).permutation(len(self))
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _verify_checksum(data: bytes) -> bytes:
    content = data[:-_CHECKSUM_BYTES]
    checksum = data[-_CHECKSUM_BYTES:]
    if checksum != _masked_checksum(content):
        raise CorruptRecord("a record does not match its checksum")
    return content
