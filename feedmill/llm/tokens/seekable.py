"""Token files in the Zstandard seekable format, with one independent frame per document.

::

    document frames   one per document: its token ids as little-endian unsigned integers
    catalog           a skippable frame: bytes per token id, then each document's id and null flag
    seek table        a skippable frame: each frame's sizes and checksum, then a footer with the frame count

Any Zstandard decoder can decompress a whole file into the raw token id stream. :class:`SeekableReader` loads the
catalog and seek table from the end of the file, then reads only the requested frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from feedmill.llm.support.arrays import lengths_to_offsets

# Magic numbers, layouts and the checksum flag of the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

_CATALOG_MAGIC = 0x184D2A50
_CATALOG_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or a frame fails decompression or checksum validation."""


class SeekableWriter:
    """Appends documents to a stream. Only the catalog and seek table are buffered, until :meth:`finish` writes them."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, bool]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._documents.append((doc_id or 0, doc_id is None))

    def finish(self) -> None:
        """Write the catalog and the seek table."""
        catalog = (
            bytes([self._id_type.itemsize])
            + np.array(self._documents, _CATALOG_ENTRY).tobytes()
        )
        self._write_frame(_build_skippable_frame(_CATALOG_MAGIC, catalog), b"")
        footer = struct.pack(_FOOTER, len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class SeekableReader:
    """Random-access reader for one token file. Documents are indexed from 0 in write order."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = _read_seek_table(file)
        self._positions = lengths_to_offsets(self._frames["stored"])
        catalog = self._stored(len(self._frames) - 1)[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        self._id_type = np.dtype(f"<u{catalog[0]}")
        documents = np.frombuffer(catalog, _CATALOG_ENTRY, offset=1)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.token_offsets = lengths_to_offsets(
            self._frames["plain"][:-1] // self._id_type.itemsize
        )

    def token_ids(self, frame_index: int) -> np.ndarray:
        """Decompress one document, verify its checksum and return its token ids."""
        try:
            uncompressed = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._frames["checksum"][frame_index]:
            raise CorruptTokenFile(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _stored(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._frames["stored"][frame_index]), int(self._positions[frame_index])
        )


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    footer_offset = file.size() - struct.calcsize(_FOOTER)
    if footer_offset >= 0:
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_offset)
        )
        table_size = num_frames * _SEEK_ENTRY.itemsize
        if (magic, flags) == (
            _FOOTER_MAGIC,
            _HAS_CHECKSUMS,
        ) and table_size <= footer_offset:
            return np.frombuffer(
                file.read_at(table_size, footer_offset - table_size), _SEEK_ENTRY
            )
    raise CorruptTokenFile("the file does not end with a seek table")


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(uncompressed: bytes) -> int:
    return xxhash.xxh64_intdigest(uncompressed) & 0xFFFFFFFF
