"""Binary format of token record files. All numbers are little-endian.

A ``.records`` file is a sequence of frames in the TFRecord layout::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload

Each payload holds one token sequence::

    int64 doc_id | uint8 has_id flag | uint8 bytes per token (2 or 4) | token ids

The sidecar ``.index`` file stores three uint64 values per frame: offset, size and token count.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from foldspar.llm.crc32c import masked_crc32c

INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")])

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_SIZE = _LENGTH.size + _CHECKSUM.size
_SEQUENCE = struct.Struct("<q?B")


class CorruptRecordError(ValueError):
    """Raised when a frame or index is truncated, or a frame fails checksum validation."""


def serialise(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 2**16 else 4
    header = _SEQUENCE.pack(doc_id or 0, doc_id is not None, width)
    return header + ids.astype(f"<u{width}").tobytes()


def deserialise(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = _SEQUENCE.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_SEQUENCE.size
    )


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    checksums = (
        map(_CHECKSUM.pack, masked_crc32c(parts).tolist())
        for parts in (lengths, payloads)
    )
    return [
        b"".join(parts)
        for parts in zip(lengths, next(checksums), payloads, next(checksums))
    ]


def decode_frames(frames: Sequence[bytes], file_name: str) -> list[bytes]:
    """Validate each frame's length and both checksums, and return the payloads."""
    payloads = [frame[_HEADER_SIZE : -_CHECKSUM.size] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecordError(
            f"a record of {file_name} is cut short or fails its checksum"
        )
    return payloads
