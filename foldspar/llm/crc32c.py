"""Vectorised CRC-32C for batches of byte strings.

A CRC is linear, and leading zero bytes leave a zero state unchanged. Strings are therefore
left-padded to a whole number of fixed-size lanes, all lanes are checksummed in parallel, and each
lane's CRC is then advanced past the bytes that follow it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from foldspar.llm.arrays import spread

# The bit-reversed Castagnoli polynomial and the constant used to mask stored checksums.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_LANE_BYTES = 128


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    lengths = np.array([len(data) for data in strings], np.int64)
    padded = b"".join(
        part for data in strings for part in (bytes(-len(data) % _LANE_BYTES), data)
    )
    lanes = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)
    lane_crcs = np.zeros(len(lanes), np.uint32)
    for words in lanes.T:
        lane_crcs = _advance_by_power_of_two(lane_crcs ^ words, power=2)

    lane_counts = -(-lengths // _LANE_BYTES)
    string_idx, lane_idx = spread(lane_counts)
    states = _advance_states(np.full(len(strings), 2**32 - 1, np.uint32), lengths)
    np.bitwise_xor.at(
        states,
        string_idx,
        _advance_states(
            lane_crcs, (lane_counts[string_idx] - 1 - lane_idx) * _LANE_BYTES
        ),
    )
    return ~states


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return rotated and offset CRCs, since a plain CRC is weak on data that embeds its own CRC."""
    crcs = crc32c(strings)
    return (crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)


def _advance_states(states: np.ndarray, num_zero_bytes: np.ndarray) -> np.ndarray:
    for power in range(int(num_zero_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(num_zero_bytes >> power & 1)
        states[indices] = _advance_by_power_of_two(states[indices], power)
    return states


def _advance_by_power_of_two(states: np.ndarray, power: int) -> np.ndarray:
    """Advance the CRC states by ``2**power`` zero bytes."""
    state_bytes = states.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    first, second, third, fourth = map(np.take, _tables(power), state_bytes)
    return first ^ second ^ third ^ fourth


@cache
def _tables(power: int) -> np.ndarray:
    """Build four lookup tables, one per state byte, for advancing by ``2**power`` zero bytes."""
    states = (np.arange(256) << 8 * np.arange(4)[:, None]).astype(np.uint32).ravel()
    if power:
        return _advance_by_power_of_two(
            _advance_by_power_of_two(states, power - 1), power - 1
        ).reshape(4, 256)
    for _ in range(8):
        states = states >> 1 ^ (states & 1) * np.uint32(_POLYNOMIAL)
    return states.reshape(4, 256)
