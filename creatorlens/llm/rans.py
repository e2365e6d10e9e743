"""Range asymmetric numeral coding of token ids, in numpy.

A block holds its ids in interleaved lanes: id ``i`` belongs to lane
``i % lanes``, and every step codes one id of all lanes at once.  Blocks share
one frequency table but no state, so each can be read alone.

Block layout, little-endian: magic ``TRB1``, number of ids (u32), number of
lanes (u32), CRC-32 of the ids as u32 (u32), the lanes' final states (u64 each),
then the words written out by the lanes (u32 each), in writing order.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

MAGIC = b"TRB1"
HEADER = struct.Struct("<4sIII")
# Frequencies add up to 2**SCALE; states stay in [2**LOW, 2**(LOW + 32)).
SCALE, LOW = 20, 31
MOST_LANES, IDS_A_LANE = 1024, 32


@dataclass(frozen=True)
class FrequencyTable:
    """Symbols with their scaled frequencies and first slots."""

    symbols: np.ndarray  # ascending
    frequency: np.ndarray
    first: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        """The symbol's position for every slot."""
        return np.repeat(np.arange(len(self.symbols)), self.frequency)


def frequency_table(symbols: np.ndarray, counts: np.ndarray) -> FrequencyTable:
    """Scale counts to a sum of 2**SCALE, none below 1."""
    order = np.argsort(symbols)
    symbols, counts = np.asarray(symbols)[order].astype(np.int64), np.asarray(counts)[order].astype(float)
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} different ids")
    spare = (1 << SCALE) - len(symbols)
    share = counts / max(counts.sum(), 1) * spare
    frequency = 1 + np.floor(share).astype(np.int64)
    if len(symbols):
        frequency[np.argmax(counts)] += (1 << SCALE) - frequency.sum()
    return FrequencyTable(symbols, frequency, np.cumsum(frequency) - frequency)


def encode_block(table: FrequencyTable, ids: np.ndarray) -> bytes:
    """One block; every id must be in the table."""
    lanes = int(min(MOST_LANES, max(1, len(ids) // IDS_A_LANE)))
    at = np.searchsorted(table.symbols, ids)
    frequency, first = table.frequency[at].astype(np.uint64), table.first[at].astype(np.uint64)
    state = np.full(lanes, 1 << LOW, np.uint64)
    written = []
    for start in range((len(ids) - 1) // lanes * lanes, -1, -lanes) if len(ids) else ():
        f, c = frequency[start:start + lanes], first[start:start + lanes]
        x = state[:len(f)]
        full = x >= f << np.uint64(LOW + 32 - SCALE)
        written.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        whole, rest = np.divmod(x, f)
        state[:len(f)] = (whole << np.uint64(SCALE)) + rest + c
    checksum = zlib.crc32(np.asarray(ids, "<u4").tobytes())
    words = np.concatenate(written) if written else np.zeros(0, np.uint32)
    return HEADER.pack(MAGIC, len(ids), lanes, checksum) + state.astype("<u8").tobytes() + words.astype("<u4").tobytes()


def decode_block(table: FrequencyTable, slots: np.ndarray, block: bytes) -> np.ndarray:
    """The ids of a block; ``slots`` is ``table.slots``.  Raises ValueError if the block is damaged."""
    magic, n, lanes, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a token block")
    state = np.frombuffer(block, "<u8", lanes, HEADER.size).astype(np.uint64)
    words = np.frombuffer(block, "<u4", offset=HEADER.size + 8 * lanes).astype(np.uint64)
    frequency, first = table.frequency.astype(np.uint64), table.first.astype(np.uint64)
    found, end = np.zeros(n, np.int64), len(words)
    for start in range(0, n, lanes):
        x = state[:min(lanes, n - start)]
        slot = x & np.uint64((1 << SCALE) - 1)
        at = slots[slot.astype(np.int64)]
        found[start:start + len(x)] = at
        x = frequency[at] * (x >> np.uint64(SCALE)) + slot - first[at]
        low = np.flatnonzero(x < 1 << LOW)
        if len(low) > end:
            raise ValueError("token block ends early")
        x[low] = (x[low] << np.uint64(32)) | words[end - len(low):end]
        end -= len(low)
        state[:len(x)] = x
    ids = table.symbols[found]
    if end or zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("token block fails its checksum")
    return ids
