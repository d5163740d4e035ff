"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Each of n values up to u takes about ``2 + log2(u / n)`` bits. The low bits are stored verbatim. The
high part h of the i-th value is stored by setting bit ``h + i`` of a bit vector. Decoding uses a
*select* query, which finds the i-th set bit with a short scan from the nearest sampled position.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

VALUES_PER_SAMPLE = 256

# Header fields: value count, low bits per value, and bit vector size in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``samples`` holds the position of every 256th set bit in ``upper``."""

    count: int
    low_bits: int
    samples: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a sorted sequence of fewer than one billion unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lower = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        upper = np.zeros((max_value >> low_bits) + count, bool)
        upper[positions] = True
        samples = positions[::VALUES_PER_SAMPLE].astype("<u4")
        return cls(
            count, low_bits, samples, _pack_bits(lower.astype(bool)), _pack_bits(upper)
        )

    @classmethod
    def from_buffer(cls, buffer: bytes | memoryview) -> EliasFano:
        """Deserialize a sequence from the start of a buffer without copying it."""
        count, low_bits, upper_bytes = _HEADER.unpack_from(buffer)
        samples = np.frombuffer(
            buffer, "<u4", _ceil_div(count, VALUES_PER_SAMPLE), _HEADER.size
        )
        lower_offset = _HEADER.size + samples.nbytes
        lower = np.frombuffer(
            buffer, np.uint8, _ceil_div(count * low_bits, 8), lower_offset
        )
        upper = np.frombuffer(
            buffer, np.uint8, upper_bytes, lower_offset + lower.nbytes
        )
        return cls(count, low_bits, samples, lower, upper)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, self.upper.nbytes)
        return b"".join([header, self.samples, self.lower, self.upper])

    @property
    def nbytes(self) -> int:
        return (
            _HEADER.size + self.samples.nbytes + self.lower.nbytes + self.upper.nbytes
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the nearby bits."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"There are {self.count} values, not {start} up to {stop}")
        if start == stop:
            return np.empty(0, np.uint64)
        sample, offset = divmod(start, VALUES_PER_SAMPLE)
        next_sample = _ceil_div(stop, VALUES_PER_SAMPLE)
        start_bit = int(self.samples[sample])
        stop_bit = (
            self.samples[next_sample]
            if next_sample < len(self.samples)
            else 8 * len(self.upper)
        )
        set_bits = np.flatnonzero(_unpack_bits(self.upper, start_bit, int(stop_bit)))[
            offset : offset + stop - start
        ]
        high = (start_bit + set_bits - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(self.lower, start * self.low_bits, stop * self.low_bits)
        bit_weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (high << self.low_bits) + low.reshape(
            stop - start, self.low_bits
        ) @ bit_weights


def _ceil_div(dividend: int, divisor: int) -> int:
    return (dividend + divisor - 1) // divisor


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start_bit: int, stop_bit: int) -> np.ndarray:
    unpacked = np.unpackbits(
        packed[start_bit // 8 : _ceil_div(stop_bit, 8)], bitorder="little"
    )
    return unpacked[start_bit % 8 :][: stop_bit - start_bit]
