"""Prefix polynomial hashes over arrays of bytes, code points or word hashes.

All arithmetic wraps at 64 bits. The hash of any range comes from two prefix
sums, so a batch of texts is hashed without a Python loop over its words.
Wrapping sums give some regular contents of 1,024 values and more the same hash
for any base, so ``digest_long_ranges`` names long words by a digest instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK = 2_000_000
#: Ranges above this length are named by a digest of their content.
LONG_RANGE = 256
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each input bit reaches each output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int, inverse: bool) -> np.ndarray:
    have = _powers.get(str(inverse))
    if have is None or len(have) < n:
        base = pow(BASE, -1, 1 << 64) if inverse else BASE
        steps = np.full(max(n, CHUNK) + 1, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[str(inverse)] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of value * BASE**position before each position, and the total."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(len(values), False), dtype=np.uint64, out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range [start, end), the same wherever its content stands."""
    return mix((sums[ends] - sums[starts]) * _power(len(sums), True)[starts])


def digest_long_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, content: Callable[[int, int], bytes]) -> None:
    """Put digests of ``content(start, end)`` in place of the hashes of long ranges."""
    for i in np.flatnonzero(ends - starts > LONG_RANGE).tolist():
        hashes[i] = int.from_bytes(blake2b(content(starts[i], ends[i]), digest_size=8).digest(), "little")


def text_chunks(column: pa.Array, limit: int = CHUNK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a string column as (first row, end row, UTF-8 bytes, offsets).

    A slice holds about ``limit`` bytes, or one longer text whole. Null texts
    count as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of flat[start:start + length] for every pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow binary column whose row i holds bytes bounds[i] to bounds[i + 1]."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(bounds, dtype=np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def forest(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that join two so far unjoined groups; the others add nothing."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for a, b in pairs:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept
