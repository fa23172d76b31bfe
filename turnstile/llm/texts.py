"""Vectorised access to the texts of an Arrow batch.

A batch holds the texts of its rows as one buffer of UTF-8 bytes. The operators
split, hash and count in that buffer with numpy, so a text costs no Python
object per word. Batches are handled in slices of bounded size; only a single
longer text makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of the public MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values of ``x`` in order (sorting beats hashing on large arrays)."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of the base of all rolling hashes, modulo 2**64."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, 2 * len(_powers[base]), 256), base, dtype=np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown, dtype=np.uint64)
    return _powers[base][:n]


def inverse_powers(n: int) -> np.ndarray:
    """What ``powers`` are multiplied with to give 1: it moves a hash to the start of its text."""
    return powers(n, _INVERSE)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The number that each byte counts as in a rolling hash."""
    return _VALUES[data]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, row after the last, bytes, offsets)`` for runs of rows.

    ``offsets`` has one entry more than the run has rows; text ``i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``. NULL counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    ends = np.frombuffer(places, dtype=kind)[column.offset : column.offset + rows + 1].astype(np.int64)
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < rows:
        until = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        until = min(until, rows)
        yield at, until, everything[ends[at] : ends[until]], ends[at : until + 1] - ends[at]
        at = until


def word_runs(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each maximal run of ``inside`` bytes starts; no run crosses a text's end."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    first[edges] = inside[edges]
    return np.flatnonzero(first)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray, prefix: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word: ``(hashes, first bytes, hashes of the first ``prefix`` bytes)``.

    ``symbols`` maps each byte value to the one it counts as, 0 for separators.
    """
    seen = symbols[data]
    inside = seen != 0
    starts = word_runs(inside, offsets)
    letters = seen[inside]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(0, np.uint64)
    heads = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(heads, len(letters)))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    values = _VALUES[letters]
    values *= powers(int(lengths.max()))[place]
    short = np.zeros(0, np.uint64)
    if prefix:
        short = mix(np.add.reduceat(np.where(place < prefix, values, np.uint64(0)), heads))
    return mix(np.add.reduceat(values, heads)), starts, short


def text_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The index of the text that each byte position belongs to."""
    return np.searchsorted(offsets, starts, side="right") - 1


def separated_by(separators: bytes) -> np.ndarray:
    """A symbol table in which only ``separators`` divide words."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 1
    table[list(separators)] = 0
    return table


def lower_letters() -> np.ndarray:
    """A symbol table of words of letters: ASCII case folds, other ASCII divides."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = table[upper + 32] = upper + 32
    return table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
