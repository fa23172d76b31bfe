"""Fingerprints of texts from their improbable byte windows.

Every window of 16 bytes has an entropy. Most windows of ordinary text lie close to a
typical value; the further away, the rarer the window, and those without variety
(rules, padding) say nothing and are left out. Among each 32 neighbouring windows the
rarest is chosen, and windows chosen by many neighbourhoods become features. A change
in one place leaves the features elsewhere as they were.

Features enter a chain of Bloom filters, a new one after every 160 features. Two
fingerprints are compared filter by filter: the bits that both have set, less those
expected by chance, relative to the most they could share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from turnstile.llm.texts import mix, slices

WINDOW = 16
NEIGHBOURS = 32
#: Neighbourhoods that must choose a window to make it a feature.
POPULAR = 8
#: Entropy in bits of most windows of prose, and the least that counts.
TYPICAL_BITS = 3.15
LEAST_BITS = 1.5
FILTER_FEATURES = 160
FILTER_BITS = 2048
HASHES = 5

_SCALE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _entropy_parts() -> np.ndarray:
    """What a byte value adds to a window's entropy, by how often it occurs in it."""
    part = np.arange(1, WINDOW + 1) / WINDOW
    return np.append(0, np.rint(-part * np.log2(part) * _SCALE)).astype(np.int64)


_PARTS = _entropy_parts()


def window_entropy(data: np.ndarray) -> np.ndarray:
    """The scaled entropy of each window, in whole numbers so that it is the same everywhere."""
    windows = len(data) - WINDOW + 1
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        ahead[:-k] += same
        behind[k:] += same
    out, new = ahead[: windows - 1], behind[WINDOW:]
    entropy = np.empty(windows, np.int64)
    entropy[0] = _PARTS[np.bincount(data[:WINDOW])].sum()
    entropy[1:] = _PARTS[out] - _PARTS[out + 1] + _PARTS[new + 1] - _PARTS[new]
    return np.cumsum(entropy)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of each text, each once and in order, and the text's index."""
    sizes = np.diff(offsets)
    texts = len(sizes)
    # Texts stand apart, so that no neighbourhood reaches into two of them.
    shift = NEIGHBOURS * np.arange(1, texts + 1)
    padded = np.zeros(len(data) + NEIGHBOURS * (texts + 1) + WINDOW, np.uint8)
    padded[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    heads = offsets[:-1] + shift
    edges = np.zeros(len(padded) - WINDOW + 1, np.int8)
    valid = np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)  # a short text is one window
    np.add.at(edges, heads[valid > 0], 1)
    np.add.at(edges, (heads + valid)[valid > 0], -1)
    entropy = window_entropy(padded)
    halves = [np.ndarray(len(entropy), "<u8", padded.tobytes(), k, (1,)) for k in (0, 8)]
    content = mix(halves[0] + _STEP) ^ mix(halves[1] * _STEP)
    distance = np.abs(entropy - int(TYPICAL_BITS * _SCALE)) >> 14
    rank = (np.int64(1 << 10) - np.minimum(distance, 1 << 10)).astype(np.uint64)
    rank[entropy < LEAST_BITS * _SCALE] = 1 << 11
    key = np.where(np.cumsum(edges) > 0, (rank << np.uint64(48)) | (content >> np.uint64(16)), _NONE)
    lowest, reach = key, 1
    while reach < NEIGHBOURS:
        lowest = np.append(np.minimum(lowest[:-reach], lowest[reach:]), lowest[-reach:])
        reach *= 2
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    lengths = np.diff(np.append(starts, len(lowest)))
    found = lowest[starts]
    used = (found != _NONE) & (lengths >= POPULAR)
    owner = np.searchsorted(heads + np.maximum(sizes, 1), starts[used], side="right")
    found = mix(found[used])
    _, first = np.unique(found ^ mix(owner.astype(np.uint64) + _STEP), return_index=True)
    first.sort()
    return found[first], owner[first]


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The chained filters of each text; nothing for an empty one."""
    texts = len(offsets) - 1
    found, owner = _features(data, offsets)
    counts = np.bincount(owner, minlength=texts)
    filters = -(-counts // FILTER_FEATURES)
    ends = np.cumsum(filters)
    place = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    row = (ends - filters)[owner] + place // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[row, ((found >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[end - n : end].tobytes() for end, n in zip(ends.tolist(), filters.tolist(), strict=True)]


def likeness(a: bytes, b: bytes) -> float:
    """How much two fingerprints have in common, 0 to 1.

    Each filter of the shorter chain is held against its best match in the other, and
    counts by the bits that it has set. Equal fingerprints, empty ones too, give 1.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    x, y = (np.frombuffer(f, np.uint64).reshape(-1, FILTER_BITS // 64) for f in (a, b))
    own, other = np.bitwise_count(x).sum(1, dtype=float), np.bitwise_count(y).sum(1, dtype=float)
    common = np.stack([np.bitwise_count(row & y).sum(1, dtype=float) for row in x])
    chance = np.outer(own, other) / FILTER_BITS
    most = np.minimum(own[:, None], other[None, :])
    score = np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1).max(1)
    return float((score * own).sum() / own.sum())


def _compare(columns: list[str], kept: list[str], names: list[str]):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[pa.RecordBatch, list[list[bytes]]] | None = None

        def finished(row: pa.RecordBatch, prints: list[list[bytes]], after: bytes | None) -> pa.RecordBatch:
            following = [*prints[0][1:], after]
            text = [pa.array([base64.b64encode(f).decode() for f in p], pa.string()) for p in prints]
            versions = [pa.array([likeness(x, y) for x, y in zip(prints[0], p, strict=True)], pa.float64()) for p in prints[1:]]
            nexts = pa.array([None if y is None else likeness(x, y) for x, y in zip(prints[0], following, strict=True)], pa.float64())
            return pa.RecordBatch.from_arrays([*(row.column(c) for c in kept), *text, *versions, nexts], names)

        for batch in batches:
            if not len(batch):
                continue
            prints = [
                [f for _, _, data, offsets in slices(batch.column(c)) for f in fingerprints(data, offsets)] for c in columns
            ]
            if held:
                yield finished(*held, prints[0][0])
            held = batch, prints
        if held:
            yield finished(*held, None)

    return compare


def compare_versions(rows: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Fingerprint the ``text`` of each row and its ``versions``, and compare them.

    Adds ``<column>_fingerprint`` for each text column, ``<version>_likeness`` to ``text``,
    and ``next_likeness`` of ``text`` to that of the next row of the partition, NULL for
    the last. Text columns are left out of the result, and the order of rows is kept,
    so sort within partitions first where the next row matters. NULL counts as empty.
    """
    columns = [text, *versions]
    kept = [f for f in rows.schema.fields if f.name not in columns]
    added = [f"{c}_fingerprint" for c in columns], [f"{c}_likeness" for c in versions] + ["next_likeness"]
    schema = StructType([*kept, *(StructField(c, StringType()) for c in added[0]), *(StructField(c, DoubleType()) for c in added[1])])
    return rows.mapInArrow(_compare(columns, [f.name for f in kept], schema.names), schema)
