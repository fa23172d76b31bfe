"""Importance resampling: draw the documents that most resemble a target corpus.

Words are runs of letters, digits and non-ASCII characters with A-Z in lower case; a
document's features are its runs of up to ``longest`` words. Each feature falls into one
of ``buckets`` by the CRC-32 of its bytes. Comparing how often the features of the
documents and those of the target fall into a bucket gives the bucket's gain, a smoothed
log ratio. A document weighs the mean gain of its features, and the draw adds Gumbel
noise to the weights, so that the highest sums are a sample without replacement (Xie and
others, "Data Selection for Language Models via Importance Resampling").

CRCs are computed for many features at once: the different features of a slice of texts
are grouped by length into matrices of bytes, and all CRCs of a matrix advance one column
at a time.

All documents and the whole target are counted. What reaches the driver is one row per
bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.texts import lower_letters, slices, text_of, word_runs
from turnstile.operators.ordering import number_rows
from turnstile.sources.workspace import intermediate_scope, materialize

BUCKETS = 10_000
SMALLEST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
_SLICE_BYTES = 1 << 22
#: Longer features are rare, so each has its checksum computed by itself.
_MATRIX_COLUMNS = 256


def _word_symbols() -> np.ndarray:
    """Letters in lower case, digits and non-ASCII bytes stand for themselves; the rest divides."""
    table = lower_letters()
    digits = np.arange(ord("0"), ord("9") + 1)
    table[digits] = digits
    return table


_SYMBOLS = _word_symbols()


def _crc_steps() -> np.ndarray:
    """What each low byte adds when the checksum moves on by one byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC_STEPS = _crc_steps()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of ``lengths`` bytes of ``data``."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(group):
            continue
        length = int(lengths[group[0]])
        if length > _MATRIX_COLUMNS:
            found[group] = [zlib.crc32(data[s : s + length].tobytes()) for s in starts[group].tolist()]
            continue
        matrix = data[starts[group][:, None] + np.arange(length)]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in range(length):
            crc = _CRC_STEPS[(crc ^ matrix[:, column]) & 0xFF] ^ (crc >> np.uint32(8))
        found[group] = ~crc
    return found


def feature_buckets(
    data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS, longest: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bucket of each feature, its text, words of each text)`` for a slice of texts."""
    texts = len(offsets) - 1
    seen = _SYMBOLS[data]
    inside = seen != 0
    starts = word_runs(inside, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(texts, np.int64)
    owner = text_of(starts, offsets)
    # Words one after the other, each followed by one space.
    heads = np.cumsum(inside)[starts] - 1
    letters = np.insert(seen[inside], np.append(heads[1:], inside.sum()), ord(" "))
    heads = heads + np.arange(len(heads))
    ends = np.append(heads[1:], len(letters))
    found, owners = [], []
    for words in range(1, longest + 1):
        first = np.flatnonzero(owner[words - 1 :] == owner[: len(owner) - words + 1])
        if not len(first):
            break
        begin, size = heads[first], ends[first + words - 1] - heads[first] - 1
        if words == 1:  # the spaces may stay: they follow every word
            flat, edges = letters, np.append(heads, len(letters))
        else:
            edges = np.append(0, np.cumsum(size))
            flat = letters[np.repeat(begin - edges[:-1], size) + np.arange(edges[-1])]
        different = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(first), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(flat)]
        ).dictionary_encode()
        _, places, spelled = different.dictionary.buffers()
        places = np.frombuffer(places, np.int64)[: len(different.dictionary) + 1]
        crc = checksums(np.frombuffer(spelled, np.uint8), places[:-1], np.diff(places) - (words == 1))
        found.append((crc.astype(np.int64) % buckets)[different.indices.to_numpy()])
        owners.append(owner[first])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=texts)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """``(bucket, features)`` over all texts, for buckets with any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text"), _SLICE_BYTES):
                total += np.bincount(feature_buckets(data, offsets, buckets, longest)[0], minlength=buckets)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["bucket", "features"])

    counted = texts.select("text").mapInArrow(count, "bucket long, features long")
    return counted.groupBy("bucket").agg(F.sum("features").alias("features"))


def bucket_gains(texts: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down; one row per bucket reaches the driver."""
    raw = bucket_counts(texts, buckets, longest).select("bucket", F.col("features").alias("s"), F.lit(0).cast("long").alias("t"))
    aim = bucket_counts(target, buckets, longest).select("bucket", F.lit(0).cast("long").alias("s"), F.col("features").alias("t"))
    rows = raw.unionAll(aim).groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).toPandas()
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[rows["bucket"]], t[rows["bucket"]] = rows["s"], rows["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, until, data, offsets in slices(batch.column("text"), _SLICE_BYTES):
                found, owner, words = feature_buckets(data, offsets, len(gains), longest)
                features, total = np.bincount(owner, minlength=until - at), np.zeros(until - at, np.int64)
                np.add.at(total, owner, gains[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:until], *(pa.array(x) for x in (words, features, total // np.maximum(features, 1)))],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, smallest: int = SMALLEST_WORDS,
    seed: int = SEED, buckets: int = BUCKETS, longest: int = 1,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``smallest`` words.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``. Returns for every
    document ``doc_id``, ``n_features``, ``weight``, ``score`` (weight and noise, in
    thousandths) and ``rank``: 1, 2, 3, ... by falling score, equal scores by id, NULL if not
    drawn. The noise depends on the seed and the id alone.

    Odd rows: a NULL text counts as empty and weighs 0. Repeated rows are documents of their
    own, with the same score. A document without an id has no score and is never drawn. An
    empty ``target`` or an empty table is allowed.
    """
    with intermediate_scope(docs.sparkSession):
        gains = bucket_gains(docs, target, buckets, longest)
        draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
        noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
        scored = materialize(
            document_weights(docs, gains, longest).withColumn("score", (F.col("weight") + noise).cast("long")), "scored"
        )
        able = F.col("doc_id").isNotNull() & (F.col("n_words") >= smallest)
        drawn = percent * scored.where(able).count() // 100
        ranked = number_rows(scored.where(able).withColumn("_from_top", -F.col("score")), ["_from_top", "doc_id"], name="rank")
        result = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_from_top").unionByName(
            scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
        )
        return materialize(result.select("doc_id", "n_features", "weight", "score", "rank"), "resampled", keep=True)
