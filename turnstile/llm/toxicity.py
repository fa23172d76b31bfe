"""Toxicity scores learned from documents, not sentences (multiple-instance learning).

Only whole documents carry labels. A logistic model scores each sentence from its
words, and noisy-or combines the sentences: a document is toxic unless every
sentence is harmless, ``P = 1 - prod(1 - p_s)``. The likelihood of the document
labels under this model trains the sentence weights, so the finished model also
tells which sentences make a document toxic.

Features are the lower-case words of a sentence and their first letters, so that
unseen forms of a known stem count too. Nothing but the text is an input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.rare_keys import without_keys
from turnstile.llm.texts import distinct, lower_letters, slices, text_of, word_hashes
from turnstile.sources.workspace import materialize

#: The most labelled documents that a model is fitted on.
SAMPLE_DOCUMENTS = 20_000
THRESHOLD = 0.3
SIZE = 1 << 18
STEM = 4
#: A feature gets a weight if this many sampled documents hold it, toxic ones among
#: them more often than chance explains (in standard deviations).
LEAST_DOCUMENTS = 5
LEAST_EXCESS = 2.0
ROUNDS = 150

_LETTERS = lower_letters()
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of hashed features and the score of a sentence without any."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words and stems, the sentence of each word, and the first byte of each sentence."""
    words, starts, stems = word_hashes(data, offsets, _LETTERS, STEM)
    edge = _STOPS[data]
    edge[offsets[1:-1][offsets[1:-1] < len(data)] - 1] = True  # a sentence ends with its text
    count = np.cumsum(edge)
    sentence = count[starts] - edge[starts] if len(starts) else np.zeros(0, np.int64)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = sentence[1:] != sentence[:-1]
    shift = np.uint64(64 - 18)
    return (
        (words >> shift).astype(np.int32), ((stems ^ np.uint64(1 << 60)) >> shift).astype(np.int32),
        np.cumsum(fresh) - 1, starts[fresh],
    )


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once a sentence, as ``sentence * SIZE + feature`` in order, and the text of each sentence."""
    words, stems, sentence, heads = _features(data, offsets)
    pair = distinct(np.concatenate([sentence, sentence]) * SIZE + np.concatenate([words, stems]))
    return pair, text_of(heads, offsets)


def _fit(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    held, caught, docs = np.zeros(SIZE), np.zeros(SIZE), 0
    for data, offsets in texts:
        pair, owner = _pairs(data, offsets)
        holders = distinct((owner[pair // SIZE] + docs) * SIZE + pair % SIZE)
        held += np.bincount(holders % SIZE, minlength=SIZE)
        caught += np.bincount(holders % SIZE, toxic[holders // SIZE], minlength=SIZE)
        docs += len(offsets) - 1
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    expected = held * rate
    used = (held >= LEAST_DOCUMENTS) & (caught - expected > LEAST_EXCESS * np.sqrt(expected))
    # The texts are gone through again, since the words of all together would fill the memory.
    pairs, owners, seen, docs = [], [], 0, 0
    for data, offsets in texts:
        pair, owner = _pairs(data, offsets)
        pairs.append(pair[used[pair % SIZE]] + seen * SIZE)
        owners.append(owner + docs)
        seen += len(owner)
        docs += len(offsets) - 1
    weights = np.zeros(SIZE)
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    bias = float(np.log(rate / 10)) if toxic.any() else -20.0
    if not toxic.any() or not len(owner):
        return weights, bias
    pair = np.concatenate(pairs)
    sentence = pair // SIZE
    names, feature = np.unique(pair % SIZE, return_inverse=True)
    w, mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    w[-1] = bias
    for step in range(1, ROUNDS + 1):
        z = np.bincount(sentence, w[feature], minlength=seen) + w[-1]
        p = 1 / (1 + np.exp(-z))
        clean = np.bincount(owner, np.logaddexp(0, z), minlength=docs)  # -log of the chance that all are harmless
        whole = np.maximum(-np.expm1(-clean), 1e-9)
        slope = p * ((whole - toxic) / whole)[owner]
        change = np.append(np.bincount(feature, slope[sentence], minlength=len(names)), slope.sum()) / docs
        change[:-1] += 1e-5 * w[:-1] + 2e-5 * np.sign(w[:-1])
        mean = 0.9 * mean + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[names] = w[:-1]
    return weights, float(w[-1])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        toxic.append(batch.column("toxic").to_numpy(zero_copy_only=False))
        texts += [(data.copy(), offsets) for _, _, data, offsets in slices(batch.column("text"))]
    weights, bias = _fit(texts, np.concatenate(toxic) if toxic else np.zeros(0))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), pa.array(np.append(weights[used], bias))], ["feature", "weight"]
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled documents, a seeded choice by id.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    Rows without an id or a label are left out. Without toxic examples every
    document later scores about 0. The chosen ids are sent to all tasks, so no other text
    is moved. The sample is read and fitted in one task; only the weights come back.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .repartition(1).sortWithinPartitions("doc_id")
        .select("text", "toxic").mapInArrow(_train, "feature long, weight double").toPandas()
    )
    weights = np.zeros(SIZE)
    real = rows[rows.feature >= 0]
    weights[real.feature] = real.weight
    return ToxicityModel(weights, float(rows[rows.feature < 0].weight.iloc[0]) if len(rows) else -20.0)


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, until, data, offsets in slices(batch.column("text")):
                words, stems, sentence, heads = _features(data, offsets)
                # Each word of a sentence counts once, as in training.
                feature = np.concatenate([words, stems])
                used = np.flatnonzero(model.weights[feature])
                both = distinct(sentence[used % max(len(words), 1)] * SIZE + feature[used])
                z = np.bincount(both // SIZE, model.weights[both % SIZE], minlength=len(heads)) + model.bias
                harm = np.logaddexp(0, z)
                owner = text_of(heads, offsets)
                total = -np.expm1(-np.bincount(owner, harm, minlength=until - at))
                # The sentences that alone carry half of the threshold or more, by code points.
                points = np.cumsum((data & 0xC0) != 0x80) if len(data) else np.zeros(0, np.int64)
                worst = np.flatnonzero(-np.expm1(-harm) >= THRESHOLD / 2)
                ends = np.append(heads[1:], len(data))[worst]
                ends = np.minimum(ends, offsets[owner[worst] + 1])
                base = np.concatenate([[0], points])
                first = base[offsets[owner[worst]]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(base[heads[worst]] - first), pa.array(base[ends] - first), pa.array(-np.expm1(-harm[worst]))],
                    ["start", "end", "score"],
                )
                bounds = np.searchsorted(owner[worst], np.arange(until - at + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:until], pa.array(total), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    ["doc_id", "score", "sentences"],
                )

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the offending ``sentences`` of every row of ``docs``.

    Each sentence has its ``start`` and ``end`` (code points, end exclusive, from its
    first word to the next sentence) and own ``score``. A NULL or empty text has no
    sentence and scores 0. Repeated rows score alike; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document with a model fitted on the labels that are not held out.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from ``threshold`` on)
    and ``sentences``.
    """
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "sentences",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    toxic = toxicity_report(docs, labels, threshold).where("predicted = 1").select("doc_id")
    return without_keys(docs, "doc_id", materialize(toxic, "toxic-documents", keep=True))
