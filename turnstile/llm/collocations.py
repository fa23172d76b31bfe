"""Phrases whose words stand together more often than chance, mined by joins of occurrences.

The method follows SETM (Houtsma and Swami, "Set-Oriented Mining for Association Rules").
An occurrence relation holds the words of every piece of text in order. A phrase of
``k + 1`` words occurs where two occurrences of phrases of ``k`` words lie at adjacent
positions of one piece. For each length in turn the relation is joined with itself on
piece and adjacent position, the phrases are grouped and counted, and the occurrences are
semi-joined with the frequent groups before the next length extends them.

A relation is stored as rows of some hundred words: 64-bit codes, in order, with a 0 at the
end and wherever a piece ends or an infrequent phrase was taken out. Runs between zeros that
belong to phrases on both sides of a cut overlap. So every ``k`` neighbours in a run are a
frequent phrase, the join is one pass over sorted rows, and no occurrence is shuffled.

The semi-join tests a table of bits of fixed size, set for the frequent phrases. Where two
phrases share a bit, an infrequent one may stay for the next length. It is never counted
too high or reported, since the counts of each length are exact and filtered themselves.

A code stands for a word of one language. That any of a million frequent words shares its
code with one of ten billion others has a chance of one in two thousand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.texts import mix, slices, text_of, word_hashes
from turnstile.sources.workspace import intermediate_scope, materialize

LONGEST = 3
SUPPORT = 10
#: A phrase is dropped if a longer one has this share of its occurrences, in percent.
COVERED_PERCENT = 50
PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
#: Bits of the table that the semi-join tests.
FILTER_BITS = 27
_SLICE_BYTES = 1 << 21
#: Words in a row of a relation. Rows are handled in batches, so short ones bound what a task holds.
_ROW_WORDS = 100

_BREAKS = b".,;:!?\n\x0b\x0c\r"


def _word_symbols() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[0] = 255  # no byte of UTF-8
    table[list(b" \t" + _BREAKS)] = 0
    return table


_SYMBOLS = _word_symbols()
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))


def coded_words(data: np.ndarray, offsets: np.ndarray, languages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, first bytes, texts)`` of all words of a slice."""
    codes, starts, _ = word_hashes(data, offsets, _SYMBOLS)
    owner = text_of(starts, offsets)
    named = languages.dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in named.dictionary.to_pylist()], np.uint64)
    codes = mix(codes ^ salts[named.indices.to_numpy()][owner]) if len(codes) else codes
    return np.maximum(codes, np.uint64(1)).view(np.int64), starts, owner


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, w1, word, n`` for every different word of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, until, data, offsets in slices(batch.column("text"), _SLICE_BYTES):
                languages = batch.column("lang")[at:until]
                codes, starts, owner = coded_words(data, offsets, languages)
                found, first, many = np.unique(codes, return_index=True, return_counts=True)
                # A word ends where the next separator or text begins.
                stops = np.append(np.flatnonzero(_SYMBOLS[data] == 0), len(data))
                begin = starts[first]
                end = np.minimum(stops[np.searchsorted(stops, begin)], offsets[owner[first] + 1])
                edges = np.append(0, np.cumsum(end - begin))
                letters = _LOWER[data[np.repeat(begin - edges[:-1], end - begin) + np.arange(edges[-1])]]
                words = pa.StringArray.from_buffers(len(found), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(letters))
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(owner[first])), pa.array(found), words, pa.array(many)],
                    ["lang", "w1", "word", "n"],
                )

    return docs.mapInArrow(count, "lang string, w1 long, word string, n long").groupBy("lang", "w1", "word").agg(F.sum("n").alias("n"))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _bit(words: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """The bit of each phrase in a table; ``_bit_column`` is the same in Spark."""
    mixed = [w.view(np.uint64) >> np.uint64(5 + 9 * k) for k, w in enumerate(words)]
    return reduce(np.bitwise_xor, mixed).view(np.int64) & (64 * len(table) - 1)


def _bit_column(length: int) -> F.Column:
    mixed = [F.shiftrightunsigned(f"w{k + 1}", 5 + 9 * k) for k in range(length)]
    return reduce(lambda a, b: a.bitwiseXOR(b), mixed).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def frequent_bits(frequent: DataFrame, length: int) -> np.ndarray:
    """The bits of the frequent phrases, at most ``2**FILTER_BITS`` however many there are."""
    bit = frequent.select(_bit_column(length).alias("bit"))
    blocks = bit.groupBy(F.shiftright("bit", 6).alias("block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return table


def _shifted(words: np.ndarray, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where ``length`` neighbours have no gap between them, and the words there in order."""
    count = max(len(words) - length + 1, 0)
    whole = np.ones(count, bool)
    for k in range(length):
        whole &= words[k : k + count] != 0
    at = np.flatnonzero(whole)
    return at, [words[at + k] for k in range(length)]


def keep_frequent(words: np.ndarray, length: int, bits: np.ndarray) -> np.ndarray:
    """The occurrences whose phrases of ``length`` words have their bit set, as runs with a 0 after each."""
    at, phrase = _shifted(words, length)
    bit = _bit(phrase, bits)
    at = at[(bits[bit >> 6] >> (bit & 63)) & 1 == 1]
    if not len(at):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, np.diff(at) != 1))
    size = np.diff(np.append(first, len(at))) + length  # the words of the run and one gap
    ends = np.cumsum(size)
    kept = words[np.minimum(np.repeat(at[first] - ends + size, size) + np.arange(ends[-1]), len(words) - 1)]
    kept[ends - 1] = 0
    return kept


def _rows(runs: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_ROW_WORDS`` words or a few more, since no run is parted."""
    gaps = np.flatnonzero(runs == 0) + 1
    edges = np.unique(np.append(0, gaps[np.searchsorted(gaps, np.arange(_ROW_WORDS, len(runs), _ROW_WORDS))])) if len(runs) else np.zeros(1, int)
    edges = np.append(edges[edges < len(runs)], len(runs)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(edges), pa.array(runs))], ["words"])


def frequent_words(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The occurrence relation of the frequent words of all texts."""

    def occur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, until, data, offsets in slices(batch.column("text"), _SLICE_BYTES):
                codes, starts, owner = coded_words(data, offsets, batch.column("lang")[at:until])
                piece = np.cumsum(_IS_BREAK[data])[starts] + owner
                edges = np.flatnonzero(np.diff(piece)) + 1
                yield _rows(keep_frequent(np.insert(codes, edges, 0), 1, bits))

    return docs.mapInArrow(occur, "words array<long>")


def extended(occurrences: DataFrame, length: int, bits: np.ndarray) -> DataFrame:
    """The occurrence relation of the frequent phrases of ``length`` words."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows(keep_frequent(batch.column("words").flatten().to_numpy(), length, bits))

    return occurrences.mapInArrow(extend, "words array<long>")


def phrase_counts(occurrences: DataFrame, length: int) -> DataFrame:
    """``w1, ..., wk, a``: join the relation with itself at adjacent positions, group and count."""
    names = [f"w{k + 1}" for k in range(length)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _shifted(batch.column("words").flatten().to_numpy(), length)[1]
            yield pa.RecordBatch.from_arrays([pa.array(words) for words in phrases], names)

    joined = occurrences.mapInArrow(join, ", ".join(f"{n} long" for n in names))
    return joined.groupBy(*names).agg(F.count(F.lit(1)).alias("a"))


def _named(phrases: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """Add ``lang``, ``phrase`` and, for each word, its own count ``f1, ..., fk``."""
    for k in range(1, length + 1):
        own = words.select(F.col("w1").alias(f"w{k}"), F.col("word").alias(f"_word{k}"), F.col("n").alias(f"f{k}"),
                           *(["lang"] if k == 1 else []))
        phrases = phrases.join(own, f"w{k}")
    spelled = F.concat_ws(" ", *(f"_word{k}" for k in range(1, length + 1)))
    return phrases.withColumn("phrase", spelled).drop(*(f"_word{k}" for k in range(1, length + 1)))


def _part_count(phrases: DataFrame, counts: dict[int, DataFrame], first: int, size: int) -> tuple[DataFrame, str]:
    """Add how often the ``size`` words from word ``first`` on occur."""
    if size == 1:
        return phrases, f"f{first}"
    name = f"f{first}_{size}"
    part = counts[size].select(*(F.col(f"w{k + 1}").alias(f"w{first + k}") for k in range(size)), F.col("a").alias(name))
    return phrases.join(part, [f"w{first + k}" for k in range(size)]), name


def _scored(phrases: DataFrame, counts: dict[int, DataFrame], length: int) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` of the lowest-scoring cut."""
    cuts = []
    a = F.col("a").cast("decimal(15,0)")
    for cut in range(1, length):
        phrases, left = _part_count(phrases, counts, 1, cut)
        phrases, right = _part_count(phrases, counts, cut + 1, length - cut)
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"),
                                F.col(left).cast("decimal(15,0)") * F.col(right).cast("decimal(15,0)"))
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r")))
    best = F.array_min(F.array(*cuts))
    return phrases.withColumn("_best", best).select("*", "_best.score", "_best.l", "_best.r").drop("_best")


def _uncovered(phrases: DataFrame, longer: DataFrame, length: int, percent: int) -> DataFrame:
    """Drop phrases that lie inside one a word longer with ``percent`` of their occurrences.

    Still longer ones occur no more often, so they need no look of their own.
    """
    names = [f"w{k + 1}" for k in range(length)]
    inside = [longer.select(*(F.col(f"w{k + 1 + shift}").alias(f"w{k + 1}") for k in range(length)), F.col("a").alias("_a")) for shift in (0, 1)]
    most = inside[0].unionAll(inside[1]).groupBy(*names).agg(F.max("_a").alias("_a"))
    return phrases.join(most, names, "left").where(F.col("_a").isNull() | (100 * F.col("_a") < percent * F.col("a"))).drop("_a")


def collocations(
    docs: DataFrame, longest: int = LONGEST, support: int = SUPPORT, covered_percent: int = COVERED_PERCENT,
    per_language: int = PER_LANGUAGE,
) -> DataFrame:
    """Each language's best phrases of 2 to ``longest`` words.

    Reads ``text`` and ``lang``. A-Z count as lower case; ``. , ; : ! ?`` and line ends end a
    piece, spaces and tabs separate words. A phrase needs ``support`` occurrences. Cut after
    any of its words, it scores a million times ``a * a / (l * r)``: ``a`` are its own
    occurrences, ``l`` and ``r`` those of the two parts. The lowest cut counts, of equal ones
    the first. Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the words of the
    language. Equal scores rank by ``a``, then by phrase.

    Odd rows: a NULL text counts as empty, a NULL language as ``und``. Repeated rows count
    again. An empty table gives no rows.
    """
    with intermediate_scope(docs.sparkSession):
        docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
        every_word = materialize(word_counts(docs), "words")
        words = every_word.where(F.col("n") >= support)
        occurrences = materialize(frequent_words(docs, frequent_bits(words, 1)), "occurrences-1")
        counts = {}
        for length in range(2, longest + 1):
            counts[length] = materialize(phrase_counts(occurrences, length).where(F.col("a") >= support), f"phrases-{length}")
            if length < longest:
                bits = frequent_bits(counts[length], length)
                occurrences = materialize(extended(occurrences, length, bits), f"occurrences-{length}")
        found = []
        for length, phrases in counts.items():
            if length < longest:
                phrases = _uncovered(phrases, counts[length + 1], length, covered_percent)
            found.append(_scored(_named(phrases, words, length), counts, length).select("lang", "phrase", "a", "l", "r", "score"))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
        totals = every_word.groupBy("lang").agg(F.sum("n").alias("n"))
        result = best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
        return materialize(result, "collocations", keep=True)
