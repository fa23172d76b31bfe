"""Removal of lines that repeat an earlier line, exactly or but for one character or word.

Lines are ordered by document id and line number. A line goes if an earlier one is equal.
Among lines of ``LEAST_CHARS`` and more, it also goes if an earlier one differs

- by one insertion, deletion or replacement of a character, or
- by one word that was inserted, left out or replaced, and that takes at most a tenth
  (``WORD_SHARE``) of the line it stands in. So the longer a line, the more may differ.

Blank lines part paragraphs and always stay.

Equal lines are grouped by their hash and the earliest stays. The different lines
that remain are joined by their deletion neighbourhoods: with one character or word
left out, two near lines become equal, so each line emits the hashes of these variants
and equal hashes meet.

- All variants of a line come from leaving out a part of its first or its second half.
  Lines that share neither half with another line have no partner, and only the others
  emit their variants. This changes no result.
- Equal variants that lack the same position are replacements of one character or word.
  All of them are near each other, so each is compared with the earliest only. Variants
  equal to a whole line are insertions, and meet that one line. No pair within a group
  is emitted, so a very common line costs no more than others.
- Each match is confirmed by the edit distance of the two lines, whose bound grows with
  their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.rare_keys import may_match, with_matches
from turnstile.llm.texts import byte_values, free_name, inverse_powers, mix, powers, slices
from turnstile.sources.workspace import intermediate_scope, materialize

#: Shorter lines go only if they are equal: one character makes another word or number of them.
LEAST_CHARS = 20
#: A word that differs takes at most one part in so many of its line's characters.
WORD_SHARE = 10

#: A document that loses this part of its characters to earlier lines is a copy as a whole.
COPIED_SHARE = 0.8
#: What may follow a line without making it another one.
_TRAILING = " \t\r\x0b\x0c\u0085\u00a0\u2028\u2029"

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Tells apart the keys of halves counted in characters or words, from the end or the start.
_SIDES = (_STEP * np.arange(1, 9, 2, dtype=np.uint64)).reshape(2, 2)


def _line_rows(docs: DataFrame) -> DataFrame:
    line = F.col("line")
    trailing = reduce(or_, (F.endswith(line, F.lit(c)) for c in _TRAILING))
    # Most lines end in no white space and start with a visible character, which is quickly seen.
    visible = r"[^\s\p{Z}]"
    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line_no", "line"),
    ).where(line != "").withColumn("line", F.when(trailing, F.rtrim(line, F.lit(_TRAILING))).otherwise(line)).where(
        F.substring(line, 1, 1).rlike(visible) | line.rlike(visible)
    )


def _half_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What each line shares with any near line: a half, for its own and the next lower length.

    Lengths are counted in characters and in words. ``shorter`` lengths are those of
    the shorter line of a pair. The first half is counted from the start and the second
    from the end, so that an edit in one half leaves the other in place. Neither is
    empty; those of a single word are that word. The place of a key in its row tells which it
    is, see ``_kinds``.
    """
    start, end = offsets[:-1], offsets[1:]
    upto = np.append(np.uint64(0), np.cumsum(byte_values(data) * powers(len(data)), dtype=np.uint64))
    back = inverse_powers(len(data) + 1)
    keys = []
    for by_word in (0, 1):
        # Where characters start, or the spaces between words stand.
        marks = np.flatnonzero(data == ord(" ") if by_word else (data & 0xC0) != 0x80)
        first = np.searchsorted(marks, start)
        length = np.searchsorted(marks, end) - first + by_word
        marks = np.append(marks, len(data))
        for longer in (0, 1):
            shorter = length - longer
            head = np.maximum(shorter // 2, 1)
            tail = np.maximum(shorter - head, 1)
            until = np.where(head < length, marks[first + np.minimum(head, length) - by_word], end)
            since = np.where(tail < length, marks[first + np.maximum(length - tail, by_word) - by_word] + by_word, start)
            for half, a, b in ((1, start, until), (0, since, end)):
                keys.append(mix(mix((upto[b] - upto[a]) * back[a]) ^ mix(shorter.astype(np.uint64) + _SIDES[by_word, half])))
    return np.stack(keys, axis=1).view(np.int64)


def _with_halves(least_chars: int):
    """Puts the keys of its halves in place of each line, or NULL if it has fewer characters."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = pc.less(pc.utf8_length(batch.column("line")), least_chars)
            for at, until, data, offsets in slices(batch.column("line")):
                keys = _half_keys(data, offsets)
                edges = pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32))
                halves = pa.ListArray.from_arrays(edges, pa.array(keys.ravel()), mask=pa.concat_arrays([short[at:until]]))
                yield batch.slice(at, until - at).drop_columns(["line"]).append_column("halves", halves)

    return add


def _kinds(place: Column) -> list[Column]:
    """What the key at a place of ``_half_keys`` is of: words or characters, which half, which length."""
    return [(place >= 4).alias("by_word"), (1 - place % 2).alias("half"), F.floor(place % 4 / 2).cast("int").alias("longer")]


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each line without one character or word of the given half, and of the whole line."""
    for batch in batches:
        lines, by_word, halves, longer = (batch.column(c).to_pylist() for c in ("line", "by_word", "half", "longer"))
        rows, hashes, places = [], [], []
        for k, line in enumerate(lines):
            if by_word[k]:
                parts = line.split(" ")
                codes = np.array([zlib.crc32(part.encode("utf-8", "surrogatepass")) for part in parts], np.uint64)
                small = np.array([len(part) * WORD_SHARE <= len(line) for part in parts])
            else:
                codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
                small = np.ones(len(codes), bool)
            scale = powers(len(codes) + 1)
            values = mix(codes + _STEP)
            upto = np.concatenate([[np.uint64(0)], np.cumsum(values * scale[:-1], dtype=np.uint64)])
            # Parts after the gap move one place down: their sum with the next lower powers.
            after = np.concatenate([np.cumsum((values[1:] * scale[:-2])[::-1], dtype=np.uint64)[::-1], [np.uint64(0)]])
            head = max((len(codes) - longer[k]) // 2, 1)
            tail = max(len(codes) - longer[k] - head, 1)
            gap = np.arange(head, len(codes)) if halves[k] else np.arange(0, len(codes) - tail)
            gap = gap[small[gap]]
            without = mix(upto[gap] + after[gap])
            if longer[k]:
                found, place = without, np.full(len(gap), -1)  # may equal a whole line
            else:
                found, place = np.append(without, mix(upto[-1:])), np.append(gap, -1)
            rows.append(np.full(len(found), k))
            hashes.append(found.view(np.int64))
            places.append(place)
        if rows:
            of = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").take(of), batch.column("longer").take(of), pa.array(np.concatenate(hashes)),
                 pa.array(np.concatenate(places).astype(np.int64))], ["place", "longer", "variant", "gap"],
            )


def _most_edits(line: Column, other: Column) -> Column:
    """The edits that one small word makes at most, with the space beside it."""
    def longest(text: Column) -> Column:
        return F.array_max(F.transform(F.split(text, " "), F.char_length))

    share = F.floor(F.greatest(F.char_length(line), F.char_length(other)) / WORD_SHARE)
    return (F.least(share, F.greatest(longest(line), longest(other))) + 1).cast("int")


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, line_no)`` of every line that repeats an earlier one, numbered from 0.

    Lines shorter than ``least_chars`` are only compared for equality; with 0 there are none.

    Lines are compared without trailing white space. Blank lines and rows without
    an id are never repeated ones; NULL and empty texts have no lines.
    """
    with intermediate_scope(docs.sparkSession):
        lines = _line_rows(docs)
        place = F.struct("doc_id", "line_no")
        # One row for each different line, known by two hashes, where it stands first.
        coded = lines.select(
            F.xxhash64("line").alias("hash"), F.crc32(F.col("line").cast("binary")).alias("check"), "doc_id", "line_no", "line"
        ).mapInArrow(_with_halves(least_chars), "hash long, check long, doc_id long, line_no int, halves array<long>")
        firsts = materialize(
            coded.groupBy("hash", "check").agg(F.min_by("halves", place).alias("halves"), F.min(place).alias("place")), "first-lines"
        )
        copies = lines.select(place.alias("place")).join(firsts.select("place"), "place", "left_anti")

        halves = firsts.select("place.*", F.posexplode("halves").alias("kind", "key"))
        # The keys of one line all differ, so a key that occurs twice is shared by two lines.
        shared = materialize(halves.groupBy("key").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("key"), "shared-halves")
        partnered = materialize(
            may_match(halves, ["key"], shared).join(shared, "key", "left_semi").select("doc_id", "line_no", *_kinds(F.col("kind"))),
            "partners",
        )
        located = may_match(lines, ["doc_id", "line_no"], partnered)
        close = materialize(
            partnered.join(located, ["doc_id", "line_no"]).select(place.alias("place"), "by_word", "half", "longer", "line"), "partnered-lines"
        )

        variants = materialize(
            close.mapInArrow(
                _variants, "place struct<doc_id: long, line_no: int>, longer int, variant long, gap long"
            ), "variants",
        )
        variant = ["variant", "gap"]
        repeated = materialize(variants.groupBy(*variant).agg(F.count(F.lit(1)).alias("lines")).where("lines > 1"), "repeated-variants")
        variants = materialize(may_match(variants, variant, repeated), "met-variants")
        # Replacements: the earliest line that lacks the same part at the same position.
        # Insertions: a whole line meets the earliest longer one, longer ones meet the whole line.
        earliest = variants.groupBy(*variant).agg(
            F.min("place").alias("any"), F.count("place").alias("lines"),
            F.min(F.when(F.col("longer") == 0, F.col("place"))).alias("short"),
            F.min(F.when(F.col("longer") == 1, F.col("place"))).alias("long"),
        ).where("lines > 1")
        pairs = variants.join(earliest, variant).select(
            "place", F.when(F.col("gap") >= 0, F.col("any"))
            .when(F.col("longer") == 0, F.col("long")).otherwise(F.col("short")).alias("earlier"),
        ).where("earlier < place").distinct()
        texts = close.select("place", "line").distinct()
        near = (
            pairs.join(texts, "place")
            .join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier")
            .where(F.call_function("levenshtein", F.col("line"), F.col("other"), _most_edits(F.col("line"), F.col("other"))) >= 0)
        )
        gone = copies.select("place").unionAll(near.select("place")).distinct()
        return materialize(gone.select("place.doc_id", "place.line_no"), "repeated-lines", keep=True)


def _without(docs: DataFrame, least_chars: int) -> tuple[DataFrame, str]:
    """``docs`` without repeated lines in ``text``, and the name of a column on what was done.

    It holds ``n_lines``, ``n_removed`` and ``n_before``, the characters that the text had.
    """
    gone, done = free_name(docs, "gone"), free_name(docs, "done")
    found = repeated_lines(docs, least_chars).groupBy("doc_id").agg(F.collect_set("line_no").alias(gone))
    lines = F.split("text", "\n", -1)

    def kept(split: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
        return F.array_join(F.transform(stay, lambda k: F.get(split, k)), "\n")

    report = F.struct(
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"), F.char_length("text").alias("n_before"),
    )
    # Inside a transform the text is split once, not again for each of its lines.
    left = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.get(F.transform(F.array(lines), kept), 0))
    return with_matches(docs, "doc_id", found).withColumn(done, report).withColumn("text", left).select(*docs.columns, done), done


def without_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``, in place of columns of these names. All rows and other
    columns stay, in any order; a text that loses nothing is returned as it is, NULL included,
    and one that loses all its lines becomes empty. Rows repeated under one id lose the same
    lines.
    """
    cleaned, done = _without(docs, least_chars)
    return cleaned.select(
        *[c for c in docs.columns if c not in ("n_lines", "n_removed")], f"{done}.n_lines", f"{done}.n_removed"
    )


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, copied_share: float = COPIED_SHARE) -> DataFrame:
    """``docs`` without repeated lines, in the same columns.

    ``n_chars`` follows the shorter text if there is such a column. A document goes as a whole
    if it loses ``copied_share`` of its characters or more: it is a near copy, and the few lines
    that are its own make no text. So does one of which nothing but white space is left.
    Texts that lose nothing stay, NULL and empty ones included, and so do rows without an id.
    """
    cleaned, done = _without(docs, least_chars)
    changed = F.col(f"{done}.n_removed") > 0
    little = F.char_length("text") <= (1 - copied_share) * F.col(f"{done}.n_before")
    count = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).alias("n_chars") if "n_chars" in docs.columns else None
    stays = ~changed | (F.col("text").rlike(r"[^\s\p{Z}]") & ~little)
    return cleaned.where(stays).select(*[count if c == "n_chars" else F.col(c) for c in docs.columns])
