"""Packing of tokenised documents into sequences of fixed length.

A document is its token ids and an end mark. Only documents longer than a sequence
are cut: from the end into full pieces, so that the first piece may be shorter.

Pieces are placed by the sum-of-squares rule (Csirik, Johnson, Kenyon and others):
among the open sequences with room, choose the one that makes the sum over all gaps
of the squared number of open sequences with that gap smallest. This keeps gaps of
all sizes in stock, so that later pieces find an exact fit. A new sequence is opened
only when no open one has room.

The rule is sequential, so pieces are dealt by hash into groups of a bounded number,
each packed by itself from the longest piece down. What a group leaves partly empty
grows far slower than the group, so larger groups waste less.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.sources.workspace import intermediate_scope, materialize

SEQUENCE_TOKENS = 1024
END_MARK = 2
GROUP_PIECES = 50_000

#: How byte-level tokenizers split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE ``tokenizer.json`` whose ids follow the merge order.

    Such files write each byte as a printable character: itself if it is printable
    in Latin-1, else the next one from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["content"] for token in stored["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): rank for token, rank in stored["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={token["content"]: token["id"] for token in stored["added_tokens"]})


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. Added tokens that it spells out count as themselves."""
    if any(token in text for token in encoder.special_tokens_set):
        return encoder.encode(text, allowed_special="all")
    return encoder.encode_ordinary(text)


def _cut(tokenizer: str, capacity: int, with_tokens: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokenizer(tokenizer)
        for batch in batches:
            docs, numbers, starts, lengths, sums, tokens = [], [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(encoder, text.as_py() or ""), END_MARK], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for number, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    docs.append(doc_id)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
                    if with_tokens:
                        tokens.append(ids[start:end])
            columns = [pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_tokens:
                columns.append(pa.array(tokens, pa.list_(pa.uint32())).cast(pa.list_(pa.int32())))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names)

    return cut


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_tokens: bool = False
) -> DataFrame:
    """Each document as pieces of at most ``capacity`` tokens, with a checksum of their ids.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that executors can
    read. A NULL or empty text is its end mark alone. ``with_tokens`` adds the ids.
    """
    schema = _PIECES + (", tokens array<int>" if with_tokens else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, capacity, with_tokens), schema
    )


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, placed in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones don't count
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for k, length in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - length changes the sum of squares by twice this plus 2.
        change = count[: capacity + 1 - length] - count[length:]
        change[0] -= 1 if length < capacity else 0  # an exact fit leaves no gap at all
        change = np.where(count[length:] > 0, change, capacity * len(lengths) + 1)
        best = int(change.argmin())
        if count[best + length] > 0:
            gap = best + length
            chosen = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen = capacity, made
            made += 1
        sequence[k], offset[k] = chosen, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(chosen)
            count[gap - length] += 1
    return sequence, offset


def _pack(capacity: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = place_pieces(pieces["length"].to_numpy(), capacity)
        return pieces.assign(sequence_id=(pieces["pack"].to_numpy() << 32) + sequence, offset=offset).drop(columns="pack")

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length`` and more).

    Lengths are 1 to ``capacity``. Sequences are gapless from offset 0 and filled as far
    as the pieces allow. Repeated rows are pieces of their own.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("pack").applyInPandas(_pack(capacity), f"{schema}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack whole documents.

    Reads ``doc_id`` and ``text``; see ``tokenized_pieces`` and ``pack_pieces``. One row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. An empty table gives no rows.
    """
    with intermediate_scope(docs.sparkSession):
        pieces = materialize(tokenized_pieces(docs, tokenizer, capacity), "pieces")
        return materialize(pack_pieces(pieces, capacity), "packed", keep=True)
