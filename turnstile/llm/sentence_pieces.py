"""Encoding texts as the pieces of a SentencePiece BPE model, and decoding them.

Only the vocabulary comes from the model file; merging is done here, for all words
of a slice of texts at once:

1. A text is cut into words, each with the spaces before it. No piece holds a space
   after another character, so nothing ever merges across a cut. Each different word
   of a slice is merged once.
2. The characters of all words lie in one flat array. In every round each word finds
   the best rank among its neighbouring pairs, merges the leftmost pairs of that rank,
   and the array closes up. Words without a pair left leave the array.
3. A word merges several pairs in one round only if no merge creates a pair that would
   have come before the next one. Otherwise it merges its leftmost pair alone. So the
   order of merges is that of one merge at a time.
4. Characters outside the vocabulary become their UTF-8 bytes.

Odd rows: a NULL text counts as empty, and an empty text is its end id alone. Repeated
rows and NULL ids are rows like others; other columns are ignored. An empty table gives
no rows. Long texts are handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from turnstile.llm.texts import slices

_SPACE = "▁"  # how pieces write a space
_NO_PAIR = np.int64(1) << 40
#: Texts handled at once. The more there are, the fewer words are merged again.
_SLICE_BYTES = 1 << 22
#: Symbols from here on are characters outside the vocabulary.
_OUTSIDE = np.int64(1) << 30


class PieceVocabulary:
    """Lookup tables of a BPE model with byte fallback that takes texts as they are."""

    def __init__(self, model_file: str) -> None:
        self.model = model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        id_of = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        if model.normalize("ﬁ  Ａ\t ") != f"{_SPACE}ﬁ{_SPACE * 2}Ａ\t{_SPACE}":
            raise ValueError(f"{model_file} changes texts before encoding them")
        if sum(map(model.is_byte, range(size))) != 256 or any(_SPACE in p.lstrip(_SPACE) for p in id_of):
            raise ValueError(f"{model_file} lacks byte pieces or has pieces of several words")
        self.end = model.eos_id()
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

        self.symbol = np.arange(0x110000, dtype=np.int64) + _OUTSIDE
        for piece, i in id_of.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.symbol[ord(_SPACE)]

        def symbol(part: str) -> int | None:
            return int(self.symbol[ord(part)]) if len(part) == 1 else id_of.get(part)

        scores = {piece: model.get_score(i) for piece, i in id_of.items()}
        rank = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        merges, neighbours = {}, set()
        for piece, i in id_of.items():
            neighbours.update(zip(piece, piece[1:], strict=False))
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = (rank[scores[piece]], i)
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks, self.merged = np.array([merges[k] for k in self.pairs.tolist()], dtype=np.int64).reshape(-1, 2).T.copy()
        self.neighbours = np.array(sorted(symbol(a) << 32 | symbol(b) for a, b in neighbours), dtype=np.int64)

        spelled = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
            else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        spelled[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.spelled = pa.array(spelled, pa.binary())
        self.spaced = np.array([piece.startswith(_SPACE) for piece in pieces])
        self.silent = np.array([model.is_control(i) for i in range(size)])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbouring symbols, ``_NO_PAIR`` if they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], _NO_PAIR), self.merged[at]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def _starts(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))


def _leftmost(chosen: np.ndarray) -> np.ndarray:
    """Of pairs in a row that overlap, the first, third, fifth and so on."""
    place = np.arange(len(chosen))
    run = chosen.copy()
    run[1:] &= ~chosen[:-1]
    return chosen & ((place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0)


def merge_words(symbols: np.ndarray, word: np.ndarray, vocab: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each word until no pair remains: ``(symbols, their words)``.

    ``word`` numbers the words and ascends.
    """
    if not len(symbols):
        return symbols, word
    # Characters that are neighbours in no piece never meet in one: cut there too.
    key = symbols[:-1] << 32 | symbols[1:]
    at = np.minimum(np.searchsorted(vocab.neighbours, key), len(vocab.neighbours) - 1)
    part = np.cumsum(np.append(0, (vocab.neighbours[at] != key) | (word[1:] != word[:-1])))
    place = np.arange(len(symbols))  # of each symbol's first character
    ranks, merged = np.full(len(symbols), _NO_PAIR), np.zeros(len(symbols), np.int64)
    same = np.flatnonzero(part[1:] == part[:-1])
    ranks[same], merged[same] = vocab.pair_ranks(symbols[same], symbols[same + 1])
    done = []
    while len(symbols):
        first = _starts(part)
        best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(part))))
        open_ = best < _NO_PAIR
        if not open_.all():
            done.append((place[~open_], symbols[~open_]))
            place, symbols, part, ranks, merged, best = (x[open_] for x in (place, symbols, part, ranks, merged, best))
            if not len(symbols):
                break
        chosen = np.flatnonzero(_leftmost(ranks == best))
        several = np.append(part[chosen[1:]] == part[chosen[:-1]], False)
        several[1:] |= several[:-1].copy()
        if several.any():
            now = symbols.copy()
            now[chosen + 1] = merged[chosen]  # what the symbol to the right of a merge finds before it
            i = chosen[several]
            left = np.maximum(i - 1, 0)
            right = np.minimum(i + 2, len(symbols) - 1)
            before = np.where((i > 0) & (part[left] == part[i]), vocab.pair_ranks(now[left], merged[i])[0], _NO_PAIR)
            after = np.where((i + 2 < len(symbols)) & (part[right] == part[i]), vocab.pair_ranks(merged[i], symbols[right])[0], _NO_PAIR)
            hasty = np.isin(part[chosen], part[i[np.minimum(before, after) <= best[i]]])
            alone = np.append(True, part[chosen[1:]] != part[chosen[:-1]])
            chosen = chosen[~hasty | alone]
        symbols[chosen] = merged[chosen]
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        ranks[chosen] = -1  # to be looked up again, as is the pair before
        place, symbols, part, ranks, merged = (x[stays] for x in (place, symbols, part, ranks, merged))
        changed = np.flatnonzero(ranks == -1)
        again = np.concatenate([changed, changed[changed > 0] - 1])
        ranks[again] = _NO_PAIR
        again = again[again + 1 < len(part)]
        again = again[part[again] == part[again + 1]]
        ranks[again], merged[again] = vocab.pair_ranks(symbols[again], symbols[again + 1])
    place, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(place)
    return symbols[order], word[place[order]]


def _with_bytes(symbols: np.ndarray, word: np.ndarray, vocab: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary by the pieces of their bytes."""
    outside = np.flatnonzero(symbols >= _OUTSIDE)
    if not len(outside):
        return symbols, word
    spelled = [chr(c).encode() for c in (symbols[outside] - _OUTSIDE).tolist()]
    times = np.ones(len(symbols), np.int64)
    times[outside] = [len(b) for b in spelled]
    out = np.repeat(symbols, times)
    out[np.repeat(symbols >= _OUTSIDE, times)] = vocab.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    return out, np.repeat(word, times)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each run, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def encode_slice(data: np.ndarray, offsets: np.ndarray, vocab: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts of a slice, end ids included: ``(flat ids, offsets)``."""
    texts = len(offsets) - 1
    filled = np.flatnonzero(np.diff(offsets))
    spaced = np.insert(data, offsets[:-1][filled], ord(" "))  # a text starts with a space of its own
    text_starts = offsets[:-1][filled] + np.arange(len(filled))
    starts = spaced == ord(" ")
    after = starts.copy()
    mark = np.frombuffer(_SPACE.encode(), np.uint8)  # a text's own mark counts as a space
    after[2:] |= (spaced[2:] == mark[2]) & (spaced[1:-1] == mark[1]) & (spaced[:-2] == mark[0])
    starts[1:] &= ~after[:-1]
    starts[text_starts] = True
    starts = np.flatnonzero(starts)
    edges = np.append(starts, len(spaced)).astype(np.int64)
    found = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(spaced)]
    ).dictionary_encode()
    which = found.indices.to_numpy().astype(np.int64)
    words = found.dictionary.to_pylist()
    letters = b"".join(words).decode("utf-8").encode("utf-32-le", "surrogatepass")
    symbols = vocab.symbol[np.frombuffer(letters, "<u4")]
    lengths = pc.utf8_length(found.dictionary.cast(pa.large_string())).to_numpy(zero_copy_only=False)
    ids, word = _with_bytes(*merge_words(symbols, np.repeat(np.arange(len(words)), lengths), vocab), vocab)
    many = np.bincount(word, minlength=len(words))
    first = np.cumsum(many) - many
    flat = ids[_spread(first[which], many[which])]
    totals = np.append(0, np.cumsum(many[which]))
    size = np.zeros(texts, np.int64)
    bounds = np.append(np.searchsorted(starts, text_starts), len(starts))
    size[filled] = np.diff(totals[bounds])
    ends = np.cumsum(size)
    return np.insert(flat, ends, vocab.end), np.append(0, ends + np.arange(1, texts + 1))


def decode_slice(ids: np.ndarray, offsets: np.ndarray, vocab: PieceVocabulary) -> pa.Array:
    """The texts that runs of ids stand for."""
    spelled = vocab.spelled.take(pa.array(ids))
    ends = np.frombuffer(spelled.buffers()[1], np.int32)[: len(ids) + 1].astype(np.int64)
    data = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)
    # The first piece that isn't silent loses the space that encoding put before the text.
    loud = np.append(np.flatnonzero(~vocab.silent[ids]), len(ids))
    first = loud[np.searchsorted(loud, offsets[:-1])]
    strip = first < offsets[1:]
    strip[strip] = vocab.spaced[ids[first[strip]]]
    kept = np.ones(ends[-1], bool)
    kept[ends[first[strip]]] = False
    bounds = ends[offsets] - np.append(0, np.cumsum(strip))
    texts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data[: ends[-1]][kept])]
    )
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # bytes that form no characters; each is marked by the model's own rule
        return pa.array([vocab.model.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False)], pa.string())


def encode_texts(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """The ids of every text: ``doc_id``, ``ids`` (with the end id last).

    ``model_file`` is a SentencePiece BPE model that executors can read. ``decoded`` adds
    ``text``, decoded from the ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for batch in batches:
            for at, until, data, offsets in slices(batch.column("text"), _SLICE_BYTES):
                ids, ends = encode_slice(data, offsets, vocab)
                columns = [batch.column("doc_id")[at:until], pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))]
                if decoded:
                    columns.append(decode_slice(ids, ends, vocab))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>" + (", text string" if decoded else ""))


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` stand for. NULL ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for batch in batches:
            ids = pc.fill_null(batch.column("ids"), pa.scalar([], batch.column("ids").type)) if batch.num_rows else batch.column("ids")
            ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))).astype(np.int64)
            texts = decode_slice(ids.flatten().to_numpy(zero_copy_only=False), ends, vocab)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")
