"""Collocations, importance resampling and sentence pieces against plain Python, on tables made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from turnstile.llm import collocations, importance, sentence_pieces
from turnstile.llm.texts import slices

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, word string, n long, w1 string, rank int, ids string, score double, bucket int"


def frame(spark, rows):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(i, text, lang, "x", 1, "y", 2, "z", 0.5, 3) for i, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    vocabulary = ["new", "york", "The", "the", "à", "É", "x|y", "time", "flies", " ", "0", "a\x00b"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " new york ", " time flies fast "]
    made = [
        (k, "".join(rnd.choice(vocabulary) + rnd.choice(marks) for _ in range(rnd.randint(0, 120))), rnd.choice(["en", "fr", "en", None]))
        for k in range(150)
    ]
    odd = [(200, None, "en"), (201, "", None), (202, " . ", "fr"), (203, "é" * 3000, "en"), (204, "one two " * 5000, "und"), (205, "ab" * 700, "de")]
    return [*made, *odd, made[3]]


def phrases_one_by_one(rows, longest, support, covered, best):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        ranked = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= covered * a for b in inside):
                continue
            score, cut = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [
            (lang, k + 1, phrase.decode(), -a, left, right, totals[lang], -score)
            for k, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best])
        ]
    return sorted(found)


@pytest.mark.parametrize(("longest", "support", "covered", "best"), [(3, 10, 50, 2000), (4, 3, 80, 25)])
def test_collocations_match_plain_counts(spark, rows, longest, support, covered, best):
    found = collocations.collocations(frame(spark, rows), longest, support, covered, best)
    want = phrases_one_by_one(rows, longest, support, covered, best)
    assert len(want) > 20
    assert sorted(map(tuple, found.collect())) == want


def test_collocations_stay_exact_when_phrases_share_bits(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 7)
    found = collocations.collocations(frame(spark, rows), support=4)
    assert sorted(map(tuple, found.collect())) == phrases_one_by_one(rows, 3, 4, 50, 2000)


def test_collocations_of_large_products_are_exact(spark):
    phrases = spark.createDataFrame([(1, 2, 3_000_000_007, 4_000_000_009, 5_000_000_021)], "w1 long, w2 long, a long, f1 long, f2 long")
    row = collocations._scored(phrases, {}, 2).first()
    assert row.score == 1_000_000 * 3_000_000_007**2 // (4_000_000_009 * 5_000_000_021)


def test_empty_tables(spark):
    none = frame(spark, [(1, "x", "en")]).limit(0)
    assert collocations.collocations(none).count() == 0
    assert importance.resample(none, none).count() == 0
    assert sentence_pieces.encode_texts(none, model_file(), decoded=True).count() == 0


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return words, [zlib.crc32(run.encode()) % 50 for run in runs]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_plain_python(spark, rows, longest):
    target = ["The new time", "é0 york flies fast", None, "x y x y"]
    raw = collections.Counter(b for _, text, _ in rows for b in features(text, longest)[1])
    aim = collections.Counter(b for text in target for b in features(text, longest)[1])
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (raw.total() + 50) / ((raw[b] + 1) * (aim.total() + 50)))) for b in range(50)]
    want, able = [], []
    for doc_id, text, _ in rows:
        words, found = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        want.append([doc_id, len(found), weight, score, None])
        if len(words) >= 15:
            able.append(want[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[: 30 * len(able) // 100]):
        row[4] = rank + 1
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(frame(spark, rows), goal, percent=30, smallest=15, seed=7, buckets=50, longest=longest)
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(map(tuple, want))


def test_checksums_of_all_lengths():
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    starts, lengths = np.arange(0, 1200, 3), np.arange(400) % 300
    assert importance.checksums(data, starts, lengths).tolist() == [
        zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths, strict=True)
    ]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pieces_of(texts):
    vocab = sentence_pieces.vocabulary(model_file())
    ids, decoded = [], []
    for _, _, data, offsets in slices(pa.array(texts, pa.string())):
        flat, ends = sentence_pieces.encode_slice(data, offsets, vocab)
        ids += [flat[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)]
        decoded += sentence_pieces.decode_slice(flat, ends, vocab).to_pylist()
    return ids, decoded


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab ethinos▁  \n=-#世é"), st.characters(codec="utf-8")), max_size=80), min_size=1))
def test_pieces_equal_those_of_the_model(texts):
    model = SentencePieceProcessor(model_file=model_file())
    want = [[*ids, model.eos_id()] for ids in model.encode(texts)]
    assert pieces_of(texts) == (want, model.decode(want))


def test_pieces_of_repeated_and_long_words():
    model = SentencePieceProcessor(model_file=model_file())
    texts = ["a" * 5000, "ab" * 3000, "=" * 4001, " " * 999, "你好世界" * 500, "☃\x00🙂", "</s><s> <0x0A>", "the " * 9000]
    want = [[*ids, model.eos_id()] for ids in model.encode(texts)]
    assert pieces_of(texts) == (want, model.decode(want))


def test_pieces_of_a_table(spark, rows):
    model = SentencePieceProcessor(model_file=model_file())
    encoded = sentence_pieces.encode_texts(frame(spark, rows), model_file())
    want = sorted((i, [*model.encode(text or ""), model.eos_id()]) for i, text, _ in rows)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == want
    decoded = sentence_pieces.decode_ids(encoded, model_file())
    assert sorted((r.doc_id, r.text) for r in decoded.collect()) == sorted((i, text or "") for i, text, _ in rows)


def test_decoding_bytes_that_form_no_character(spark):
    model = SentencePieceProcessor(model_file=model_file())
    broken = [model.piece_to_id("<0xE4>"), model.piece_to_id("<0xBD>"), 3000]
    rows = spark.createDataFrame([(1, broken), (2, None), (3, [])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in sentence_pieces.decode_ids(rows, model_file()).collect()}
    assert found == {1: model.decode(broken), 2: "", 3: ""}
