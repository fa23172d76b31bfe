"""The corpus pipeline and its stages on odd rows, all made up for the tests."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from turnstile.llm import line_dedup, packing, queries, vector_dedup

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, domain string, copies int, gone string, done string, "
    "_gone string, _lines string, n_lines int, kept string, piece string, length string, toxic string"
)


def sentence(rnd, words=12):
    return " ".join("".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(3, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of three domains; "grumblefoo" stands for an insult."""
    rnd, rows, labels = random.Random(9), [], []
    for k in range(400):
        lines = [sentence(rnd) for _ in range(10)]
        if k % 8 == 0:
            lines[4] = "You are all grumblefoo and grumblefoo again."
        labels.append((k, int(k % 8 == 0)))
        rows.append((k, "\n".join(lines), "en", "src0" if k % 20 == 1 else f"src{1 + k % 9}" if k % 2 else "books"))
    text = rows[3][1]
    rows += [
        (1000, text, "en", "books"), (1001, "\n".join([*text.split("\n")[:9], sentence(rnd)]), "en", "books"),
        (1002, text.replace("\n", "\n\n"), "en", "src1"), (1003, None, "en", "books"), (1004, "", None, None), (None, sentence(rnd), "en", "src2"),
        (1005, "é" * 20_000, "fr", "src3"), rows[5],
    ]
    top = str(tmp_path_factory.mktemp("corpus"))
    full = [(*r, len(r[1] or ""), *["x", 7, "x", "x", "x", "x", 7, "x", "x", "x", "x"]) for r in rows]
    spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(f"{top}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{top}/labels.parquet")
    return top


def test_pipeline_leaves_no_copies_and_meets_its_weights(spark, folder):
    docs = queries.read(spark, folder, "documents")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == columns
        after[name] = docs.collect()
    toxic = {k for k in range(0, 400, 8)}
    assert len(toxic & {r.doc_id for r in after["toxicity"]}) < 5
    assert {r.doc_id for r in after["toxicity"]} >= set(range(400)) - toxic
    kept = {r.doc_id for r in after["near-duplicate documents"]}
    assert not kept & {1000, 1001, 1002} and kept >= set(range(400)) - toxic
    assert all(r.domain == "x" and r.copies == 7 for r in after["source mixture"])
    tokens = collections.Counter()
    for r in after["source mixture"]:
        tokens["crawl" if r.source == "src0" else "rest"] += len((r.text or "").split())
    before = sum(len((r.text or "").split()) for r in after["near-duplicate documents"] if r.source == "src0")
    assert tokens["crawl"] > 2 * before  # the short source is repeated towards its fifth of the tokens
    packed = after["packing"]
    assert {r.doc_id for r in packed} == {r.doc_id for r in after["source mixture"]}
    assert sum(r.piece == 0 for r in packed) == len(after["source mixture"])


def test_every_stage_takes_an_empty_table(spark, folder):
    none = queries.read(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_lines_end_without_any_white_space(spark):
    rows = [(1, "Short.\nAnother line."), (2, "Short.\r\nown\t"), (3, "own\n\n\n"), (4, "Short.\t\nown \nmine")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, _gone string, _lines string")
    cleaned = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert cleaned[2].text == "own\t" and cleaned[4].text == "mine" and cleaned[4]._gone == "x" and cleaned[4]._lines == "y"
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs, copied_share=1.0).collect()} == {1, 2, 4}
    assert {tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame([(1, "No 1\nNo 2")], "doc_id long, text string"), 0).collect()} == {(1, 1)}


def test_ids_equal_those_of_the_tokenizer_file(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(2)
    texts = ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> <|endoftext", "", None, "x  y\n\n z é 世界 🙂"] + [
        "".join(rnd.choice("ab '<|>\n\tsé1") for _ in range(80)) + rnd.choice(["", "<|endoftext|>"]) for _ in range(50)
    ]
    pieces = packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, with_tokens=True)
    found = {r.doc_id: r.tokens for r in pieces.collect()}
    own = Tokenizer.from_file(path)
    assert found == {k: [*own.encode(text or "", add_special_tokens=False).ids, packing.END_MARK] for k, text in enumerate(texts)}


def test_vectors_in_many_cells_and_tiles_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 20)
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 60)
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(60, 16))[rnd.integers(0, 60, 900)] + rnd.normal(size=(900, 16)) * 0.1
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)]
    rows += [rows[7], rows[7], (900, rows[8][1], "x")]  # delivered again, and a copy under another id
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, links string"), recall=0.999)
    got = collections.defaultdict(set)
    for r in found.collect():
        got[r.vec_id].add(r.n_links)
    y = np.vstack([x, x[8:9]])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    links = (y @ y.T >= 0.95).sum(1) - 1
    assert found.count() == len(rows) and all(len(n) == 1 for n in got.values())
    counted = np.array([min(got[k]) for k in range(901)])
    assert (counted <= links).all() and counted.sum() >= 0.99 * links.sum()


def test_a_vector_delivered_twice_has_no_link(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False)]
