"""The corpus operators on small tables made up for the tests, odd rows included."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import (
    fingerprints, licences, line_dedup, minhash_dedup, mixing, packing, page_text, personal_data, toxicity, vector_dedup,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copy string, kept string, id long, found int"


def words(rnd, n):
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    base = [words(rnd, rnd.randint(60, 200)) for _ in range(40)]
    near = [t.replace(t.split()[len(t.split()) // 2], "changed", 1) for t in base[:10]]
    found = [*base, *near, *base[:5], None, "", "short text", "é" * 3000, "same line here for all\n" * 30]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with NULL and empty texts, a repeated row and columns named like the operators' own."""
    rows = [(k, t, "en", "src0" if k % 3 else None, len(t or ""), "x", "y", 1, 2) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def runs(text):
    w = text.split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}


def test_near_duplicates_match_all_pairs(docs, texts):
    root = {k: k for k in texts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in texts:
        for b in range(a):
            x, y = texts[a] or "", texts[b] or ""
            same = x == y or (x.split() and y.split() and len(runs(x) & runs(y)) >= 0.8 * len(runs(x) | runs(y)))
            if same:
                high, low = sorted((top(a), top(b)), reverse=True)
                root[high] = low
    rows = minhash_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in rows} == {k: top(k) for k in texts}
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)
    kept = minhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {top(k) for k in texts}


def test_buckets_beyond_one_task_lose_no_link(spark, monkeypatch):
    # Variants of one text: every pair of the family meets in many bands, few are similar enough.
    rnd = random.Random(8)
    base, texts = words(rnd, 120).split(), []
    for k in range(150):
        version = list(base)
        for _ in range(rnd.choice([0, 1, 2, 4, 6])):
            version[rnd.randrange(len(version))] = f"edit{k}"
        texts.append(" ".join(version))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(minhash_dedup, "BUCKET_ROWS", 8)
    monkeypatch.setattr(minhash_dedup, "ANCHORS", 2)
    assert 1 < len(set(whole.values())) < len(texts)
    assert {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(docs).collect()} == whole


def test_comparison_finds_every_group():
    rnd = np.random.default_rng(4)
    base = np.sort(rnd.choice(10**6, 300, replace=False).astype(np.uint64))
    sets = []
    for _ in range(150):
        kept = base[rnd.random(300) > rnd.choice([0.02, 0.1, 0.2])]
        sets.append(np.sort(np.concatenate([kept, rnd.choice(10**6, rnd.integers(1, 60)).astype(np.uint64) + np.uint64(10**7)])))
    met, links = minhash_dedup._Met(0.8), []
    for k, runs in enumerate(sets):
        near = {j for j in range(k) if minhash_dedup._likeness(runs, sets[j]) >= 0.8}
        group = {doc_id: star.group for star in met.stars for _, doc_id, _ in star.texts}
        found = met.link(k, runs)
        assert set(found) == {group[j] for j in near} and set(found.values()) <= near
        links += found
    assert links and len(met.stars) > 1


def within_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def within_one_small_word(a, b):
    x, y = sorted((a.split(" "), b.split(" ")), key=len)
    k = next((k for k in range(len(x)) if x[k] != y[k]), len(x))
    if len(y) - len(x) > 1 or x[k + (len(x) == len(y)) :] != y[k + 1 :]:
        return False
    if len(x) == len(y):
        return k == len(x) or all(len(w[k]) * 10 <= len(" ".join(w)) for w in (x, y))
    return len(y[k]) * 10 <= len(" ".join(y))


def test_repeated_lines_match_all_pairs(spark):
    rnd = random.Random(2)
    pool, rows = [words(rnd, 5) for _ in range(40)], []
    for k in range(120):
        lines = []
        for _ in range(3):
            line = rnd.choice(pool)
            at = rnd.randrange(len(line))
            lines.append(rnd.choice([line, line[:at] + "x" + line[at:], line[:at] + line[at + 1 :], line[:at] + "ß" + line[at + 1 :]]))
        rows.append((k, "\n".join(lines)))
    want, seen = set(), []
    for k, text in rows:
        for n, line in enumerate(text.split("\n")):
            line = line.rstrip(" ")
            if len(line) >= line_dedup.LEAST_CHARS:
                if any(within_one_edit(line, other) or within_one_small_word(line, other) for other in seen):
                    want.add((k, n))
                seen.append(line)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert want and {tuple(r) for r in line_dedup.repeated_lines(df).collect()} == want


def test_lines_with_one_other_word_match_all_pairs(spark):
    rnd = random.Random(6)
    pool, rows = [words(rnd, n) for n in (1, 2, 5, 9, 10, 14, 15, 30, 31, 60)], []
    for k in range(150):
        line = rnd.choice(pool).split(" ")
        for _ in range(rnd.choice([1, 1, 1, 2])):
            at, other = rnd.randrange(len(line)), rnd.choice(["a", "1999", "2024", "another", "considerably"])
            line[at : at + rnd.choice([0, 1])] = rnd.choice([[other], [other], []])
        rows.append((k, " ".join(line)))
    want = {
        k for k, line in rows if any(
            line == other or min(len(line), len(other)) >= line_dedup.LEAST_CHARS
            and (within_one_edit(line, other) or within_one_small_word(line, other)) for _, other in rows[:k]
        ) and line.strip()
    }
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert 20 < len(want) < 140 and {r.doc_id for r in line_dedup.repeated_lines(df).collect()} == want


def test_short_lines_go_when_equal(spark):
    rows = [(1, "Yes.\n\nNo 1\n\n\r"), (2, "No 2\n\nYes. \n\r\n7"), (3, "7\nYes.")]
    got = {tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(2, 2), (3, 0), (3, 1)}


def test_line_dedup_keeps_rows_and_columns(docs, texts):
    cleaned = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert len(cleaned) == len(texts) and cleaned[50].text == "" and cleaned[55].text is None
    assert cleaned[59].text == "same line here for all\n" and cleaned[59].n_removed == 29
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns


def test_packing_is_gapless_and_complete(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    once = docs.dropDuplicates(["doc_id"])
    rows = packing.pack_documents(once, path, capacity=128).collect()
    tokens = {r.doc_id: [] for r in rows}
    for r in packing.tokenized_pieces(once, path, 128, with_tokens=True).orderBy("doc_id", "piece").collect():
        assert r.start == len(tokens[r.doc_id])
        tokens[r.doc_id] += r.tokens
    encoder = packing.byte_tokenizer(path)
    assert all(ids[-1] == 2 and encoder.decode(ids[:-1]) == (texts[k] or "") for k, ids in tokens.items())
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 128 and sum(sequences.values()) == sum(map(len, tokens.values()))


def test_mixture_meets_its_budgets(docs, spark):
    rows = spark.createDataFrame(
        [(k, "one two three four", d, "en", s) for k, (d, s) in enumerate([("a", "x")] * 300 + [("b", "y")] * 30 + [("b", "z")] * 200)],
        "doc_id long, text string, domain string, lang string, source string",
    )
    mixed = mixing.mix_sources(rows, {"a": 1.0, "b": 1.0}, share=1.0, epochs=2)
    got = {r.source: (r.used, r.budget) for r in mixed.groupBy("source").agg(
        F.sum(F.col("tokens") * F.col("copies")).alias("used"), F.first("leaf_budget").alias("budget")).collect()}
    # Source y has too little even when repeated; its sibling takes over the shortage.
    assert got["y"] == (240, 240.0) and got["x"][1] == 1060.0 and got["z"][1] == 820.0
    assert all(0 <= budget - used < 4 for used, budget in got.values())
    odd = mixing.mix_sources(docs.withColumn("domain", F.lit(None)), {})
    assert odd.count() == docs.count()


def test_toxicity_learns_sentences_from_documents(spark):
    rnd, rows = random.Random(1), []  # "grumblefoo" stands for an insult, made up for the test
    for k in range(600):
        toxic = k % 5 == 0
        sentences = [words(rnd, 8) + "." for _ in range(4)]
        if toxic:
            sentences[2] = words(rnd, 3) + " grumblefoo " + words(rnd, 3) + "."
        rows.append((k, " ".join(sentences), int(toxic)))
    df = spark.createDataFrame([*rows, (600, None, 0), (601, "", 0)], "doc_id long, text string, toxic int")
    report = toxicity.toxicity_report(df, df.select("doc_id", "toxic")).join(df, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in report]) > 0.98
    bad = next(r for r in report if r.toxic and r.predicted)
    assert any("grumblefoo" in bad.text[s.start : s.end] for s in bad.sentences)
    assert toxicity.drop_toxic(df, df.limit(0)).count() == df.count()


def test_vectors_match_all_pairs(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(30, 16))
    x = centres[rnd.integers(0, 30, 400)] + rnd.normal(size=(400, 16)) * 0.12
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(400, rows[0][1]), (401, None), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [1.0] * 3), (405, [None] * 16)]
    got = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    y = np.vstack([x, x[:1]])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    links = (y @ y.T >= 0.95).sum(1) - 1
    assert len(got) == 406 and [got[k].n_links for k in range(401)] == links.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(401, 406))


def test_vectors_of_each_length_are_compared(spark):
    rows = [(k, [float(k % 5 == j) for j in range(5)]) for k in range(8)] + [(10, [1.0, 2.0, 3.0]), (11, [1.0, 2.0, 3.0]), (12, [1.0, 2.0, 3.1])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {k: (int(k != 3 and k != 4), k % 5) for k in range(8)} | {k: (2, 10) for k in (10, 11, 12)}


def test_main_text_of_pages():
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>'
        '<div class="cookie-notice">We use cookies.</div><div id="story"><h1>A  title</h1><p>First &amp; <b>bold</b>\n text that is long enough.'
        '<p>Short.<form>Name <input></form><p>The last paragraph is also long enough to count.</div>'
        '<div class="comments"><p>I liked this very much, thanks for the long article!</p></div><footer>Imprint</footer>'
    )
    assert page_text.main_text(page) == (
        "A title First & bold text that is long enough. Short. The last paragraph is also long enough to count."
    )
    assert page_text.main_text("") == page_text.main_text("<script>x") == ""


def test_wrappers_of_the_main_text_stay():
    body = "<p>A first paragraph that is long enough to count.</p><p>And a second one that is just as long as that.</p>"
    text = "A first paragraph that is long enough to count. And a second one that is just as long as that."
    aside = '<div class="sidebar"><a href=x>Other</a></div>'
    for page in (
        f'<body><div class="site has-sidebar"><article>{body}</article>{aside}</div>', f'<div class="no-sidebar">{body}{aside}</div>',
        f'<article><div class="elementor-widget-container">{body}</div></article>', f"<body><form><div>{body}</div>{aside}</form>",
        f"<html><head><title>T</title><body>{body}", f"<head><title>T</title><div>{body}</div>",
    ):
        assert page_text.main_text(page) == text


def test_title_lead_and_short_sections_stay():
    long = "".join(f"<p>Paragraph {k} of the body is long enough to hold most of what the page says.</p>" for k in range(12))
    page = (
        "<body><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><div><h1>Title</h1><div>The lead says it in short.</div>"
        f"<div>{long}</div><div><h2>More</h2><p>A last section of one sentence.</p></div></div>"
    )
    text = page_text.main_text(page)
    assert text.startswith("Title The lead says it in short. Paragraph 0") and text.endswith("More A last section of one sentence.")


def test_personal_data_spans():
    # Addresses and numbers are made up for the test.
    text = "é mail a.b@c.example, host 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (212) 555-0100, GB82 WEST 1234 5698 7654 32"
    found = [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert personal_data.find_spans("") == [] and personal_data.find_spans("1" * 50_000) == []


def test_accounts_end_where_their_country_says():
    # Public sample account numbers.
    text = "BE68 5390 0754 7034 BIC, ES9121000418450200051332 BIC and BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32 NOW"
    assert [text[s.start : s.end] for s in personal_data.find_spans(text) if personal_data.KINDS[s.kind] == "iban"] == [
        "BE68 5390 0754 7034", "ES9121000418450200051332", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32",
    ]


def test_fingerprints_follow_edits(docs, texts):
    once = docs.dropDuplicates(["doc_id"]).coalesce(1).sortWithinPartitions("doc_id")
    rows = once.select("doc_id", "text", F.concat(F.col("text"), F.lit(" and a little more")).alias("longer"))
    got = {r.doc_id: r for r in fingerprints.compare_versions(rows, "text", ["longer"]).collect()}
    assert all(got[k].longer_likeness > 0.7 for k in range(40)) and got[50].text_fingerprint == got[0].text_fingerprint
    assert np.mean([got[k].next_likeness for k in range(39)]) < 0.2 and got[55].text_fingerprint == ""


def test_licence_notices(spark):
    rnd = random.Random(8)
    rows = [(k, words(rnd, 40)) for k in range(60)] + [
        (60, "Some text.\nLicensed under the Apache License, Version 2.0."), (61, "Released under the MIT License."),
        (62, "The licence of the driver was checked at the border."), (63, None), (64, ""),
        (65, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
             "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
        (66, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
             "conditions\nare met:"),
        (67, "Licensed under the Apache License, Version 2.0. Released under the MIT License."),
        (68, "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ]
    got = {r.doc_id: r.families for r in licences.licence_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: {
        60: ["apache"], 61: ["mit"], 65: ["gpl"], 66: ["bsd"], 67: ["apache", "mit"], 68: ["cc-by-nc"],
    }.get(k, []) for k in range(69)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        minhash_dedup.near_duplicates(none), line_dedup.without_repeated_lines(none), packing.pack_documents(none, path),
        mixing.mix_sources(none.withColumn("domain", F.lit("a")), {}), personal_data.personal_data_digest(none),
        toxicity.toxicity_report(none, spark.createDataFrame([], "doc_id long, toxic int")), licences.licence_report(none),
        vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
