"""Joins that leave rows in place when their key is not among those looked for."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from turnstile.llm import line_dedup, minhash_dedup, mixing, rare_keys, toxicity
from turnstile.llm.texts import slices


@pytest.fixture
def no_broadcast(spark):
    """Joins choose the plan that large tables need."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_joins_equal_plain_ones(spark, no_broadcast):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 1000).cast("int").alias("k"), F.col("id").alias("block"), F.lit("x").alias("Bits")
    )
    few = spark.createDataFrame([(k, -k) for k in range(0, 2000, 3)] + [(None, 1)], "k long, n long")
    want = rows.join(few, "k", "left")
    got = rare_keys.with_matches(rows, "k", few)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))
    left = rare_keys.without_keys(rows, "k", few)
    assert left.columns == rows.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, rows.join(few, "k", "left_anti").select(rows.columns).collect()))
    assert rare_keys.may_match(rows, ["k"], few.where("k = 3")).count() < 30


def stay_in_order(rows):
    """Whether the ids still ascend, as they do only if the texts were not dealt out anew."""
    ids = [r.doc_id for r in rows.collect()]
    return len(ids) > 50 and ids == sorted(ids)


def test_texts_that_match_nothing_are_not_moved(spark, no_broadcast):
    rnd = random.Random(4)
    texts = [(k, " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(12))) for k in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    assert stay_in_order(minhash_dedup.drop_near_duplicates(docs))
    assert stay_in_order(line_dedup.drop_repeated_lines(docs))
    assert stay_in_order(toxicity.drop_toxic(docs, docs.select("doc_id", F.lit(0).alias("toxic"))))
    assert stay_in_order(mixing.repeat_documents(docs, docs.select("doc_id", F.lit(1).alias("copies"))))


def test_half_keys_are_equal_where_halves_are():
    rnd = random.Random(1)
    lines = ["".join(rnd.choices("ab é世🙂 ", k=rnd.randrange(1, 8))) for _ in range(2000)]
    keys = np.concatenate([line_dedup._half_keys(data, offsets) for _, _, data, offsets in slices(pa.array(lines), 700)])
    key_of, half_of = {}, {}
    for line, row in zip(lines, keys.tolist(), strict=True):
        halves = []
        for by_word, parts, space in ((False, list(line), ""), (True, line.split(" "), " ")):
            for longer in (0, 1):
                shorter = len(parts) - longer
                head = max(shorter // 2, 1)
                tail = max(shorter - head, 1)
                halves += [(by_word, 1, shorter, space.join(parts[:head])), (by_word, 0, shorter, space.join(parts[-tail:]))]
        for half, key in zip(halves, row, strict=True):
            assert key_of.setdefault(half, key) == key and half_of.setdefault(key, half) == half
