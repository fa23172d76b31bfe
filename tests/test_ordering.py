import random

from pyspark.sql import functions as F

from turnstile.operators import ordering
from turnstile.operators.ordering import count_before, number_rows


def _brute(rows):
    out = {}
    for rid, key, t, w in rows:
        out[rid] = sum(w2 for rid2, k2, t2, w2 in rows if k2 == key and (t2, rid2) < (t, rid))
    return out


def test_count_before_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for rid in range(1500):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 30)  # key 0 is hot
        rows.append((rid, key, rnd.randint(0, 50), rnd.randint(0, 2)))
    df = spark.createDataFrame(rows, "id long, k long, t long, w long")
    got = count_before(df, ["k"], ["t", "id"], weight=F.col("w"), partitions=13)
    result = {r.id: r.before for r in got.collect()}
    assert result == _brute(rows)


def test_count_before_is_independent_of_input_partitioning(spark):
    rows = [(i, i % 3, (i * 7) % 11, 1) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long, t long, w long")
    a = {r.id: r.before for r in count_before(df.repartition(1), ["k"], ["t", "id"], partitions=5).collect()}
    b = {r.id: r.before for r in count_before(df.repartition(17), ["k"], ["t", "id"], partitions=9).collect()}
    assert a == b == _brute(rows)


def test_number_rows_is_consecutive_without_keys(spark):
    df = spark.createDataFrame([(i,) for i in range(0, 3000, 3)], "id long")
    got = number_rows(df, ["id"], start=101, name="n", partitions=7).collect()
    assert sorted((r.id, r.n) for r in got) == [(i, 101 + j) for j, i in enumerate(range(0, 3000, 3))]


def test_count_before_on_empty_input(spark):
    df = spark.createDataFrame([], "id long, k long")
    assert count_before(df, ["k"], ["id"]).count() == 0


def test_number_of_slices_does_not_matter(spark):
    import random

    rnd = random.Random(11)
    rows = [(i, rnd.choice([0, 0, 0, 1, 2]), rnd.randint(0, 30), rnd.randint(0, 3)) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, k long, t long, w long")
    plain = count_before(df, ["k"], ["t", "id"], weight=F.col("w"))
    sliced = count_before(df, ["k"], ["t", "id"], weight=F.col("w"), partitions=10)
    assert {r.id: r.before for r in plain.collect()} == {r.id: r.before for r in sliced.collect()} == _brute(rows)
    numbered = number_rows(df, ["id"], start=5, name="n", partitions=3)
    assert sorted(r.n for r in numbered.collect()) == list(range(5, 805))


def test_rows_are_dealt_out_once(spark, monkeypatch):
    plans = []

    def written(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(ordering, "materialize", written)
    count_before(spark.range(100).withColumn("k", F.col("id") % 3), ["k"], ["id"])
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_null_keys_are_a_group_of_their_own(spark):
    df = spark.createDataFrame([(n, n % 3 or None) for n in range(60)], "id long, k long")
    got = count_before(df, ["k"], ["id"], partitions=7).collect()
    assert {r.id: r.before for r in got} == {n: n // 3 for n in range(60)}
