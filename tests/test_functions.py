import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.functions.columns import (
    clock_to_seconds,
    date_lit,
    membership_status,
    seconds_to_clock,
    session_start,
    trimmed_length,
)
from turnstile.operators.changes import delete_by_key


@pytest.mark.parametrize(
    "today, end, status",
    [
        ("2026-03-01", None, "SIN MEMBRESIA"),
        ("2026-03-01", "2026-02-28", "VENCIDA"),  # ended yesterday
        ("2026-03-01", "2026-03-01", "A PUNTO DE VENCER"),  # ends today
        ("2026-03-01", "2026-03-31", "A PUNTO DE VENCER"),  # one day short of a month
        ("2026-03-01", "2026-04-01", "VIGENTE"),  # exactly a month ahead
        ("2026-01-31", "2026-02-27", "A PUNTO DE VENCER"),  # the month horizon clamps to 28 February
        ("2026-01-31", "2026-02-28", "VIGENTE"),
    ],
)
def test_membership_status_boundaries(spark, today, end, status):
    df = spark.createDataFrame([(end,)], "e string").select(F.col("e").cast("date").alias("e"))
    assert df.select(membership_status(F.col("e"), date_lit(today))).first()[0] == status


def test_clock_text_round_trip_and_invalid_values(spark):
    rows = [(0,), (3600 * 6 + 15 * 60,), (86399,), (None,)]
    df = spark.createDataFrame(rows, "s int")
    back = df.select(clock_to_seconds(seconds_to_clock(F.col("s"))).alias("s")).collect()
    assert [r.s for r in back] == [r[0] for r in rows]
    texts = spark.createDataFrame([("7:05",), ("24:00:00",), ("12:60",), ("noon",), (" 08:30:15 ",)], "t string")
    assert [r[0] for r in texts.select(clock_to_seconds(F.col("t"))).collect()] == [25500, None, None, None, 30615]


def test_session_start_and_trimmed_length(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 20), 64800, "  ab  ")], "d date, s int, t string")
    row = df.select(session_start(F.col("d"), F.col("s")).alias("at"), trimmed_length(F.col("t")).alias("n")).first()
    assert row.at == dt.datetime(2026, 3, 20, 18, 0) and row.n == 4


def test_delete_by_key_reports_found_keys(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "id long, v string")
    keys = spark.createDataFrame([(2,), (5,)], "id long")
    remaining, found = delete_by_key(table, keys)
    assert sorted(r.id for r in remaining.collect()) == [1, 3]
    assert {r.id: r.found for r in found.collect()} == {2: True, 5: False}
