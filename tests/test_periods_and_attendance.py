"""Spells, churn, memberships at booking, peaks and class sets against DuckDB and brute force."""

import datetime as dt
import itertools
import os

import pytest

from tests.duckdb_compare import assert_same_rows, duck_rows
from turnstile.operators import periods
from turnstile.plans import catalog


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(("query", "sql"), [
    ("membership_spells", periods.MEMBERSHIP_SPELLS_SQL), ("membership_churn", periods.MEMBERSHIP_CHURN_SQL),
    ("booking_memberships", periods.BOOKING_MEMBERSHIPS_SQL),
])
def test_queries_match_duckdb(spark, data_root, dataset, query, sql):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(getattr(catalog, query)(spark, folder), folder, sql)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_class_sets_match_brute_force(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    booked = {}
    for member, name in duck_rows(folder, """
        SELECT DISTINCT b.member_id, c.name FROM bookings b JOIN slots s ON s.id = b.slot_id JOIN classes c ON c.id = s.class_id
        WHERE b.member_id IS NOT NULL AND c.name IS NOT NULL"""):
        booked.setdefault(member, set()).add(name)
    want, names = {}, set().union(*booked.values())
    sets = [frozenset([n]) for n in names]
    while sets:  # larger sets only from frequent ones
        counts = {s: sum(s <= b for b in booked.values()) for s in sets}
        frequent = {s: n for s, n in counts.items() if 50 * n >= len(booked)}
        want |= {tuple(sorted(s)): n for s, n in frequent.items() if len(s) > 1}
        sets = list({a | b for a, b in itertools.combinations(frequent, 2) if len(a | b) == len(a) + 1})
    rows = catalog.classes_booked_together(spark, folder).collect()
    assert len(rows) == len(want) > 0 and {tuple(r.classes): r.members for r in rows} == want


def test_periods_that_touch_or_contain_each_other(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    made = [(1, 0, 9), (1, 10, 12), (1, 2, 4), (1, 14, 14), (1, 20, 19), (2, 5, 5)]
    rows = spark.createDataFrame([(k, m, 1, day(a), day(b)) for k, (m, a, b) in enumerate(made)],
                                 "id long, member_id long, plan_id long, start_date date, end_date date")
    found = sorted(map(tuple, periods.membership_spells(rows).collect()))
    assert found == [(1, day(0), day(12), 3, None), (1, day(14), day(14), 1, 1), (2, day(5), day(5), 1, None)]
