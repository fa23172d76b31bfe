"""Refused members get the sessions that handling them one at a time would give."""

import datetime as dt
import os
import random

import pytest

from tests.sequential import admission, load, rebookings
from tests.test_front_desk_cycle import _write
from turnstile.plans import jobs
from turnstile.sources.schema import ALL_TABLES
from turnstile.sources.tables import Tables

CUTOFF = dt.datetime(2026, 2, 1)


def _compare(spark, source, out):
    rows = jobs.rebook_refused(spark, source, out, CUTOFF).collect()
    t = {name: load(source, name) for name in ALL_TABLES}
    stored, admitted, outcomes = admission(t["bookings"], t["slots"], t["members"], CUTOFF)
    expected = rebookings(stored, admitted, outcomes, t)
    assert len(rows) == len(expected)
    assert {r.booking_id: (r.slot_id, r.new_slot_id) for r in rows} == expected
    moved = {b: new for b, (_, new) in expected.items() if new is not None}
    left = {r.id: r.slot_id for r in Tables(spark, out).bookings.collect()}
    assert left == {b["id"]: b["slot_id"] for b in stored + admitted} | moved
    return expected, moved


def test_rebooking_of_stored_tables(spark, data_root, scratch_dir):
    _, moved = _compare(spark, os.path.join(data_root, "sf0.01"), scratch_dir)
    assert moved


@pytest.mark.parametrize("seed", range(2))
def test_rebooking_with_few_seats(spark, scratch_dir, seed):
    """Random requests, made up for the test, for sessions that soon are all full."""
    rng = random.Random(seed)
    source, day = os.path.join(scratch_dir, "in"), dt.date(2026, 2, 10)
    _write(
        spark, source, classes=[{"id": 1, "name": "Yoga"}, {"id": 2, "name": "Yoga"}, {"id": 3, "name": "Box"}],
        members=[{"id": m, "name": "m", "email": f"m{m}@example.com", "registered_on": day} for m in range(1, 30)],
        slots=[
            {"id": s, "branch_id": rng.choice((1, 1, 1, 2, None)), "class_id": rng.choice((1, 1, 2, 3, 9)), "capacity": rng.randrange(5),
             "class_date": day + dt.timedelta(days=rng.randrange(6)), "start_time": 36000, "end_time": 39600} for s in range(1, 40)
        ],
        bookings=[
            {"id": b, "member_id": rng.choice((None, *range(1, 32))), "slot_id": rng.choice((1, 2, 3, 4, 5, rng.randrange(1, 42))),
             "booked_at": CUTOFF + dt.timedelta(hours=rng.randrange(-24, 300))} for b in range(1, 400)
        ],
    )
    expected, moved = _compare(spark, source, os.path.join(scratch_dir, "out"))
    assert 0 < len(moved) < len(expected)
