"""The replay of the front desk equals handling its requests one at a time."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.sequential import front_desk, load
from tests.test_front_desk_cycle import _write
from turnstile.plans import jobs
from turnstile.sources.schema import ALL_TABLES
from turnstile.sources.tables import Tables

CUTOFF = dt.datetime(2026, 2, 1)


def _compare(spark, source, out):
    log = jobs.replay_front_desk(spark, source, out, CUTOFF)
    assert log.columns == ["kind", "request_id", "outcome", "member_id", "machine_id"]
    rows = log.collect()
    found = {(r.kind, r.request_id): (r.outcome, r.member_id, r.machine_id) for r in rows}
    expected, left = front_desk({name: load(source, name) for name in ALL_TABLES}, CUTOFF)
    assert len(found) == len(rows)
    assert found == expected
    t = Tables(spark, out)
    assert sorted(r.id for r in t.bookings.select("id").collect()) == left
    new = Counter(outcome for outcome, _, _ in expected.values())["REGISTERED"]
    for name in ("members", "memberships", "payments"):
        assert getattr(t, name).count() == getattr(Tables(spark, source), name).count() + new
    taken = {machine for _, _, machine in expected.values() if machine is not None}
    assert taken <= {r.id for r in t.machines.where("state_id = 2").select("id").collect()}
    return expected


def test_replay_of_stored_tables(spark, data_root, scratch_dir):
    expected = _compare(spark, os.path.join(data_root, "sf0.01"), scratch_dir)
    assert {"REGISTERED", "CANCELLED", "ADMITTED", "FULL"} <= {outcome for outcome, _, _ in expected.values()}


@pytest.mark.parametrize("seed", range(3))
def test_replay_with_few_seats_and_many_cancellations(spark, scratch_dir, seed):
    """Random requests, made up for the test, that share few slots, members and moments."""
    rng = random.Random(seed)
    day = dt.date(2026, 2, 20)

    def moment():
        return CUTOFF + dt.timedelta(hours=rng.randrange(-48, 450))

    def some(*values):
        return rng.choice(values)

    bookings = [
        {"id": i, "member_id": some(None, *range(1, 12)), "slot_id": some(None, 1, 1, 1, 1, 2, 3, 4, 99), "booked_at": moment()}
        for i in range(1, 260)
    ]
    owner = {b["id"]: b["member_id"] for b in bookings}
    desk = []
    for i in range(1, 400):
        booking = rng.randrange(1, 265)
        desk.append({
            "request_id": i, "kind": "cancel", "submitted_at": moment(), "booking_id": booking,
            "member_id": rng.randrange(1, 12) if rng.random() < 0.1 else owner.get(booking),
        })
    desk += [  # their ids are those of some cancellations
        {"request_id": i, "kind": "signup", "submitted_at": moment(), "name": "n", "email": f"new{i % 7}@example.com",
         "birth_date": day, "plan_id": some(1, 1, 1, 5)} for i in range(1, 12)
    ]
    source = os.path.join(scratch_dir, "in")
    _write(
        spark, source, bookings=bookings + bookings[:20], desk_requests=desk + desk[:9],
        branches=[{"id": 1, "name": "Centro", "address": "Calle 1"}], plans=[{"id": 1, "name": "Mes", "price": Decimal(30), "duration_days": 30}],
        members=[{"id": m, "name": f"m{m}", "email": f"m{m}@example.com", "registered_on": day} for m in range(1, 8)],
        memberships=[{"id": m, "member_id": m, "plan_id": 1, "start_date": day, "end_date": dt.date(2026, 2, 13 + 2 * m)} for m in range(1, 8)],
        classes=[{"id": 1, "name": "Yoga"}, {"id": 2, "name": "Box"}],
        slots=[
            {"id": s, "branch_id": some(1, 1, None), "class_id": s % 3, "class_date": day, "start_time": 36000, "end_time": 39600, "capacity": c}
            for s, c in ((1, 9), (2, 3), (3, 0), (4, 40))
        ],
        machines=[{"id": m, "name": "bici", "branch_id": 1, "state_id": some(1, 1, 2), "price": Decimal(9)} for m in range(1, 9)],
    )
    expected = _compare(spark, source, os.path.join(scratch_dir, "out"))
    assert Counter(outcome for outcome, _, _ in expected.values())["CANCELLED"] > 10
