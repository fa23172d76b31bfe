import datetime as dt
import os

import pytest

from tests import sequential
from turnstile.operators.admission import admit_bookings, split_at_cutoff
from turnstile.operators.maintenance import schedule_maintenance
from turnstile.sources.tables import Tables

CUTOFF = dt.datetime(2026, 2, 1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_admission_and_maintenance_match_sequential_model(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    t = Tables(spark, folder)
    stored, decided = admit_bookings(t.bookings, t.slots, t.members, CUTOFF, partitions=6)
    got = {r.id: r.outcome for r in decided.select("id", "outcome").collect()}

    bookings = sequential.load(folder, "bookings")
    slots = sequential.load(folder, "slots")
    s_stored, s_admitted, want = sequential.admission(bookings, slots, sequential.load(folder, "members"), CUTOFF)
    assert got == want

    admitted = decided.where("outcome = 'ADMITTED'")
    events = schedule_maintenance(stored, admitted, t.slots, t.classes, t.machines, partitions=5)
    got_events = {r.booking_id: (r.class_id, r.class_bookings, r.branch_id, r.machine_id) for r in events.collect()}
    want_events = sequential.maintenance(
        s_stored, s_admitted, slots, sequential.load(folder, "classes"), sequential.load(folder, "machines")
    )
    assert got_events == want_events
    taken = [e[3] for e in got_events.values() if e[3] is not None]
    assert len(taken) == len(set(taken))


def test_admission_boundaries(spark):
    ts = lambda m: dt.datetime(2026, 2, 1, 10, m)
    slots = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2026, 3, 1), 36000, 39600, 2), (2, 1, 1, 1, dt.date(2026, 3, 1), 36000, 39600, 1)],
        "id long, branch_id long, class_id long, staff_id long, class_date date, start_time int, end_time int, capacity int",
    )
    members = spark.createDataFrame([(m,) for m in (10, 11, 12, 13)], "id long")
    bookings = spark.createDataFrame(
        [
            (1, 10, 1, dt.datetime(2026, 1, 5)),  # stored: one seat of slot 1 taken
            (2, 11, 1, ts(1)),  # last seat
            (3, 12, 1, ts(2)),  # slot full
            (4, 10, 1, ts(3)),  # duplicate of a stored pair, but the slot is full first
            (5, 99, 2, ts(4)),  # unknown member does not take the seat
            (6, None, 2, ts(5)),  # null member takes the last seat of slot 2
            (7, None, 2, ts(6)),  # full
            (8, 13, None, ts(7)),  # no slot: admitted
            (9, 13, 77, ts(8)),  # unknown slot
            (9, 13, 77, ts(8)),  # redelivered copy
        ],
        "id long, member_id long, slot_id long, booked_at timestamp_ntz",
    )
    _, decided = admit_bookings(bookings, slots, members, CUTOFF, partitions=3)
    got = {r.id: r.outcome for r in decided.collect()}
    assert got == {
        2: "ADMITTED", 3: "FULL", 4: "FULL", 5: "UNKNOWN_REFERENCE", 6: "ADMITTED",
        7: "FULL", 8: "ADMITTED", 9: "UNKNOWN_REFERENCE",
    }


def test_admission_with_one_slot_holding_a_third_of_requests(spark):
    import random

    rnd = random.Random(3)
    slots = spark.createDataFrame(
        [(s, 1, 1, 1, dt.date(2026, 3, 1), 0, 60, cap) for s, cap in ((1, 400), (2, 5), (3, 0), (4, 50))],
        "id long, branch_id long, class_id long, staff_id long, class_date date, start_time int, end_time int, capacity int",
    )
    members = spark.createDataFrame([(m,) for m in range(1, 300)], "id long")
    rows = []
    for i in range(1, 2400):
        slot = 1 if rnd.random() < 0.34 else rnd.choice([2, 3, 4, None, 9])
        member = rnd.choice([None, 999] + list(range(1, 300)))
        when = dt.datetime(2026, 1, 20) + dt.timedelta(minutes=rnd.randint(0, 40000))
        rows.append((i, member, slot, when))
    bookings = spark.createDataFrame(rows, "id long, member_id long, slot_id long, booked_at timestamp_ntz")
    _, decided = admit_bookings(bookings, slots, members, CUTOFF, partitions=11)
    got = {r.id: r.outcome for r in decided.collect()}
    as_dicts = lambda df: [r.asDict() for r in df.collect()]
    _, _, want = sequential.admission(as_dicts(bookings), as_dicts(slots), as_dicts(members), CUTOFF)
    assert got == want


def test_earlier_bookings_of_a_pair_are_counted_once(spark):
    day = lambda d: CUTOFF + dt.timedelta(days=d)
    bookings = spark.createDataFrame(
        [(1, 5, 7, day(-2)), (1, 5, 7, day(-2)), (2, 5, 7, day(-1)), (3, 5, 7, day(1)), (3, 5, 7, day(1)), (4, 5, 7, day(2)),
         (5, None, 7, day(1)), (6, None, 7, day(2)), (7, 5, 8, day(1))],
        "id long, member_id long, slot_id long, booked_at timestamp_ntz",
    )
    requests = split_at_cutoff(bookings, CUTOFF)[1].collect()
    assert sorted((r.id, r.held, r.asked) for r in requests) == [(3, 2, 0), (4, 2, 1), (5, 0, 0), (6, 0, 0), (7, 0, 0)]
