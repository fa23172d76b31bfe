"""Summary queries equal summaries of the one-at-a-time models."""

import datetime as dt
import os
from collections import Counter, defaultdict

from tests import sequential
from turnstile.plans import catalog

CUTOFF = dt.datetime(2026, 2, 1)
AS_OF = dt.datetime(2026, 3, 1, 9, 0)


def test_refusals_and_maintenance_summaries(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bookings = sequential.load(folder, "bookings")
    slots = sequential.load(folder, "slots")
    stored, admitted, outcomes = sequential.admission(bookings, slots, sequential.load(folder, "members"), CUTOFF)
    slot_of = {b["id"]: b["slot_id"] for b in sequential.once(bookings)}
    per_slot = defaultdict(Counter)
    for booking_id, outcome in outcomes.items():
        per_slot[slot_of[booking_id]][outcome] += 1
    want = {
        s: (c["FULL"], c["DUPLICATE"], c["UNKNOWN_REFERENCE"], c["ADMITTED"])
        for s, c in per_slot.items() if sum(c.values()) > c["ADMITTED"]
    }
    got = {r.slot_id: (r.full_refusals, r.duplicate_refusals, r.unknown_refusals, r.admitted)
           for r in catalog.refusals_by_slot(spark, folder).collect()}
    assert got == want

    events = sequential.maintenance(stored, admitted, slots, sequential.load(folder, "classes"),
                                    sequential.load(folder, "machines"))
    per_branch = defaultdict(lambda: [0, 0, 0])
    for _, _, branch, machine in events.values():
        per_branch[branch][0] += 1
        per_branch[branch][1 if machine is not None else 2] += 1
    got = {r.branch_id: [r.firings, r.machines_taken, r.without_machine]
           for r in catalog.maintenance_events_by_branch(spark, folder).collect()}
    assert got == dict(per_branch)


def test_outcome_summaries(spark, data_root):
    folder = os.path.join(data_root, "odd")
    requests = sequential.load(folder, "desk_requests")
    cancels = sequential.cancellations(requests, sequential.load(folder, "bookings"), sequential.load(folder, "slots"),
                                       sequential.load(folder, "memberships"), AS_OF)
    got = {r.outcome: r.requests for r in catalog.cancel_outcome_summary(spark, folder).collect()}
    assert got == dict(Counter(cancels.values()))
    signups = sequential.registrations(requests, sequential.load(folder, "members"),
                                       sequential.load(folder, "branches"), sequential.load(folder, "plans"))
    got = {r.outcome: r.requests for r in catalog.signup_outcome_summary(spark, folder).collect()}
    assert got == dict(Counter(o for o, _ in signups.values()))
