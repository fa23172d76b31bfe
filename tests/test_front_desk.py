import datetime as dt
from decimal import Decimal
import os

import pytest
from pyspark.sql import functions as F

from tests import sequential
from turnstile.operators import cancellation, registration
from turnstile.plans import jobs
from turnstile.sources.tables import Tables

AS_OF = dt.datetime(2026, 3, 1, 9, 0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cancellations_match_sequential_model(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    t = Tables(spark, folder)
    outcomes = cancellation.decide_cancellations(
        cancellation.cancel_requests(t.desk_requests), t.bookings, t.slots, t.memberships, AS_OF
    )
    got = {r.request_id: r.outcome for r in outcomes.collect()}
    want = sequential.cancellations(
        sequential.load(folder, "desk_requests"), sequential.load(folder, "bookings"),
        sequential.load(folder, "slots"), sequential.load(folder, "memberships"), AS_OF,
    )
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_registrations_match_sequential_model(spark, data_root, dataset, scratch_dir):
    folder = os.path.join(data_root, dataset)
    log = jobs.register_members(spark, folder, scratch_dir, AS_OF)
    got = {r.request_id: (r.outcome, r.member_id) for r in log.collect()}
    want = sequential.registrations(
        sequential.load(folder, "desk_requests"), sequential.load(folder, "members"),
        sequential.load(folder, "branches"), sequential.load(folder, "plans"),
    )
    assert got == want
    # All three rows or none: one new member, membership and payment per registered request.
    registered = {mid for outcome, mid in got.values() if outcome == "REGISTERED"}
    out = Tables(spark, scratch_dir)
    src = Tables(spark, folder)
    new_members = out.members.join(src.members, "id", "left_anti")
    assert {r.id for r in new_members.collect()} == registered
    new_ms = out.memberships.join(src.memberships, "id", "left_anti")
    new_pay = out.payments.join(src.payments.select("id"), "id", "left_anti")
    assert {r.member_id for r in new_ms.collect()} == registered
    assert {r.member_id for r in new_pay.collect()} == registered
    assert new_pay.where(F.col("paid_at") != F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")).count() == 0


def test_cancellation_boundaries(spark):
    slots = spark.createDataFrame(
        [
            (1, 1, 1, 1, dt.date(2026, 3, 1), 9 * 3600, 10 * 3600, 10),  # starts exactly now
            (2, 1, 1, 1, dt.date(2026, 3, 2), 9 * 3600 - 1, 10 * 3600, 10),  # in 23:59:59
            (3, 1, 1, 1, dt.date(2026, 3, 2), 9 * 3600, 10 * 3600, 10),  # in exactly 24 hours
        ],
        "id long, branch_id long, class_id long, staff_id long, class_date date, start_time int, end_time int, capacity int",
    )
    bookings = spark.createDataFrame(
        [(10, 5, 1, dt.datetime(2026, 1, 1)), (11, 5, 2, dt.datetime(2026, 1, 1)),
         (12, 5, 3, dt.datetime(2026, 1, 1)), (13, None, 3, dt.datetime(2026, 1, 1)),
         (14, 6, 3, dt.datetime(2026, 1, 1))],
        "id long, member_id long, slot_id long, booked_at timestamp_ntz",
    )
    memberships = spark.createDataFrame(
        [(1, 5, 1, dt.date(2026, 1, 1), dt.date(2026, 3, 1)), (2, 6, 1, dt.date(2026, 1, 1), dt.date(2026, 2, 28))],
        "id long, member_id long, plan_id long, start_date date, end_date date",
    )
    requests = spark.createDataFrame(
        [(1, 10, 5), (2, 11, 5), (3, 12, 7), (4, 12, None), (5, 12, 5), (6, 12, 5),
         (7, 13, 5), (8, 14, 6), (9, None, 5)],
        "request_id long, booking_id long, requester long",
    )
    got = {r.request_id: r.outcome for r in
           cancellation.decide_cancellations(requests, bookings, slots, memberships, AS_OF).collect()}
    assert got == {
        1: "ALREADY_STARTED", 2: "TOO_LATE", 3: "NOT_OWNER",
        4: "MEMBERSHIP_INACTIVE",  # no requester passes the owner check, fails the status check
        5: "CANCELLED", 6: "NOT_FOUND",  # already cancelled by request 5
        7: "NOT_FOUND",  # booking without a member
        8: "MEMBERSHIP_INACTIVE",  # latest membership ended the day before
        9: "NOT_FOUND",
    }


def test_signup_rules_and_method_fallback(spark):
    # Made-up sign-up requests for the test.
    members = spark.createDataFrame([(1, "Ana", "ana@x.org")], "id long, name string, email string")
    branches = spark.createDataFrame([(1,)], "id long")
    plans = spark.createDataFrame([(1, "Plan", None, Decimal("100.00"), 30)], "id long, name string, description string, price decimal(10,2), duration_days int")
    methods = spark.createDataFrame([(1, "Efectivo"), (2, "Tarjeta"), (3, "Tarjeta")], "id long, name string")
    rows = [
        (1, "Bea", "bea@x.org", 9, None, dt.date(1990, 1, 1), 1, "Tarjeta"),  # unknown branch
        (2, "Bea", "bea@x.org", 1, None, dt.date(1990, 1, 1), 1, "tarjeta"),  # registers
        (3, "Bea", "bea@x.org", None, None, dt.date(1990, 1, 1), 1, None),  # duplicate of 2
        (4, "Ana", "ana@x.org", 1, None, dt.date(1990, 1, 1), 1, None),  # member's e-mail
        (5, "Cy" + " " * 200, "cy@x.org", None, "1" * 15 + "  ", dt.date(1990, 1, 1), 1, "Tarjeta"),  # fits once trimmed
        (6, "Di", "di@x.org", None, "1" * 16, dt.date(1990, 1, 1), 1, None),  # phone too long
        (7, "Ed", "ed@x.org", None, None, None, 1, None),  # missing birth date
        (8, "Fe", "fe@x.org", None, None, dt.date(1990, 1, 1), 7, None),  # unknown plan
    ]
    requests = spark.createDataFrame(
        rows, "request_id long, name string, email string, branch_id long, phone string, birth_date date, plan_id long, method_name string"
    )
    decided = {r.request_id: r.outcome for r in registration.decide_signups(requests, members, branches, plans).collect()}
    assert decided == {1: "UNKNOWN_BRANCH", 2: "REGISTERED", 3: "DUPLICATE_EMAIL", 4: "DUPLICATE_EMAIL",
                       5: "REGISTERED", 6: "TOO_LONG", 7: "MISSING_FIELD", 8: "UNKNOWN_PLAN"}
    resolved = {r.request_id: (r.method_id, r.matched)
                for r in registration.resolve_payment_methods(requests, methods).collect()}
    assert resolved[1] == (2, True) and resolved[2] == (1, False) and resolved[3] == (1, False)
    no_cash = registration.resolve_payment_methods(requests, methods.where("id > 1"))
    assert {r.request_id: r.method_id for r in no_cash.collect()}[2] is None
