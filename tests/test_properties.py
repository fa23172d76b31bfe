"""Randomized inputs: the set-based workflows equal one-at-a-time handling, however sliced."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import sequential
from turnstile.operators.admission import admit_bookings
from turnstile.operators.maintenance import schedule_maintenance

CUTOFF = dt.datetime(2026, 2, 1)
SLOT_SCHEMA = "id long, branch_id long, class_id long, staff_id long, class_date date, start_time int, end_time int, capacity int"
BOOKING_SCHEMA = "id long, member_id long, slot_id long, booked_at timestamp_ntz"
MACHINE_SCHEMA = "id long, name string, description string, branch_id long, state_id long, price decimal(10,2)"

slot_rows = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([1, 2, 3, 9]), st.integers(0, 6)),
    min_size=1, max_size=5,
)
booking_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3, 4, 77]),  # 77 is an unknown member
        st.sampled_from([None, 1, 2, 3, 4, 5, 88]),  # 88 is an unknown slot
        st.integers(-300, 300),  # minutes around the cutoff; ties are likely
        st.booleans(),  # delivered twice
    ),
    max_size=60,
)
machine_rows = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([1, 1, 2, None])), max_size=6)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(slot_rows, booking_rows, machine_rows, st.integers(1, 7))
def test_admission_and_maintenance_equal_sequential(spark, slots_in, bookings_in, machines_in, parts):
    slots = [(i + 1, b, c, 1, dt.date(2026, 3, 1), 0, 60, cap) for i, (b, c, cap) in enumerate(slots_in)]
    bookings = []
    for i, (m, s, minutes, twice) in enumerate(bookings_in):
        row = (i + 1, m, s, CUTOFF + dt.timedelta(minutes=minutes))
        bookings += [row, row] if twice else [row]
    machines = [(i + 1, "M", None, b, state, None) for i, (b, state) in enumerate(machines_in)]
    members = [(m,) for m in (1, 2, 3, 4)]
    classes = [(c, "C", None) for c in (1, 2, 3)]

    s_df = spark.createDataFrame(slots, SLOT_SCHEMA)
    b_df = spark.createDataFrame(bookings, BOOKING_SCHEMA)
    m_df = spark.createDataFrame(members, "id long")
    c_df = spark.createDataFrame(classes, "id long, name string, description string")
    mach_df = spark.createDataFrame(machines, MACHINE_SCHEMA)

    stored, decided = admit_bookings(b_df, s_df, m_df, CUTOFF, partitions=parts)
    got = {r.id: r.outcome for r in decided.collect()}
    as_dicts = lambda df: [r.asDict() for r in df.collect()]
    s_stored, s_admitted, want = sequential.admission(as_dicts(b_df), as_dicts(s_df), as_dicts(m_df), CUTOFF)
    assert got == want

    events = schedule_maintenance(stored, decided.where("outcome = 'ADMITTED'"), s_df, c_df, mach_df,
                                  threshold=3, partitions=parts)
    got_events = {r.booking_id: (r.class_id, r.class_bookings, r.branch_id, r.machine_id) for r in events.collect()}
    want_events = sequential.maintenance(s_stored, s_admitted, as_dicts(s_df), as_dicts(c_df), as_dicts(mach_df),
                                         threshold=3)
    assert got_events == want_events


REQUEST_SCHEMA = (
    "request_id long, kind string, submitted_at timestamp_ntz, name string, email string, branch_id long, "
    "phone string, birth_date date, plan_id long, method_name string, booking_id long, member_id long"
)
AS_OF = dt.datetime(2026, 3, 1, 9, 0)

cancel_rows = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3, 4, 99]), st.sampled_from([None, 1, 2, 3, 7]), st.booleans()),
    max_size=25,
)
signup_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "Ana", "Bo" + " " * 120, "X" * 101]),  # made-up names, some too long
        st.sampled_from([None, "a@x.org", "A@x.org", "b@x.org", " b@x.org", "taken@x.org"]),  # made-up e-mails
        st.sampled_from([None, 1, 9]),
        st.sampled_from([None, "555", "1" * 16]),
        st.booleans(),
        st.sampled_from([None, 1, 2, 7]),
        st.booleans(),
    ),
    max_size=25,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(cancel_rows, st.integers(0, 3))
def test_cancellations_equal_sequential(spark, rows, hour):
    from turnstile.operators import cancellation

    slots = [(1, 1, 1, 1, dt.date(2026, 3, 1), 8 * 3600, 9 * 3600, 9),
             (2, 1, 1, 1, dt.date(2026, 3, 2), (8 + hour) * 3600, (9 + hour) * 3600, 9),
             (3, 1, 1, 1, dt.date(2026, 3, 5), 8 * 3600, 9 * 3600, 9)]
    bookings = [(1, 1, 1, CUTOFF), (2, 2, 2, CUTOFF), (3, 3, 3, CUTOFF), (3, 3, 3, CUTOFF), (4, None, 3, CUTOFF),
                (5, 1, 8, CUTOFF)]
    memberships = [(1, 1, 1, dt.date(2026, 1, 1), dt.date(2026, 3, 10)), (2, 2, 1, dt.date(2026, 1, 1), dt.date(2026, 2, 1)),
                   (3, 3, 1, dt.date(2026, 1, 1), dt.date(2026, 3, 1))]
    requests = []
    for i, (member, booking, twice) in enumerate(rows):
        row = (i + 1, "cancel", CUTOFF, None, None, None, None, None, None, None, booking, member)
        requests += [row, row] if twice else [row]
    s_df = spark.createDataFrame(slots, SLOT_SCHEMA)
    b_df = spark.createDataFrame(bookings, BOOKING_SCHEMA)
    m_df = spark.createDataFrame(memberships, "id long, member_id long, plan_id long, start_date date, end_date date")
    r_df = spark.createDataFrame(requests, REQUEST_SCHEMA)
    got = {r.request_id: r.outcome for r in cancellation.decide_cancellations(
        cancellation.cancel_requests(r_df), b_df, s_df, m_df, AS_OF).collect()}
    as_dicts = lambda df: [r.asDict() for r in df.collect()]
    want = sequential.cancellations(as_dicts(r_df), as_dicts(b_df), as_dicts(s_df), as_dicts(m_df), AS_OF)
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(signup_rows)
def test_registrations_equal_sequential(spark, rows):
    from turnstile.operators import registration

    members = spark.createDataFrame([(10, "T", "taken@x.org")], "id long, name string, email string")
    branches = spark.createDataFrame([(1,)], "id long")
    plans = spark.createDataFrame([(1, "P", None, None, 30), (2, "Q", None, None, 365)],
                                  "id long, name string, description string, price decimal(10,2), duration_days int")
    requests = []
    for i, (name, email, branch, phone, born, plan, twice) in enumerate(rows):
        row = (i + 1, "signup", CUTOFF, name, email, branch, phone, dt.date(1990, 1, 1) if born else None, plan,
               None, None, None)
        requests += [row, row] if twice else [row]
    r_df = spark.createDataFrame(requests, REQUEST_SCHEMA)
    decided = registration.decide_signups(registration.signup_requests(r_df), members, branches, plans)
    got = {r.request_id: r.outcome for r in decided.collect()}
    as_dicts = lambda df: [r.asDict() for r in df.collect()]
    want = sequential.registrations(as_dicts(r_df), as_dicts(members), as_dicts(branches), as_dicts(plans))
    assert got == {k: v[0] for k, v in want.items()}
