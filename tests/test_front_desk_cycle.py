"""The front desk's jobs run one after another on each other's tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from turnstile.plans import jobs
from turnstile.sources.schema import ALL_TABLES, SCHEMAS
from turnstile.sources.tables import Tables, write_table

CUTOFF, AS_OF = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1, 9)


def _write(spark, folder, **tables):
    """Write every table, with the given rows (as dictionaries) or empty."""
    for name in ALL_TABLES:
        schema = SCHEMAS[name]
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        write_table(spark.createDataFrame(rows, schema), folder, name)


def test_cancelled_seat_is_booked_again(spark, scratch_dir):
    day = dt.date(2026, 3, 20)
    _write(  # made up for the test: one session with a single seat
        spark, scratch_dir,
        branches=[{"id": 1, "name": "Centro", "address": "Calle 1"}],
        members=[{"id": m, "name": f"m{m}", "email": f"m{m}@example.com", "registered_on": day} for m in (1, 2, 3)],
        memberships=[{"id": 1, "member_id": 1, "plan_id": 1, "start_date": dt.date(2026, 1, 1), "end_date": dt.date(2026, 12, 31)}],
        classes=[{"id": 1, "name": "Yoga"}],
        slots=[{"id": 1, "branch_id": 1, "class_id": 1, "class_date": day, "start_time": 36000, "end_time": 39600, "capacity": 1}],
        bookings=[
            {"id": 1, "member_id": 1, "slot_id": 1, "booked_at": dt.datetime(2026, 1, 10)},
            {"id": 2, "member_id": 2, "slot_id": 1, "booked_at": dt.datetime(2026, 2, 10)},
            {"id": 3, "member_id": 3, "slot_id": 1, "booked_at": AS_OF},
            {"id": 4, "member_id": 2, "slot_id": 1, "booked_at": AS_OF + dt.timedelta(hours=1)},
        ],
        desk_requests=[{"request_id": 7, "kind": "cancel", "submitted_at": AS_OF, "booking_id": 1, "member_id": 1}],
    )
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):  # a rerun gives the same rows and tables
        log = jobs.front_desk_cycle(spark, scratch_dir, out, CUTOFF, AS_OF)
        assert sorted(map(tuple, log.collect())) == [(1, 2, "FULL"), (3, 7, "CANCELLED"), (4, 3, "ADMITTED"), (4, 4, "FULL")]
        assert [r.id for r in Tables(spark, out).bookings.collect()] == [3]


def test_cycle_never_overbooks_or_takes_a_machine_twice(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    log = jobs.front_desk_cycle(spark, source, scratch_dir, CUTOFF, AS_OF)
    assert log.count() == log.select("stage", "request_id").distinct().count()
    assert {r.stage for r in log.select("stage").distinct().collect()} == {1, 2, 3, 4}
    t = Tables(spark, source)
    admitted = log.where("outcome = 'ADMITTED'").select(F.col("request_id").alias("id"))
    final = Tables(spark, scratch_dir).bookings
    # A slot that got a booking in the cycle holds no more than its capacity.
    touched = final.join(admitted, "id", "left_semi").select("slot_id").distinct()
    seats = final.distinct().join(touched, "slot_id", "left_semi").groupBy("slot_id").count()
    assert seats.join(t.slots.withColumnRenamed("id", "slot_id"), "slot_id").where("count > capacity").count() == 0
    taken = [
        spark.read.parquet(os.path.join(f, "maintenance_notices.parquet")).where("machine_id is not null")
        for f in (scratch_dir, os.path.join(scratch_dir, "stages", "1"))
    ]
    assert taken[0].join(taken[1], "machine_id").count() == 0
    notice = taken[1].first()
    assert f"ha alcanzado {notice.class_bookings} reservas" in notice.notice and notice.notice.endswith(f"sede {notice.branch_id}")
