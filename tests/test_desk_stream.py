"""The streamed front desk, equipment list and daily counts, over several batches, restarts and repeats."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from turnstile.operators import cancellation, registration
from turnstile.sources.tables import Tables
from turnstile.streaming import bookings_stream, desk_stream
from turnstile.streaming.batch_table import START, BatchTable, different, newest, summed

AS_OF = dt.datetime(2026, 3, 1, 9)


def _parts(table, dest, name, count, first=0, last=None):
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // count)
    for k in range(first, count if last is None else last):
        path = os.path.join(dest, f"{name}_{k:03d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))


def _batch_results(t):
    signups = registration.register_members(
        registration.signup_requests(t.desk_requests), t.members, t.branches, t.plans, t.payment_methods, t.memberships, t.payments, AS_OF
    )
    cancelled = cancellation.decide_cancellations(
        cancellation.cancel_requests(t.desk_requests), t.bookings, t.slots, t.memberships, AS_OF
    )
    want = {(r.request_id, "signup", r.outcome, r.member_id) for r in signups["outcomes"].collect()}
    gone = {r.booking_id for r in cancelled.where("outcome = 'CANCELLED'").collect()}
    return want | {(r.request_id, "cancel", r.outcome, None) for r in cancelled.collect()}, gone, signups


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_requests_in_order_give_the_results_of_the_batch_jobs(spark, data_root, scratch_dir, dataset):
    folder = os.path.join(data_root, dataset)
    t = Tables(spark, folder)
    want, gone, signups = _batch_results(t)
    requests = pq.read_table(os.path.join(folder, "desk_requests.parquet")).sort_by("request_id")
    source, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("requests", "out", "checkpoint"))
    # Two batches, then a stop, then the rest, with the second part delivered again.
    _parts(requests, source, "desk_requests", 3, 0, 2)
    desk_stream.desk_stream(spark, source, t, out, checkpoint, AS_OF, max_files_per_trigger=1)
    _parts(requests, source, "desk_requests", 3, 1, 3)
    log = desk_stream.desk_stream(spark, source, t, out, checkpoint, AS_OF, max_files_per_trigger=1).collect()
    assert len(log) == len(want) and set(map(tuple, log)) == want
    assert {r.id for r in t.bookings.collect()} - gone == {r.id for r in desk_stream.remaining_bookings(spark, out).collect()}
    for name in desk_stream.NEW_ROWS:
        rows = spark.read.parquet(os.path.join(out, name)).select(*signups[name].columns)
        assert sorted(map(str, rows.collect())) == sorted(map(str, signups[name].collect()))


def test_one_batch_gives_the_results_of_the_batch_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = desk_stream.stream_desk_requests_of_folder(spark, folder).collect()
    want = _batch_results(Tables(spark, folder))[0]
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_daily_bookings_count_late_ones_apart(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    log = pq.read_table(os.path.join(folder, "bookings.parquet"))
    log = log.take(list(range(log.num_rows - 1, -1, -1)))  # the latest bookings arrive first
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    _parts(log, source, "bookings", 3)
    found = bookings_stream.daily_bookings_stream(spark, source, t, out, os.path.join(scratch_dir, "ck"), max_files_per_trigger=1)
    branch = {r.id: r.branch_id for r in t.slots.collect()}
    bookings, late, seen, newest_before = collections.Counter(), collections.Counter(), set(), None
    rows, size = log.to_pylist(), -(-log.num_rows // 3)
    for k in range(3):
        batch = {r["id"]: r for r in rows[k * size : (k + 1) * size] if r["id"] not in seen}
        seen |= set(batch)
        for r in batch.values():
            key = (branch.get(r["slot_id"]), r["booked_at"].date())
            bookings[key] += 1
            end = dt.datetime.combine(key[1], dt.time()) + dt.timedelta(days=1)
            late[key] += newest_before is not None and newest_before >= end + dt.timedelta(hours=24)
        newest_before = max([r["booked_at"] for r in batch.values()] + ([newest_before] if newest_before else []))
    assert sum(late.values()) > 0
    assert {(r.branch_id, r.booked_on): (r.bookings, r.late) for r in found.collect()} == {k: (n, late[k]) for k, n in bookings.items()}
    assert spark.read.parquet(os.path.join(out, "late")).count() == sum(late.values())


def test_daily_bookings_in_one_batch_match_duckdb(spark, data_root):
    from tests.duckdb_compare import assert_same_rows

    folder = os.path.join(data_root, "odd")
    assert_same_rows(bookings_stream.stream_daily_bookings_of_folder(spark, folder), folder, bookings_stream.DAILY_BOOKINGS_SQL)


def test_a_repeated_batch_replaces_itself(spark, scratch_dir):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "id long, n long")

    table = BatchTable(spark, os.path.join(scratch_dir, "sums"), "id long, n long", "id", summed("id"), buckets=2, most_parts=2)
    table.add(rows((1, 10), (2, 20)), START)
    for version in range(5):
        table.add(rows((1, 1)), version)
        table.add(rows((1, 1), (3, version)), version)  # the same batch again, after a failure
        assert {tuple(r) for r in table.rows(version).collect()} == {(1, 10 + version), (2, 20)} | ({(3, sum(range(version)))} if version else set())
    assert {tuple(r) for r in table.rows().collect()} == {(1, 15), (2, 20), (3, 10)}
    assert [tuple(r) for r in table.rows(asked=rows((3, 0), (9, 0))).collect()] == [(3, 10)]
    assert len(os.listdir(os.path.join(scratch_dir, "sums", "rows"))) < 9  # merged parts go

    latest = BatchTable(spark, os.path.join(scratch_dir, "latest"), "id long, n long", "id", newest("id"), most_parts=1)
    pairs = BatchTable(spark, os.path.join(scratch_dir, "pairs"), "id long, n long", "id", different)
    for version in range(3):
        latest.add(rows((1, version), (version + 2, 0)), version)
        pairs.add(rows((1, 1), (1, 1)), version)
    assert sorted(map(tuple, latest.rows().collect())) == [(1, 2), (2, 0), (3, 0), (4, 0)]
    assert list(map(tuple, pairs.rows().collect())) == [(1, 1)]
