"""Merged members, renewals and the load of valid rows, held against their rules."""

import os
from datetime import date as d
from decimal import Decimal

import pytest

from turnstile.operators import quality
from turnstile.operators.valid_rows import INSERT_ORDER
from turnstile.plans import jobs
from turnstile.sources.schema import SCHEMAS
from turnstile.sources.tables import Tables, read_table


def first_broken_rule(table, row, inserted, emails, pairs):
    """The rule that refuses a row when it is inserted after all earlier ones."""
    if any(len((row[c] or "").rstrip(" ")) > n for c, n in quality.MAX_LENGTH.get(table, ())):
        return "max_length"
    if any(row[c] is None for c in quality.NOT_NULL.get(table, ())):
        return "not_null"
    if any(row[c] is not None and row[c] <= 0 for c in quality.POSITIVE.get(table, ())):
        return "positive"
    start, end = quality.PERIOD_ORDER.get(table, (None, None))
    if start and row[end] <= row[start]:
        return "period_order"
    if table in quality.UNIQUE_EMAIL_TABLES and row["email"] in emails:
        return "unique_email"
    if table == "bookings" and (row["member_id"], row["slot_id"]) in pairs:
        return "unique_booking"
    if any(t == table and row[c] is not None and row[c] not in inserted[p] for t, c, p in quality.FOREIGN_KEYS):
        return "foreign_keys"
    return None


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_valid_rows_equal_inserting_one_at_a_time(spark, data_root, scratch_dir, dataset):
    folder = os.path.join(data_root, dataset)
    inserted, want = {}, set()
    for table in INSERT_ORDER:
        inserted[table], emails, pairs = set(), set(), set()
        for row in sorted(set(read_table(spark, folder, table).collect()), key=lambda r: r["id"]):
            reason = first_broken_rule(table, row, inserted, emails, pairs)
            if reason:
                want.add((table, row["id"], reason))
                continue
            inserted[table].add(row["id"])
            if table in quality.UNIQUE_EMAIL_TABLES:
                emails.add(row["email"])
            if table == "bookings" and row["member_id"] is not None and row["slot_id"] is not None:
                pairs.add((row["member_id"], row["slot_id"]))
    got = [tuple(r) for r in jobs.load_valid_rows(spark, folder, scratch_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
    written = Tables(spark, scratch_dir)
    assert {t: {r.id for r in getattr(written, t).select("id").collect()} for t in INSERT_ORDER} == inserted
    assert quality.integrity_report(lambda name: getattr(written, name)).where("rule <> 'decimal_range'").isEmpty()


def test_merged_members_leave_nothing_behind(spark, data_root, scratch_dir):
    folder, once, twice = os.path.join(data_root, "sf0.01"), os.path.join(scratch_dir, "1"), os.path.join(scratch_dir, "2")
    merged = {r.member_id: r.kept_id for r in jobs.merge_duplicate_members(spark, folder, once).collect()}
    assert merged and not set(merged) & set(merged.values())
    before, after = Tables(spark, folder), Tables(spark, once)
    want, first = [], {}
    for b in before.bookings.orderBy("id").collect():
        member = merged.get(b.member_id, b.member_id)
        doubled = member in merged.values() and b.slot_id is not None
        if not doubled or first.setdefault((member, b.slot_id), b.id) == b.id:
            want.append((b.id, member, b.slot_id))
    assert [tuple(r)[:3] for r in after.bookings.orderBy("id").collect()] == want
    assert after.payments.count() == before.payments.count()
    assert jobs.merge_duplicate_members(spark, [once, folder], twice).isEmpty()


def test_renewals_append_both_rows_or_none(spark, scratch_dir):
    # Members made up for the test: 1 is due with two tied memberships, 2 is due on an unknown plan, 3 is not due.
    rows = {
        "members": [(k, f"m{k}", f"m{k}@x.es", None, None, None, None) for k in (1, 2, 3)],
        "memberships": [(k, m, p, d(2026, 1, 1), end) for k, m, p, end in (
            (7, 1, 5, d(2026, 3, 10)), (4, 1, 6, d(2026, 3, 10)), (5, 2, 99, d(2026, 3, 1)), (6, 3, 5, d(2026, 4, 1)))],
        "plans": [(5, "a", None, Decimal(10), 30), (6, "b", None, Decimal(20), 90)], "payment_methods": [(3, "Efectivo"), (2, "Tarjeta")], "payments": [],
    }
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name], verifySchema=False).write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = {r.member_id: r for r in jobs.renew_memberships(spark, folder, out, "2026-03-01 09:00:00").collect()}
    assert set(got) == {1, 2} and got[2].outcome == "UNKNOWN_PLAN" and set(got[2][2:]) == {None}
    new = Tables(spark, out)
    assert tuple(new.memberships.where("id > 7").first()) == (8, 1, 6, d(2026, 3, 11), d(2026, 6, 9))
    payment = new.payments.first()
    assert (payment.id, payment.member_id, payment.amount, str(payment.paid_at), payment.method_id) == (1, 1, 20, "2026-03-01 09:00:00", 3)
