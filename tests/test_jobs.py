import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.duckdb_compare import duck_rows
from turnstile.operators import admission, classes, maintenance
from turnstile.plans import jobs
from turnstile.sources.schema import ALL_TABLES, STORED_TABLES
from turnstile.sources.tables import Tables, read_table
from turnstile.operators.quality import INTEGRITY_REPORT_SQL

AS_OF = dt.datetime(2026, 3, 1, 9, 0)
CUTOFF = dt.datetime(2026, 2, 1)


def test_load_tables_reports_counts_and_replaces_on_rerun(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    first = {r.table_name: tuple(r)[1:] for r in jobs.load_tables(spark, folder, scratch_dir).collect()}
    assert set(first) == set(ALL_TABLES)
    violations = dict(duck_rows(folder, f"SELECT table_name, count(DISTINCT row_id) FROM ({INTEGRITY_REPORT_SQL}) GROUP BY 1"))
    for name in ALL_TABLES:
        rows, distinct = duck_rows(folder, f"SELECT (SELECT count(*) FROM {name}), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))")[0]
        assert first[name] == (rows, distinct, violations.get(name, 0)), name
    second = {r.table_name: tuple(r)[1:] for r in jobs.load_tables(spark, folder, scratch_dir).collect()}
    assert second == first
    assert read_table(spark, scratch_dir, "bookings").count() == first["bookings"][0]


def test_strict_load_writes_nothing_when_rules_break(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "tables")
    result = jobs.strict_load_tables(spark, folder, out)
    rows = result.collect()
    assert len(rows) == len(STORED_TABLES) and not any(r.written for r in rows)
    assert sum(r.violations for r in rows) > 0
    assert os.listdir(scratch_dir) == []


def test_load_fails_on_a_missing_column(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    broken = os.path.join(scratch_dir, "broken")
    for name in [*STORED_TABLES, "desk_requests"]:
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        (df.drop("phone") if name == "members" else df).write.parquet(os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(ValueError, match="phone"):
        jobs.load_tables(spark, broken, os.path.join(scratch_dir, "out"))


def test_text_append_keeps_the_word_null(spark, scratch_dir):
    rows = spark.createDataFrame([("1", "Null", None)], "id string, name string, description string")
    row = jobs.append_text_rows(spark, rows, "classes", scratch_dir).first()
    assert (row.id, row.name, row.description) == (1, "Null", None)


def test_requests_after_as_of_wait(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    until = "2026-02-10 00:00:00"
    got = jobs.process_bookings(spark, folder, scratch_dir, "2026-02-01 00:00:00", as_of=until)
    want = read_table(spark, folder, "bookings").where(f"booked_at >= '2026-02-01' and booked_at <= '{until}'")
    assert got.count() == want.select("id").distinct().count() > 0


def test_strict_load_writes_all_tables_when_clean(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    clean = os.path.join(scratch_dir, "clean")
    report = jobs.integrity_report(spark, folder, os.path.join(scratch_dir, "r0"))
    t = Tables(spark, folder)
    # Drop every offending row (and rows pointing at dropped parents) until the tables are clean.
    tables = {name: getattr(t, name) for name in STORED_TABLES}
    for _ in range(4):
        for name in STORED_TABLES:
            bad = report.where(F.col("table_name") == name).select(F.col("row_id").alias("id"))
            tables[name] = tables[name].dropDuplicates(["id"]).join(bad, "id", "left_anti")
            tables[name].write.mode("overwrite").parquet(os.path.join(clean, f"{name}.parquet"))
        for name in STORED_TABLES:
            tables[name] = read_table(spark, clean, name)
        report = jobs.integrity_report(spark, clean, os.path.join(scratch_dir, f"r{_ + 1}"))
        if report.isEmpty():
            break
    read_table(spark, folder, "desk_requests").write.parquet(os.path.join(clean, "desk_requests.parquet"))
    out = os.path.join(scratch_dir, "tables")
    rows = jobs.strict_load_tables(spark, clean, out).collect()
    assert all(r.written and r.violations == 0 for r in rows)
    assert sorted(os.listdir(out)) == sorted(f"{n}.parquet" for n in STORED_TABLES)


def test_purge_and_dedupe_write_one_row_per_id(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    deleted = jobs.purge_orphan_bookings(spark, folder, scratch_dir)
    kept = read_table(spark, scratch_dir, "bookings")
    assert kept.count() == kept.select("id").distinct().count()
    total = read_table(spark, folder, "bookings").select("id").distinct().count()
    assert kept.count() + deleted.count() == total
    assert kept.join(deleted.withColumnRenamed("booking_id", "id"), "id").count() == 0
    payments = jobs.dedupe_payments(spark, folder, os.path.join(scratch_dir, "p"))
    assert payments.count() == payments.select("id").distinct().count() == read_table(spark, folder, "payments").select("id").distinct().count()


def test_cancellations_confirmed_in_written_table(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.booking_by_id(spark, folder, scratch_dir, AS_OF).collect()
    assert rows and all(not r.present for r in rows if r.outcome == "CANCELLED")
    cancelled = {r.booking_id for r in rows if r.outcome == "CANCELLED"}
    written = {r.id for r in read_table(spark, scratch_dir, "bookings").select("id").collect()}
    original = {r.id for r in read_table(spark, folder, "bookings").select("id").collect()}
    assert written == original - cancelled


def test_process_bookings_is_consistent_and_repeatable(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    first = sorted(map(tuple, jobs.process_bookings(spark, folder, scratch_dir, CUTOFF).collect()))
    machines1 = sorted(map(tuple, read_table(spark, scratch_dir, "machines").collect()))
    bookings1 = sorted(map(tuple, read_table(spark, scratch_dir, "bookings").collect()))
    second = sorted(map(tuple, jobs.process_bookings(spark, folder, scratch_dir, CUTOFF).collect()))
    assert first == second
    assert machines1 == sorted(map(tuple, read_table(spark, scratch_dir, "machines").collect()))
    assert bookings1 == sorted(map(tuple, read_table(spark, scratch_dir, "bookings").collect()))
    t = Tables(spark, folder)
    stored, decided = admission.admit_bookings(t.bookings, t.slots, t.members, CUTOFF)
    outcomes = {r.id: r.outcome for r in decided.collect()}
    assert {r[0]: r[1] for r in first} == outcomes
    assert all(r[2] == (r[0] in {e[0] for e in first if e[2]}) for r in first)
    assert all(r[1] == "ADMITTED" for r in first if r[2])
    taken = {r[3] for r in first if r[3] is not None}
    written = {r[0]: r[4] for r in machines1}
    original = {r.id: r.state_id for r in t.machines.collect()}
    assert all(written[m] == 2 for m in taken)
    assert all(written[m] == original[m] for m in original if m not in taken)
    assert len(bookings1) == stored.count() + sum(1 for o in outcomes.values() if o == "ADMITTED")


def test_per_statement_maintenance_uses_batch_totals(spark):
    slots = spark.createDataFrame([(1, 1, 1, 1, dt.date(2026, 3, 1), 0, 60, 100)],
        "id long, branch_id long, class_id long, staff_id long, class_date date, start_time int, end_time int, capacity int")
    class_rows = spark.createDataFrame([(1, "Yoga", None)], "id long, name string, description string")
    machines = spark.createDataFrame([(m, "M", None, 1, 1, None) for m in (5, 3)],
        "id long, name string, description string, branch_id long, state_id long, price decimal(10,2)")
    stored = spark.createDataFrame([(i, i, 1, dt.datetime(2026, 1, 1)) for i in range(1, 9)],
        "id long, member_id long, slot_id long, booked_at timestamp_ntz")
    admitted = spark.createDataFrame([(100 + i, 100 + i, 1, dt.datetime(2026, 2, 2, 0, i)) for i in range(3)],
        "id long, member_id long, slot_id long, booked_at timestamp_ntz")
    rows = maintenance.schedule_maintenance(stored, admitted, slots, class_rows, machines).collect()
    # Ninth booking does not fire; the tenth and eleventh take machines 3 then 5.
    assert sorted((r.booking_id, r.class_bookings, r.machine_id) for r in rows) == [(101, 10, 3), (102, 11, 5)]
    batch = maintenance.schedule_maintenance(stored, admitted, slots, class_rows, machines, per_statement=True).collect()
    assert sorted((r.booking_id, r.class_bookings, r.machine_id) for r in batch) == [(100, 11, 3), (101, 11, 5), (102, 11, None)]


def test_approximate_bookers_stay_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    t = Tables(spark, folder)
    exact = {r.branch_id: r.bookers for r in classes.distinct_bookers_by_branch(t.bookings, t.slots).collect()}
    approx = {r.branch_id: r.bookers_estimate for r in classes.distinct_bookers_by_branch_approx(t.bookings, t.slots).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_omitted_clock_columns_take_as_of(spark, scratch_dir):
    from turnstile.operators.changes import with_defaults

    # Made-up booking rows given as text, without a booking time.
    rows = spark.createDataFrame([("1", "7", "3"), ("2", "null", "4")], "id string, member_id string, slot_id string")
    table = jobs.append_text_rows(spark, rows, "bookings", scratch_dir, as_of=AS_OF)
    assert {r.id: (r.member_id, r.booked_at) for r in table.collect()} == {1: (7, AS_OF), 2: (None, AS_OF)}
    present = spark.createDataFrame([("3", None)], "id string, booked_at string")
    assert with_defaults(present, "bookings", AS_OF).first().booked_at is None


def test_outcome_logs_carry_messages(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    jobs.cancel_bookings(spark, folder, scratch_dir, AS_OF)
    log = spark.read.parquet(os.path.join(scratch_dir, "outcomes.parquet"))
    assert log.where("message IS NULL").count() == 0
    assert log.where("outcome = 'CANCELLED'").where(F.col("message").startswith("Booking")).count() == \
        log.where("outcome = 'CANCELLED'").count()
    out = os.path.join(scratch_dir, "signup")
    jobs.register_members(spark, folder, out, AS_OF)
    signup = spark.read.parquet(os.path.join(out, "outcomes.parquet"))
    assert signup.where("message IS NULL").count() == 0
    assert signup.where("outcome = 'REGISTERED' AND message NOT LIKE '%registered with id%'").count() == 0


def test_jobs_remove_their_intermediate_folders(spark, data_root, scratch_dir):
    from turnstile.sources.workspace import checkpoint_root, list_names

    runs = os.path.join(checkpoint_root(spark), "runs")
    before = set(list_names(spark, runs))
    jobs.admit_bookings(spark, os.path.join(data_root, "sf0.001"), scratch_dir, CUTOFF).count()
    assert set(list_names(spark, runs)) == before


def test_load_fails_on_a_file_with_other_types(spark, data_root, scratch_dir):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    source = os.path.join(data_root, "sf0.001")
    bad = os.path.join(scratch_dir, "in")
    os.makedirs(bad)
    for name in ALL_TABLES:
        if name != "bookings":
            shutil.copy(os.path.join(source, f"{name}.parquet"), bad)
    # Made-up export where the booking time arrives as text instead of a timestamp.
    table = pq.read_table(os.path.join(source, "bookings.parquet"))
    table = table.set_column(3, "booked_at", pa.array([str(v) for v in table.column(3).to_pylist()]))
    pq.write_table(table, os.path.join(bad, "bookings.parquet"))
    with pytest.raises(Exception):
        jobs.load_tables(spark, bad, os.path.join(scratch_dir, "out")).collect()


def test_reports_are_published_from_clean_tables(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    runs = [sorted(map(tuple, jobs.publish_reports(spark, folder, scratch_dir, "2026-03-01 09:00:00").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 15
    counts = {name: (rows, refused) for name, rows, refused in runs[0]}
    clean = {name: spark.read.parquet(os.path.join(scratch_dir, f"{name}.parquet")) for name in ("members", "bookings")}
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine", "bookings.parquet"))
    assert counts["bookings"] == (clean["bookings"].count(), quarantine.select("id").distinct().count())
    assert counts["member_directory"] == (clean["members"].count(), None)
    assert clean["members"].groupBy(F.lower(F.trim("email"))).count().where("count > 1").isEmpty()
