import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests import sequential
from turnstile import cli
from turnstile.operators import admission, classes, maintenance
from turnstile.sources.tables import Tables
from turnstile.streaming import bookings_stream as bs
from turnstile.streaming.batch_table import BatchTable, summed

CUTOFF = dt.datetime(2026, 2, 1)


def _write_parts(source: str, dest: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Split the booking log by row position into part files with increasing mtimes."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(os.path.join(source, "bookings.parquet"))
    size = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        path = os.path.join(dest, f"bookings_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _sequential_stream(folder: str, parts: int):
    """Batch-by-batch model: each part's stored rows join first, then its requests in order."""
    rows = sequential.load(folder, "bookings")
    size = -(-len(rows) // parts)
    slots, members = sequential.load(folder, "slots"), sequential.load(folder, "members")
    seen, stored, admitted_all, outcomes, events = set(), [], [], {}, {}
    classes_, machines = sequential.load(folder, "classes"), sequential.load(folder, "machines")
    taken = set()
    for i in range(parts):
        batch = [r for r in sequential.once(rows[i * size:(i + 1) * size]) if r["id"] not in seen]
        seen |= {r["id"] for r in batch}
        new_stored = [r for r in batch if r["booked_at"] < CUTOFF]
        base = stored + admitted_all + new_stored
        _, admitted, out = sequential.admission(base + [r for r in batch if r["booked_at"] >= CUTOFF],
                                                slots, members, CUTOFF)
        outcomes.update(out)
        free = [m for m in machines if m["id"] not in taken]
        ev = sequential.maintenance(base, admitted, slots, classes_, free)
        taken |= {e[3] for e in ev.values() if e[3] is not None}
        events.update(ev)
        stored += new_stored
        admitted_all += admitted
    return outcomes, events


def test_admission_stream_matches_batch_model_and_survives_restart(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    tables = Tables(spark, folder)
    want_outcomes, want_events = _sequential_stream(folder, 3)

    source = os.path.join(scratch_dir, "once")
    _write_parts(folder, source, 3)
    out = os.path.join(scratch_dir, "once_out")
    bs.admission_stream(spark, source, tables, out, os.path.join(scratch_dir, "once_ck"), CUTOFF,
                        max_files_per_trigger=1)
    got = {r.booking_id: r.outcome for r in bs.admission_outcomes(spark, out).collect()}
    assert got == want_outcomes
    got_events = {r.booking_id: (r.class_id, r.class_bookings, r.branch_id, r.machine_id)
                  for r in bs.maintenance_events(spark, out).collect()}
    assert got_events == want_events

    # Stop after two files, restart from the checkpoint when the third arrives.
    source2, out2, ck2 = (os.path.join(scratch_dir, n) for n in ("restart", "restart_out", "restart_ck"))
    _write_parts(folder, source2, 3, 0, 2)
    bs.admission_stream(spark, source2, tables, out2, ck2, CUTOFF, max_files_per_trigger=1)
    _write_parts(folder, source2, 3, 2, 3)
    bs.admission_stream(spark, source2, tables, out2, ck2, CUTOFF, max_files_per_trigger=1)
    restarted = bs.admission_outcomes(spark, out2)
    assert restarted.count() == len(want_outcomes)
    assert {r.booking_id: r.outcome for r in restarted.collect()} == want_outcomes
    taken = {e[3] for e in want_events.values() if e[3] is not None}
    want_machines = sorted((r.id, 2 if r.id in taken else r.state_id, r.branch_id, r.price) for r in tables.machines.collect())
    for run in (out, out2):
        machines = bs.current_machines(spark, run).collect()
        assert sorted((r.id, r.state_id, r.branch_id, r.price) for r in machines) == want_machines


def test_admission_stream_in_one_batch_equals_batch_job(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    tables = Tables(spark, folder)
    out = os.path.join(scratch_dir, "out")
    bs.admission_stream(spark, folder, tables, out, os.path.join(scratch_dir, "ck"), CUTOFF,
                        files="bookings.parquet")
    stored, decided = admission.admit_bookings(tables.bookings, tables.slots, tables.members, CUTOFF)
    want = {r.id: r.outcome for r in decided.collect()}
    assert {r.booking_id: r.outcome for r in bs.admission_outcomes(spark, out).collect()} == want
    events = maintenance.schedule_maintenance(
        stored, decided.where("outcome = 'ADMITTED'"), tables.slots, tables.classes, tables.machines
    )
    assert sorted(map(tuple, events.collect())) == sorted(map(tuple, bs.maintenance_events(spark, out).collect()))


def test_ingest_is_exactly_once_across_restarts(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    source, table, ck = (os.path.join(scratch_dir, n) for n in ("src", "table", "ck"))
    _write_parts(folder, source, 4, 0, 2)
    bs.ingest_bookings(spark, source, table, ck, max_files_per_trigger=1)
    _write_parts(folder, source, 4, 1, 4)  # part 1 is delivered again with a new file time
    result = bs.ingest_bookings(spark, source, table, ck, max_files_per_trigger=1)
    rows = result.collect()
    want = {r["id"]: r for r in sequential.once(sequential.load(folder, "bookings"))}
    assert len(rows) == len(want)
    assert {r.id: (r.member_id, r.slot_id, r.booked_at) for r in rows} == {
        k: (v["member_id"], v["slot_id"], v["booked_at"]) for k, v in want.items()
    }


def test_class_popularity_stream_equals_batch(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    tables = Tables(spark, folder)
    source = os.path.join(scratch_dir, "src")
    _write_parts(folder, source, 3)
    got = bs.class_popularity_stream(spark, source, tables, os.path.join(scratch_dir, "counts"),
                                     os.path.join(scratch_dir, "ck"), max_files_per_trigger=1)
    want = classes.class_popularity(tables.bookings, tables.slots, tables.classes)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_packaged_streams_match_duckdb(spark, data_root, dataset):
    from tests.duckdb_compare import assert_same_rows

    folder = os.path.join(data_root, dataset)
    assert_same_rows(bs.stream_ingest_bookings_of_folder(spark, folder), folder, bs.INGESTED_BOOKINGS_SQL)
    assert_same_rows(bs.stream_class_popularity_of_folder(spark, folder), folder, bs.STREAMED_CLASS_POPULARITY_SQL)


def test_streams_read_a_folder_of_part_files(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    written = os.path.join(scratch_dir, "tables")
    for name in ("bookings", "slots", "classes", "members", "machines"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(written, f"{name}.parquet")
        )
    for stream in (bs.stream_ingest_bookings_of_folder, bs.stream_class_popularity_of_folder,
                   bs.stream_admit_bookings_of_folder, bs.stream_schedule_maintenance_of_folder):
        want = sorted(map(str, stream(spark, folder).collect()))
        assert want and sorted(map(str, stream(spark, written).collect())) == want


def test_stream_commands_resume_from_their_checkpoint(spark, data_root, scratch_dir, capsys):
    folder = os.path.join(data_root, "odd")
    out = {name: os.path.join(scratch_dir, name) for name in ("ingest-bookings", "class-popularity", "admit-bookings")}
    for _ in range(2):  # nothing new has arrived the second time
        for name, target in out.items():
            cutoff = ["--cutoff", CUTOFF.isoformat(" ")] if name == "admit-bookings" else []
            cli.main([f"stream-{name}", "--input", folder, "--output", target, "--checkpoint", f"{target}-checkpoint", *cutoff])
    said = capsys.readouterr().out.splitlines()
    assert len(said) == 6 and said[:3] == said[3:] and not any(": 0 result rows" in line for line in said)


def test_state_without_rows_is_read_without_python(spark, scratch_dir):
    state = BatchTable(spark, os.path.join(scratch_dir, "state"), "k long, n long", "k", summed("k"))
    rows = state.rows(0, spark.range(5).withColumnRenamed("id", "k"))
    assert "ExistingRDD" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.columns == ["k", "n"] and not rows.collect()
