"""Batch jobs: read the tables of an input folder, write results to an output folder.

Every job writes complete new tables (``<output>/<table>.parquet``) and an
outcome log, and returns its result read back from what it wrote. Inputs are
never changed. Writes use ``overwrite`` on the job's own output folders, so
re-running a job over the same inputs replaces its outputs with identical
ones. Jobs that write several tables are not atomic across tables: a
consumer should switch to the new folder only after the job has succeeded.
The workflows take several input folders too: outputs of earlier jobs first, newest
first, then the folder for the tables that none of them changed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import timestamp_value, ts_lit
from turnstile.functions.messages import admission_message, cancellation_message
from turnstile.operators import accounts, admission, cancellation, changes, classes, maintenance, members, quality, rebooking, registration, replay, valid_rows
from turnstile.operators.equipment import set_state
from turnstile.operators.members import membership_status_of
from turnstile.sources.schema import ALL_TABLES, SCHEMAS, STATE_MAINTENANCE, STORED_TABLES
from turnstile.sources.tables import Folders, Tables, once_per_key, read_table, require_columns, table_path, write_table
from turnstile.sources.workspace import intermediate_scope, list_names, materialize, move_new, path_exists

OUTCOMES = "outcomes"


def _write_and_read(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    write_table(df, folder, name)
    return spark.read.parquet(table_path(folder, name))


def _typed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# ---------------------------------------------------------------- booking intake

def admit_bookings(spark: SparkSession, input_folder: Folders, output_folder: str, cutoff: str | dt.datetime) -> DataFrame:
    """Admit the bookings at or after ``cutoff``; write the new bookings table and the outcome log.

    Returns ``booking_id, outcome`` per request.
    """
    t = Tables(spark, input_folder)
    with intermediate_scope(spark):
        stored, decided = admission.admit_bookings(t.bookings, t.slots, t.members, cutoff)
        log = _write_and_read(spark, _with_admission_message(decided), output_folder, OUTCOMES)
        write_table(
            admission.admitted_bookings(stored, log.select(*stored.columns, "outcome")), output_folder, "bookings"
        )
    return log.select(F.col("id").alias("booking_id"), "outcome")


def _with_admission_message(decided: DataFrame) -> DataFrame:
    return decided.withColumn(
        "message",
        admission_message(F.col("outcome"), F.col("id"), F.col("member_id"), F.col("slot_id")),
    )


def _intake(
    spark: SparkSession,
    input_folder: Folders,
    output_folder: str,
    cutoff: str | dt.datetime,
    threshold: int,
    as_of: str | dt.datetime | None = None,
    arrivals: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Admission then maintenance; writes bookings, machines, outcomes and notices."""
    t = Tables(spark, input_folder)
    bookings = t.bookings if arrivals is None else t.bookings.unionByName(arrivals)
    bookings = bookings if as_of is None else bookings.where(F.col("booked_at") <= ts_lit(timestamp_value(as_of)))
    with intermediate_scope(spark):
        stored, decided = admission.admit_bookings(bookings, t.slots, t.members, cutoff)
        log = _write_and_read(spark, _with_admission_message(decided), output_folder, OUTCOMES)
        decided = _typed_outcomes(log)
        write_table(admission.admitted_bookings(stored, decided), output_folder, "bookings")
        admitted = decided.where(F.col("outcome") == admission.ADMITTED)
        events = maintenance.schedule_maintenance(stored, admitted, t.slots, t.classes, t.machines, threshold)
        notices = _write_and_read(spark, maintenance.with_notices(events, t.classes), output_folder, "maintenance_notices")
        machines = set_state(t.machines, notices.select("machine_id"), STATE_MAINTENANCE)
        write_table(machines, output_folder, "machines")
    return decided, notices


def _typed_outcomes(log: DataFrame) -> DataFrame:
    return log.select(*SCHEMAS["bookings"].fieldNames(), "outcome")


def schedule_maintenance(
    spark: SparkSession,
    input_folder: Folders,
    output_folder: str,
    cutoff: str | dt.datetime,
    threshold: int = maintenance.THRESHOLD,
) -> DataFrame:
    """Admission and maintenance; returns one row per firing, with the text of its ``notice``."""
    return _intake(spark, input_folder, output_folder, cutoff, threshold)[1]


def process_bookings(
    spark: SparkSession,
    input_folder: Folders,
    output_folder: str,
    cutoff: str | dt.datetime,
    threshold: int = maintenance.THRESHOLD,
    as_of: str | dt.datetime | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """The whole booking intake: ``booking_id, outcome, fired, machine_id`` per request.

    With ``as_of``, requests made after it wait for a later run. ``arrivals`` are
    requests that the stored bookings table does not hold yet.
    """
    decided, notices = _intake(spark, input_folder, output_folder, cutoff, threshold, as_of, arrivals)
    fired = notices.select("booking_id", F.lit(True).alias("fired"), "machine_id")
    return (
        decided.select(F.col("id").alias("booking_id"), "outcome")
        .join(fired, "booking_id", "left")
        .select("booking_id", "outcome", F.coalesce("fired", F.lit(False)).alias("fired"), "machine_id")
    )


def rebook_refused(spark: SparkSession, input_folder: Folders, output_folder: str, cutoff: str | dt.datetime) -> DataFrame:
    """Admit bookings, then seat members refused for a full session in the next one that fits.

    Writes the bookings, with rebooked requests in their new slots, and the log of rebookings.
    Returns ``booking_id, slot_id, new_slot_id`` per refused request handled.
    """
    t = Tables(spark, input_folder)
    with intermediate_scope(spark):
        stored, requests = admission.split_at_cutoff(t.bookings, cutoff)
        decided = materialize(admission.admit(stored, requests, t.slots, t.members), "bookings-decided")
        log = _write_and_read(spark, rebooking.rebook(stored, decided, t.slots, t.classes), output_folder, "rebookings")
        write_table(rebooking.with_new_slots(stored, decided, log), output_folder, "bookings")
    return log


# ---------------------------------------------------------------- front desk

def cancel_bookings(spark: SparkSession, input_folder: Folders, output_folder: str, as_of: str | dt.datetime) -> DataFrame:
    """Decide cancellation requests; write the bookings without cancelled ones and the outcome log."""
    t = Tables(spark, input_folder)
    requests = cancellation.cancel_requests(t.desk_requests)
    outcomes = cancellation.decide_cancellations(requests, t.bookings, t.slots, t.memberships, as_of)
    outcomes = outcomes.withColumn(
        "message", cancellation_message(F.col("outcome"), F.col("booking_id"), F.col("requester"))
    )
    log = _write_and_read(spark, outcomes, output_folder, OUTCOMES)
    write_table(cancellation.remaining_bookings(t.bookings, log), output_folder, "bookings")
    return log.select("request_id", "booking_id", "outcome")


def booking_by_id(spark: SparkSession, input_folder: str, output_folder: str, as_of: str | dt.datetime) -> DataFrame:
    """Run the cancellations, then look up each requested booking in the written table."""
    log = cancel_bookings(spark, input_folder, output_folder, as_of)
    remaining = _typed(spark, output_folder, "bookings").select(F.col("id").alias("booking_id")).distinct()
    return (
        log.join(remaining.withColumn("_present", F.lit(True)), "booking_id", "left")
        .select("request_id", "booking_id", "outcome", F.coalesce("_present", F.lit(False)).alias("present"))
    )


def register_members(spark: SparkSession, input_folder: Folders, output_folder: str, as_of: str | dt.datetime) -> DataFrame:
    """Onboard sign-up requests; write members, memberships and payments with the new rows
    appended, and the outcome log. Returns ``request_id, outcome, member_id``."""
    t = Tables(spark, input_folder)
    with intermediate_scope(spark):
        result = registration.register_members(
            registration.signup_requests(t.desk_requests),
            t.members, t.branches, t.plans, t.payment_methods, t.memberships, t.payments, as_of,
        )
        log = _write_and_read(spark, result["outcomes"], output_folder, OUTCOMES)
        for name in ("members", "memberships", "payments"):
            new_rows = result[name].select(*SCHEMAS[name].fieldNames())
            write_table(getattr(t, name).unionByName(new_rows), output_folder, name)
    return log.select("request_id", "outcome", "member_id")


def merge_duplicate_members(spark: SparkSession, input_folder: Folders, output_folder: str) -> DataFrame:
    """Merge members that share an e-mail; write members, memberships, bookings and payments.

    Returns per merged member ``member_id, kept_id`` and how many memberships, bookings
    and payments moved to the kept one.
    """
    t = Tables(spark, input_folder)
    with intermediate_scope(spark):
        merged = materialize(accounts.duplicate_members(t.members), "merged-members")
        owned = {name: getattr(t, name) for name in ("memberships", "bookings", "payments")}
        log = _write_and_read(spark, accounts.rows_moved(merged, owned), output_folder, "merged_members")
        write_table(t.members.join(merged.select(F.col("member_id").alias("id")), "id", "left_anti"), output_folder, "members")
        for name, rows in owned.items():
            moved = accounts.bookings_of_kept_members if name == "bookings" else accounts.with_kept_members
            write_table(moved(rows, merged), output_folder, name)
    return log


def renew_memberships(spark: SparkSession, input_folder: Folders, output_folder: str, as_of: str | dt.datetime) -> DataFrame:
    """Renew every membership about to expire; write memberships and payments with the new rows.

    Returns one row per due member: the outcome, the new membership and its payment.
    """
    t = Tables(spark, input_folder)
    with intermediate_scope(spark):
        log = _write_and_read(
            spark, accounts.renewals(t.members, t.memberships, t.plans, t.payments, as_of), output_folder, "renewals"
        )
        new_rows = accounts.renewal_rows(log, t.payment_methods, as_of)
        for name, rows in new_rows.items():
            write_table(getattr(t, name).unionByName(rows), output_folder, name)
    paid = new_rows["payments"].select(F.col("id").alias("payment_id"), "paid_at")
    return log.join(paid, "payment_id", "left").select(
        "member_id", "outcome", "membership_id", "plan_id", "start_date", "end_date", "payment_id", "amount", "paid_at"
    )


def front_desk_cycle(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    cutoff: str | dt.datetime,
    as_of: str | dt.datetime,
    threshold: int = maintenance.THRESHOLD,
) -> DataFrame:
    """Bookings up to ``as_of``, sign-ups, cancellations, then the bookings made since.

    Each job reads what the ones before it changed, so a cancelled seat can be booked again
    and a new member can book. The first three write to ``stages/<n>`` below the output
    folder and can be repeated alone from there. The output folder gets the final tables
    and ``stage_outcomes``: ``stage, request_id, outcome``, which is returned.
    """
    now = timestamp_value(as_of)
    stages = [os.path.join(output_folder, "stages", str(n)) for n in (1, 2, 3)]
    later = Tables(spark, input_folder).bookings.where(F.col("booked_at") >= ts_lit(now))
    last_moment = now - dt.timedelta(microseconds=1)
    logs = [
        process_bookings(spark, input_folder, stages[0], cutoff, threshold, last_moment),
        register_members(spark, [stages[0], input_folder], stages[1], now),
        cancel_bookings(spark, [*stages[1::-1], input_folder], stages[2], now).drop("booking_id"),
        process_bookings(spark, [*stages[::-1], input_folder], output_folder, now, threshold, arrivals=later),
    ]
    for name in ("members", "memberships", "payments"):
        write_table(read_table(spark, stages[1], name), output_folder, name)
    outcomes = [
        log.select(F.lit(n).alias("stage"), F.col(log.columns[0]).alias("request_id"), "outcome") for n, log in enumerate(logs, 1)
    ]
    return _write_and_read(spark, reduce(DataFrame.unionAll, outcomes), output_folder, "stage_outcomes")


def replay_front_desk(
    spark: SparkSession,
    input_folder: Folders,
    output_folder: str,
    cutoff: str | dt.datetime,
    threshold: int = maintenance.THRESHOLD,
) -> DataFrame:
    """All sign-ups, cancellations and bookings from ``cutoff`` on, one after another as they came in.

    A cancelled seat can be booked again at once and a new member can book from then on.
    Writes bookings, machines, members, memberships and payments as the last request left
    them, the notices of maintenance and the outcome log. Returns one row per request:
    ``kind, request_id, outcome``, the new ``member_id`` and the ``machine_id`` sent to maintenance.
    """
    t = Tables(spark, input_folder)
    with intermediate_scope(spark):
        stored, requests = admission.split_at_cutoff(t.bookings, cutoff)
        turns = replay.requests_in_turn(requests, t.desk_requests)
        signups, cancels, booked = (turns.where(F.col("kind") == kind) for kind in replay.KINDS)
        signups = signups.select(*registration.SIGNUP_COLUMNS, "at", "turn")
        made = registration.register_members(
            signups, t.members, t.branches, t.plans, t.payment_methods, t.memberships, t.payments, F.col("at"), order="turn"
        )
        registered = made["outcomes"].where("member_id is not null").join(signups.select("request_id", "turn"), "request_id")
        joined = materialize(
            registered.select("member_id", F.col("turn").alias("since"))
            .join(made["memberships"].select("member_id", "end_date"), "member_id"), "joined-members",
        )
        judged = materialize(
            replay.judge_cancellations(cancels, booked, t.bookings, t.slots, t.memberships, joined), "judged-cancellations"
        )
        leaving = replay.given_up(judged)
        decided = materialize(replay.admit_in_turn(stored, booked, leaving, t.slots, t.members, joined, cutoff), "bookings-decided")
        settled = materialize(replay.settle_cancellations(judged, leaving, decided), "cancellations-settled")

        admitted = decided.where(F.col("outcome") == admission.ADMITTED).withColumnsRenamed({"request_id": "id", "at": "booked_at"})
        gone = settled.where((F.col("outcome") == cancellation.CANCELLED) & F.col("booked_at").isNotNull()).select(
            F.col("booking_id").alias("id"), "slot_id", "turn"
        )
        held = stored.unionByName(admitted.select(*stored.columns))
        totals = maintenance.class_totals(stored, t.slots, t.classes)
        fired = maintenance.firings_against(
            totals, admitted, t.slots, t.classes, threshold, order=("turn",), cancelled=gone
        )
        events = maintenance.allocate_machines(fired, maintenance.active_machine_ranks(t.machines))
        notices = _write_and_read(spark, maintenance.with_notices(events, t.classes), output_folder, "maintenance_notices")
        write_table(set_state(t.machines, notices.select("machine_id"), STATE_MAINTENANCE), output_folder, "machines")
        write_table(held.join(gone.select("id"), "id", "left_anti"), output_folder, "bookings")
        for name in ("members", "memberships", "payments"):
            write_table(getattr(t, name).unionByName(made[name].select(*SCHEMAS[name].fieldNames())), output_folder, name)
        sent = notices.select(F.col("booking_id").alias("request_id"), "machine_id")
        none = F.lit(None).cast("long")
        logs = [
            made["outcomes"].select(F.lit(replay.SIGNUP).alias("kind"), "request_id", "outcome", "member_id", none.alias("machine_id")),
            settled.select(F.lit(replay.CANCEL), "request_id", "outcome", none, none),
            decided.join(sent, "request_id", "left").select(F.lit(replay.BOOKING), "request_id", "outcome", none, "machine_id"),
        ]
        return _write_and_read(spark, reduce(DataFrame.unionAll, logs), output_folder, OUTCOMES)


# ---------------------------------------------------------------- loading and quality

def integrity_report(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write every integrity violation of the stored tables as the ``violations`` table."""
    t = Tables(spark, input_folder)
    report = quality.integrity_report(lambda name: getattr(t, name))
    return _write_and_read(spark, report, output_folder, "violations")


def load_tables(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Read the twelve raw tables with their declared schemas and write typed copies.

    Returns per table: ``table_name, row_count, distinct_rows, violation_rows``.
    A file that lacks a declared column or holds another type fails the job.
    """
    for name in ALL_TABLES:
        require_columns(spark, input_folder, name)
    for name in ALL_TABLES:
        write_table(read_table(spark, input_folder, name), output_folder, name)
    typed = Tables(spark, output_folder)
    violations = quality.integrity_report(lambda name: getattr(typed, name))
    per_table = violations.groupBy("table_name").agg(F.countDistinct("row_id").alias("violation_rows"))
    stats = [_table_stats(spark, output_folder, name) for name in ALL_TABLES]
    return (
        reduce(DataFrame.unionByName, stats)
        .join(per_table, "table_name", "left")
        .select(
            "table_name", "row_count", "distinct_rows",
            F.coalesce("violation_rows", F.lit(0)).cast("long").alias("violation_rows"),
        )
    )


def _table_stats(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows and distinct rows of one table in a single aggregation."""
    df = _typed(spark, folder, name)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")


def strict_load_tables(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """All-or-nothing load of the eleven stored tables into the new folder ``output_folder``.

    Nothing is written when any integrity rule is broken. Otherwise the tables are
    written beside the folder and get its name together, once all are complete.
    Returns ``table_name, violations, written`` per table.
    """
    for name in STORED_TABLES:
        require_columns(spark, input_folder, name)
    source = Tables(spark, input_folder)
    broken = quality.integrity_report(lambda name: getattr(source, name)).groupBy("table_name").count().collect()
    if not broken:
        staging = f"{output_folder.rstrip('/')}-{uuid.uuid4().hex[:12]}"
        for name in STORED_TABLES:
            write_table(read_table(spark, input_folder, name), staging, name)
        move_new(spark, staging, output_folder)
    violations = {row["table_name"]: row["count"] for row in broken}
    return spark.createDataFrame(
        [(name, violations.get(name, 0), not broken) for name in STORED_TABLES],
        "table_name string, violations long, written boolean",
    )


def load_valid_rows(spark: SparkSession, input_folder: Folders, output_folder: str) -> DataFrame:
    """Write the rows that break no rule, as if inserted one at a time, and set the others apart.

    Refused rows go to ``<output>/quarantine`` with all their columns and a ``reason``.
    Returns ``table_name, row_id, reason`` of each.
    """
    source, quarantine = Tables(spark, input_folder), os.path.join(output_folder, "quarantine")
    refused = []
    for name in valid_rows.INSERT_ORDER:
        require_columns(spark, source.folder_of(name), name)
        with intermediate_scope(spark):
            judged = materialize(
                valid_rows.judged_rows(getattr(source, name), name, lambda parent: _typed(spark, output_folder, parent)), f"judged-{name}"
            )
            found = _write_and_read(spark, judged.where("reason is not null"), quarantine, name)
            write_table(judged.where("reason is null").drop("reason"), output_folder, name)
        refused.append(found.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "reason"))
    return reduce(DataFrame.unionAll, refused)


def publish_reports(spark: SparkSession, input_folder: str, output_folder: str, as_of: str | dt.datetime) -> DataFrame:
    """The nightly run from raw tables to clean tables and the four standard reports.

    Merges duplicate members, then loads the valid rows of the result, then reports on these.
    Writes the clean tables, the rows refused with their reason (``quarantine``) and
    ``reports``. Returns for each of the fifteen ``name, row_count, refused``; another run on
    the same inputs replaces them by the same rows.
    """
    merged = os.path.join(output_folder, "merged")
    merge_duplicate_members(spark, input_folder, merged)
    refused = load_valid_rows(spark, [merged, input_folder], output_folder)
    t = Tables(spark, output_folder)
    reports = {
        "member_directory": members.member_directory(t.members, t.branches),
        "class_popularity": classes.class_popularity(t.bookings, t.slots, t.classes),
        "class_history": classes.class_history(t.members, t.bookings, t.slots, t.classes, t.staff, t.branches),
        "member_status_report": members.member_status_report(t.members, t.memberships, t.plans, as_of),
    }
    written = {name: getattr(t, name) for name in STORED_TABLES} | {
        name: _write_and_read(spark, report, os.path.join(output_folder, "reports"), name) for name, report in reports.items()
    }
    kept_apart = refused.groupBy(F.col("table_name").alias("name")).agg(F.countDistinct("row_id").alias("refused"))
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), "row_count") for name, rows in written.items()]
    is_table = F.col("name").isin(*STORED_TABLES)
    return reduce(DataFrame.unionAll, counts).join(kept_apart, "name", "left").select(
        "name", "row_count", F.when(is_table, F.coalesce("refused", F.lit(0))).cast("long").alias("refused")
    )


def purge_orphan_bookings(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write bookings without orphans (one row per id); return the deleted keys and reasons."""
    t = Tables(spark, input_folder)
    log = _write_and_read(spark, changes.orphan_bookings(t.bookings, t.slots, t.members), output_folder, "deleted_bookings")
    cleaned, _ = changes.delete_by_key(once_per_key(t.bookings), log.select(F.col("booking_id").alias("id")))
    write_table(cleaned, output_folder, "bookings")
    return log


def dedupe_payments(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write payments with each payment id once; return the written table."""
    t = Tables(spark, input_folder)
    write_table(once_per_key(t.payments), output_folder, "payments")
    return _typed(spark, output_folder, "payments")


DEDUPE_PAYMENTS_SQL = "SELECT DISTINCT id, member_id, amount, paid_at, method_id FROM payments"
TABLE_SCAN_SQL = "SELECT id, member_id, slot_id, booked_at FROM bookings"


def status_changes(
    spark: SparkSession,
    input_folder: str,
    snapshot_folder: str,
    before: str | dt.datetime,
    after: str | dt.datetime,
) -> DataFrame:
    """Upsert status changes between two clocks into a status snapshot table.

    The snapshot lives in ``snapshot_folder`` as numbered versions; a run
    reads the latest one (or starts from the statuses at ``before``), applies
    the changes by ``member_id`` and writes the next version. Re-running with
    the same clocks leaves the content unchanged.
    """
    t = Tables(spark, input_folder)
    changed = _write_and_read(
        spark, changes.status_changes(t.members, t.memberships, before, after),
        os.path.join(snapshot_folder, "_changes"), "latest",
    )
    versions = _snapshot_versions(spark, snapshot_folder)
    if versions:
        current = spark.read.parquet(os.path.join(snapshot_folder, f"version={versions[-1]}"))
    else:
        current = membership_status_of(t.members, t.memberships, before)
    updated = changes.upsert(current, changed.select("member_id", F.col("new_status").alias("status")), "member_id")
    next_version = (versions[-1] + 1) if versions else 1
    updated.write.mode("overwrite").parquet(os.path.join(snapshot_folder, f"version={next_version}"))
    return changed


def _snapshot_versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed snapshot versions (those with a success marker), oldest first."""
    found = []
    for name in list_names(spark, folder):
        if name.startswith("version=") and path_exists(spark, os.path.join(folder, name, "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def append_text_rows(
    spark: SparkSession, text_rows: DataFrame, table: str, folder: str, as_of: str | dt.datetime | None = None
) -> DataFrame:
    """Append rows given as text to ``<folder>/<table>.parquet`` with the table's types.

    With ``as_of``, an omitted registration date, booking time or payment time
    is filled with it. The folder is appended to, never overwritten. Returns
    the whole table.
    """
    if as_of is not None:
        text_rows = changes.with_defaults(text_rows, table, as_of)
    typed = changes.typed_from_text(text_rows, table)
    write_table(typed, folder, table, mode="append")
    return _typed(spark, folder, table)


STRICT_LOAD_TABLES_SQL = f"""
WITH v AS ({quality.INTEGRITY_REPORT_SQL}),
t(table_name) AS (VALUES {", ".join(f"('{name}')" for name in STORED_TABLES)})
SELECT t.table_name, COALESCE(c.n, 0) AS violations, (SELECT count(*) FROM v) = 0 AS written
FROM t LEFT JOIN (SELECT table_name, count(*) AS n FROM v GROUP BY 1) c ON c.table_name = t.table_name
"""


LOAD_TABLES_SQL = f"""
WITH v AS ({quality.INTEGRITY_REPORT_SQL}),
stats AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows"
    for name in ALL_TABLES
)})
SELECT s.table_name, s.row_count, s.distinct_rows, COALESCE(c.n, 0) AS violation_rows
FROM stats s LEFT JOIN (SELECT table_name, count(DISTINCT row_id) AS n FROM v GROUP BY 1) c
  ON c.table_name = s.table_name
"""
