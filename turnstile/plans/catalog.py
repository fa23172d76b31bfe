"""The packaged queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<table>.parquet``. Reports use the standard
reporting clock and parameters below; call the operators directly for other
values. Jobs that write tables put their output under a fresh run folder
inside the session's checkpoint directory (see ``turnstile.sources.workspace``).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import (
    admission,
    attendance,
    cancellation,
    classes,
    equipment,
    maintenance,
    members,
    payments,
    periods,
    quality,
    registration,
)
from turnstile.plans import jobs
from turnstile.sources.tables import Tables, read_table
from turnstile.sources.workspace import intermediate_scope, materialize, run_folder

# Standard parameters of the packaged reports.
AS_OF = "2026-03-01 09:00:00"
REQUEST_CUTOFF = "2026-02-01 00:00:00"
STATUS_SINCE = "2026-02-01 09:00:00"
REPORT_DAY = "2026-03-01"
HISTORY_DAY = "2026-03-20"
BRANCH_NAME = "Sede Matriz"
CLASS_NAME = "Ciclo Indoor"
PLAN_NAME = "Plan Oro"
STATUS = "VIGENTE"
LABEL = "Requiere Renovacion"
MEMBER_ID = 1
MACHINE_BRANCH = 1
MACHINE_STATE = 2
TOP_K = 3
NEWEST_K = 10
OVER_N = 5
MAINTENANCE_THRESHOLD = 10


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _source(spark: SparkSession, folder: str):
    t = _t(spark, folder)
    return lambda name: getattr(t, name)


# ---------------------------------------------------------------- members

def member_directory(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.member_directory(t.members, t.branches)


def membership_status(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.membership_status_of(t.members, t.memberships, AS_OF)


def latest_memberships(spark: SparkSession, folder: str) -> DataFrame:
    return members.latest_memberships(_t(spark, folder).memberships)


def members_with_status(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.members_with_status(t.members, t.memberships, AS_OF)


def members_by_status(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.members_by_status(t.members, t.memberships, AS_OF, STATUS)


def members_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.members_by_branch(t.members, t.branches, BRANCH_NAME)


def newest_members(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.newest_members(t.members, t.branches, NEWEST_K)


def member_status_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.member_status_report(t.members, t.memberships, t.plans, AS_OF)


def report_by_label(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.report_by_label(t.members, t.memberships, t.plans, AS_OF, LABEL)


def report_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.report_by_plan(t.members, t.memberships, t.plans, AS_OF, PLAN_NAME)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.status_summary(t.members, t.memberships, t.plans, AS_OF)


def renewal_outreach_list(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.renewal_outreach_list(t.members, t.memberships, t.branches, AS_OF)


def idle_active_members(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.idle_active_members(t.members, t.memberships, t.bookings, AS_OF)


def member_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.member_activity_summary(t.members, t.payments, t.bookings, t.memberships, AS_OF)


# ---------------------------------------------------------------- payments

def member_payment_total(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.member_payment_total(t.members, t.payments)


def member_total_with_name(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.member_total_with_name(t.members, t.payments)


def branch_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.branch_revenue_by_month(t.payments, t.members)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.payment_method_mix(t.payments, t.payment_methods)


# ---------------------------------------------------------------- classes and sessions

def member_booked_classes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.member_booked_classes(t.members, t.bookings, t.slots, t.classes)


def booked_classes_on_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.booked_classes_on_date(t.members, t.bookings, t.slots, t.classes, REPORT_DAY)


def booked_classes_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.booked_classes_count(t.members, t.bookings, t.slots, t.classes)


def class_popularity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.class_popularity(t.bookings, t.slots, t.classes)


def top_classes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.top_classes(t.bookings, t.slots, t.classes, TOP_K)


def classes_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.classes_over_threshold(t.bookings, t.slots, t.classes, OVER_N)


def class_popularity_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.class_popularity_by_branch(t.bookings, t.slots, t.classes)


def top_classes_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.top_classes_per_branch(t.bookings, t.slots, t.classes, TOP_K)


def class_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.class_history(t.members, t.bookings, t.slots, t.classes, t.staff, t.branches)


def history_by_member(spark: SparkSession, folder: str) -> DataFrame:
    return classes.history_by_member(class_history(spark, folder), MEMBER_ID)


def history_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return classes.history_by_class(class_history(spark, folder), CLASS_NAME)


def history_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return classes.history_by_branch(class_history(spark, folder), BRANCH_NAME)


def history_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return classes.history_by_date(class_history(spark, folder), HISTORY_DAY)


def slot_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.slot_occupancy(t.slots, t.bookings)


def overbooked_slots(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.overbooked_slots(t.slots, t.bookings)


def open_seats(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.open_seats(t.slots, t.classes, t.bookings, AS_OF)


def daily_bookings_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.daily_bookings_by_branch(t.slots, t.bookings)


def instructor_load(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.instructor_load(t.staff, t.slots, t.bookings)


def distinct_bookers_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.distinct_bookers_by_branch(t.bookings, t.slots)


def distinct_bookers_by_branch_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.distinct_bookers_by_branch_approx(t.bookings, t.slots)


# ---------------------------------------------------------------- equipment

def machines_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return equipment.machines_by_state(_t(spark, folder).machines, MACHINE_BRANCH, MACHINE_STATE)


def machines_state_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return equipment.machines_state_by_branch(_t(spark, folder).machines)


# ---------------------------------------------------------------- integrity checks

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_source(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(_source(spark, folder))


def check_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_email(_source(spark, folder))


def check_unique_booking(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_booking(_source(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_source(spark, folder))


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_positive(_source(spark, folder))


def check_period_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_period_order(_source(spark, folder))


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_max_length(_source(spark, folder))


def check_decimal_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_decimal_range(_source(spark, folder))


# ---------------------------------------------------------------- workflows and jobs

def _run(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The bookings table as stored, with its declared schema."""
    return read_table(spark, folder, "bookings")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New member ids for the sign-up requests, in request order."""
    t = _t(spark, folder)
    requests = registration.signup_requests(t.desk_requests).select("request_id")
    return registration.assign_ids(requests, t.members, ["request_id"]).select("request_id", "new_id")


def resolve_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    requests = registration.signup_requests(t.desk_requests)
    return registration.resolve_payment_methods(requests, t.payment_methods).select(
        "request_id", "method_name", "method_id", "matched"
    )


def admit_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.admit_bookings(spark, folder, _run(spark, "admit_bookings"), REQUEST_CUTOFF)


def refusals_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    with intermediate_scope(spark):
        _, decided = admission.admit_bookings(t.bookings, t.slots, t.members, REQUEST_CUTOFF)
        return materialize(admission.refusals_by_slot(decided), "refusals", keep=True)


def schedule_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.schedule_maintenance(
        spark, folder, _run(spark, "schedule_maintenance"), REQUEST_CUTOFF, MAINTENANCE_THRESHOLD
    ).drop("notice")


def maintenance_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The text sent for every firing of the maintenance rule."""
    return jobs.schedule_maintenance(
        spark, folder, _run(spark, "maintenance_notices"), REQUEST_CUTOFF, MAINTENANCE_THRESHOLD
    ).select("booking_id", "notice")


def front_desk_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The front desk's jobs in sequence, each on the tables that the last one left."""
    return jobs.front_desk_cycle(
        spark, folder, _run(spark, "front_desk_cycle"), REQUEST_CUTOFF, AS_OF, MAINTENANCE_THRESHOLD
    )


def replay_front_desk(spark: SparkSession, folder: str) -> DataFrame:
    """Every request of the front desk, handled one after another as it came in."""
    return jobs.replay_front_desk(spark, folder, _run(spark, "replay_front_desk"), REQUEST_CUTOFF, MAINTENANCE_THRESHOLD)


def rebook_refused(spark: SparkSession, folder: str) -> DataFrame:
    """The next session with a free seat for members refused for a full one."""
    return jobs.rebook_refused(spark, folder, _run(spark, "rebook_refused"), REQUEST_CUTOFF)


def maintenance_events_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    with intermediate_scope(spark):
        stored, decided = admission.admit_bookings(t.bookings, t.slots, t.members, REQUEST_CUTOFF)
        admitted = decided.where(F.col("outcome") == admission.ADMITTED)
        events = maintenance.schedule_maintenance(
            stored, admitted, t.slots, t.classes, t.machines, MAINTENANCE_THRESHOLD
        )
        return materialize(maintenance.maintenance_events_by_branch(events), "maintenance-by-branch", keep=True)


def process_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.process_bookings(
        spark, folder, _run(spark, "process_bookings"), REQUEST_CUTOFF, MAINTENANCE_THRESHOLD
    )


def cancel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.cancel_bookings(spark, folder, _run(spark, "cancel_bookings"), AS_OF)


def booking_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.booking_by_id(spark, folder, _run(spark, "booking_by_id"), AS_OF)


def cancel_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    requests = cancellation.cancel_requests(t.desk_requests)
    outcomes = cancellation.decide_cancellations(requests, t.bookings, t.slots, t.memberships, AS_OF)
    return cancellation.outcome_summary(outcomes)


def cancellation_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return cancellation.cancellation_lead_time(t.desk_requests, t.bookings, t.slots, t.memberships)


def schedule_clashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.schedule_clashes(t.slots, t.bookings)


def register_members(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.register_members(spark, folder, _run(spark, "register_members"), AS_OF)


def signup_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    decided = registration.decide_signups(
        registration.signup_requests(t.desk_requests), t.members, t.branches, t.plans
    )
    return cancellation.outcome_summary(decided)


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.integrity_report(spark, folder, _run(spark, "integrity_report"))


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_tables(spark, folder, _run(spark, "load_tables"))


def load_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_valid_rows(spark, folder, _run(spark, "load_valid_rows"))


def merge_duplicate_members(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.merge_duplicate_members(spark, folder, _run(spark, "merge_duplicate_members"))


def renew_memberships(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.renew_memberships(spark, folder, _run(spark, "renew_memberships"), AS_OF)


def strict_load_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.strict_load_tables(spark, folder, _run(spark, "strict_load_tables"))


def purge_orphan_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.purge_orphan_bookings(spark, folder, _run(spark, "purge_orphan_bookings"))


def dedupe_payments(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.dedupe_payments(spark, folder, _run(spark, "dedupe_payments"))


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.status_changes(spark, folder, _run(spark, "status_changes"), STATUS_SINCE, AS_OF)


def class_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return classes.class_fill_rate(t.slots, t.classes, t.bookings)


def membership_renewals(spark: SparkSession, folder: str) -> DataFrame:
    return members.membership_renewals(Tables(spark, folder).memberships)


def revenue_by_plan_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return payments.revenue_by_plan_month(t.memberships, t.plans, t.payments)


def membership_expiry_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return members.membership_expiry_calendar(t.members, t.memberships, AS_OF)


def membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    return periods.membership_spells(Tables(spark, folder).memberships)


def membership_churn(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return periods.membership_churn(t.memberships, t.members, AS_OF)


def booking_memberships(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return periods.booking_memberships(t.bookings, t.memberships)


def peak_attendance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attendance.peak_attendance(t.slots, t.bookings)


def classes_booked_together(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    with intermediate_scope(spark):
        return materialize(attendance.classes_booked_together(t.bookings, t.slots, t.classes), "class-sets", keep=True)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_reports(spark, folder, _run(spark, "publish_reports"), AS_OF)
