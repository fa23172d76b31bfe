"""Plan shape of the packaged reports: no Python evaluation, no cartesian products."""

import os

import pytest
from pyspark.sql import functions as F

from turnstile.operators import accounts, admission, cancellation, valid_rows
from turnstile.plans import catalog, sql_surface
from turnstile.sources.tables import Tables
from turnstile.sources.workspace import materialize

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

REPORTS = [
    "member_directory", "membership_status", "latest_memberships", "members_with_status", "members_by_status",
    "members_by_branch", "newest_members", "member_status_report", "report_by_label", "report_by_plan",
    "status_summary", "renewal_outreach_list", "idle_active_members", "member_activity_summary",
    "member_payment_total", "member_total_with_name", "branch_revenue_by_month", "payment_method_mix",
    "member_booked_classes", "booked_classes_on_date", "booked_classes_count", "class_popularity",
    "top_classes", "classes_over_threshold", "class_popularity_by_branch", "top_classes_per_branch",
    "class_history", "history_by_member", "history_by_class", "history_by_branch", "history_by_date",
    "slot_occupancy", "overbooked_slots", "open_seats", "daily_bookings_by_branch", "instructor_load",
    "distinct_bookers_by_branch", "distinct_bookers_by_branch_approx", "machines_by_state",
    "machines_state_by_branch", "check_not_null", "check_primary_key", "check_unique_email",
    "check_unique_booking", "check_foreign_keys", "check_positive", "check_period_order",
    "check_max_length", "check_decimal_range", "resolve_payment_methods", "cancel_outcome_summary",
    "signup_outcome_summary", "refusals_by_slot", "maintenance_events_by_branch", "assign_ids",
    "class_fill_rate", "membership_expiry_calendar",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_operators(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_sql_functions_are_decorrelated_into_joins(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (sql_surface.scalar_functions_of_folder(spark, folder), sql_surface.table_function_of_folder(spark, folder)):
        plan = _plan(df)
        assert "Join" in plan and not [op for op in FORBIDDEN if op in plan]


def test_history_filter_reaches_the_booking_scan(spark, data_root):
    df = catalog.history_by_member(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(member_id,1)" in plan


def test_hot_slot_join_partition_is_split(spark, data_root):
    """With thresholds scaled down to test size, adaptive execution splits the
    partition of the hot slot in the booking-to-slot join."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = catalog.member_booked_classes(spark, os.path.join(data_root, "sf0.01"))
        rows = df.collect()
        assert rows and "ShuffledHashJoin(skew=true)" in _plan(df)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def without_broadcasts(spark):
    """Joins are planned as on tables too large to broadcast."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_loading_deals_bookings_out_once_per_reference(spark, data_root, without_broadcasts):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    judged = valid_rows.judged_rows(t.bookings, "bookings", lambda parent: getattr(t, parent))
    # Twice the bookings, once each the ids of members and slots.
    assert _shuffles(judged) <= 4


def test_loading_deals_whole_bookings_out_once(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    judged = valid_rows.judged_rows(t.bookings, "bookings", lambda parent: getattr(t, parent))
    assert not [path for path in judged.inputFiles() if "slots.parquet" in path]


def test_peak_attendance_deals_bookings_out_twice(spark, data_root, without_broadcasts):
    # By session and by person; the others are slots, seconds and days.
    assert _shuffles(catalog.peak_attendance(spark, os.path.join(data_root, "sf0.001"))) <= 5


def test_booked_classes_are_not_shuffled_with_their_names(spark, data_root, without_broadcasts):
    plan = catalog.member_booked_classes(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "booking_id" in line and "class_name" in line]


def test_booked_classes_are_counted_by_tasks_of_few_members(spark, data_root, without_broadcasts):
    plan = _plan(catalog.booked_classes_count(spark, os.path.join(data_root, "sf0.001")))
    # The log is neither sorted for its sessions nor gathered into fewer tasks, before and after they are looked up.
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "slot_id" in line]
    assert sum("hashpartitioning(member_id" in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines()) == 2


def test_table_function_deals_bookings_out_three_times(spark, data_root, without_broadcasts):
    # By member, by session and by member again; the others are classes, sessions and members.
    plan = _plan(sql_surface.table_function_of_folder(spark, os.path.join(data_root, "sf0.001")))
    assert sum("Exchange hashpartitioning" in line and "booking_id" in line for line in plan.splitlines()) <= 3


def test_history_is_dealt_out_without_the_texts_of_sessions(spark, data_root, without_broadcasts):
    plan = _plan(catalog.class_history(spark, os.path.join(data_root, "sf0.001")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "booking_id" in line and "instructor" in line]


def test_merging_members_passes_other_bookings_on(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    merged = materialize(accounts.duplicate_members(t.members), "merged")
    # Only the bookings of merged members are dealt out, to find double ones.
    assert _shuffles(accounts.bookings_of_kept_members(t.bookings, merged)) == 1


def test_admission_removes_redelivered_bookings_once(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    stored, requests = admission.split_at_cutoff(t.bookings, catalog.REQUEST_CUTOFF)
    assert not [path for path in stored.inputFiles() + requests.inputFiles() if "bookings.parquet" in path]


def test_cancellations_leave_other_bookings_in_place(spark, data_root, without_broadcasts):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    requests = cancellation.cancel_requests(t.desk_requests, "submitted_at").withColumn("latest_end", F.current_date())
    plan = _plan(cancellation.check_each(requests, t.bookings, t.slots, F.col("submitted_at")))
    # Bookings that no request names are sorted out before any is dealt out.
    assert "getbit" in plan
