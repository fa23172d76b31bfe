"""Bulk cancellation of class bookings from front-desk requests.

Requests are handled as if one at a time in ``request_id`` order, at the
clock ``as_of``. The first matching rule decides:

1. ``NOT_FOUND`` - no booking id, no such booking, the booking was cancelled
   by an earlier request, or its member, slot or slot row is missing;
2. ``NOT_OWNER`` - the requester is set and is not the booking's member;
3. ``ALREADY_STARTED`` - the session starts at or before ``as_of``;
4. ``TOO_LATE`` - it starts less than ``lead_time`` after ``as_of`` (exactly
   ``lead_time`` is allowed);
5. ``MEMBERSHIP_INACTIVE`` - no requester, or the requester's latest
   membership ended before the day of ``as_of`` (or there is none);
6. ``CANCELLED`` - the booking is deleted.

Set form: rules 2 to 5 depend only on the request and its booking, so every
request is checked independently; the first passing request of a booking
(a per-booking minimum, found by partial aggregation) cancels it, and every
later request of that booking finds it gone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import session_start, ts_lit, whole_hours_between
from turnstile.llm.rare_keys import may_match
from turnstile.operators.members import latest_end_dates
from turnstile.sources.tables import once_per_key

NOT_FOUND = "NOT_FOUND"
NOT_OWNER = "NOT_OWNER"
ALREADY_STARTED = "ALREADY_STARTED"
TOO_LATE = "TOO_LATE"
MEMBERSHIP_INACTIVE = "MEMBERSHIP_INACTIVE"
CANCELLED = "CANCELLED"

LEAD_TIME = dt.timedelta(hours=24)


def cancel_requests(desk_requests: DataFrame, *extra: str) -> DataFrame:
    """``request_id, booking_id, requester`` and ``extra`` columns: one row per cancellation request."""
    return (
        once_per_key(
            desk_requests.where(F.col("kind") == "cancel").select(
                "request_id", "booking_id", F.col("member_id").alias("requester"), *extra
            )
        )
    )


def decide_cancellations(
    requests: DataFrame,
    bookings: DataFrame,
    slots: DataFrame,
    memberships: DataFrame,
    as_of: str | dt.datetime,
    lead_time: dt.timedelta = LEAD_TIME,
) -> DataFrame:
    """``request_id, booking_id, requester, outcome`` for every request.

    ``requests`` has ``request_id, booking_id, requester``.
    """
    decided = _decide(requests, bookings, slots, memberships, ts_lit(as_of), lead_time)
    return decided.select("request_id", "booking_id", "requester", "outcome")


def _decide(
    requests: DataFrame, bookings: DataFrame, slots: DataFrame, memberships: DataFrame, now: Column, lead_time: dt.timedelta
) -> DataFrame:
    """The requests with ``outcome`` and ``session_start``; ``now`` may be one of their columns."""
    checked = check_each(with_latest_end(requests, memberships), bookings, slots, now, lead_time)
    # The first request that would cancel a booking does; later ones find it gone.
    cancellers = (
        checked.where(F.col("reason") == CANCELLED)
        .groupBy("booking_id")
        .agg(F.min("request_id").alias("_canceller"))
    )
    return (
        checked.join(cancellers, "booking_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("request_id") > F.col("_canceller"), F.lit(NOT_FOUND)).otherwise(F.col("reason")),
        )
        .select(*requests.columns, "outcome", "session_start")
    )


def with_latest_end(requests: DataFrame, memberships: DataFrame) -> DataFrame:
    """The requests with ``latest_end``, when the requester's last membership ends."""
    requesters = requests.where(F.col("requester").isNotNull()).select(
        F.col("requester").alias("member_id")
    ).distinct()
    latest = latest_end_dates(memberships.join(requesters, "member_id", "left_semi")).withColumnRenamed(
        "member_id", "requester"
    )
    return requests.join(latest, "requester", "left")


def check_each(
    requests: DataFrame, bookings: DataFrame, slots: DataFrame, now: Column, lead_time: dt.timedelta = LEAD_TIME
) -> DataFrame:
    """The requests with ``session_start`` and ``reason``, the outcome each would have as the only one.

    ``owner``, ``slot_id`` and ``booked_at`` of their bookings are added too.
    """
    # Only the bookings the requests refer to are read further.
    wanted = requests.where(F.col("booking_id").isNotNull()).select("booking_id").distinct()
    starts = slots.select(
        F.col("id").alias("slot_id"), session_start(F.col("class_date"), F.col("start_time")).alias("_start")
    )
    booked = (
        once_per_key(
            may_match(
                bookings.select(F.col("id").alias("booking_id"), F.col("member_id").alias("owner"), "slot_id", "booked_at"),
                ["booking_id"], wanted,
            ).join(wanted, "booking_id", "left_semi")
        )
        .join(starts, "slot_id", "left")
        .withColumn("_exists", F.lit(True))
    )
    found = (
        F.col("_exists").isNotNull()
        & F.col("owner").isNotNull()
        & F.col("slot_id").isNotNull()
        & F.col("_start").isNotNull()
    )
    not_owner = F.col("requester").isNotNull() & (F.col("requester") != F.col("owner"))
    started = F.col("_start") <= now
    too_late = F.col("_start") < F.timestamp_add("SECOND", F.lit(int(lead_time.total_seconds())), now)
    inactive = (
        F.col("requester").isNull()
        | F.col("latest_end").isNull()
        | (F.col("latest_end") < now.cast("date"))
    )
    reason = (
        F.when(~found, F.lit(NOT_FOUND))
        .when(not_owner, F.lit(NOT_OWNER))
        .when(started, F.lit(ALREADY_STARTED))
        .when(too_late, F.lit(TOO_LATE))
        .when(inactive, F.lit(MEMBERSHIP_INACTIVE))
        .otherwise(F.lit(CANCELLED))
    )
    return requests.join(booked, "booking_id", "left").select(
        *requests.columns, F.col("_start").alias("session_start"), reason.alias("reason"), "owner", "slot_id", "booked_at"
    )


def remaining_bookings(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The bookings table without the rows of cancelled bookings (all their copies)."""
    gone = outcomes.where(F.col("outcome") == CANCELLED).select(F.col("booking_id").alias("id"))
    return bookings.join(gone, "id", "left_anti")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Requests per outcome."""
    return outcomes.groupBy("outcome").agg(F.countDistinct("request_id").alias("requests"))


def cancellation_lead_time(
    desk_requests: DataFrame, bookings: DataFrame, slots: DataFrame, memberships: DataFrame, lead_time: dt.timedelta = LEAD_TIME
) -> DataFrame:
    """Requests per outcome and whole hours left until the session, each judged when it was submitted.

    ``lead_hours`` is negative once the session has started and NULL for ``NOT_FOUND``.
    """
    submitted = F.col("submitted_at")
    decided = _decide(cancel_requests(desk_requests, "submitted_at"), bookings, slots, memberships, submitted, lead_time)
    hours = F.when(F.col("outcome") != NOT_FOUND, whole_hours_between(submitted, F.col("session_start")))
    return decided.groupBy("outcome", hours.alias("lead_hours")).agg(F.count("request_id").alias("requests"))


# Outcomes at 2026-03-01 09:00 with the 24-hour lead time, in set form.
CANCEL_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT request_id, booking_id, member_id AS requester FROM desk_requests WHERE kind = 'cancel'),
b AS (SELECT DISTINCT id, member_id, slot_id FROM bookings),
l AS (SELECT member_id, max(end_date) AS e FROM memberships GROUP BY 1),
c AS (
  SELECT r.request_id, r.booking_id, r.requester, b.id AS found_id, b.member_id AS owner, s.id AS found_slot,
         s.class_date + to_seconds(s.start_time) AS starts, l.e
  FROM r LEFT JOIN b ON b.id = r.booking_id LEFT JOIN slots s ON s.id = b.slot_id
  LEFT JOIN l ON l.member_id = r.requester),
d AS (
  SELECT *, CASE
    WHEN found_id IS NULL OR owner IS NULL OR found_slot IS NULL THEN 'NOT_FOUND'
    WHEN requester IS NOT NULL AND requester <> owner THEN 'NOT_OWNER'
    WHEN starts <= TIMESTAMP '2026-03-01 09:00:00' THEN 'ALREADY_STARTED'
    WHEN starts < TIMESTAMP '2026-03-02 09:00:00' THEN 'TOO_LATE'
    WHEN requester IS NULL OR e IS NULL OR e < DATE '2026-03-01' THEN 'MEMBERSHIP_INACTIVE'
    ELSE 'CANCELLED' END AS reason
  FROM c),
k AS (SELECT booking_id, min(request_id) AS canceller FROM d WHERE reason = 'CANCELLED' GROUP BY 1)
SELECT d.request_id, d.booking_id,
       CASE WHEN d.request_id > k.canceller THEN 'NOT_FOUND' ELSE d.reason END AS outcome
FROM d LEFT JOIN k ON k.booking_id = d.booking_id
"""
CANCEL_OUTCOME_SUMMARY_SQL = f"""
SELECT outcome, count(DISTINCT request_id) AS requests FROM ({CANCEL_BOOKINGS_SQL}) GROUP BY 1
"""
BOOKING_BY_ID_SQL = f"""
WITH o AS ({CANCEL_BOOKINGS_SQL})
SELECT o.request_id, o.booking_id, o.outcome,
       o.booking_id IS NOT NULL AND o.booking_id IN (SELECT id FROM bookings)
         AND o.booking_id NOT IN (SELECT booking_id FROM o WHERE outcome = 'CANCELLED') AS present
FROM o
"""
CANCELLATION_LEAD_TIME_SQL = """
WITH asked AS (SELECT DISTINCT request_id, booking_id, member_id, submitted_at FROM desk_requests WHERE kind = 'cancel'),
held AS (
  SELECT DISTINCT b.id, b.member_id AS owner, s.class_date + to_seconds(s.start_time) AS starts
  FROM bookings b JOIN slots s ON s.id = b.slot_id WHERE b.member_id IS NOT NULL),
judged AS (
  SELECT a.*, h.starts, CASE
    WHEN h.id IS NULL THEN 'NOT_FOUND'
    WHEN a.member_id <> h.owner THEN 'NOT_OWNER'
    WHEN h.starts <= a.submitted_at THEN 'ALREADY_STARTED'
    WHEN h.starts < a.submitted_at + INTERVAL 24 HOUR THEN 'TOO_LATE'
    WHEN NOT EXISTS (SELECT 1 FROM memberships m WHERE m.member_id = a.member_id AND m.end_date >= a.submitted_at::DATE)
      THEN 'MEMBERSHIP_INACTIVE'
    ELSE 'CANCELLED' END AS verdict
  FROM asked a LEFT JOIN held h ON h.id = a.booking_id),
final AS (
  SELECT *, CASE WHEN request_id > min(request_id) FILTER (verdict = 'CANCELLED') OVER (PARTITION BY booking_id)
    THEN 'NOT_FOUND' ELSE verdict END AS outcome
  FROM judged)
SELECT outcome, CASE WHEN outcome <> 'NOT_FOUND' THEN floor(epoch(starts - submitted_at) / 3600)::BIGINT END AS lead_hours,
       count(*) AS requests
FROM final GROUP BY 1, 2
"""
