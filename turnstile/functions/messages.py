"""Readable messages for outcome logs, filled from each row's values.

Every workflow reports one outcome code per request; the written logs also
carry a sentence for people reading them. Messages are built with
``format_string`` so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message templates per outcome code; %s and %d are filled from the row.
ADMISSION_MESSAGES = {
    "ADMITTED": "Booking %d admitted to slot %s",
    "FULL": "No seats left in slot %s for booking %d",
    "DUPLICATE": "Member %s already holds a seat in slot %s",
    "UNKNOWN_REFERENCE": "Booking %d names an unknown member or slot",
}
CANCELLATION_MESSAGES = {
    "CANCELLED": "Booking %s cancelled",
    "NOT_FOUND": "Booking %s does not exist",
    "NOT_OWNER": "Booking %s does not belong to member %s",
    "ALREADY_STARTED": "Booking %s is for a class that has already started",
    "TOO_LATE": "Booking %s must be cancelled at least 24 hours ahead",
    "MEMBERSHIP_INACTIVE": "Member %s has no current membership",
}
SIGNUP_MESSAGES = {
    "REGISTERED": "Member %s registered with id %s",
    "TOO_LONG": "Request %s has a name, e-mail or phone that is too long",
    "MISSING_FIELD": "Request %s lacks a name, e-mail or birth date",
    "DUPLICATE_EMAIL": "E-mail %s is already registered",
    "UNKNOWN_BRANCH": "Branch %s does not exist",
    "UNKNOWN_PLAN": "Plan %s does not exist",
}


MAINTENANCE_NOTICE = (
    "MANTENIMIENTO PROGRAMADO: La clase %s ha alcanzado %s reservas. "
    "Se ha programado mantenimiento para máquinas en la sede %s"
)


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("NULL"))


def maintenance_notice(class_name: Column, class_bookings: Column, branch_id: Column) -> Column:
    return F.format_string(
        MAINTENANCE_NOTICE, class_name, class_bookings.cast("string"), F.coalesce(branch_id.cast("string"), F.lit("<NULL>"))
    )


def admission_message(outcome: Column, booking_id: Column, member_id: Column, slot_id: Column) -> Column:
    m = ADMISSION_MESSAGES
    return (
        F.when(outcome == "ADMITTED", F.format_string(m["ADMITTED"], booking_id, _text(slot_id)))
        .when(outcome == "FULL", F.format_string(m["FULL"], _text(slot_id), booking_id))
        .when(outcome == "DUPLICATE", F.format_string(m["DUPLICATE"], _text(member_id), _text(slot_id)))
        .otherwise(F.format_string(m["UNKNOWN_REFERENCE"], booking_id))
    )


def cancellation_message(outcome: Column, booking_id: Column, requester: Column) -> Column:
    m = CANCELLATION_MESSAGES
    expr = F.when(outcome == "NOT_OWNER", F.format_string(m["NOT_OWNER"], _text(booking_id), _text(requester)))
    expr = expr.when(
        outcome == "MEMBERSHIP_INACTIVE", F.format_string(m["MEMBERSHIP_INACTIVE"], _text(requester))
    )
    for code in ("CANCELLED", "NOT_FOUND", "ALREADY_STARTED", "TOO_LATE"):
        expr = expr.when(outcome == code, F.format_string(m[code], _text(booking_id)))
    return expr


def signup_message(
    outcome: Column, request_id: Column, name: Column, email: Column, branch_id: Column, plan_id: Column,
    member_id: Column,
) -> Column:
    m = SIGNUP_MESSAGES
    return (
        F.when(outcome == "REGISTERED", F.format_string(m["REGISTERED"], _text(name), _text(member_id)))
        .when(outcome == "TOO_LONG", F.format_string(m["TOO_LONG"], _text(request_id)))
        .when(outcome == "MISSING_FIELD", F.format_string(m["MISSING_FIELD"], _text(request_id)))
        .when(outcome == "DUPLICATE_EMAIL", F.format_string(m["DUPLICATE_EMAIL"], _text(email)))
        .when(outcome == "UNKNOWN_BRANCH", F.format_string(m["UNKNOWN_BRANCH"], _text(branch_id)))
        .otherwise(F.format_string(m["UNKNOWN_PLAN"], _text(plan_id)))
    )
