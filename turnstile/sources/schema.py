"""Declared schemas of the gym chain's tables.

Every table is read with an explicit schema, never an inferred one. Keys are
``long``; money is ``decimal(10,2)``; times of day are ``int`` seconds after
midnight; timestamps are wall-clock ``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_TOTAL = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_L, _S, _D, _I, _TS = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(("id", _L), ("name", _S), ("address", _S), ("phone", _S)),
    "members": _schema(
        ("id", _L), ("name", _S), ("email", _S), ("branch_id", _L), ("phone", _S),
        ("birth_date", _D), ("registered_on", _D),
    ),
    "staff": _schema(
        ("id", _L), ("branch_id", _L), ("name", _S), ("email", _S), ("phone", _S), ("role_id", _L),
    ),
    "plans": _schema(
        ("id", _L), ("name", _S), ("description", _S), ("price", MONEY), ("duration_days", _I),
    ),
    "payment_methods": _schema(("id", _L), ("name", _S)),
    "memberships": _schema(
        ("id", _L), ("member_id", _L), ("plan_id", _L), ("start_date", _D), ("end_date", _D),
    ),
    "classes": _schema(("id", _L), ("name", _S), ("description", _S)),
    "slots": _schema(
        ("id", _L), ("branch_id", _L), ("class_id", _L), ("staff_id", _L), ("class_date", _D),
        ("start_time", _I), ("end_time", _I), ("capacity", _I),
    ),
    "bookings": _schema(("id", _L), ("member_id", _L), ("slot_id", _L), ("booked_at", _TS)),
    "payments": _schema(
        ("id", _L), ("member_id", _L), ("amount", MONEY), ("paid_at", _TS), ("method_id", _L),
    ),
    "machines": _schema(
        ("id", _L), ("name", _S), ("description", _S), ("branch_id", _L), ("state_id", _L),
        ("price", MONEY),
    ),
    "desk_requests": _schema(
        ("request_id", _L), ("kind", _S), ("submitted_at", _TS), ("name", _S), ("email", _S),
        ("branch_id", _L), ("phone", _S), ("birth_date", _D), ("plan_id", _L), ("method_name", _S),
        ("booking_id", _L), ("member_id", _L),
    ),
}

# The eleven tables of the operational store; desk_requests is the request log.
STORED_TABLES: tuple[str, ...] = (
    "branches", "members", "staff", "plans", "payment_methods", "memberships",
    "classes", "slots", "bookings", "payments", "machines",
)
ALL_TABLES: tuple[str, ...] = STORED_TABLES + ("desk_requests",)

# Key column of each table. Tables delivered with redelivered copies repeat a key.
KEYS: dict[str, str] = {name: "id" for name in STORED_TABLES} | {"desk_requests": "request_id"}

# Machine states and staff roles have no table of their own; these are their ids.
STATE_ACTIVE = 1
STATE_MAINTENANCE = 2
