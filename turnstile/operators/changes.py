"""Table changes expressed as new DataFrames: delete by key, upsert, typed append.

Parquet tables are immutable, so every change produces a new table that a
job writes to a new folder; inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import clock_to_seconds, date_lit, membership_status, timestamp_value, ts_lit
from turnstile.operators.members import latest_end_dates, status_sql
from turnstile.sources.schema import SCHEMAS
from turnstile.sources.tables import once_per_key

NULL_SLOT = "NULL_SLOT"
UNKNOWN_SLOT = "UNKNOWN_SLOT"
UNKNOWN_MEMBER = "UNKNOWN_MEMBER"


def delete_by_key(table: DataFrame, keys: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """``(remaining, found)``: the table without rows whose ``key`` is listed, and
    each listed key with ``found`` telling whether the table held it."""
    wanted = keys.select(key).distinct()
    present = table.select(key).distinct().withColumn("found", F.lit(True))
    found = wanted.join(present, key, "left").withColumn("found", F.coalesce("found", F.lit(False)))
    return table.join(wanted, key, "left_anti"), found


def orphan_bookings(bookings: DataFrame, slots: DataFrame, members: DataFrame) -> DataFrame:
    """``booking_id, reason`` for bookings pointing to no slot or to an unknown member."""
    known_slots = slots.select(F.col("id").alias("slot_id")).withColumn("_slot_ok", F.lit(True))
    known_members = members.select(F.col("id").alias("member_id")).withColumn("_member_ok", F.lit(True))
    reason = (
        F.when(F.col("slot_id").isNull(), F.lit(NULL_SLOT))
        .when(F.col("_slot_ok").isNull(), F.lit(UNKNOWN_SLOT))
        .when(F.col("member_id").isNotNull() & F.col("_member_ok").isNull(), F.lit(UNKNOWN_MEMBER))
    )
    return (
        once_per_key(bookings.select("id", "member_id", "slot_id"))
        .join(known_slots, "slot_id", "left")
        .join(known_members, "member_id", "left")
        .select(F.col("id").alias("booking_id"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def status_changes(
    members: DataFrame,
    memberships: DataFrame,
    before: str | dt.datetime,
    after: str | dt.datetime,
) -> DataFrame:
    """Members whose membership status differs between two clocks."""
    statuses = [
        membership_status(F.col("latest_end"), date_lit(timestamp_value(clock).date())).alias(name)
        for clock, name in ((before, "old_status"), (after, "new_status"))
    ]
    return (
        members.select(F.col("id").alias("member_id")).join(latest_end_dates(memberships), "member_id", "left")
        .select("member_id", *statuses).where(F.col("old_status") != F.col("new_status"))
    )


def upsert(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows of ``changes`` replace the rows of ``table`` with the same ``key``; new keys are added."""
    incoming = changes.select(*table.columns)
    return table.join(incoming.select(key), key, "left_anti").unionByName(incoming)


# Columns filled with the clock when a row omits them entirely.
CLOCK_DEFAULTS: dict[str, tuple[str, str]] = {
    "members": ("registered_on", "date"),
    "bookings": ("booked_at", "timestamp"),
    "payments": ("paid_at", "timestamp"),
}


def with_defaults(rows: DataFrame, table: str, as_of: str | dt.datetime) -> DataFrame:
    """Fill an omitted registration date, booking time or payment time with ``as_of``.

    Only a column that is missing from ``rows`` is filled; a column that is
    present keeps its NULLs, which the not-null check then reports.
    """
    if table not in CLOCK_DEFAULTS:
        return rows
    column, kind = CLOCK_DEFAULTS[table]
    if column in rows.columns:
        return rows
    value = date_lit(as_of) if kind == "date" else ts_lit(as_of)
    return rows.withColumn(column, value)


def typed_from_text(text_rows: DataFrame, table: str) -> DataFrame:
    """Coerce rows given as text to a table's declared types.

    Dates are ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss[.ffffff]``,
    times of day ``HH:mm[:ss]`` for the integer time-of-day columns, numbers
    in decimal digits; a missing value is NULL, and text stays as it is. A value
    that does not parse becomes NULL instead of failing the job, so the
    integrity checks can report it.
    """
    schema = SCHEMAS[table]
    time_columns = {"start_time", "end_time"}
    columns = []
    for field in schema.fields:
        if field.name not in text_rows.columns:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(field.name).cast("string")
        if field.name in time_columns and isinstance(field.dataType, T.IntegerType):
            value = clock_to_seconds(text)
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = F.trim(text).try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return text_rows.select(*columns)


PURGE_ORPHAN_BOOKINGS_SQL = """
SELECT b.id AS booking_id,
  CASE WHEN b.slot_id IS NULL THEN 'NULL_SLOT'
       WHEN s.id IS NULL THEN 'UNKNOWN_SLOT'
       ELSE 'UNKNOWN_MEMBER' END AS reason
FROM (SELECT DISTINCT * FROM bookings) b
LEFT JOIN slots s ON s.id = b.slot_id
LEFT JOIN members m ON m.id = b.member_id
WHERE b.slot_id IS NULL OR s.id IS NULL OR (b.member_id IS NOT NULL AND m.id IS NULL)
"""


STATUS_CHANGES_SQL = f"""
WITH l AS (SELECT member_id, max(end_date) AS e FROM memberships GROUP BY 1),
s AS (
  SELECT m.id AS member_id,
         {status_sql('2026-02-01')} AS old_status,
         {status_sql('2026-03-01')} AS new_status
  FROM members m LEFT JOIN l ON l.member_id = m.id)
SELECT member_id, old_status, new_status FROM s WHERE old_status <> new_status
"""
