"""Upkeep of member accounts: merging duplicates and renewing memberships."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import A_PUNTO_DE_VENCER, CASH, date_lit, membership_status, timestamp_value
from turnstile.operators.changes import with_defaults
from turnstile.operators.members import status_sql
from turnstile.operators.ordering import number_rows
from turnstile.sources.schema import SCHEMAS
from turnstile.sources.workspace import materialize

RENEWED = "RENEWED"
UNKNOWN_PLAN = "UNKNOWN_PLAN"


def duplicate_members(members: DataFrame) -> DataFrame:
    """``member_id, kept_id``: members whose e-mail a lower id holds too.

    Case and outer spaces of an e-mail do not count. An e-mail that is then empty, or NULL, matches none.
    """
    keyed = members.select("id", F.lower(F.trim("email")).alias("email")).where("email <> ''")
    shared = keyed.groupBy("email").agg(F.min("id").alias("kept_id"), F.max("id").alias("last")).where("kept_id < last")
    return keyed.join(shared, "email").where("id > kept_id").select(F.col("id").alias("member_id"), "kept_id").distinct()


def with_kept_members(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the ``member_id`` of merged members replaced by the kept one."""
    return rows.join(merged, "member_id", "left").withColumn("member_id", F.coalesce("kept_id", "member_id")).select(*rows.columns)


def bookings_of_kept_members(bookings: DataFrame, merged: DataFrame) -> DataFrame:
    """``bookings`` under the kept members, less those for a slot that a lower booking id of the same member holds.

    Only bookings of merged members and of those they were merged into are looked at. They are
    few, so the rest of the log is passed on without being sorted or dealt out. ``merged`` is
    best read from files, whose size tells Spark whether it fits in memory.
    """
    kept = merged.select(F.col("kept_id").alias("member_id"), "kept_id").distinct()
    accounts = materialize(merged.select("member_id", "kept_id").unionByName(kept), "member-accounts")
    others = bookings.join(accounts, "member_id", "left_anti")
    moved = bookings.join(accounts, "member_id").withColumn("member_id", F.col("kept_id"))
    first = F.min("id").over(Window.partitionBy("member_id", "slot_id"))
    later = F.col("slot_id").isNotNull() & F.coalesce(F.col("id") > F.col("_first"), F.lit(False))
    single = moved.withColumn("_first", first).where(~later)
    return others.select(*bookings.columns).unionByName(single.select(*bookings.columns))


def rows_moved(merged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``merged`` with the number of different rows that each table holds for the merged member."""
    for name, table in tables.items():
        counts = (
            table.join(merged, "member_id", "left_semi").select("member_id", "id").distinct()
            .groupBy("member_id").agg(F.count("id").alias(name))
        )
        merged = merged.join(counts, "member_id", "left").fillna(0, [name])
    return merged


def renewals(
    members: DataFrame, memberships: DataFrame, plans: DataFrame, payments: DataFrame, as_of: str | dt.datetime
) -> DataFrame:
    """One row per member whose membership is about to expire, with the terms of its renewal.

    The latest membership is renewed on the same plan, the lowest id if several end last. It
    starts on the day after. New ids follow the largest ones in member order. A plan that is
    not in ``plans`` gives the outcome ``UNKNOWN_PLAN`` and no terms.
    """
    today = date_lit(timestamp_value(as_of).date())
    latest = memberships.groupBy("member_id").agg(
        F.max(F.struct("end_date", (-F.col("id")).alias("first"), "plan_id")).alias("latest")
    ).select("member_id", "latest.end_date", "latest.plan_id")
    due = (
        members.select(F.col("id").alias("member_id")).distinct().join(latest, "member_id")
        .where(membership_status(F.col("end_date"), today) == A_PUNTO_DE_VENCER)
    )
    terms = due.join(plans.select(F.col("id").alias("plan_id"), "price", "duration_days", F.lit(True).alias("known")), "plan_id", "left")
    known = F.col("known").isNotNull()
    numbered = number_rows(terms.withColumn("unknown", (~known).cast("int")), ["member_id"], start=1, name="place", keys=["unknown"])
    last = {name: table.select(F.coalesce(F.max("id"), F.lit(0))).scalar() for name, table in (("m", memberships), ("p", payments))}
    start = F.date_add("end_date", 1)
    new = {
        "membership_id": last["m"] + F.col("place"), "plan_id": F.col("plan_id"), "start_date": start,
        "end_date": F.date_add(start, F.col("duration_days")), "payment_id": last["p"] + F.col("place"), "amount": F.col("price"),
    }
    return numbered.select(
        "member_id", F.when(known, RENEWED).otherwise(UNKNOWN_PLAN).alias("outcome"),
        *[F.when(known, value).alias(name) for name, value in new.items()],
    )


def renewal_rows(renewed: DataFrame, payment_methods: DataFrame, as_of: str | dt.datetime) -> dict[str, DataFrame]:
    """The ``memberships`` and ``payments`` rows of renewals; they are paid in cash, at ``as_of``."""
    sold = renewed.where(F.col("outcome") == RENEWED)
    cash = payment_methods.where(F.col("name") == CASH).select(F.min("id")).scalar()
    paid = sold.select(F.col("payment_id").alias("id"), "member_id", "amount", cash.alias("method_id"))
    return {
        "memberships": sold.withColumn("id", F.col("membership_id")).select(*SCHEMAS["memberships"].names),
        "payments": with_defaults(paid, "payments", as_of).select(*SCHEMAS["payments"].names),
    }


DUPLICATE_MEMBERS_SQL = """
WITH k AS (SELECT id, lower(trim(email, ' ')) AS e FROM members),
g AS (SELECT id AS member_id, min(id) OVER (PARTITION BY e) AS kept_id FROM k WHERE e <> '')
SELECT DISTINCT member_id, kept_id,
  (SELECT count(DISTINCT id) FROM memberships t WHERE t.member_id = g.member_id) AS memberships,
  (SELECT count(DISTINCT id) FROM bookings t WHERE t.member_id = g.member_id) AS bookings,
  (SELECT count(DISTINCT id) FROM payments t WHERE t.member_id = g.member_id) AS payments
FROM g WHERE kept_id < member_id
"""

RENEWALS_SQL = f"""
WITH l AS (
  SELECT member_id, end_date AS e, plan_id FROM memberships
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY end_date DESC, id) = 1),
due AS (
  SELECT l.member_id, l.e, p.id AS plan_id, p.price, p.duration_days,
         row_number() OVER (PARTITION BY p.id IS NULL ORDER BY l.member_id) AS n
  FROM l LEFT JOIN plans p ON p.id = l.plan_id
  WHERE l.member_id IN (SELECT id FROM members) AND {status_sql('2026-03-01')} = 'A PUNTO DE VENCER')
SELECT member_id, CASE WHEN plan_id IS NULL THEN 'UNKNOWN_PLAN' ELSE 'RENEWED' END AS outcome,
  CASE WHEN plan_id IS NOT NULL THEN (SELECT max(id) FROM memberships) + n END AS membership_id, plan_id,
  CASE WHEN plan_id IS NOT NULL THEN e + 1 END AS start_date, e + 1 + duration_days AS end_date,
  CASE WHEN plan_id IS NOT NULL THEN (SELECT max(id) FROM payments) + n END AS payment_id, price AS amount,
  CASE WHEN plan_id IS NOT NULL THEN TIMESTAMP '2026-03-01 09:00:00' END AS paid_at
FROM due
"""
