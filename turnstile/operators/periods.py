"""Memberships as periods of days: unbroken spells, churn, and the one held at each booking.

A membership covers every day from its start to its end, both included. One that ends before
it starts covers none. Windows run over one row for each member and day on which something
happens, so however many rows a member has, no group is longer than the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import date_lit, timestamp_value
from turnstile.sources.tables import once_per_key


def membership_spells(memberships: DataFrame) -> DataFrame:
    """The longest unbroken runs of days with a membership, of every member.

    Memberships that overlap, or start on the day after another ends, share a spell.
    Returns ``member_id, start_date, end_date``, the number of ``memberships`` in the spell,
    and ``gap_days`` without one since the member's last spell, NULL for the first.
    """
    by_start = (
        memberships.where("end_date >= start_date").groupBy("member_id", "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("memberships"))
    )
    of_member = Window.partitionBy("member_id").orderBy("start_date")
    covered_until = F.max("end_date").over(of_member.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.datediff("start_date", covered_until) - 1
    return (
        by_start.withColumn("_gap", gap)
        .withColumn("_spell", F.count(F.when(F.col("_gap") > 0, 1)).over(of_member))
        .groupBy("member_id", "_spell")
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("memberships").alias("memberships"),
            F.max(F.when(F.col("_gap") > 0, F.col("_gap"))).cast("long").alias("gap_days"),
        ).drop("_spell")
    )


def membership_churn(memberships: DataFrame, members: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Members who joined, returned and left, per home branch and month before that of ``as_of``.

    A member joins with the first spell, returns with each later one, and leaves on the day
    after a spell ends. ``opening`` and ``closing`` are the members on the day before the month
    and on its last day. Months in which every number is 0 are left out.
    """
    this_month = date_lit(timestamp_value(as_of).date().replace(day=1))
    spells = membership_spells(memberships).join(members.select(F.col("id").alias("member_id"), "branch_id"), "member_id", "left")

    def happened(day: F.Column, name: F.Column) -> F.Column:
        return F.struct(F.trunc(day, "month").alias("month"), name.alias("event"))

    events = spells.select("branch_id", F.inline(F.array(
        happened(F.col("start_date"), F.when(F.col("gap_days").isNull(), F.lit("joined")).otherwise(F.lit("returned"))),
        happened(F.date_add("end_date", 1), F.lit("departed")),
    ))).where(F.col("month") < this_month)
    kinds = ("joined", "returned", "departed")
    counts = events.groupBy("branch_id", "month").agg(*[F.count(F.when(F.col("event") == kind, 1)).alias(kind) for kind in kinds])
    last_month = F.add_months(this_month, -1)
    calendar = counts.groupBy("branch_id").agg(F.min("month").alias("first")).select(
        "branch_id", F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month"), *[F.lit(0).cast("long").alias(k) for k in kinds]
    )
    monthly = counts.unionByName(calendar).groupBy("branch_id", "month").agg(*[F.sum(kind).alias(kind) for kind in kinds])
    change = F.col("joined") + F.col("returned") - F.col("departed")
    closing = F.sum(change).over(Window.partitionBy("branch_id").orderBy("month"))
    return (
        monthly.withColumn("closing", closing).withColumn("opening", F.col("closing") - change)
        .where(F.greatest("opening", *kinds, "closing") > 0)
        .select("branch_id", "month", "opening", *kinds, "closing")
    )


def booking_memberships(bookings: DataFrame, memberships: DataFrame) -> DataFrame:
    """The membership that each booking's member held on the day of booking.

    Of several, it is the one that ends last, then the one with the lowest id; NULL if there is
    none. Among the memberships that have started by a day, the one that ends last covers the
    day if any does. So a running maximum over each member's start and booking days finds it,
    and bookings are never joined with all periods of their member.
    """
    once = once_per_key(bookings).select(F.col("id").alias("booking_id"), "member_id", F.to_date("booked_at").alias("day"))
    period = F.struct("end_date", (-F.col("id")).alias("order"), F.col("id").alias("membership_id"), "plan_id")
    starts = memberships.where("end_date >= start_date").groupBy("member_id", F.col("start_date").alias("day")).agg(
        F.max(period).alias("period")
    )
    asked = once.where("member_id is not null").groupBy("member_id", "day").agg(F.lit(True).alias("asked"))
    started = Window.partitionBy("member_id").orderBy("day")  # all of a day count
    held = (
        starts.unionByName(asked, allowMissingColumns=True).withColumn("period", F.max("period").over(started))
        .where("asked and period.end_date >= day").select("member_id", "day", "period.membership_id", "period.plan_id")
    )
    return once.join(held, ["member_id", "day"], "left").select("booking_id", "member_id", "membership_id", "plan_id")


MEMBERSHIP_SPELLS_SQL = """
WITH days AS (
    SELECT DISTINCT member_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM memberships WHERE end_date >= start_date),
runs AS (SELECT member_id, day, day - CAST(row_number() OVER (PARTITION BY member_id ORDER BY day) AS INT) AS run FROM days),
spells AS (SELECT member_id, min(day) AS start_date, max(day) AS end_date FROM runs GROUP BY member_id, run)
SELECT s.member_id, s.start_date, s.end_date,
       (SELECT count(*) FROM memberships m WHERE m.member_id = s.member_id AND m.end_date >= m.start_date
        AND m.start_date BETWEEN s.start_date AND s.end_date) AS memberships,
       s.start_date - lag(s.end_date) OVER (PARTITION BY s.member_id ORDER BY s.start_date) - 1 AS gap_days
FROM spells s
"""

#: Each month looked at by itself, for reports as of March 2026.
MEMBERSHIP_CHURN_SQL = f"""
WITH spells AS ({MEMBERSHIP_SPELLS_SQL}),
homes AS (SELECT s.*, m.branch_id FROM spells s LEFT JOIN members m ON m.id = s.member_id),
months AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM spells), DATE '2026-02-01', INTERVAL 1 MONTH)) AS DATE) AS month),
counted AS (
    SELECT h.branch_id, k.month,
           count(*) FILTER (h.start_date < k.month AND h.end_date >= k.month - 1) AS opening,
           count(*) FILTER (date_trunc('month', h.start_date) = k.month AND h.gap_days IS NULL) AS joined,
           count(*) FILTER (date_trunc('month', h.start_date) = k.month AND h.gap_days IS NOT NULL) AS returned,
           count(*) FILTER (date_trunc('month', h.end_date + 1) = k.month) AS departed,
           count(*) FILTER (h.start_date <= last_day(k.month) AND h.end_date >= last_day(k.month)) AS closing
    FROM homes h, months k GROUP BY ALL)
SELECT * FROM counted WHERE opening + joined + returned + departed + closing > 0
"""

BOOKING_MEMBERSHIPS_SQL = """
WITH held AS (
    SELECT b.id, b.member_id, m.id AS membership_id, m.plan_id,
           row_number() OVER (PARTITION BY b.id ORDER BY m.end_date DESC NULLS LAST, m.id) AS place
    FROM (SELECT DISTINCT * FROM bookings) b
    LEFT JOIN memberships m ON m.member_id = b.member_id AND CAST(b.booked_at AS DATE) BETWEEN m.start_date AND m.end_date)
SELECT id AS booking_id, member_id, membership_id, plan_id FROM held WHERE place = 1
"""
